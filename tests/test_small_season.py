"""Values of the jobs on a season small enough to work out by hand.

All records are made up. In the second drop driver 7 loses the win of race 1,
and a result names a driver whom the drop does not know.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitlane.operators.tables import Layers
from pitlane.plans import (
    catalog,
    changes,
    history,
    presentation,
)
from pitlane.sources import landing
from pitlane.sources.landing import LandedDrops
from pitlane.sources.raw import RawDrops
from tests.test_stored_tables import race, raw_folder

FIRST, SECOND = "2021-01-03", "2021-01-10"


def driver(id, forename, surname, file_date, country="Xa"):
    return {"driverId": id, "name": (forename, surname), "nationality": country, "file_date": file_date}


def result(id, race_id, driver_id, team, position, points, file_date):
    return {"resultId": id, "raceId": race_id, "driverId": driver_id, "constructorId": team, "position": position,
            "positionOrder": position, "grid": 1, "points": points, "file_date": file_date}


def lap(driver_id, number, ms):
    return {"raceId": 1, "driverId": driver_id, "lap": number, "milliseconds": ms, "file_date": FIRST}


def stop(number, duration, ms, lap=1):
    return {"raceId": 1, "driverId": 7, "stop": number, "lap": lap, "duration": duration, "milliseconds": ms,
            "file_date": FIRST}


@pytest.fixture(scope="module")
def season(spark, tmp_path_factory) -> str:
    both, day = (FIRST, SECOND), dt.date(2021, 1, 2)
    folder = raw_folder(
        spark, tmp_path_factory.mktemp("season"),
        circuits=[{"circuitId": "c", "circuitName": "C", "Location": (" 1.5", "x", "L", "K"), "file_date": SECOND},
                  {"circuitId": "c", "circuitName": "C", "Location": (" 1.5", "2", "L", "K"), "file_date": FIRST}],
        races=[race(n, 2020, day, round=n, circuitId="c", name=f"R{n}", time=t, file_date=d)
               for d in both for n, t in ((1, "15:00:00"), (2, "\\N"))],
        constructors=[{"constructorId": n, "name": t, "file_date": d} for d in both for n, t in ((1, "T"), (2, "U"))],
        drivers=[driver(7, "A", "x", FIRST), driver(8, "B", "y", FIRST), driver(9, "A", "x", FIRST),
                 driver(7, "A", "x", SECOND), driver(8, "B", "y", SECOND, "Yo"), driver(9, "A", "x", SECOND),
                 driver(10, "C", None, SECOND)],
        results=[result(1, 1, 7, 1, 1, 25.0, FIRST), result(2, 1, 8, 1, 2, 18.0, FIRST),
                 result(3, 1, 9, 2, 3, 15.0, FIRST), result(1, 1, 7, 1, 12, 0.0, SECOND),
                 result(4, 2, 7, 1, 1, 25.0, SECOND), result(5, 2, 8, 2, 2, 18.0, SECOND),
                 result(6, 2, 99, 1, 3, 15.0, SECOND)],
        lap_times=[lap(7, 1, 100), lap(7, 2, 100), lap(8, 1, 110), lap(8, 3, 100)],
        pit_stops=[stop("1", "23.456", 23456), stop("2", " 1:02.003", 62003, 2), stop("3", "1:62.003", 5, 2),
                   stop("4", None, 5, None), stop("5", "9.000", 5, 2)],
        qualifying=[{"qualifyId": 1, "raceId": 1, "driverId": 7, "constructorId": 1, "q1": "1:30.000",
                     "q2": " 1:20.000 ", "file_date": FIRST},
                    {"qualifyId": 2, "raceId": 1, "driverId": 8, "constructorId": 1, "q1": "\\N", "q2": "1:40.000",
                     "file_date": FIRST}],
    )
    # Made-up pages: driver 8 is of another nation, race 2 is missing, one page is cut short.
    page = '{"MRData": {"total": "1", "%sTable": {"%s": [%s]}}}'
    texts = {
        "drivers": ("Driver", "Drivers", '{"driverId": "8", "name": {"forename": "B", "surname": "y"}, "nationality": "Zu"}'),
        "races": ("Race", "Races", '{"raceId": "1", "year": "2020", "round": "1", "circuitId": "c", "name": "R1",'
                                   ' "date": "2021-01-02", "time": "15:00:00"}'),
        "constructors": ("Constructor", "Constructors", '{"constructorId": "1", "name": "T"}, {"constructorId": "2", "name": "U"}'),
        "circuits": ("Circuit", "Circuits", '{"circuitId": "c", "circuitName": "C",'
                                            ' "Location": {"lat": "1.50", "locality": "L", "country": "K"}}'),
    }
    rows = [(i, ds, SECOND, 0, dt.datetime(2021, 1, 10), page % text) for i, (ds, text) in enumerate(texts.items())]
    rows.append((9, "drivers", SECOND, 100, dt.datetime(2021, 1, 10), '{"MRData": {'))
    spark.createDataFrame(rows, "page_id bigint, dataset string, file_date string, page_offset int,"
                                " fetched_at timestamp, body string").write.parquet(f"{folder}/api_pages.parquet")
    return folder


def test_a_drop_landed_again_replaces_the_first(spark, season, tmp_path):
    raw = RawDrops(spark, season)
    for rows in (raw.drop("results", FIRST), raw.drop("results", SECOND), raw.drop("results", SECOND).limit(1)):
        landing.write_drop(rows, str(tmp_path), FIRST, "results")
    landed = LandedDrops(spark, str(tmp_path))
    assert landed.drop_dates() == [FIRST] and landed.table("results").count() == 1


def test_landed_csv_keeps_empty_text_apart_from_null(spark, season, tmp_path):
    rows = RawDrops(spark, season).drop("races", FIRST).limit(1)
    both = rows.withColumn("name", F.lit("")).unionByName(rows.withColumn("name", F.lit(None).cast("string")))
    landing.write_drop(both, str(tmp_path), FIRST, "races")
    assert {r.name for r in LandedDrops(spark, str(tmp_path)).table("races").collect()} == {"", None}


def test_broken_lines_are_listed_and_the_rest_loads(spark, tmp_path):
    # Made-up damage: a line that breaks off and a document that does, beside a record of NULLs.
    for ds, file, text in (("drivers", "drivers.json", '{"driverId": 1}\n{"driverId": null}\n{"driverId": 2'),
                           ("pit_stops", "pit_stops.json", '[{"raceId": 7'), ("pit_stops", "pit_stops.json", '[{"raceId": 8}]')):
        folder = tmp_path / FIRST / file
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"part-{len(list(folder.iterdir()))}").write_text(text)
    found = landing.unreadable(spark, str(tmp_path), ["drivers", "pit_stops"]).collect()
    assert {(r.dataset, r.file_date, r.file[-6:], r.content) for r in found} == {
        ("drivers", FIRST, "part-0", '{"driverId": 2'), ("pit_stops", FIRST, "part-0", '[{"raceId": 7')}
    landed = LandedDrops(spark, str(tmp_path))
    assert sorted(r.driverId or 0 for r in landed.table("drivers").collect()) == [0, 1]
    assert landed.table("pit_stops").count() == 1


def test_expired_versions_of_a_store_fail(spark, season, tmp_path):
    layers = Layers.named(spark, f"history_{tmp_path.name.replace('-', '_')}", str(tmp_path))
    assert history.as_of_version(spark, season, 0, layers).count() == 3
    history.expire_history(spark, season, 1, layers)
    with pytest.raises(history.H.HistoryError):
        history.as_of_version(spark, season, 0, layers)
    assert history.as_of_version(spark, season, 1, layers).count() == 4


def test_a_foreign_database_is_no_store(spark, tmp_path):
    name = f"foreign_{tmp_path.name.replace('-', '_')}"
    spark.sql(f"CREATE DATABASE {name}_processed LOCATION '{tmp_path}'")
    with pytest.raises(ValueError):
        Layers.named(spark, name)


def test_an_append_goes_by_column_name(spark, tmp_path):
    name = f"appended_{tmp_path.name.replace('-', '_')}"
    spark.sql(f"CREATE TABLE {name} (a INT, b INT) USING parquet LOCATION '{tmp_path}/t'")
    catalog.append_by_name(spark.createDataFrame([(2, 1)], "b int, a int"), name)
    assert [tuple(r) for r in spark.table(name).collect()] == [(1, 2)]
    spark.sql(f"DROP TABLE {name}")
    assert spark.read.parquet(f"{tmp_path}/t").count() == 1  # an external table leaves its files
