"""Stored upserts with NULL partitions, and queries on races without a season."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitlane.functions.columns import race_timestamp
from pitlane.operators.loads import LoadedTable, last_load_per, latest_rows, upsert_table
from pitlane.operators.tables import Layers, replace_table, side_by_side
from pitlane.plans import analytics, ingest, presentation
from pitlane.plans.pipeline import ALL_TABLES, Pipeline
from pitlane.sources.raw import DATASETS, RawDrops, raw_schema


@pytest.fixture
def layers(spark):
    made = Layers.fresh(spark, "test")
    made.create()
    return made


def raw_folder(spark, tmp_path, **tables) -> str:
    """Raw tables of made-up records; fields left out are NULL."""
    for name in DATASETS:
        schema = raw_schema(name).add("file_date", "string")
        rows = [tuple(r.get(f, None) for f in schema.names) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def race(id, year, date=None, **more):
    return {"raceId": id, "year": year, "date": date, "file_date": "2021-01-03", **more}


def result(id, race_id, driver, order, team=1, file_date="2021-01-03"):
    return {"resultId": id, "raceId": race_id, "driverId": driver, "constructorId": team, "position": order,
            "positionOrder": order, "points": 1.0, "file_date": file_date}


def test_upsert_keeps_stored_rows_without_a_season(spark, layers):
    name, schema = layers.p("t"), "id int, v int, season int"
    for row in ((1, 10, None), (2, 20, None), (1, 11, None)):
        upsert_table(spark, spark.createDataFrame([row], schema), name, ["id"])
    assert {tuple(r) for r in spark.table(name).collect()} == {(1, 11, None), (2, 20, None)}


def test_loads_merge_and_can_be_taken_back(spark, layers):
    table = LoadedTable(spark, layers.p("u"), latest_rows(["a", "b"]))
    for load, rows in ((2, [(1, 1, 10), (None, 1, 20), (2, 1, 30)]), (4, [(1, 1, 11), (None, 1, 21)]), (6, [(1, 1, 12), (3, 1, 40)])):
        table.write(spark.createDataFrame(rows, "a int, b int, v int"), load)

    def values():
        return sorted(r.v for r in spark.table(table.name).collect())

    assert values() == [12, 20, 21, 30, 40]
    assert spark.table(table.loads).count() == 7  # each load wrote what it delivered
    table.remove(6)
    assert values() == [11, 20, 21, 30]
    table.merge_loads()
    assert values() == [11, 20, 21, 30] and table.numbers() == [5] and table.next() == 6
    with pytest.raises(ValueError):
        table.remove(4)
    upsert_table(spark, spark.createDataFrame([(2, 1, 31)], "a int, b int, v int"), table.name, ["a", "b"])
    assert values() == [11, 20, 21, 31]


def test_loads_tell_how_a_table_grew(spark, layers):
    table = LoadedTable(spark, layers.p("g"), latest_rows(["a", "b"]))
    for load, rows in ((2, [(1, 1), (1, 2), (None, 1)]), (4, [(1, 2), (2, 1), (None, 1)]), (6, [(1, 1)])):
        table.write(spark.createDataFrame(rows, "a int, b int"), load)
    assert sorted(map(tuple, table.growth(["a", "b"], gather=["a"]).collect())) == [(2, 3, 3), (4, 3, 2), (6, 1, 0)]
    assert spark.table(table.name).count() == 5  # NULL keys never match
    assert sorted(map(tuple, table.growth(["a", "b"], nulls_match=True).collect())) == [(2, 3, 3), (4, 3, 1), (6, 1, 0)]


def test_only_values_that_later_loads_touch_are_compared(spark, layers):
    table = LoadedTable(spark, layers.p("w"), latest_rows(["a", "b"], "a"))
    for load, rows in ((2, [(1, 1, 10), (1, 2, 11), (2, 1, 12), (None, 1, 13)]), (4, [(1, 2, 20), (None, 1, 21)]), (6, [(1, 2, 30), (3, 1, 31)])):
        table.write(spark.createDataFrame(rows, "a int, b int, v int"), load)
    assert sorted(r.v for r in spark.table(table.name).collect()) == [10, 12, 13, 21, 30, 31]
    assert sorted(map(tuple, table.growth(["a", "b"], ["a"]).collect())) == [(2, 4, 4), (4, 2, 1), (6, 2, 1)]
    table.merge_loads()
    assert sorted(r.v for r in spark.table(table.name).collect()) == [10, 12, 13, 21, 30, 31]


def test_sizes_after_each_drop_are_settled_once_for_all_drops(spark, small, layers):
    pipe = Pipeline(spark, RawDrops(spark, small), layers)
    seen = {}
    for d in pipe.raw.drop_dates()[:2]:
        pipe.load_drop(d)
        seen |= {(d, t): pipe.table(t).count() for t in ALL_TABLES}
    assert not spark.table(layers.p("load_audit")).where("row_count IS NULL").isEmpty()
    assert {(r.file_date, r.table_name): r.row_count for r in pipe.audit().collect()} == seen


def test_a_race_is_read_from_the_last_load_that_carries_it(spark, layers):
    table = LoadedTable(spark, layers.p("r"), last_load_per("race"))
    for load, rows in ((2, [(1, 10), (1, 11), (900, 12)]), (4, [(1, 20)]), (6, [(70000, 30)])):
        table.write(spark.createDataFrame(rows, "race int, v int"), load)
    assert sorted(r.v for r in spark.table(table.name).collect()) == [12, 20, 30]
    assert table.numbers() == [2, 4, 6]  # one partition per load, not per range of races


def test_writes_side_by_side_all_end_before_an_error_is_raised(spark, layers):
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")

    def fail():
        raise ValueError("made up")

    with pytest.raises(ValueError):
        side_by_side(spark, fail, *[lambda n=n: replace_table(spark.range(n), layers.p(f"t{n}")) for n in (1, 2, 3)])
    assert [spark.table(layers.p(f"t{n}")).count() for n in (1, 2, 3)] == [1, 2, 3]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == mode


def test_loading_a_drop_again_replaces_its_audit(spark, small, layers):
    pipe = Pipeline(spark, RawDrops(spark, small), layers)
    first = pipe.raw.drop_dates()[0]
    for _ in range(2):
        pipe.load_drop(first)
    assert pipe.audit().count() == 12 and pipe.applied_drops() == {first}


def test_races_without_a_season(spark, tmp_path):
    folder = raw_folder(spark, tmp_path, races=[race(1, None), race(2, 2020)], results=[
        result(1, 1, 7, 1), result(2, 1, 8, 2), result(3, 2, 7, 2), result(4, 2, 8, 1)])
    seasons = {r.race_year: (r.races, r.races_run, r.results) for r in analytics.season_summary(spark, folder).collect()}
    assert seasons == {None: (1, 1, 2), 2020: (1, 1, 2)}
    pairs = {r.race_year: (r.driver_a, r.driver_b, r.a_ahead, r.b_ahead)
             for r in analytics.teammate_head_to_head(spark, folder).collect()}
    assert pairs == {None: (7, 8, 1, 0), 2020: (7, 8, 0, 1)}


def test_race_start_is_utc_in_any_session_zone(spark):
    df = spark.createDataFrame([(dt.date(2021, 3, 28), "15:00:00"), (None, "15:00:00")], "d date, t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(F.unix_timestamp(race_timestamp("d", "t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [1616943600, None]


def test_only_laps_that_come_twice_are_moved(spark):
    """Made-up laps 0 to 199 of a driver, two of them twice and one a negative number."""
    rows = spark.range(0, 200, 1, 4).selectExpr("1L race_id", "2L driver_id", "int(id) lap", "int(id) milliseconds").union(
        spark.sql("SELECT * FROM VALUES (1L, 2L, 7, 9), (1L, 2L, 70, 1), (1L, 2L, -58, 5), (1L, 3L, 7, 6) t"))
    laps = rows.selectExpr("*", "'2021-01-03' file_date", "spark_partition_id() home")
    got = ingest.one_per_drop(laps, "lap_times").withColumn("now", F.spark_partition_id()).collect()
    found = {(r.driver_id, r.lap): r.milliseconds for r in got}
    assert found == {(2, n): n for n in range(200)} | {(2, 7): 9, (2, -58): 5, (3, 7): 6} and len(got) == 202
    assert all(r.home == r.now for r in got if r.lap >= 128)


def test_a_long_season_is_ranked_without_writing_a_row_per_round_and_driver(spark, tmp_path):
    """Made-up season of 40 rounds, numbered with gaps: one driver runs them all, thirty only the second."""
    day, drivers = "2021-01-03", range(31)
    starts = [(n, 0) for n in range(40)] + [(1, d) for d in drivers[1:]]
    raw = raw_folder(
        spark, tmp_path, races=[race(n, 2000, round=3 * n, circuitId="c") for n in range(40)],
        circuits=[{"circuitId": "c", "file_date": day}], constructors=[{"constructorId": 1, "name": "T", "file_date": day}],
        drivers=[{"driverId": d, "name": (f"D{d}", ""), "file_date": day} for d in drivers],
        results=[result(i, n, d, 1 if d == 30 else 2) for i, (n, d) in enumerate(starts)])
    got = presentation.standings_progression(spark, raw)
    rows = {(r["round"], r.driver_name): (r.cum_points, r.cum_wins, r["rank"]) for r in got.collect()}
    assert rows == {(0, "D0"): (1.0, 0, 1)} | {
        (3 * n, f"D{d}"): (n + 1.0, 0, 1) if d == 0 else (1.0, 1, 2) if d == 30 else (1.0, 0, 3)
        for n in range(1, 40) for d in drivers}
    assert got.count() == len(rows) > spark.read.parquet(*got.inputFiles()).count()
