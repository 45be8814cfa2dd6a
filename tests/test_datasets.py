"""Loading single datasets into a store."""

import pytest

from pitlane.operators.tables import Layers
from pitlane.plans import datasets, ingest, legacy
from pitlane.sources.raw import RawDrops
from tests.util import spark_rows

LOADS = {
    "circuits": (datasets.load_circuits, ingest.ingest_circuits),
    "races": (datasets.load_races, ingest.ingest_races),
    "constructors": (datasets.load_constructors, ingest.ingest_constructors),
    "drivers": (datasets.load_drivers, ingest.ingest_drivers),
    "results": (datasets.load_results, ingest.ingest_results),
    "pit_stops": (datasets.load_pit_stops, ingest.ingest_pit_stops),
    "lap_times": (datasets.load_lap_times, ingest.ingest_lap_times),
    "qualifying": (datasets.load_qualifying, ingest.ingest_qualifying),
}


@pytest.mark.parametrize("dataset", LOADS)
def test_the_stored_table_equals_the_plan(spark, small, dataset):
    load, plan = LOADS[dataset]
    assert spark_rows(load(spark, small).drop("ingestion_date")) == spark_rows(plan(spark, small).drop("ingestion_date"))


def test_a_store_keeps_what_it_has(spark, small, tmp_path):
    store = Layers.named(spark, f"single_{tmp_path.name.replace('-', '_')}", str(tmp_path))
    first, *_, last = RawDrops(spark, small).drop_dates(("drivers",))
    datasets.load_drivers(spark, small, first, store)
    got = datasets.load_drivers(spark, small, last, store)
    assert {r.file_date for r in got.select("file_date").collect()} == {last}
    once = spark_rows(datasets.load_results(spark, small, store))
    written = spark.table(f"{store.p('results')}_loads").count()
    assert spark_rows(datasets.load_results(spark, small, store)) == once  # load times too: nothing was loaded again
    assert spark.table(f"{store.p('results')}_loads").count() == written


def test_old_calendar_gets_text_ids(spark, tmp_path):
    """Made-up files: text with a comma, quotes and a line break, and a race on an unknown circuit."""
    circuits, races = tmp_path / "circuits.csv", tmp_path / "races.csv"
    circuits.write_text('circuitId,circuitRef,name,location,country,lat,lng\n'
                        '1,lake,"Lake, ""old""\ntrack",,"",1.5,\\N\n1,lake,Lake,,,1.5,2\n')
    races.write_text('raceId,year,round,circuitId,name,date,time,url\n7,1950,1,1,É,1950-05-13,\\N,u\n8,1950,2,0,B,,,\n')
    store = Layers.fresh(spark, "old")
    got = legacy.load_calendar(spark, str(circuits), str(races), "2020-01-01", store)
    assert {(r.race_id, r.circuit_id, r.name) for r in got.collect()} == {(7, "lake", "É"), (8, None, "B")}
    assert got.count() == 2
    first = spark.table(store.p("circuits")).where("name != 'Lake'").collect()[0]
    assert (first.name, first.location, first.country, first.latitude, first.longitude) == ('Lake, "old"\ntrack', None, "", 1.5, None)
