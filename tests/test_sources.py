"""Sources and sinks: feed-format round trips, API pages, streams and plans."""

import pytest
from pyspark.sql import functions as F
from pitlane.plans import presentation
from pitlane.sources import api_pages, landing
from pitlane.sources.raw import RawDrops


def test_landed_files_are_compressed(spark, small, tmp_path):
    raw = RawDrops(spark, small)
    landing.land_all({ds: raw.table(ds) for ds in ("races", "results", "pit_stops", "lap_times")}, str(tmp_path))
    parts = [p.name for p in tmp_path.rglob("part-*")]
    assert parts and all(p.endswith(".gz") for p in parts)


def test_api_pages_skip_broken_and_repeated_pages(spark):
    # Made-up pages: a repeat fetched later, and a truncated body.
    body = '{"MRData": {"total": "2", "CircuitTable": {"Circuits": [%s]}}}'
    rec = '{"circuitId": "c%d", "circuitName": "N\\u00f8 %d"}'
    pages = spark.createDataFrame([
        (1, "circuits", "2021-03-21", 0, "2021-03-21 06:00:00", body % rec % (1, 1)),
        (2, "circuits", "2021-03-21", 0, "2021-03-21 07:00:00",
         body % ",".join([rec % (1, 1), rec % (2, 2)])),
        (3, "drivers", "2021-03-21", 0, "2021-03-21 07:00:00", '{"MRData": {"total'),
    ], "page_id BIGINT, dataset STRING, file_date STRING, page_offset INT, fetched_at STRING, body STRING"
    ).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    flat = api_pages.flatten_pages(pages).orderBy("ordinal").collect()
    assert [r.ordinal for r in flat] == [0, 1]
    assert '"Nø 2"' in flat[1].record
    audit = {r.dataset: r for r in api_pages.page_audit(pages).collect()}
    assert audit["circuits"].repeated == 1 and audit["circuits"].complete
    assert audit["drivers"].broken == 1 and not audit["drivers"].complete


def test_small_drops_land_in_one_file(spark, tmp_path):
    rows = spark.range(0, 100, numPartitions=8).selectExpr(
        "id AS raceId", "1L AS driverId", "1 AS lap", "1 AS position", "'1:00.000' AS time", "60000 AS milliseconds", "'2021-01-03' AS file_date")
    landing.land_all({"lap_times": rows}, str(tmp_path))
    assert [(r.files, r.records) for r in landing.manifest(spark, str(tmp_path), ["lap_times"]).collect()] == [(1, 100)]


def test_filters_reach_the_scan_and_no_python_udf(spark, small):
    from pitlane.sources.raw import RawDrops

    plan = RawDrops(spark, small).drop("results", "2021-03-28")._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,2021-03-28)]" in text
    for df in (presentation.driver_standings(spark, small),
               presentation.scored_results(spark, small)):
        physical = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in physical and "ArrowEvalPython" not in physical
        assert "CartesianProduct" not in physical
