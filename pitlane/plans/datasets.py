"""Load one dataset into its processed table, without the rest of the feed.

Each function writes to a store (:class:`pitlane.operators.tables.Layers`),
one of its own unless given, and returns the table as stored. A dimension is
replaced by one drop's snapshot. A fact table takes every drop that it lacks;
each drop is a partition of its own, so no stored row is written again, and
repeated rows are settled on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators.loads import LOAD, LoadedTable, latest_by
from pitlane.operators.tables import Layers, table_exists
from pitlane.plans import ingest
from pitlane.plans.pipeline import PROCESSED_TABLES, READINGS, SHAPE_DIMENSION, TABLE_COLUMNS, load_time
from pitlane.sources.raw import FACTS, RawDrops


def _table(spark: SparkSession, dataset: str, store: Layers | None) -> LoadedTable:
    store = store or Layers.fresh(spark, "dataset")
    store.create()
    if table_exists(spark, store.p("load_log")):
        raise ValueError(f"{store.processed} is loaded by whole drops; load the drop instead")
    name = PROCESSED_TABLES[dataset]
    if dataset in FACTS:
        reading = latest_by((ingest.FACT_SPECS[dataset][1], "file_date"), gather=ingest.GATHER.get(dataset, ()))
        return LoadedTable(spark, store.p(name), reading)
    return LoadedTable(spark, store.p(name), READINGS[name])


def _stored(table: LoadedTable, dataset: str) -> DataFrame:
    return table.spark.table(table.name).select(*TABLE_COLUMNS[PROCESSED_TABLES[dataset]])


def replace_snapshot(spark: SparkSession, dataset: str, rows: DataFrame, store: Layers | None = None) -> DataFrame:
    """Replace a dimension table by these records, given in the feed's fields."""
    table = _table(spark, dataset, store)
    table.write(SHAPE_DIMENSION[dataset](rows, load_time(spark)), table.next())
    return _stored(table, dataset)


def load_snapshot(spark: SparkSession, raw_dir: str, dataset: str, file_date: str | None = None,
                  store: Layers | None = None) -> DataFrame:
    """Replace a dimension table by the snapshot of one drop (default: the latest)."""
    raw = RawDrops(spark, raw_dir)
    return replace_snapshot(spark, dataset, raw.drop(dataset, file_date or ingest.latest_drop(raw, dataset)), store)


def load_facts(spark: SparkSession, raw_dir: str, dataset: str, store: Layers | None = None) -> DataFrame:
    """Apply to a fact table, in date order, the drops later than those it holds."""
    raw, table = RawDrops(spark, raw_dir), _table(spark, dataset, store)
    held = None
    if table_exists(spark, table.loads):
        held = spark.table(table.loads).agg(F.max("file_date")).first()[0]
    drops = [d for d in raw.drop_dates((dataset,)) if held is None or d > held]
    if drops or held is None:
        prepare = ingest.FACT_SPECS[dataset][0]
        rows = raw.table(dataset).where(F.col("file_date").isin(drops))
        number = table.next() + 2 * (F.array_position(F.lit(drops or [""]), F.col("file_date")) - 1)
        table.write(prepare(rows, load_time(spark)).withColumn(LOAD, number.cast("int")), gathered=False)
    return _stored(table, dataset)


def load_circuits(spark, raw_dir: str, file_date: str | None = None, store: Layers | None = None) -> DataFrame:
    return load_snapshot(spark, raw_dir, "circuits", file_date, store)


def load_races(spark, raw_dir: str, file_date: str | None = None, store: Layers | None = None) -> DataFrame:
    return load_snapshot(spark, raw_dir, "races", file_date, store)


def load_constructors(spark, raw_dir: str, file_date: str | None = None, store: Layers | None = None) -> DataFrame:
    return load_snapshot(spark, raw_dir, "constructors", file_date, store)


def load_drivers(spark, raw_dir: str, file_date: str | None = None, store: Layers | None = None) -> DataFrame:
    return load_snapshot(spark, raw_dir, "drivers", file_date, store)


def load_results(spark, raw_dir: str, store: Layers | None = None) -> DataFrame:
    return load_facts(spark, raw_dir, "results", store)


def load_pit_stops(spark, raw_dir: str, store: Layers | None = None) -> DataFrame:
    return load_facts(spark, raw_dir, "pit_stops", store)


def load_lap_times(spark, raw_dir: str, store: Layers | None = None) -> DataFrame:
    return load_facts(spark, raw_dir, "lap_times", store)


def load_qualifying(spark, raw_dir: str, store: Layers | None = None) -> DataFrame:
    return load_facts(spark, raw_dir, "qualifying", store)
