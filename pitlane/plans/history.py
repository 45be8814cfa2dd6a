"""Driver table history: one version per drivers drop, with time travel.

Snapshot ``v`` is the processed driver rows of the ``v``-th drivers drop
(ascending ``file_date``), committed at that date, midnight UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.operators import history as H
from pitlane.operators.changes import delete_where, insert_missing
from pitlane.operators.tables import Layers
from pitlane.plans import ingest
from pitlane.sources.raw import RawDrops

DRIVER_VALUES = ["driver_ref", "number", "code", "name", "dob", "nationality"]
DRIVER_KEYS = ["driver_id"]
DEFAULT_AS_OF = "2021-04-30 12:00:00"


def driver_snapshots(raw: RawDrops) -> tuple[DataFrame, DataFrame]:
    """Every drivers drop as a numbered snapshot, and the version list."""
    drivers = ingest.shape_drivers(raw.table("drivers")).where(F.col("driver_id").isNotNull())
    versions = (
        drivers.select("file_date").distinct()
        .withColumn("version", (F.row_number().over(Window.orderBy("file_date")) - 1).cast("int"))
        .withColumn("committed_at", F.to_timestamp(F.concat("file_date", F.lit("Z")), "yyyy-MM-ddX"))
        .withColumn("operation", F.lit("WRITE"))
    )
    snaps = drivers.join(versions.select("file_date", "version"), "file_date").select(
        *DRIVER_KEYS, *DRIVER_VALUES, "version"
    ).distinct()
    return snaps, versions


def _check_snapshots(snaps: DataFrame) -> None:
    H.check_unique(snaps, [*DRIVER_KEYS, "version"], "a drivers snapshot")


def driver_history_table(raw: RawDrops) -> tuple[DataFrame, DataFrame]:
    snaps, versions = driver_snapshots(raw)
    _check_snapshots(snaps)
    last = versions.agg(F.max("version")).first()[0]
    hist = H.history_from_snapshots(snaps, DRIVER_KEYS, "version", last)
    return hist, versions


def stored_driver_history(spark: SparkSession, raw: RawDrops, layers: Layers | None = None) -> H.VersionedTable:
    """Commit the drivers drops that a store lacks, in order, to its versioned table."""
    layers = layers or Layers.fresh(spark, "history")
    layers.create()
    table = H.VersionedTable(spark, layers.p("driver"), DRIVER_KEYS)
    snaps, versions = driver_snapshots(raw)
    _check_snapshots(snaps)
    last = table.last_version()
    missing = versions if last is None else versions.where(F.col("version") > last)
    for row in missing.orderBy("version").collect():
        snap = snaps.where(F.col("version") == row.version).drop("version")
        table.commit(snap, F.lit(row.committed_at), "WRITE")
    return table


def driver_history(spark, raw_dir: str) -> DataFrame:
    """Stored history of the driver table, one version per drivers drop."""
    table = stored_driver_history(spark, RawDrops(spark, raw_dir))
    return table.history().select(*DRIVER_KEYS, *DRIVER_VALUES, "valid_from", "valid_to")


def as_of_version(spark, raw_dir: str, v: int = 2, layers: Layers | None = None) -> DataFrame:
    """The driver table at version ``v``.

    With a store, versions it has expired are an error; without one, history
    is rebuilt from the drops and holds them all.
    """
    if layers is not None:
        table = stored_driver_history(spark, RawDrops(spark, raw_dir), layers)
        return table.as_of_version(v).select(*DRIVER_KEYS, *DRIVER_VALUES)
    hist, versions = driver_history_table(RawDrops(spark, raw_dir))
    last = versions.agg(F.max("version")).first()[0]
    if last is None or v < 0 or v > last:
        raise H.HistoryError(f"version {v} of the driver table was never recorded")
    return H.valid_at(hist, v).select(*DRIVER_KEYS, *DRIVER_VALUES)


def as_of_time(spark, raw_dir: str, ts: str = DEFAULT_AS_OF) -> DataFrame:
    hist, versions = driver_history_table(RawDrops(spark, raw_dir))
    v = versions.where(F.col("committed_at") <= F.lit(ts).cast("timestamp")).agg(
        F.max("version")
    ).first()[0]
    if v is None:
        raise H.HistoryError(f"no driver table version committed at or before {ts}")
    return H.valid_at(hist, v).select(*DRIVER_KEYS, *DRIVER_VALUES)


def change_summary(spark, raw_dir: str) -> DataFrame:
    hist, versions = driver_history_table(RawDrops(spark, raw_dir))
    return H.change_summary(hist, versions, DRIVER_KEYS)


def expire_history(spark, raw_dir: str, h: int | None = None, layers: Layers | None = None) -> DataFrame:
    """Purge history superseded at or before ``h`` (default: the last version)."""
    table = stored_driver_history(spark, RawDrops(spark, raw_dir), layers)
    horizon = table.last_version() if h is None else h
    return table.expire(horizon).select(*DRIVER_KEYS, *DRIVER_VALUES, "valid_from", "valid_to")


def restore_deleted_rows(spark, raw_dir: str) -> DataFrame:
    """Delete drivers without a birth date, then restore them from the previous version."""
    table = stored_driver_history(spark, RawDrops(spark, raw_dir))
    last = table.last_version()
    committed = table.versions().where(F.col("version") == last).first().committed_at
    current = table.current()
    table.commit(delete_where(current, F.col("dob").isNull()), F.lit(committed), "DELETE")
    restored = insert_missing(table.current(), table.as_of_version(last), DRIVER_KEYS)
    table.commit(restored, F.lit(committed), "MERGE")
    return table.current().select(*DRIVER_KEYS, *DRIVER_VALUES)
