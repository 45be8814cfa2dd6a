"""Versioned row history (type-2): time travel on plain Parquet.

A history table holds the data columns plus ``valid_from`` and ``valid_to``
version numbers (``valid_to`` NULL while current); a versions table holds
``(version, committed_at, operation)``. Rows valid at version ``v`` satisfy
``valid_from <= v`` and ``valid_to`` NULL or ``> v``. Expiring history past
a horizon is recorded, so older reads fail instead of returning part of a
snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.operators.tables import overwrite_partitions, replace_table, table_exists


class HistoryError(ValueError):
    """A version that was never recorded, or was expired, was requested."""


def _same(values: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in values:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def check_unique(snapshot: DataFrame, keys: Sequence[str], what: str = "snapshot") -> None:
    """Fail when one key carries two different rows (exact repeats are fine)."""
    clash = snapshot.distinct().groupBy(*keys).count().where(F.col("count") > 1)
    if clash.take(1):
        raise ValueError(f"{what} holds differing rows for one key: {clash.first()}")


def history_from_snapshots(snapshots: DataFrame, keys: Sequence[str], version_col: str,
                           last_version: Column | int) -> DataFrame:
    """Build the history of a stack of snapshots in one pass.

    ``snapshots`` holds every snapshot's rows tagged with their version.
    Per key (a window over at most one row per version), a stretch starts
    where the previous version is missing or its values differ; a stretch
    ending before ``last_version`` is closed at the next version.
    """
    values = [c for c in snapshots.columns if c not in (*keys, version_col)]
    rows = snapshots.distinct()
    w = Window.partitionBy(*keys).orderBy(version_col)
    prev = F.lag(F.struct(*values)).over(w)
    prev_v = F.lag(version_col).over(w)
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col("_prev").getField(c))
    marked = rows.select(
        "*", prev.alias("_prev"), prev_v.alias("_prev_v")
    ).withColumn(
        "_break",
        F.when(
            F.col("_prev_v").isNull() | (F.col("_prev_v") != F.col(version_col) - 1) | ~same, 1
        ).otherwise(0),
    )
    stretched = marked.withColumn("_stretch", F.sum("_break").over(w))
    last = last_version if isinstance(last_version, Column) else F.lit(last_version)
    g = stretched.groupBy(*keys, "_stretch", *values).agg(
        F.min(version_col).alias("valid_from"), F.max(version_col).alias("_to")
    )
    return g.select(
        *keys, *values,
        F.col("valid_from").cast("int").alias("valid_from"),
        F.when(F.col("_to") < last, F.col("_to") + 1).cast("int").alias("valid_to"),
    )


def valid_at(history: DataFrame, v: int) -> DataFrame:
    return history.where(
        (F.col("valid_from") <= F.lit(v))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(v)))
    ).drop("valid_from", "valid_to")


def record_version(history: DataFrame, snapshot: DataFrame, keys: Sequence[str],
                   v: int) -> DataFrame:
    """The history after ``snapshot``: rows of ids absent or changed in it close, new ones open at ``v``."""
    closed = history.where(F.col("valid_to").isNotNull())
    return closed.unionByName(version_changes(history, snapshot, keys, v))


def version_changes(history: DataFrame, snapshot: DataFrame, keys: Sequence[str], v: int) -> DataFrame:
    """The rows that were open before version ``v`` or opened by it; those it closes end at ``v``."""
    values = [c for c in snapshot.columns if c not in keys]
    open_rows = history.where(F.col("valid_to").isNull()).alias("o")
    snap = snapshot.distinct().alias("s")
    on = F.lit(True)
    for k in keys:
        on = on & (F.col(f"o.{k}") == F.col(f"s.{k}"))
    j = open_rows.join(snap, on, "full_outer")
    in_o = F.col(f"o.{keys[0]}").isNotNull()
    in_s = F.col(f"s.{keys[0]}").isNotNull()
    same = _same(values, "o", "s")
    data_cols = list(keys) + values
    keep_or_close = j.where(in_o).select(
        *[F.col(f"o.{c}").alias(c) for c in data_cols],
        F.col("o.valid_from").alias("valid_from"),
        F.when(in_s & same, F.lit(None)).otherwise(F.lit(v)).cast("int").alias("valid_to"),
    )
    opened = j.where(in_s & (~in_o | ~same)).select(
        *[F.col(f"s.{c}").alias(c) for c in data_cols],
        F.lit(v).cast("int").alias("valid_from"),
        F.lit(None).cast("int").alias("valid_to"),
    )
    return keep_or_close.unionByName(opened)


def change_summary(history: DataFrame, versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per version: rows added, changed and removed, and rows current after it."""
    opened = history.select(*keys, F.col("valid_from").alias("version"))
    closed = history.where(F.col("valid_to").isNotNull()).select(
        *keys, F.col("valid_to").alias("version")
    ).distinct().withColumn("_closed", F.lit(True))
    o = opened.join(closed, [*keys, "version"], "left")
    per_open = o.groupBy("version").agg(
        F.count_if(F.col("_closed").isNull()).alias("added"),
        F.count_if(F.col("_closed").isNotNull()).alias("changed"),
    )
    reopened = opened.distinct().withColumn("_opened", F.lit(True))
    c = closed.join(reopened, [*keys, "version"], "left")
    per_close = c.groupBy("version").agg(F.count_if(F.col("_opened").isNull()).alias("removed"))
    zero = F.lit(0).cast("bigint")
    j = (
        versions.select("version", "committed_at")
        .join(per_open, "version", "left")
        .join(per_close, "version", "left")
        .select(
            "version", "committed_at",
            F.coalesce("added", zero).alias("added"),
            F.coalesce("changed", zero).alias("changed"),
            F.coalesce("removed", zero).alias("removed"),
        )
    )
    # The version list is one row per commit, so this running total is small.
    run = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return j.withColumn(
        "current_rows", F.sum(F.col("added") - F.col("removed")).over(run).cast("bigint")
    )


class VersionedTable:
    """A stored history table with its versions and retention horizon.

    It is partitioned by ``valid_to``, so a commit rewrites the open rows and
    adds those it closes, and expiry drops whole partitions.
    """

    def __init__(self, spark: SparkSession, name: str, keys: Sequence[str]):
        self.spark = spark
        self.name = name
        self.keys = list(keys)
        self.history_name = f"{name}_history"
        self.versions_name = f"{name}_versions"
        self.retention_name = f"{name}_retention"

    # storage -------------------------------------------------------------
    def history(self) -> DataFrame:
        return self.spark.table(self.history_name)

    def versions(self) -> DataFrame:
        return self.spark.table(self.versions_name)

    def last_version(self) -> int | None:
        if not table_exists(self.spark, self.versions_name):
            return None
        return self.versions().agg(F.max("version")).first()[0]

    def horizon(self) -> int:
        if not table_exists(self.spark, self.retention_name):
            return 0
        h = self.spark.table(self.retention_name).agg(F.max("horizon")).first()[0]
        return h or 0

    def _log(self, v: int, committed_at: Column, operation: str) -> None:
        row = self.spark.range(1).select(
            F.lit(v).cast("int").alias("version"),
            committed_at.cast("timestamp").alias("committed_at"),
            F.lit(operation).alias("operation"),
        )
        row.write.mode("append").format("parquet").saveAsTable(self.versions_name)

    def commit(self, snapshot: DataFrame, committed_at: Column, operation: str = "WRITE") -> int:
        """Record ``snapshot`` as the next version (version 0 adopts it whole)."""
        last = self.last_version()
        v = 0 if last is None else last + 1
        if last is None:
            rows = snapshot.distinct().select(
                "*", F.lit(0).cast("int").alias("valid_from"),
                F.lit(None).cast("int").alias("valid_to"),
            )
            replace_table(rows, self.history_name, ["valid_to"])
        else:
            rows = version_changes(self.history(), snapshot, self.keys, v).checkpoint(eager=True)
            overwrite_partitions(self.spark, rows, self.history_name, "valid_to")
            if rows.where(F.col("valid_to").isNull()).isEmpty():
                self.spark.sql(f"ALTER TABLE {self.history_name} DROP IF EXISTS PARTITION (valid_to = null)")
        self._log(v, committed_at, operation)
        return v

    # reads ---------------------------------------------------------------
    def _check(self, v: int) -> None:
        last = self.last_version()
        if last is None or v < 0 or v > last:
            raise HistoryError(f"version {v} of {self.name} was never recorded")
        if v < self.horizon():
            raise HistoryError(f"version {v} of {self.name} was expired")

    def as_of_version(self, v: int) -> DataFrame:
        self._check(v)
        return valid_at(self.history(), v)

    def version_at(self, ts: str) -> int:
        v = self.versions().where(
            F.col("committed_at") <= F.lit(ts).cast("timestamp")
        ).agg(F.max("version")).first()[0]
        if v is None:
            raise HistoryError(f"no version of {self.name} committed at or before {ts}")
        return v

    def as_of_time(self, ts: str) -> DataFrame:
        return self.as_of_version(self.version_at(ts))

    def current(self) -> DataFrame:
        return self.history().where(F.col("valid_to").isNull()).drop("valid_from", "valid_to")

    def expire(self, h: int) -> DataFrame:
        """Purge rows superseded at or before ``h`` and record the horizon."""
        closed = [r[0].partition("=")[2] for r in self.spark.sql(f"SHOW PARTITIONS {self.history_name}").collect()]
        for v in closed:
            if v.isdigit() and int(v) <= h:
                self.spark.sql(f"ALTER TABLE {self.history_name} DROP PARTITION (valid_to = {v})")
        self.spark.range(1).select(F.lit(h).cast("int").alias("horizon")).write.mode(
            "append"
        ).format("parquet").saveAsTable(self.retention_name)
        return self.history()

    def summary(self) -> DataFrame:
        return change_summary(self.history(), self.versions(), self.keys)
