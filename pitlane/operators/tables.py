"""Table storage: databases, full replaces and partition-scoped writes.

Tables are Parquet, registered in the session catalog inside databases whose
``LOCATION`` lies under a run folder in the shared checkpoint directory.
Writes replace only the partitions a batch touches (dynamic partition
overwrite); untouched partitions keep their files. Spark cannot overwrite a
table it is reading, so rewritten partitions are first cut from their lineage
with a reliable ``checkpoint()``. One writer per table is assumed. Keyed
upserts are in :mod:`pitlane.operators.loads`.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session on this machine alone may name none: a private folder then
    becomes its checkpoint directory. On a cluster that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="pitlane-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run, never shared with another run."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh run folder and read it back.

    For results that several later steps read, or that must be kept.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def session_conf(spark: SparkSession, **settings: str):
    """Set session options for a block and restore them afterwards."""
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def side_by_side(spark: SparkSession, *writes: Callable[[], object]) -> list:
    """Run writes of different tables at the same time; gives their results in order.

    Most writes of a small drop are too short to fill a cluster one by one.
    All of them end before an error of one is raised. The overwrite mode is
    set around them, since it holds for the whole session.
    """
    with session_conf(spark, **DYNAMIC), ThreadPoolExecutor(len(writes)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(w)) for w in writes]
    return [s.result() for s in started]


STORE_COMMENT = "race tables kept by pitlane"

DYNAMIC = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}


@dataclass
class Layers:
    """Names and folder of the processed and presentation databases of a run."""

    spark: SparkSession
    root: str | None
    processed: str
    presentation: str
    lasting: bool = False

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "layers") -> Layers:
        root = new_run_dir(spark, label)
        tag = root.rsplit("-", 1)[-1]
        return cls(spark, root, f"processed_{tag}", f"presentation_{tag}")

    @classmethod
    def named(cls, spark: SparkSession, name: str, root: str | None = None) -> Layers:
        """A store that outlasts the run: ``<name>_processed`` and ``<name>_presentation``.

        Later runs with the same catalog go on from its tables. Its files lie
        under ``root``, or in the warehouse. Loads replace tables, so databases
        of these names that were not made as a store are refused.
        """
        made = cls(spark, root, f"{name}_processed", f"{name}_presentation", lasting=True)
        for db in (made.processed, made.presentation):
            if spark.catalog.databaseExists(db) and spark.catalog.getDatabase(db).description != STORE_COMMENT:
                raise ValueError(f"database {db} exists and is not a store of race tables")
        return made

    def create(self) -> None:
        for db, folder in ((self.processed, "processed"), (self.presentation, "presentation")):
            ensure_database(self.spark, db, f"{self.root}/{folder}" if self.root else None)

    def reset(self) -> None:
        """Drop and recreate both databases; only for those that belong to this run."""
        if self.lasting:
            raise ValueError("a lasting store is not reset; load into one of another name")
        for db in (self.processed, self.presentation):
            self.spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
        self.create()

    def p(self, table: str) -> str:
        return f"{self.processed}.{table}"

    def g(self, table: str) -> str:
        return f"{self.presentation}.{table}"


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} COMMENT '{STORE_COMMENT}'{loc}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def register_files(spark: SparkSession, name: str, folder: str) -> None:
    """Make a partitioned Parquet folder an external table, with all its partitions.

    The files stay as they are, also when the table is dropped.
    """
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{folder}'")
    spark.sql(f"MSCK REPAIR TABLE {name}")


def clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Gather the rows of a partition value before a partitioned write.

    Without this every task writes a file into every partition folder it
    holds rows for. A value with very many rows is split over several tasks,
    and small ones share a task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def replace_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
    """Full refresh of a managed Parquet table."""
    w = clustered(df, partition_by).write.mode("overwrite").format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)


def _in_order(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns)


def in_partitions(column: str, values: Sequence) -> Column:
    """Whether a row's partition value is one of ``values``, NULL included."""
    known = F.col(column).isin([v for v in values if v is not None])
    return known | F.col(column).isNull() if None in values else F.coalesce(known, F.lit(False))


def overwrite_partitions(
    spark: SparkSession, df: DataFrame, name: str, *partition_by: str
) -> None:
    """Replace only the partitions present in ``df``; create the table if absent.

    Columns are aligned to the table by name, then inserted positionally with
    the session in dynamic overwrite mode (the write option alone is ignored
    by ``insertInto``).
    """
    if not table_exists(spark, name):
        replace_table(df, name, partition_by)
        return
    cols = spark.table(name).columns
    with session_conf(spark, **DYNAMIC):
        clustered(_in_order(df, cols), partition_by).write.mode("overwrite").insertInto(name)


def rows_in(table: DataFrame, touched: DataFrame, column: str) -> DataFrame:
    """Rows of ``table`` whose partition value is in ``touched``, NULL included.

    The values stay a DataFrame: Spark prunes the table's partitions by them
    while the query runs.
    """
    rows = table.join(touched.where(F.col(column).isNotNull()), column, "left_semi").select(*table.columns)
    if touched.where(F.col(column).isNull()).isEmpty():
        return rows
    return rows.unionByName(table.where(F.col(column).isNull()))


def replace_partitions_of(spark: SparkSession, df: DataFrame, name: str, partition_by: str, touched: DataFrame) -> None:
    """Overwrite the ``touched`` partitions with ``df`` and drop those left empty.

    Only the values of emptied partitions reach the driver.
    """
    if not table_exists(spark, name):
        replace_table(df, name, [partition_by])
        return
    emptied = touched.join(df.select(partition_by).distinct(), partition_by, "left_anti").checkpoint(eager=True)
    overwrite_partitions(spark, df, name, partition_by)
    drop_partitions(spark, name, partition_by, emptied)


def drop_partitions(spark: SparkSession, name: str, partition_by: str, values: DataFrame) -> None:
    """Drop the partitions of the given values, NULL aside."""
    for (value,) in values.where(F.col(partition_by).isNotNull()).distinct().collect():
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({partition_by} = {_sql_lit(value)})")


def _sql_lit(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return str(v)
