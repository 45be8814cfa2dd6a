"""Row-change jobs on processed tables: conditional update and delete
written back partition by partition, and a per-column snapshot merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators.changes import delete_where, update_where
from pitlane.operators.tables import (
    Layers,
    overwrite_partitions,
    replace_partitions_of,
    replace_table,
    rows_in,
)
from pitlane.plans import ingest
from pitlane.plans.state import state

RESULTS_OUT = [c for c in ingest.RESULTS_COLUMNS if c != "ingestion_date"]


def _touched(table: DataFrame, predicate: Column, partition_by: str) -> DataFrame:
    return table.where(F.coalesce(predicate, F.lit(False))).select(partition_by).distinct()


def update_table(spark: SparkSession, name: str, predicate: Column,
                 assignments: dict[str, Column], partition_by: str) -> None:
    """Apply a conditional update, rewriting only partitions with a matching row."""
    table = spark.table(name)
    scope = rows_in(table, _touched(table, predicate, partition_by), partition_by)
    changed = update_where(scope, predicate, assignments).checkpoint(eager=True)
    overwrite_partitions(spark, changed, name, partition_by)


def delete_from_table(spark: SparkSession, name: str, predicate: Column, partition_by: str) -> None:
    """Delete matching rows; touched partitions are rewritten, emptied ones dropped."""
    table = spark.table(name)
    touched = _touched(table, predicate, partition_by).checkpoint(eager=True)
    kept = delete_where(rows_in(table, touched, partition_by), predicate).checkpoint(eager=True)
    replace_partitions_of(spark, kept, name, partition_by, touched)


def _stored_results(spark, raw_dir: str) -> tuple[Layers, str]:
    layers = Layers.fresh(spark, "changes")
    layers.create()
    name = layers.p("results")
    results = ingest.with_race_range(state(spark, raw_dir).results)
    replace_table(results, name, [ingest.RACE_RANGE])
    return layers, name


def update_results_where(spark, raw_dir: str) -> DataFrame:
    """Top-ten results get points = 11 - position; other rows unchanged."""
    _, name = _stored_results(spark, raw_dir)
    update_table(
        spark, name, F.col("position") <= 10,
        {"points": F.lit(11) - F.col("position")}, ingest.RACE_RANGE,
    )
    return spark.table(name).select(*RESULTS_OUT)


def delete_results_where(spark, raw_dir: str) -> DataFrame:
    """Results placed below tenth are removed; NULL positions stay."""
    _, name = _stored_results(spark, raw_dir)
    delete_from_table(spark, name, F.col("position") > 10, ingest.RACE_RANGE)
    return spark.table(name).select(*RESULTS_OUT)


def merge_driver_snapshots(spark, raw_dir: str) -> DataFrame:
    """Slim driver table merged drop by drop with per-column assignments.

    A match sets dob and names from the record and ``updated_date`` to the
    run date; an insert sets ``created_date`` only. Applying the drops in
    order folds to: values from the latest drop holding the id, created on
    the run date, updated on the run date when more than one drop held it.
    """
    st = state(spark, raw_dir)
    rows = st.raw_table("drivers").where(F.col("driverId").isNotNull()).select(
        F.col("driverId").alias("driver_id"), "dob",
        F.col("name.forename").alias("forename"), F.col("name.surname").alias("surname"),
        "file_date",
    ).distinct()
    g = rows.groupBy("driver_id").agg(
        F.max_by(F.struct("dob", "forename", "surname"),
                 F.struct("file_date", "dob", "forename", "surname")).alias("_v"),
        F.count_distinct("file_date").alias("_drops"),
    )
    today = F.current_date()
    return g.select(
        "driver_id",
        F.col("_v.dob").alias("dob"),
        F.col("_v.forename").alias("forename"),
        F.col("_v.surname").alias("surname"),
        today.alias("created_date"),
        F.when(F.col("_drops") > 1, today).alias("updated_date"),
    )
