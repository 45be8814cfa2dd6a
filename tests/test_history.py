"""Versioned history: every recorded snapshot reads back; expiry fails old reads."""

import pytest
from pyspark.sql import functions as F

from pitlane.operators.history import HistoryError, VersionedTable, history_from_snapshots
from pitlane.operators.tables import Layers
from pitlane.plans import history as jobs
from pitlane.sources.raw import RawDrops
from tests.util import spark_rows


def test_each_snapshot_reads_back_from_one_pass_history(spark, medium):
    snaps, versions = jobs.driver_snapshots(RawDrops(spark, medium))
    hist, _ = jobs.driver_history_table(RawDrops(spark, medium))
    for v in [r.version for r in versions.collect()]:
        want = snaps.where(F.col("version") == v).drop("version")
        got = hist.where((F.col("valid_from") <= v)
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > v)))
        assert spark_rows(got.drop("valid_from", "valid_to")) == spark_rows(want.distinct())


def test_stored_history_equals_one_pass(spark, medium):
    raw = RawDrops(spark, medium)
    stored = jobs.stored_driver_history(spark, raw).history()
    one_pass, _ = jobs.driver_history_table(raw)
    assert spark_rows(stored.select(*one_pass.columns)) == spark_rows(one_pass)


def test_gap_and_return_open_a_new_stretch(spark):
    # Made-up snapshots: key 1 disappears at version 1 and returns unchanged at 2.
    snaps = spark.createDataFrame(
        [(1, "a", 0), (2, "b", 0), (2, "b", 1), (1, "a", 2), (2, "c", 2)],
        "k INT, val STRING, version INT")
    hist = history_from_snapshots(snaps, ["k"], "version", 2)
    assert sorted(tuple(r) for r in hist.collect()) == [
        (1, "a", 0, 1), (1, "a", 2, None), (2, "b", 0, 2), (2, "c", 2, None)]


def test_expire_makes_older_versions_unreadable(spark):
    layers = Layers.fresh(spark, "test-history")
    layers.create()
    table = VersionedTable(spark, layers.p("t"), ["k"])
    for i, vals in enumerate([["a", "b"], ["a", "B"], ["A", "B"]]):
        snap = spark.createDataFrame([(1, vals[0]), (2, vals[1])], "k INT, val STRING")
        table.commit(snap, F.lit(f"2021-0{i + 1}-01").cast("timestamp"))
    assert sorted(tuple(r) for r in table.as_of_version(1).collect()) == [(1, "a"), (2, "B")]
    assert table.version_at("2021-02-15 00:00:00") == 1
    table.expire(2)
    with pytest.raises(HistoryError):
        table.as_of_version(1)
    assert sorted(tuple(r) for r in table.as_of_version(2).collect()) == [(1, "A"), (2, "B")]
    with pytest.raises(HistoryError):
        table.as_of_version(7)


def test_a_commit_leaves_closed_rows_alone(spark):
    layers = Layers.fresh(spark, "test-history")
    layers.create()
    table = VersionedTable(spark, layers.p("t"), ["k"])
    for rows in ([(1, "a"), (2, "b")], [(1, "A"), (2, "b")]):
        table.commit(spark.createDataFrame(rows, "k INT, val STRING"), F.current_timestamp())
    closed = table.history().where("valid_to = 1").select("_metadata.file_path").collect()
    table.commit(spark.createDataFrame([], "k INT, val STRING"), F.current_timestamp())
    assert table.history().where("valid_to = 1").select("_metadata.file_path").collect() == closed
    assert sorted(tuple(r) for r in table.history().collect()) == [(1, "A", 1, 2), (1, "a", 0, 1), (2, "b", 0, 2)]
    assert table.current().count() == 0


def test_restore_equals_last_snapshot(spark, medium):
    restored = jobs.restore_deleted_rows(spark, medium)
    assert spark_rows(restored) == spark_rows(jobs.as_of_version(spark, medium, 5))


def test_as_of_time_before_first_version_fails(spark, small):
    with pytest.raises(HistoryError):
        jobs.as_of_time(spark, small, "2000-01-01 00:00:00")
