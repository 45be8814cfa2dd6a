"""The stored incremental pipeline equals the one-pass tables after all drops."""

from pyspark.sql import functions as F

from pitlane.operators.tables import Layers
from pitlane.plans.pipeline import ALL_TABLES, Pipeline, standings_as_of_drop
from pitlane.plans.state import FinalState
from pitlane.sources.raw import RawDrops
from tests.util import spark_rows

AUDIT = ["ingestion_date", "created_date", "updated_date", "race_range"]


def _data(df):
    return df.drop(*[c for c in AUDIT if c in df.columns])


def test_replay_equals_one_pass_and_resumes(spark, small):
    raw = RawDrops(spark, small)
    pipe = Pipeline(spark, raw, Layers.fresh(spark, "test-replay"))
    drops = raw.drop_dates()
    pipe.replay(drops[:2])
    audit = pipe.replay()  # resumes after the two logged drops
    assert audit.select("file_date").distinct().count() == len(drops)
    st = FinalState(raw)
    pairs = {
        "results": st.results, "lap_times": st.lap_times, "pit_stops": st.pit_stops,
        "qualifying": st.qualifying, "race_results": st.race_results,
        "driver_standings": st.driver_standings,
        "constructor_standings": st.constructor_standings,
        "calculated_race_results": st.scored_results,
    }
    for table, expected in pairs.items():
        got = _data(pipe.table(table))
        assert spark_rows(got) == spark_rows(_data(expected)), table
    # Updated rows carry an update time; rows seen in one drop only do not.
    scored = pipe.table("calculated_race_results")
    once = st.scored_results.where(F.col("updated_date").isNull()).count()
    assert scored.where(F.col("updated_date").isNull()).count() == once


def test_standings_after_a_drop_equal_replay_to_that_drop(spark, small):
    raw = RawDrops(spark, small)
    d = raw.drop_dates()[2]
    pipe = Pipeline(spark, raw, Layers.fresh(spark, "test-asof"))
    pipe.replay([x for x in raw.drop_dates() if x <= d])
    assert spark_rows(pipe.table("driver_standings")) == spark_rows(
        standings_as_of_drop(spark, small, d)
    )


def test_reloading_a_drop_changes_only_audit_times(spark, small):
    raw = RawDrops(spark, small)
    drops = raw.drop_dates()
    pipe = Pipeline(spark, raw, Layers.fresh(spark, "test-reload"))
    pipe.bootstrap(drops[-2])
    pipe.load_drop(drops[-1])
    before = {t: spark_rows(_data(pipe.table(t))) for t in ("results", "race_results")}
    pipe.load_drop(drops[-1])
    for t, rows in before.items():
        assert spark_rows(_data(pipe.table(t))) == rows


def test_tables_without_a_withdrawn_drop_equal_replaying_the_others(spark, small):
    raw = RawDrops(spark, small)
    drops = raw.drop_dates()[:3]
    pipe = Pipeline(spark, raw, Layers.fresh(spark, "test-withdraw"))
    pipe.replay(drops)
    pipe.merge_scored(6, F.current_timestamp())  # a load written twice, as after a stop
    pipe.withdraw(drops[1])
    pipe.withdraw("1999-01-01")
    others = Pipeline(spark, raw, Layers.fresh(spark, "test-others"))
    others.replay([d for d in drops if d != drops[1]])
    for t in ALL_TABLES:
        assert spark_rows(_data(pipe.table(t))) == spark_rows(_data(others.table(t))), t
    assert pipe.applied_drops() == {d for d in drops if d != drops[1]}
