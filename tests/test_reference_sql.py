"""Each query equals its reference SQL run in DuckDB over the same raw tables."""

import pytest

from pitlane.plans import analytics, crosschecks, dominance, features, ingest, presentation
from pitlane.plans.reference_sql import REFERENCE_SQL, REFERENCE_SQL_WITHOUT_AUDIT
from tests.util import duck_rows, spark_rows

QUERIES = {
    "overtakes": crosschecks.overtakes,
    "race_data_conflicts": crosschecks.race_data_conflicts,
    "prerace_features": features.prerace_features,
    "driver_team_season_rank": presentation.driver_team_season_rank,
    "driver_standings": presentation.driver_standings,
    "constructor_standings": presentation.constructor_standings,
    "constructor_champions": presentation.constructor_champions,
    "driver_champions": presentation.driver_champions,
    "driver_standings_whole_season": presentation.driver_standings_whole_season,
    "driver_career_summary": presentation.driver_career_summary,
    "season_driver_totals": presentation.season_driver_totals,
    "dominant_drivers": dominance.dominant_drivers,
    "dominant_drivers_era": dominance.dominant_drivers_era,
    "dominant_teams_era": dominance.dominant_teams_era,
    "ranked_drivers": dominance.ranked_drivers,
    "ranked_teams": dominance.ranked_teams,
    "driver_trend_top10": dominance.driver_trend_top10,
    "team_trend_top5": dominance.team_trend_top5,
    "season_summary": analytics.season_summary,
    "fastest_lap_per_race": analytics.fastest_lap_per_race,
    "laps_led": analytics.laps_led,
    "lap_time_stats": analytics.lap_time_stats,
    "pit_stop_summary": analytics.pit_stop_summary,
    "grid_vs_finish": analytics.grid_vs_finish,
    "circuit_winners": analytics.circuit_winners,
    "first_lap_gains": analytics.first_lap_gains,
    "teammate_head_to_head": analytics.teammate_head_to_head,
    "races_in_season": analytics.races_in_season,
    "races_with_circuits": analytics.races_with_circuits,
    "races_circuits_full_outer": analytics.races_circuits_full_outer,
    "ingest_constructors": ingest.ingest_constructors,
    "ingest_circuits": ingest.ingest_circuits,
    "ingest_results": ingest.ingest_results,
    "ingest_lap_times": ingest.ingest_lap_times,
    "ingest_pit_stops": ingest.ingest_pit_stops,
    "ingest_qualifying": ingest.ingest_qualifying,
}


def test_every_reference_sql_has_a_query():
    assert set(REFERENCE_SQL) | set(REFERENCE_SQL_WITHOUT_AUDIT) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, medium, name):
    got = spark_rows(QUERIES[name](spark, medium))
    want = duck_rows(REFERENCE_SQL[name], medium)
    assert got == want


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL_WITHOUT_AUDIT))
def test_query_matches_reference_sql_apart_from_audit(spark, medium, name):
    df = QUERIES[name](spark, medium).drop("ingestion_date")
    got = spark_rows(df)
    want = duck_rows(REFERENCE_SQL_WITHOUT_AUDIT[name], medium, df.columns)
    assert got == want


# On the odd rows a key can arrive twice in one drop with differing values,
# and which copy survives is left open; so there the keys and row counts are
# compared, not the surviving values.
ODD_KEYS = {
    "ingest_results": ["result_id", "race_id"],
    "ingest_lap_times": ["race_id", "driver_id", "lap"],
    "ingest_pit_stops": ["race_id", "driver_id", "stop"],
    "pit_stop_summary": ["race_id", "driver_id", "stops"],
    "grid_vs_finish": ["result_id", "race_id"],
    "laps_led": ["race_id", "driver_id"],
}


@pytest.mark.parametrize("name", sorted(ODD_KEYS))
def test_odd_rows_give_the_same_keys(spark, data_dir, name):
    """Nulls, repeated rows and repeated keys give the same rows per key."""
    odd = data_dir.rstrip("/") + "/odd"
    keys = ODD_KEYS[name]
    df = QUERIES[name](spark, odd).select(*keys)
    sql = {**REFERENCE_SQL, **REFERENCE_SQL_WITHOUT_AUDIT}[name]
    assert spark_rows(df) == duck_rows(sql, odd, keys)


def test_features_of_odd_rows_given_the_surviving_results(spark, data_dir, tmp_path):
    """With the same copies of repeated keys on both sides, every feature agrees."""
    odd = data_dir.rstrip("/") + "/odd"
    ingest.ingest_results(spark, odd).write.parquet(f"{tmp_path}/results")
    df = features.prerace_features(spark, odd)
    survivors = f"FROM read_parquet('{tmp_path}/results/*.parquet') r"
    sql = REFERENCE_SQL["prerace_features"].replace("FROM processed_results r", survivors)
    assert survivors in sql and spark_rows(df) == duck_rows(sql, odd, df.columns)
