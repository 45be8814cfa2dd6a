"""Dominance analytics over the scored table (``calculated_race_results``).

Each figure is a plain aggregate over top-ten finishes: ``total_races`` is
the number of scored rows (finishes in the top ten, each car counting for a
team), the points total is the sum of the era-neutral score, and
``average_points`` its mean. Thresholds apply after any season filter, and
ranks are taken after the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.operators.ranks import with_rank
from pitlane.plans.state import state

DRIVER = "driver_name"
TEAM = "team_name"
DEFAULT_MIN_ROWS = {DRIVER: 50, TEAM: 100}


def dominance(scored: DataFrame, entity: str, min_rows: int,
              years: tuple[int, int] | None = None,
              points_name: str = "total_points") -> DataFrame:
    """Per entity: row count, score total and mean, for groups of ``min_rows``+."""
    rows = scored
    if years is not None:
        rows = rows.where(F.col("race_year").between(years[0], years[1]))
    g = rows.groupBy(entity).agg(
        F.count("*").alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias(points_name),
        F.avg("calculated_points").alias("average_points"),
    )
    return g.where(F.col("total_races") >= F.lit(min_rows))


def ranked(scored: DataFrame, entity: str, min_rows: int,
           years: tuple[int, int] | None = None,
           points_name: str = "total_points", rank_name: str = "rank") -> DataFrame:
    """``dominance`` plus a global competition rank by average score."""
    return with_rank(dominance(scored, entity, min_rows, years, points_name), ["average_points"], name=rank_name)


def trend(scored: DataFrame, entity: str, points_name: str,
          top: DataFrame | None = None) -> DataFrame:
    """Season-by-season figures, optionally restricted to the ``top`` entities."""
    rows = scored if top is None else scored.join(top.select(entity), entity, "left_semi")
    return rows.groupBy("race_year", entity).agg(
        F.count("*").alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias(points_name),
        F.avg("calculated_points").alias("average_points"),
    )


def _scored(spark, raw_dir: str) -> DataFrame:
    return state(spark, raw_dir).scored_results


def dominant_drivers(spark, raw_dir: str) -> DataFrame:
    return dominance(_scored(spark, raw_dir), DRIVER, 50, None, "total_driver_points")


def dominant_drivers_era(spark, raw_dir: str) -> DataFrame:
    return dominance(_scored(spark, raw_dir), DRIVER, 50, (2011, 2020), "total_driver_points")


def dominant_teams_era(spark, raw_dir: str) -> DataFrame:
    return dominance(_scored(spark, raw_dir), TEAM, 100, (2011, 2021), "total_points")


def ranked_drivers(spark, raw_dir: str) -> DataFrame:
    return ranked(_scored(spark, raw_dir), DRIVER, 50, None, "total_driver_points", "driver_rank")


def ranked_teams(spark, raw_dir: str) -> DataFrame:
    return ranked(_scored(spark, raw_dir), TEAM, 100, None, "total_driver_points", "teams_rank")


def driver_trend_top10(spark, raw_dir: str) -> DataFrame:
    scored = _scored(spark, raw_dir)
    top = ranked(scored, DRIVER, 50, None, "total_driver_points", "driver_rank").where(
        F.col("driver_rank") <= 10
    )
    return trend(scored, DRIVER, "total_driver_points", top)


def team_trend_top5(spark, raw_dir: str) -> DataFrame:
    scored = _scored(spark, raw_dir)
    top = ranked(scored, TEAM, 100, None, "total_driver_points", "teams_rank").where(
        F.col("teams_rank") <= 5
    )
    return trend(scored, TEAM, "total_team_points", top)


def team_trend_all(spark, raw_dir: str) -> DataFrame:
    """Every team's seasons, over rows with a driver name, when any team ranks.

    This is what a team-trend query whose subquery binds the outer row's
    driver name effectively returns: each named row passes as long as the
    team ranking is not empty.
    """
    scored = _scored(spark, raw_dir)
    any_ranked = dominance(scored, TEAM, 100)
    rows = scored.where(F.col(DRIVER).isNotNull() & any_ranked.exists())
    return trend(rows, TEAM, "total_team_points")


def dominance_by_threshold(spark, raw_dir: str, entity: str = DRIVER,
                           from_year: int | None = None, to_year: int | None = None,
                           min_rows: int | None = None) -> DataFrame:
    """Parameterised ranking of drivers or teams over a season range."""
    if entity not in DEFAULT_MIN_ROWS:
        raise ValueError(f"entity must be {DRIVER!r} or {TEAM!r}")
    scored = _scored(spark, raw_dir)
    rows = scored
    if from_year is not None:
        rows = rows.where(F.col("race_year") >= F.lit(from_year))
    if to_year is not None:
        rows = rows.where(F.col("race_year") <= F.lit(to_year))
    n = DEFAULT_MIN_ROWS[entity] if min_rows is None else min_rows
    r = ranked(rows, entity, n, None, "total_points", "rank")
    return r.select(
        F.col(entity).alias("entity_name"), "total_races", "total_points",
        "average_points", "rank",
    )
