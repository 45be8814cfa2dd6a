"""Features for predicting finishes: what was known of a driver before each race."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.plans.state import FinalState, state

RECENT = 5


def _mean(finishes: Column) -> Column:
    """Mean of the known values of an array of structs with ``finish``; NULL without any."""
    known = F.filter(F.transform(finishes, lambda r: r.getField("finish")), lambda v: v.isNotNull())
    total = F.aggregate(known, F.lit(0.0), lambda s, v: s + v)
    return F.when(F.size(known) > 0, total / F.size(known))


def entries(st: FinalState) -> DataFrame:
    """One row per race and driver: car, grid, finish and the race's place in the calendar."""
    calendar = st.races.where("race_year is not null and round is not null").groupBy("race_id").agg(
        F.min(F.struct("race_year", "round", F.col("circuit_id").isNull(), "circuit_id")).alias("r")
    ).select("race_id", "r.race_year", "r.round", "r.circuit_id")
    best = F.struct(F.col("position_order").isNull(), F.col("position_order").alias("finish"), "result_id",
                    "constructor_id", "grid", "position")
    return (
        st.results.where(F.col("driver_id").isNotNull()).groupBy("race_id", "driver_id").agg(F.min(best).alias("c"))
        .select("race_id", "driver_id", "c.constructor_id", "c.grid", "c.finish",
                (F.coalesce(F.col("c.position") == 1, F.lit(False))).cast("bigint").alias("win"))
        .join(calendar, "race_id")
    )


def prerace_features(spark, raw_dir: str) -> DataFrame:
    """Form of every driver before every race, beside the finish to predict.

    Windows span one season of a driver; what earlier seasons add comes from
    one row per season with its totals and last finishes. So a driver who
    starts every race is no single task's work.
    """
    cars = entries(state(spark, raw_dir))
    order = ["round", "race_id"]
    season = Window.partitionBy("driver_id", "race_year").orderBy(*order)
    before = season.rowsBetween(Window.unboundedPreceding, -1)
    from_end = F.row_number().over(Window.partitionBy("driver_id", "race_year").orderBy(*[F.desc(c) for c in order]))
    here = Window.partitionBy("driver_id", "circuit_id").orderBy("race_year", *order)
    form = cars.select(
        "*", F.count("*").over(before).alias("season_starts"), F.coalesce(F.sum("win").over(before), F.lit(0)).alias("season_wins"),
        F.collect_list(F.struct(*order, "finish")).over(season.rowsBetween(-RECENT, -1)).alias("season_recent"),
        F.when(F.col("circuit_id").isNull(), 0).otherwise(F.row_number().over(here) - 1).cast("bigint").alias("circuit_starts"),
        from_end.alias("from_end"),
    )
    career = Window.partitionBy("driver_id").orderBy("race_year")
    earlier = career.rowsBetween(Window.unboundedPreceding, -1)
    seasons = form.groupBy("driver_id", "race_year").agg(
        F.count("*").alias("n"), F.sum("win").alias("w"),
        F.sort_array(F.collect_list(F.when(F.col("from_end") <= RECENT, F.struct(*order, "finish")))).alias("last"),
    ).select(
        "driver_id", "race_year", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("past_starts"),
        F.coalesce(F.sum("w").over(earlier), F.lit(0)).alias("past_wins"),
        F.flatten(F.collect_list("last").over(career.rowsBetween(-RECENT, -1))).alias("past_recent"),
    )
    team = Window.partitionBy("race_year", "constructor_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    teams = cars.where("constructor_id is not null").groupBy("race_year", "constructor_id", *order).agg(
        F.sum("finish").alias("s"), F.count("finish").alias("k")
    ).select("race_id", "constructor_id", (F.sum("s").over(team) / F.nullif(F.sum("k").over(team), F.lit(0))).alias("team_finish"))
    latest = F.slice(F.reverse(F.concat("past_recent", "season_recent")), 1, RECENT)
    return form.join(seasons, ["driver_id", "race_year"]).join(teams, ["race_id", "constructor_id"], "left").select(
        "race_id", "driver_id", "constructor_id", "grid",
        (F.col("past_starts") + F.col("season_starts")).alias("starts"),
        (F.col("past_wins") + F.col("season_wins")).alias("wins"),
        _mean(latest).alias("recent_finish"), "circuit_starts", "team_finish", "finish",
    )
