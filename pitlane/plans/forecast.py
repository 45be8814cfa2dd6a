"""Chances to win a race, from what was known before its start."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.plans.features import entries
from pitlane.plans.state import state

#: Wins, as many as equal chances would give, that every driver is credited with at the start.
CREDIT = 1.0


def chances(cars: DataFrame) -> DataFrame:
    """Each entry's chance to win: its driver's strength as a share of the field's.

    Strength is the races won so far over the wins that equal chances in those
    races would have given, so a win against many counts for more. The credit
    pulls drivers with few races towards 1, and newcomers have exactly that.

    Windows span one season of a driver; earlier seasons add one row each.
    """
    order = ["round", "race_id"]
    cars = cars.select(
        "race_id", "driver_id", "race_year", "round", "finish",
        F.coalesce(F.col("finish") == 1, F.lit(False)).cast("double").alias("won"),
        (1 / F.count("*").over(Window.partitionBy("race_id"))).alias("due"))
    season = Window.partitionBy("driver_id", "race_year").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    career = Window.partitionBy("driver_id").orderBy("race_year").rowsBetween(Window.unboundedPreceding, -1)
    so_far = cars.select("*", *[F.coalesce(F.sum(c).over(season), F.lit(0.0)).alias(f"season_{c}") for c in ("won", "due")])
    earlier = cars.groupBy("driver_id", "race_year").agg(F.sum("won").alias("won"), F.sum("due").alias("due")).select(
        "driver_id", "race_year", *[F.coalesce(F.sum(c).over(career), F.lit(0.0)).alias(f"past_{c}") for c in ("won", "due")])
    strength = (CREDIT + F.col("past_won") + F.col("season_won")) / (CREDIT + F.col("past_due") + F.col("season_due"))
    rated = so_far.join(earlier, ["driver_id", "race_year"]).withColumn("strength", strength)
    return rated.select(
        "race_id", "driver_id", (F.col("strength") / F.sum("strength").over(Window.partitionBy("race_id"))).alias("win_chance"), "finish")


def win_forecast(spark, raw_dir: str) -> DataFrame:
    """Every driver's chance to win every race, beside the finish; learned from earlier races only."""
    return chances(entries(state(spark, raw_dir)))
