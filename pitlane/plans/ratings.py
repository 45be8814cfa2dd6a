"""Driver ratings from duels within a team, so that the car's share cancels out."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.operators.tables import stored
from pitlane.plans.state import state

MEAN = 1500.0
#: Chances of 10 to 1 for a lead of 400 points.
SLOPE = math.log(10) / 400
#: Pull towards the mean: a surplus of one win is worth 200 points.
PULL = 1 / 200
NEWTON_STEPS = 50


def duels(spark, raw_dir: str) -> DataFrame:
    """How often one driver finished ahead of another in the same team and race."""
    results = state(spark, raw_dir).results.where("driver_id IS NOT NULL AND constructor_id IS NOT NULL AND position_order IS NOT NULL")
    cars = results.groupBy("race_id", "constructor_id", "driver_id").agg(F.min("position_order").alias("place"))
    behind = cars.select("race_id", "constructor_id", F.col("driver_id").alias("opponent"), F.col("place").alias("other"))
    return cars.join(behind, ["race_id", "constructor_id"]).where("place < other").groupBy("driver_id", "opponent").agg(
        F.count("*").alias("wins"))


def rated(duels: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Ratings at which every driver's surplus of wins equals its pull towards the mean.

    Newton's method; each step's linear system is solved by conjugate
    gradients, one join over the counted duels per iteration. Only sums and
    maxima reach the Spark driver. The pull bounds the error of every rating
    by the largest residual times 200, which ends at ``tolerance`` points.
    """
    back = duels.select(F.col("opponent").alias("driver_id"), F.col("driver_id").alias("opponent"),
                        F.lit(0).cast("bigint").alias("wins"), F.col("wins").alias("losses"))
    both = duels.withColumn("losses", F.lit(0).cast("bigint")).unionByName(back)
    links = stored(both.groupBy("driver_id", "opponent").agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses")), "duels")
    now = stored(links.groupBy("driver_id").agg(
        F.sum("wins").alias("wins"), F.sum("losses").alias("losses")).withColumn("lead", F.lit(0.0)), "ratings")
    for _ in range(NEWTON_STEPS):
        pairs = links.select("driver_id", "opponent", (F.col("wins") + F.col("losses")).alias("n")).join(
            now.select("driver_id", "lead"), "driver_id").join(
            now.select(F.col("driver_id").alias("opponent"), F.col("lead").alias("other")), "opponent")
        chance = 1 / (1 + F.exp(SLOPE * (F.col("other") - F.col("lead"))))
        pairs = stored(pairs.select("driver_id", "opponent", (F.col("n") * chance).alias("expected"),
                                    (SLOPE * F.col("n") * chance * (1 - chance)).alias("weight")), "expected-wins")
        sums = pairs.groupBy("driver_id").agg(F.sum("expected").alias("expected"), F.sum("weight").alias("own"))
        gap = F.col("wins") - F.col("expected") - PULL * F.col("lead")
        system = stored(now.join(sums, "driver_id").select(*now.columns, gap.alias("gap"), (F.col("own") + PULL).alias("own")), "system")
        largest = system.agg(F.max(F.abs("gap"))).first()[0]
        if largest is None or largest / PULL <= tolerance:
            return now.select("driver_id", "wins", "losses", (MEAN + F.col("lead")).alias("rating"))
        step = _solved(system.select("driver_id", "gap", "own"), pairs, max(tolerance * PULL / 4, largest / 20))
        now = stored(now.join(step, "driver_id").select(
            "driver_id", "wins", "losses", (F.col("lead") + F.col("step")).alias("lead")), "ratings")
    raise ArithmeticError("ratings did not settle")


def _solved(system: DataFrame, pairs: DataFrame, enough: float) -> DataFrame:
    """``step`` with own * step - sum(weight * opponent's step) = gap, up to a residual of ``enough``."""
    zero = F.lit(0.0)
    rows = system.withColumns({"step": zero, "way": zero, "pushed": zero})
    before, length = None, 1.0
    while True:
        rows = rows.withColumn("aim", F.col("gap") / F.col("own"))
        aims = rows.select(F.col("driver_id").alias("opponent"), F.col("aim").alias("theirs"))
        around = pairs.join(aims, "opponent").groupBy("driver_id").agg(F.sum(F.col("weight") * F.col("theirs")).alias("around"))
        rows = stored(rows.join(around, "driver_id").withColumn("push", F.col("gap") - F.col("around")).drop("around"), "solving")
        size, bend, largest = rows.agg(
            F.sum(F.col("gap") * F.col("aim")), F.sum(F.col("aim") * F.col("push")), F.max(F.abs("gap"))).first()
        if largest <= enough:
            return rows.select("driver_id", "step")
        turn = size / before if before else 0.0
        length = size / (bend - turn * size / length)
        before = size
        way, pushed = F.col("aim") + turn * F.col("way"), F.col("push") + turn * F.col("pushed")
        rows = rows.select("driver_id", "own", (F.col("gap") - length * pushed).alias("gap"),
                           (F.col("step") + length * way).alias("step"), way.alias("way"), pushed.alias("pushed"))


def teammate_rating(spark, raw_dir: str) -> DataFrame:
    """Rating of every driver who ever finished ahead of or behind a team-mate."""
    return rated(duels(spark, raw_dir))
