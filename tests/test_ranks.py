"""Ranks over value ranges equal a window over all rows, with plans that no task orders alone."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from pitlane.operators.ranks import with_rank
from pitlane.plans.dominance import ranked
from tests.util import spark_rows


def test_ranks_equal_a_window_over_all_rows(spark):
    rng = random.Random(6)
    # Many ties at zero, NULL values and a NULL group.
    rows = [(i, rng.choice([None, 1, 2]), rng.choice([None, 0.0, 0.0, rng.randrange(200) / 4]), rng.randrange(3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, season int, points double, wins int")
    order = [F.desc_nulls_last("points"), F.desc_nulls_last("wins")]
    by_season = df.withColumn("rank", F.rank().over(Window.partitionBy("season").orderBy(*order)))
    assert spark_rows(with_rank(df, ["points", "wins"], ["season"]).select(*by_season.columns)) == spark_rows(by_season)
    overall = df.withColumn("place", F.rank().over(Window.orderBy(*order)))
    assert spark_rows(with_rank(df, ["points", "wins"], name="place").select(*overall.columns)) == spark_rows(overall)
    assert with_rank(df.limit(0), ["points"]).count() == 0


def test_no_task_orders_all_drivers(spark):
    scored = spark.range(1000).selectExpr("concat('driver ', id % 300) as driver_name", "id % 10 as calculated_points")
    plan = ranked(scored, "driver_name", 1)._jdf.queryExecution().executedPlan().toString()
    window = plan[plan.index("Window"):]
    # Only the sizes of the ranges, one row each, meet in one partition.
    assert plan.count("SinglePartition") == 1 and "_range" in window
