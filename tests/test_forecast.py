"""Chances to win: what they may know, and how much they tell."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pitlane.plans.features import entries
from pitlane.plans.forecast import chances, win_forecast
from pitlane.plans.state import state

CARS = "race_id bigint, driver_id bigint, race_year int, round int, finish int"


def test_small_season(spark):
    """Made-up races: driver 1 wins the first of two cars, then meets a newcomer; nobody finishes the last race."""
    rows = [(5, 1, 2000, 1, 1), (5, 2, 2000, 1, 2), (4, 1, 2001, 1, 2), (4, 3, 2001, 1, 1), (9, 2, 2001, 2, None)]
    got = {(r.race_id, r.driver_id): r.win_chance for r in chances(spark.createDataFrame(rows, CARS)).collect()}
    first, newcomer = 2 / 1.5, 1.0
    assert got == pytest.approx({(5, 1): 0.5, (5, 2): 0.5, (4, 1): first / (first + newcomer),
                                 (4, 3): newcomer / (first + newcomer), (9, 2): 1.0})
    assert chances(spark.createDataFrame([], CARS)).count() == 0


def test_a_race_and_its_successors_do_not_change_its_chances(spark, medium):
    cars = entries(state(spark, medium)).persist()
    changed = cars.where("race_year <= 1990").withColumn(
        "finish", F.when(F.col("race_year") == 1990, 30 - F.col("finish")).otherwise(F.col("finish")))
    first = cars.where("race_year = 1990").agg(F.min("round")).first()[0]
    known = cars.where((F.col("race_year") < 1990) | ((F.col("race_year") == 1990) & (F.col("round") <= first)))
    keys = [(r.race_id, r.driver_id) for r in known.select("race_id", "driver_id").collect()]
    before, after = ({(r.race_id, r.driver_id): r.win_chance for r in chances(c).collect()} for c in (cars, changed))
    assert keys and all(abs(before[k] - after[k]) < 1e-9 for k in keys)


def test_forecasts_beat_equal_chances(spark, medium):
    years = {r.race_id: r.race_year for r in entries(state(spark, medium)).select("race_id", "race_year").distinct().collect()}
    races = defaultdict(list)
    for r in win_forecast(spark, medium).collect():
        races[r.race_id].append(r)
    assert all(abs(sum(r.win_chance for r in field) - 1) < 1e-6 for field in races.values())
    start = sorted(set(years.values()))[10]
    told, equal = [], []
    for race, field in races.items():
        winners = [r for r in field if r.finish == 1]
        if len(field) > 1 and len(winners) == 1 and years[race] >= start:
            told.append(-math.log(winners[0].win_chance))
            equal.append(math.log(len(field)))
    assert len(told) > 100 and sum(told) < 0.9 * sum(equal)
