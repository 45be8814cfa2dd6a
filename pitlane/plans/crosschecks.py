"""Jobs that hold lap times, pit stops, qualifying and results against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.plans.state import state

CAR = ["race_id", "driver_id"]


def overtakes(spark, raw_dir: str) -> DataFrame:
    """Who passed whom on the track, and on how many laps of a race.

    A pass is a change of order between two laps that both drivers finished
    with a known position. Stops cost places on their own lap and the next, so
    drivers in them neither pass nor are passed. Races without any record of
    stops are left out. Only cars on the same lap of a race are compared.
    """
    st = state(spark, raw_dir)
    stops = st.pit_stops.select(*CAR, "lap")
    slowed = stops.select(*CAR, F.explode(F.array("lap", F.col("lap") + 1)).alias("lap")).where(F.col("lap").isNotNull())
    last = F.lag(F.struct("lap", "position")).over(Window.partitionBy(*CAR).orderBy("lap"))
    laps = st.lap_times.select(*CAR, "lap", "position").join(stops.select("race_id").distinct(), "race_id", "left_semi")
    moves = laps.withColumn("last", last).where("last.lap = lap - 1")
    moves = moves.join(slowed, [*CAR, "lap"], "left_anti").select(*CAR, "lap", "position", F.col("last.position").alias("before"))
    ahead = moves.select("race_id", "lap", F.col("driver_id").alias("passed_driver_id"),
                         F.col("position").alias("other_position"), F.col("before").alias("other_before"))
    passes = moves.join(ahead, ["race_id", "lap"]).where("before > other_before AND position < other_position")
    return passes.groupBy("race_id", "driver_id", "passed_driver_id").agg(F.count("*").alias("passes"))


def race_data_conflicts(spark, raw_dir: str) -> DataFrame:
    """Drivers whose laps, stops or qualifying contradict their result in a race.

    A driver may have several results in a race; a record conflicts only if it
    fits none of them. An unknown value conflicts with nothing.
    """
    st = state(spark, raw_dir)
    results = st.results.where(F.col("driver_id").isNotNull()).select(*CAR, "laps", "constructor_id")
    timed = st.lap_times.groupBy(*CAR).agg(F.count("*").alias("timed"))
    stops = st.pit_stops.groupBy(*CAR).agg(F.max("lap").alias("last_stop"))
    teams = st.qualifying.where(F.col("driver_id").isNotNull()).select(*CAR, F.col("constructor_id").alias("team")).distinct()

    seen = timed.select(*CAR).union(stops.select(*CAR)).union(teams.select(*CAR)).distinct()
    missing = seen.join(results, CAR, "left_anti").withColumn("finding", F.lit("no_result"))

    def never_fits(conflict: str):
        return F.bool_and(F.coalesce(F.expr(conflict), F.lit(False)))

    with_laps = timed.select("race_id").distinct().withColumn("has_laps", F.lit(True))
    raced = results.join(timed, CAR, "left").join(stops, CAR, "left").join(with_laps, "race_id", "left").groupBy(*CAR).agg(
        never_fits("has_laps AND laps != coalesce(timed, 0)").alias("lap_count"),
        never_fits("last_stop > laps").alias("stop_after_end"))
    findings = F.array(*[F.when(F.col(c), F.lit(c)) for c in ("lap_count", "stop_after_end")])
    contradicted = raced.select(*CAR, F.explode(findings).alias("finding")).where(F.col("finding").isNotNull())
    moved = results.join(teams, CAR).groupBy(*CAR, "team").agg(never_fits("team != constructor_id").alias("other"))
    other = moved.where("other").select(*CAR).distinct().withColumn("finding", F.lit("other_team"))
    return missing.unionByName(contradicted).unionByName(other)
