"""Race analytics over the processed fact tables after all drops.

Lap times are the largest table and one driver starts every race, so every
aggregate here groups on (race, driver) or finer keys and relies on partial
(map-side) aggregation; no step gathers one driver's or one race's rows into
a single task before reducing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions.columns import lap_text_to_ms
from pitlane.operators.changes import latest_per_key
from pitlane.plans.state import state


def _timed_laps(spark, raw_dir: str) -> DataFrame:
    return state(spark, raw_dir).lap_times.where(
        F.col("race_id").isNotNull() & F.col("driver_id").isNotNull()
    )


def fastest_lap_per_race(spark, raw_dir: str) -> DataFrame:
    """Every lap whose time equals its race's minimum (ties all kept).

    The per-race minimum is a partial aggregate; matching laps are found by
    an equi-join on (race_id, milliseconds), which spreads even a very large
    race over many join keys.
    """
    laps = state(spark, raw_dir).lap_times.where(
        F.col("milliseconds").isNotNull() & F.col("race_id").isNotNull()
    )
    best = laps.groupBy("race_id").agg(F.min("milliseconds").alias("milliseconds"))
    return laps.join(best, ["race_id", "milliseconds"], "left_semi").select(
        "race_id", "driver_id", "lap", "milliseconds"
    )


def laps_led(spark, raw_dir: str) -> DataFrame:
    led = _timed_laps(spark, raw_dir).where(F.col("position") == 1)
    return led.groupBy("race_id", "driver_id").agg(
        F.count("*").alias("laps_led"),
        F.min("lap").alias("first_led"),
        F.max("lap").alias("last_led"),
    )


def lap_time_stats(spark, raw_dir: str) -> DataFrame:
    laps = _timed_laps(spark, raw_dir).where(F.col("milliseconds").isNotNull())
    return laps.groupBy("race_id", "driver_id").agg(
        F.count("*").alias("laps"),
        F.min("milliseconds").alias("best_ms"),
        F.avg("milliseconds").alias("mean_ms"),
        F.stddev_samp("milliseconds").alias("stddev_ms"),
    )


def pit_stop_summary(spark, raw_dir: str) -> DataFrame:
    """Stops per driver per race; stop numbers compare after trimming."""
    stops = state(spark, raw_dir).pit_stops.withColumn("stop_no", F.trim("stop"))
    one = latest_per_key(
        stops.select("race_id", "driver_id", "stop_no", "lap", "milliseconds"),
        ["race_id", "driver_id", "stop_no"], [],
    )
    return one.groupBy("race_id", "driver_id").agg(
        F.count("stop_no").alias("stops"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"),
        F.max("milliseconds").alias("longest_ms"),
        F.min("lap").alias("first_stop_lap"),
    )


def stint_pace(spark, raw_dir: str) -> DataFrame:
    """Lap times between pit stops: best, mean and how much the pace fades per lap.

    A stop ends the stint with its own lap. Races without pit stop records
    are left out, since their stints are unknown. Only the few stops of a
    driver in a race are gathered, to number that driver's laps.
    """
    st = state(spark, raw_dir)
    stops = st.pit_stops.groupBy("race_id", "driver_id").agg(F.collect_set("lap").alias("stops"))
    laps = st.lap_times.join(st.pit_stops.select("race_id").distinct(), "race_id", "left_semi")
    ended = F.size(F.filter(F.coalesce("stops", F.array().cast("array<int>")), lambda s: s < F.col("lap")))
    numbered = laps.join(stops, ["race_id", "driver_id"], "left").withColumn("stint", ended + 1)
    return numbered.groupBy("race_id", "driver_id", "stint").agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count("*").alias("laps"),
        F.min("milliseconds").alias("best_ms"),
        F.avg("milliseconds").alias("mean_ms"),
        F.regr_slope("milliseconds", "lap").alias("fade_ms"),
    )


def grid_vs_finish(spark, raw_dir: str) -> DataFrame:
    st = state(spark, raw_dir)
    quali = latest_per_key(
        st.qualifying.select("race_id", "driver_id", "qualify_id", "position"),
        ["race_id", "driver_id"], ["qualify_id"],
    ).select("race_id", "driver_id", F.col("position").alias("quali_position"))
    res = st.results.select("result_id", "race_id", "driver_id", "grid", "position_order")
    j = res.join(quali, ["race_id", "driver_id"], "left")
    return j.select(
        "result_id", "race_id", "driver_id", "quali_position", "grid", "position_order",
        F.when(F.col("grid") != 0, F.col("grid") - F.col("position_order")).alias(
            "places_gained"
        ),
    )


def teammate_head_to_head(spark, raw_dir: str) -> DataFrame:
    """Head-to-head record of each pair of team-mates per season.

    Team-mates are results of one race and constructor; each car is first
    reduced to its best finish, then the race's cars are paired with an
    equi-join on (race, constructor). The output is pairwise by definition;
    the pairing stays within one team's cars in one race.
    """
    st = state(spark, raw_dir)
    years = st.races.select("race_id", "race_year").distinct()
    res = st.results.where(
        F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull()
        & F.col("position_order").isNotNull()
    )
    cars = res.groupBy("race_id", "constructor_id", "driver_id").agg(
        F.min("position_order").alias("finish")
    )
    a = cars.select("race_id", "constructor_id",
                    F.col("driver_id").alias("driver_a"), F.col("finish").alias("fa"))
    b = cars.select("race_id", "constructor_id",
                    F.col("driver_id").alias("driver_b"), F.col("finish").alias("fb"))
    pairs = a.join(b, ["race_id", "constructor_id"]).where(
        F.col("driver_a") < F.col("driver_b")
    ).join(years, "race_id")
    return pairs.groupBy("race_year", "constructor_id", "driver_a", "driver_b").agg(
        F.count_distinct("race_id").alias("races"),
        F.count_if(F.col("fa") < F.col("fb")).alias("a_ahead"),
        F.count_if(F.col("fb") < F.col("fa")).alias("b_ahead"),
    )


def circuit_winners(spark, raw_dir: str) -> DataFrame:
    st = state(spark, raw_dir)
    wins = st.results.where(F.col("position") == 1).select("race_id", "driver_id")
    races = st.races.select("race_id", "circuit_id", "race_year")
    return wins.join(races, "race_id").groupBy("circuit_id", "driver_id").agg(
        F.count_distinct("race_id").alias("wins"),
        F.min("race_year").alias("first_win"),
        F.max("race_year").alias("last_win"),
    )


def gap_to_leader(spark, raw_dir: str) -> DataFrame:
    """Elapsed race time and gap to the leader at the end of every lap.

    The running sum is a window over one driver's laps in one race (a few
    dozen rows); a lap counts only when laps 1..lap are all present and
    timed, checked by a running count of timed laps.
    """
    laps = _timed_laps(spark, raw_dir)
    run = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counted = F.col("lap") >= 1
    timed = counted & F.col("milliseconds").isNotNull()
    with_run = laps.select(
        "race_id", "driver_id", "lap",
        F.sum(F.when(counted, F.col("milliseconds").cast("bigint"))).over(run).alias("_sum"),
        F.sum(F.when(timed, 1).otherwise(0)).over(run).alias("_timed"),
    )
    elapsed = with_run.select(
        "race_id", "driver_id", "lap",
        F.when((F.col("lap") >= 1) & (F.col("_timed") == F.col("lap")), F.col("_sum")).alias(
            "elapsed_ms"
        ),
    )
    lead = Window.partitionBy("race_id", "lap")
    return elapsed.select(
        "race_id", "driver_id", "lap", "elapsed_ms",
        (F.col("elapsed_ms") - F.min("elapsed_ms").over(lead)).alias("gap_ms"),
    )


def first_lap_gains(spark, raw_dir: str) -> DataFrame:
    st = state(spark, raw_dir)
    lap1 = st.lap_times.where((F.col("lap") == 1) & F.col("position").isNotNull()).select(
        "race_id", "driver_id", F.col("position").alias("lap1_position")
    )
    res = st.results.where(F.col("grid") > 0).select("result_id", "race_id", "driver_id", "grid")
    return res.join(lap1, ["race_id", "driver_id"]).select(
        "result_id", "race_id", "driver_id", "grid", "lap1_position",
        (F.col("grid") - F.col("lap1_position")).alias("gained"),
    )


def qualifying_pace_gap(spark, raw_dir: str) -> DataFrame:
    q = state(spark, raw_dir).qualifying
    best_row = F.least(lap_text_to_ms("q1"), lap_text_to_ms("q2"), lap_text_to_ms("q3"))
    per_driver = (
        q.select("race_id", "driver_id", best_row.alias("t"))
        .where(F.col("t").isNotNull())
        .groupBy("race_id", "driver_id")
        .agg(F.min("t").alias("best_ms"))
    )
    pole = Window.partitionBy("race_id")
    out = per_driver.withColumn("pole_ms", F.min("best_ms").over(pole))
    return out.select(
        "race_id", "driver_id", "best_ms", "pole_ms",
        (F.col("best_ms") - F.col("pole_ms")).alias("gap_ms"),
        (F.lit(100.0) * (F.col("best_ms") - F.col("pole_ms")) / F.col("pole_ms")).alias("gap_pct"),
    )


def season_summary(spark, raw_dir: str) -> DataFrame:
    st = state(spark, raw_dir)
    calendar = st.races.select("race_id", "race_year").distinct()
    per_season = calendar.groupBy("race_year").agg(F.count("race_id").alias("races"))
    res = st.results.join(calendar, "race_id").groupBy("race_year").agg(
        F.count_distinct("race_id").alias("races_run"),
        F.count("*").alias("results"),
        F.count_distinct("driver_id").alias("drivers"),
        F.count_distinct("constructor_id").alias("teams"),
        F.sum(F.col("points").cast("double")).alias("points"),
        F.count("position").alias("_classified"),
    )
    res = res.withColumnRenamed("race_year", "_year")
    j = per_season.join(res, F.col("race_year").eqNullSafe(F.col("_year")), "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "race_year", "races",
        F.coalesce("races_run", zero).alias("races_run"),
        F.coalesce("results", zero).alias("results"),
        F.coalesce("drivers", zero).alias("drivers"),
        F.coalesce("teams", zero).alias("teams"),
        F.coalesce("points", F.lit(0.0)).alias("points"),
        (F.col("_classified") / F.col("results")).alias("classified_share"),
    )


def approx_distinct_drivers_per_season(spark, raw_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of drivers and races with laps, per season."""
    st = state(spark, raw_dir)
    races = st.snapshot("races").select("raceId", F.col("year").alias("race_year"))
    laps = st.raw_table("lap_times").select("raceId", "driverId")
    j = laps.join(races, "raceId")
    return j.groupBy("race_year").agg(
        F.approx_count_distinct("driverId", rsd).cast("double").alias("drivers_estimate"),
        F.approx_count_distinct("raceId", rsd).cast("double").alias("races_estimate"),
    )


def approx_lap_time_quantiles(spark, raw_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile lap time per race from a quantile sketch."""
    laps = state(spark, raw_dir).lap_times.where(F.col("milliseconds").isNotNull())
    g = laps.groupBy("race_id").agg(
        F.count("*").alias("laps"),
        F.percentile_approx("milliseconds", [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select(
        "race_id", "laps",
        F.col("_q")[0].alias("median_ms"), F.col("_q")[1].alias("p90_ms"),
    )


def races_in_season(spark, raw_dir: str, year: int = 2019, max_round: int | None = None,
                    circuits: list[str] | None = None) -> DataFrame:
    races = state(spark, raw_dir).races.where(F.col("race_year") == F.lit(year))
    if max_round is not None:
        races = races.where(F.col("round") <= F.lit(max_round))
    if circuits is not None:
        # An empty list selects nothing: IN () is false for every row.
        races = races.where(F.col("circuit_id").isin(list(circuits)))
    return races.select("race_id", "race_year", "round", "circuit_id", "name", "race_timestamp")


def _season_and_circuits(spark, raw_dir: str, year: int):
    st = state(spark, raw_dir)
    races = st.races.where(F.col("race_year") == F.lit(year)).select(
        "circuit_id", F.col("name").alias("races_name"), "round"
    )
    circuits = st.circuits.select(
        "circuit_id", F.col("name").alias("circuit_name"), "location", "country"
    )
    return races, circuits


def races_with_circuits(spark, raw_dir: str, year: int = 2019) -> DataFrame:
    races, circuits = _season_and_circuits(spark, raw_dir, year)
    return circuits.join(races, "circuit_id", "inner").select(
        "circuit_name", "location", "country", "races_name", "round"
    )


def races_circuits_full_outer(spark, raw_dir: str, year: int = 2019) -> DataFrame:
    races, circuits = _season_and_circuits(spark, raw_dir, year)
    c = circuits.withColumnRenamed("circuit_id", "c_id")
    return c.join(races, c["c_id"] == races["circuit_id"], "full_outer").select(
        "circuit_name", "location", "country", "races_name", "round"
    )
