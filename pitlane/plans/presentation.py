"""Presentation tables: race results, season standings and scored results.

* ``race_results``: each drop's results joined to the drop's races, circuits,
  drivers and constructors (inner joins: rows lacking a dimension vanish),
  upserted by (driver_name, race_id).
* ``driver_standings`` / ``constructor_standings``: per season totals, wins
  and a competition rank, recomputed only for the seasons a drop touches.
* ``calculated_race_results`` (scored results): top-ten finishes scored from
  10 for a win to 1 for tenth, merged per (driver_id, race_id).

Functions named ``*_for_drop`` shape one drop's batch for the incremental
pipeline; ``*_after_drops`` give the table after all drops in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.changes import latest_per_key
from pitlane.operators.ranks import with_rank
from pitlane.operators.tables import stored
from pitlane.plans.state import FinalState, state

RACE_RESULTS_COLUMNS = [
    "race_id", "race_year", "race_name", "race_date", "circuit_location",
    "driver_name", "driver_number", "driver_nationality", "constructor_name",
    "grid", "fastest_lap", "race_time", "points", "position", "file_date",
    "created_date",
]
RACE_RESULTS_KEYS = ["driver_name", "race_id"]

DRIVER_STANDINGS_COLUMNS = [
    "race_year", "driver_name", "driver_nationality", "constructor_name",
    "total_points", "wins", "rank",
]
CONSTRUCTOR_STANDINGS_COLUMNS = [
    "race_year", "constructor_name", "total_points", "wins", "rank",
]
SCORED_COLUMNS = [
    "race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
    "points", "calculated_points", "created_date", "updated_date",
]
SCORED_KEYS = ["driver_id", "race_id"]


def _dims(races: DataFrame, circuits: DataFrame, drivers: DataFrame,
          constructors: DataFrame, by_drop: bool):
    """Dimension projections renamed for the star join.

    With ``by_drop`` each side keeps ``file_date`` as ``dim_drop`` so a
    result joins the snapshot of its own drop.
    """
    tag = [F.col("file_date").alias("dim_drop")] if by_drop else []
    r = races.select(
        F.col("race_id"), F.col("race_year"), F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("race_date"), F.col("circuit_id"),
        F.col("round"), *tag,
    )
    c = circuits.select(
        F.col("circuit_id"), F.col("location").alias("circuit_location"), *tag
    )
    d = drivers.select(
        F.col("driver_id"), F.col("name").alias("driver_name"),
        F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"), *tag,
    )
    k = constructors.select(
        F.col("constructor_id"), F.col("name").alias("constructor_name"), *tag
    )
    return r, c, d, k


def star_join(results: DataFrame, races: DataFrame, circuits: DataFrame,
              drivers: DataFrame, constructors: DataFrame, by_drop: bool) -> DataFrame:
    """Results joined to races, circuits, drivers and constructors (inner).

    The fact stays on the left; dimension sides are small and Spark
    broadcasts them when their measured size is under the broadcast
    threshold, otherwise it shuffles both sides on the join key.
    """
    r, c, d, k = _dims(races, circuits, drivers, constructors, by_drop)
    res = results.withColumn("dim_drop", F.col("file_date")) if by_drop else results
    on = (lambda key: [key, "dim_drop"]) if by_drop else (lambda key: [key])
    j = res.join(r, on("race_id"), "inner")
    j = j.join(c, on("circuit_id"), "inner")
    j = j.join(d, on("driver_id"), "inner")
    j = j.join(k, on("constructor_id"), "inner")
    return j


def race_results_rows(joined: DataFrame, now: Column) -> DataFrame:
    return joined.select(
        "race_id", "race_year", "race_name", "race_date", "circuit_location",
        "driver_name", "driver_number", "driver_nationality", "constructor_name",
        "grid", "fastest_lap", F.col("time").alias("race_time"), "points",
        "position", "file_date", now.alias("created_date"), "result_id",
    )


def race_results_for_drop(results_of_drop: DataFrame, races: DataFrame,
                          circuits: DataFrame, drivers: DataFrame,
                          constructors: DataFrame, now: Column, by_drop: bool = False) -> DataFrame:
    """Race results of a drop: one row per (driver_name, race_id).

    With ``by_drop`` it takes many drops, each with its own dimensions.
    """
    rows = race_results_rows(
        star_join(results_of_drop, races, circuits, drivers, constructors, by_drop), now
    )
    return latest_per_key(rows, ["file_date", *RACE_RESULTS_KEYS], ["result_id"]).select(
        *RACE_RESULTS_COLUMNS
    )


def race_results_after_drops(st: FinalState) -> DataFrame:
    """Race results after every drop, as sequential upserts would leave them."""
    return race_results_of(
        st.results_prepared, st.races_by_drop, st.circuits_by_drop,
        st.drivers_by_drop, st.constructors_by_drop, st.now,
    )


def race_results_of(prepared: DataFrame, races: DataFrame, circuits: DataFrame,
                    drivers: DataFrame, constructors: DataFrame, now: Column) -> DataFrame:
    """Race results of prepared results and each drop's own dimension snapshots.

    Per (driver_name, race_id) the latest drop wins, and within it the
    higher ``result_id``: one grouped ``max_by`` on (file_date, result_id).
    NULL names never match an upsert, so an unnamed row is keyed by its drop
    as well and every drop's unnamed rows are kept.
    """
    joined = star_join(prepared, races, circuits, drivers, constructors, True)
    rows = race_results_rows(joined, now).withColumn(
        "_unnamed_drop", F.when(F.col("driver_name").isNull(), F.col("file_date"))
    )
    latest = latest_per_key(
        rows, [*RACE_RESULTS_KEYS, "_unnamed_drop"], ["file_date", "result_id"]
    )
    return latest.select(*RACE_RESULTS_COLUMNS)


def touched_seasons(race_results: DataFrame, file_date: str) -> DataFrame:
    return (
        race_results.where(F.col("file_date") == F.lit(file_date))
        .select("race_year")
        .distinct()
    )


def affected_rows(race_results: DataFrame, file_date: str) -> DataFrame:
    """Every row of each season the drop touched, whatever its drop."""
    seasons = touched_seasons(race_results, file_date)
    return race_results.join(seasons, "race_year", "left_semi").select(*RACE_RESULTS_COLUMNS)


def driver_team_season_rank_from(race_results: DataFrame) -> DataFrame:
    """Rank every (season, driver, nationality, team) group within its season."""
    g = race_results.groupBy(
        "race_year", "driver_name", "driver_nationality", "constructor_name"
    ).agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    return with_rank(g, ["total_points", "wins"], ["race_year"]).select(*DRIVER_STANDINGS_COLUMNS)


def driver_standings_from(race_results: DataFrame) -> DataFrame:
    """Season driver standings, one row per (season, driver name).

    Groups include the team, so a driver who switched team is ranked once
    per team; the best-ranked row survives (then the smallest team name).
    """
    ranked = driver_team_season_rank_from(race_results)
    w = Window.partitionBy("race_year", "driver_name").orderBy(
        F.col("rank").asc(), F.col("constructor_name").asc_nulls_last(),
        F.col("driver_nationality").asc_nulls_last(),
    )
    return (
        ranked.withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") == 1)
        .select(*DRIVER_STANDINGS_COLUMNS)
    )


def constructor_standings_from(race_results: DataFrame) -> DataFrame:
    g = race_results.groupBy("race_year", "constructor_name").agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    return with_rank(g, ["total_points", "wins"], ["race_year"]).select(*CONSTRUCTOR_STANDINGS_COLUMNS)


# ------------------------------------------------------------ scored results

def scored_candidates(results: DataFrame, races: DataFrame, drivers: DataFrame,
                      constructors: DataFrame, by_drop: bool) -> DataFrame:
    """Top-ten finishes with their era-neutral score, one per drop and key.

    ``points`` is truncated toward zero to INT; the score is 11 - position.
    """
    tag = [F.col("file_date").alias("dim_drop")] if by_drop else []
    d = drivers.select("driver_id", F.col("name").alias("driver_name"), *tag)
    k = constructors.select("constructor_id", F.col("name").alias("team_name"), *tag)
    r = races.select("race_id", "race_year", *tag)
    res = results.where(F.col("position") <= 10)
    if by_drop:
        res = res.withColumn("dim_drop", F.col("file_date"))
    on = (lambda key: [key, "dim_drop"]) if by_drop else (lambda key: [key])
    j = res.join(d, on("driver_id")).join(k, on("constructor_id")).join(r, on("race_id"))
    rows = j.select(
        "race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
        F.col("points").cast("int").alias("points"),
        (F.lit(11) - F.col("position")).alias("calculated_points"),
        "file_date",
    )
    return latest_per_key(rows, ["file_date", *SCORED_KEYS], [])


def _fold_scored(candidates: DataFrame, now: Column) -> DataFrame:
    """Fold per-drop candidates into the merged table.

    The first insert fixes race_year, team and driver name; later matches
    overwrite position, points and score and set ``updated_date``.
    """
    first = F.struct("race_year", "team_name", "driver_name")
    last = F.struct("position", "points", "calculated_points")
    g = candidates.groupBy(*SCORED_KEYS).agg(
        F.min_by(first, "file_date").alias("_first"),
        F.max_by(last, "file_date").alias("_last"),
        F.count("*").alias("_drops"),
    )
    return g.select(
        F.col("_first.race_year").alias("race_year"),
        F.col("_first.team_name").alias("team_name"),
        "driver_id",
        F.col("_first.driver_name").alias("driver_name"),
        "race_id",
        F.col("_last.position").alias("position"),
        F.col("_last.points").alias("points"),
        F.col("_last.calculated_points").alias("calculated_points"),
        now.alias("created_date"),
        F.when(F.col("_drops") > 1, now).cast("timestamp").alias("updated_date"),
    )


def merged_scores(loads: str, columns: list[str], first: int) -> str:
    """SQL that folds the scores of all loads into the scored table.

    Per driver and race, the first load fixes season and names, the last one
    position, points and score, and the time of the last change.
    """
    newest = {f"`{c}`" for c in ("position", "points", "calculated_points")}
    picked = ", ".join(
        "CASE WHEN times > 1 THEN newest.created_date ELSE oldest.updated_date END AS updated_date" if c == "`updated_date`"
        else f"{'newest' if c in newest else 'oldest'}.{c}" for c in columns)
    row = f"struct({', '.join(columns)})"
    return f"""
        SELECT {picked} FROM (
            SELECT min_by({row}, load) AS oldest, max_by({row}, load) AS newest, count(*) AS times
            FROM {loads} WHERE load >= {first} GROUP BY {', '.join(SCORED_KEYS)})"""


def scored_results_after_drops(st: FinalState) -> DataFrame:
    cands = scored_candidates(
        st.results_prepared, st.races_by_drop, st.drivers_by_drop,
        st.constructors_by_drop, True,
    )
    return _fold_scored(cands, st.now)


def scored_results_with_retraction_after_drops(st: FinalState) -> DataFrame:
    """Scored table where a later result outside the top ten deletes the score.

    A key's stored row is deleted by any drop delivering it with position
    NULL or above ten; only inserts after its last deletion remain.
    """
    cands = scored_candidates(
        st.results_prepared, st.races_by_drop, st.drivers_by_drop,
        st.constructors_by_drop, True,
    )
    retractions = (
        st.results_prepared.where(F.col("position").isNull() | (F.col("position") > 10))
        .groupBy(*SCORED_KEYS)
        .agg(F.max("file_date").alias("_retracted"))
    )
    live = cands.join(retractions, SCORED_KEYS, "left").where(
        F.col("_retracted").isNull() | (F.col("file_date") > F.col("_retracted"))
    ).drop("_retracted")
    return _fold_scored(live, st.now)


# ------------------------------------------------------------------ queries

def race_results(spark, raw_dir: str) -> DataFrame:
    """Race results after every drop."""
    return state(spark, raw_dir).race_results


def driver_standings(spark, raw_dir: str) -> DataFrame:
    return state(spark, raw_dir).driver_standings


def constructor_standings(spark, raw_dir: str) -> DataFrame:
    return state(spark, raw_dir).constructor_standings


def scored_results(spark, raw_dir: str) -> DataFrame:
    return state(spark, raw_dir).scored_results


def scored_results_with_retraction(spark, raw_dir: str) -> DataFrame:
    return scored_results_with_retraction_after_drops(state(spark, raw_dir))


def affected_seasons(spark, raw_dir: str, file_date: str | None = None) -> DataFrame:
    """Race results of every season touched by drop ``file_date``.

    Reads race results after the drops up to and including it (default: the
    latest results drop).
    """
    st = state(spark, raw_dir)
    d = file_date or st.last_drop("results")
    return affected_rows(state(spark, raw_dir, up_to=d).race_results, d)


def constructor_champions(spark, raw_dir: str) -> DataFrame:
    """Rank-one constructors per season (several on a tie)."""
    return (
        state(spark, raw_dir).constructor_standings.where(F.col("rank") == 1)
        .select("race_year", "constructor_name", "total_points", "wins")
    )


def driver_champions(spark, raw_dir: str) -> DataFrame:
    return (
        state(spark, raw_dir).driver_standings.where(F.col("rank") == 1)
        .select("race_year", "driver_name", "driver_nationality", "constructor_name",
                "total_points", "wins")
    )


def driver_team_season_rank(spark, raw_dir: str) -> DataFrame:
    return driver_team_season_rank_from(state(spark, raw_dir).race_results)


def driver_standings_whole_season(spark, raw_dir: str) -> DataFrame:
    """Standings counting every point of the season, across all the driver's teams."""
    rr = state(spark, raw_dir).race_results.where(F.col("driver_name").isNotNull())
    g = rr.groupBy("race_year", "driver_name").agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_distinct("constructor_name").alias("teams"),
    )
    return with_rank(g, ["total_points", "wins"], ["race_year"]).select(
        "race_year", "driver_name", "total_points", "wins", "teams", "rank"
    )


#: Neighbouring rounds of a season that are ranked in one task.
ROUNDS_TOGETHER = 16


def progression(st: FinalState, race_results: DataFrame, name: str) -> DataFrame:
    """Cumulative points, wins and rank per season after every round, for each ``name``.

    The totals of each round are written once, as three steps read them. A
    name enters the table at its first round and stays for all later rounds
    of the season; rounds it missed add nothing. Totals are summed up over the
    rounds a name took part in and travel once per few rounds; the table's own
    rows, names times rounds, are only made where they are ranked.
    """
    # One round per race: a calendar repeating a race id must not count it twice.
    rounds = st.races.groupBy("race_id").agg(F.min("round").alias("round"))
    per_round = stored(
        race_results.join(rounds, "race_id").where("race_year is not null and round is not null")
        .groupBy("race_year", "round", name)
        .agg(F.sum(F.col("points").cast("double")).alias("pts"), F.count_if(F.col("position") == 1).alias("w")),
        "rounds",
    )
    season = Window.partitionBy("race_year")
    held = per_round.select("race_year", "round").distinct().select(
        "race_year", "round", (F.row_number().over(season.orderBy("round")) - 1).alias("n"),
        (F.count("*").over(season) - 1).cast("int").alias("last"))
    together = held.groupBy("race_year", F.expr(f"int(n div {ROUNDS_TOGETHER})").alias("part")).agg(
        F.sort_array(F.collect_list("round")).alias("rounds"))
    run = Window.partitionBy("race_year", name).orderBy("round")
    so_far = run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_round.join(held, ["race_year", "round"]).select(
        "race_year", name, F.col("n").alias("since"), F.coalesce(F.lead("n").over(run) - 1, "last").alias("until"),
        F.sum("pts").over(so_far).alias("cum_points"), F.sum("w").over(so_far).alias("cum_wins"))
    parts = totals.withColumn("part", F.explode(F.expr(
        f"sequence(int(since div {ROUNDS_TOGETHER}), int(until div {ROUNDS_TOGETHER}))")))
    # A fixed number of tasks: by the small size of these rows Spark would make too few for what comes of them.
    tasks = int(st.spark.conf.get("spark.sql.shuffle.partitions"))
    first = F.greatest(F.col("since") - F.col("part") * ROUNDS_TOGETHER, F.lit(0))
    final = F.least(F.col("until") - F.col("part") * ROUNDS_TOGETHER, F.lit(ROUNDS_TOGETHER - 1))
    table = parts.repartition(tasks, "race_year", "part").join(together, ["race_year", "part"]).select(
        "race_year", "part", F.explode(F.slice("rounds", first + 1, final - first + 1)).alias("round"),
        name, "cum_points", "cum_wins")
    standing = Window.partitionBy("race_year", "part", "round").orderBy(
        F.desc_nulls_last("cum_points"), F.desc_nulls_last("cum_wins"))
    return table.withColumn("rank", F.rank().over(standing)).drop("part")


def standings_progression(spark, raw_dir: str) -> DataFrame:
    """Drivers' championship table after every round of each season."""
    st = state(spark, raw_dir)
    return progression(st, st.race_results.where(F.col("driver_name").isNotNull()), "driver_name")


def constructor_standings_progression(spark, raw_dir: str) -> DataFrame:
    """Constructors' championship table after every round; all cars of a team count."""
    st = state(spark, raw_dir)
    return progression(st, st.race_results, "constructor_name")


def driver_career_summary(spark, raw_dir: str) -> DataFrame:
    rr = state(spark, raw_dir).race_results.where(F.col("driver_name").isNotNull())
    return rr.groupBy("driver_name").agg(
        F.count("*").alias("starts"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position").between(1, 3)).alias("podiums"),
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_distinct("race_year").alias("seasons"),
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
    )


def season_driver_totals(spark, raw_dir: str, year: int = 2020) -> DataFrame:
    rr = state(spark, raw_dir).race_results.where(F.col("race_year") == F.lit(year))
    return rr.groupBy("driver_name").agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_distinct("race_name").alias("total_races"),
    )


def driver_season_counts(spark, raw_dir: str, year: int = 2020,
                         driver_name: str | None = None) -> DataFrame:
    """Rows with points and distinct teams for one driver in one season.

    Without a name, the driver with most rows that season (ties to the
    smallest name) is chosen inside the plan, without collecting.
    """
    rr = state(spark, raw_dir).race_results.where(F.col("race_year") == F.lit(year))
    if driver_name is None:
        busiest = (
            rr.where(F.col("driver_name").isNotNull())
            .groupBy("driver_name").count()
            .orderBy(F.col("count").desc(), F.col("driver_name").asc())
            .limit(1)
            .select("driver_name")
        )
        chosen = rr.join(busiest, "driver_name", "left_semi")
    else:
        chosen = rr.where(F.col("driver_name") == F.lit(driver_name))
    return chosen.groupBy("driver_name").agg(
        F.count("points").alias("point_rows"),
        F.count_distinct("constructor_name").alias("teams"),
    )
