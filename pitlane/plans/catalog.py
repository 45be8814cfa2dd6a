"""Publishing race results through catalog objects: a managed table built by
query, an external table filled by name-aligned append, and session, global
and permanent views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.operators.tables import ensure_database, new_run_dir, replace_table
from pitlane.plans.presentation import RACE_RESULTS_COLUMNS
from pitlane.plans.state import state


def append_by_name(df: DataFrame, name: str) -> None:
    """Append rows aligned to the table's columns by name, not position."""
    cols = df.sparkSession.table(name).columns
    df.select(*cols).write.mode("append").insertInto(name)


def season_objects(spark, raw_dir: str, managed_year: int = 2020, external_year: int = 2020,
                   session_year: int = 2018, global_year: int = 2012,
                   permanent_year: int = 2000) -> DataFrame:
    root = new_run_dir(spark, "demo")
    tag = root.rsplit("-", 1)[-1]
    db = f"demo_{tag}"
    ensure_database(spark, db, f"{root}/db")
    base = f"{db}.race_results"
    replace_table(state(spark, raw_dir).race_results, base, ["race_year"])
    rr = spark.table(base)

    managed = f"{db}.race_results_{managed_year}"
    spark.sql(f"CREATE TABLE {managed} USING parquet AS SELECT * FROM {base} WHERE race_year = :year",
              {"year": managed_year})

    external = f"{db}.race_results_ext"
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rr.schema
                    if f.name in RACE_RESULTS_COLUMNS)
    spark.sql(f"CREATE TABLE {external} ({ddl}) USING parquet LOCATION '{root}/external'")
    append_by_name(rr.where(F.col("race_year") == external_year), external)

    session_view = f"race_results_{session_year}_{tag}"
    rr.where(F.col("race_year") == session_year).createOrReplaceTempView(session_view)
    global_view = f"race_results_{global_year}_{tag}"
    rr.where(F.col("race_year") == global_year).createOrReplaceGlobalTempView(global_view)
    permanent = f"{db}.race_results_{permanent_year}"
    spark.sql(f"CREATE OR REPLACE VIEW {permanent} AS "
              f"SELECT * FROM {base} WHERE race_year = {int(permanent_year)}")

    objects = [
        ("managed", managed_year, managed),
        ("external", external_year, external),
        ("session_view", session_year, session_view),
        ("global_view", global_year, f"global_temp.{global_view}"),
        ("permanent_view", permanent_year, permanent),
    ]
    out = None
    for kind, year, name in objects:
        c = spark.table(name).agg(F.count("*").alias("row_count")).select(
            F.lit(kind).alias("object_kind"), F.lit(year).cast("int").alias("race_year"),
            "row_count",
        )
        out = c if out is None else out.unionByName(c)
    return out


#: A team's drivers, season by season. Names are compared in upper case.
TEAM_REPORT = """
    SELECT race_year, driver_name, count(DISTINCT race_id) AS races, count_if(position = 1) AS wins,
           sum(CAST(points AS DOUBLE)) AS points
    FROM {results}
    WHERE upper(constructor_name) = upper(:team) AND race_year BETWEEN :first_year AND :last_year
    GROUP BY race_year, driver_name
"""


def team_report(spark, raw_dir: str, team: str | None = None, first_year: int = 2011, last_year: int = 2021) -> DataFrame:
    """Races, wins and points of a team's drivers per season, for a name and years that a user types in.

    They are bound as values, never spliced into the SQL. Without a name, the
    team with the most race results is taken.
    """
    results = state(spark, raw_dir).race_results
    if team is None:
        named = results.where(F.col("constructor_name").isNotNull()).groupBy("constructor_name").count()
        most = named.orderBy(F.desc("count"), "constructor_name").first()
        team = most and most.constructor_name
    return spark.sql(TEAM_REPORT, {"team": team, "first_year": first_year, "last_year": last_year}, results=results)
