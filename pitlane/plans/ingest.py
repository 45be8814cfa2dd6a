"""Ingestion: type one drop of each dataset into its processed table.

Dimensions (circuits, races, constructors, drivers) arrive as full snapshots
and replace their table. Facts (results, pit stops, lap times, qualifying)
are upserted by key into tables partitioned by a coarse range of race ids.

Every shaping function works on any number of drops at once, keeping
``file_date`` where the processed table has it, so the same code serves a
single-drop load and the all-drops rebuild below.

``*_final`` functions compute the processed fact table *after every drop has
been applied in date order* in one pass: sequential upserts keep, per key,
the row of the latest drop that delivered it, which is a grouped ``max_by``
on ``file_date``. The incremental loader in :mod:`pitlane.plans.pipeline`
must (and is tested to) produce the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.functions.columns import full_name, race_timestamp, text_to_double
from pitlane.operators.changes import latest_per_key, one_per_numbered_key
from pitlane.sources.raw import RawDrops

# Race ids per fact-table partition: coarse enough to avoid one folder per
# race, fine enough that races a drop does not touch mostly stay as they are.
RACE_RANGE_WIDTH = 100
RACE_RANGE = "race_range"


def _now(now: Column | None) -> Column:
    return now if now is not None else F.current_timestamp()


def with_race_range(df: DataFrame) -> DataFrame:
    return df.withColumn(RACE_RANGE, F.floor(F.col("race_id") / RACE_RANGE_WIDTH))


# ---------------------------------------------------------------- dimensions

CIRCUITS_COLUMNS = [
    "circuit_id", "name", "location", "country", "latitude", "longitude",
    "file_date", "ingestion_date",
]


def shape_circuits(raw: DataFrame, now: Column | None = None) -> DataFrame:
    """Flatten ``Location``, parse coordinates, drop ``url``."""
    return raw.select(
        F.col("circuitId").alias("circuit_id"),
        F.col("circuitName").alias("name"),
        F.col("Location.locality").alias("location"),
        F.col("Location.country").alias("country"),
        text_to_double(F.col("Location.lat")).alias("latitude"),
        text_to_double(F.col("Location.long")).alias("longitude"),
        F.col("file_date"),
        _now(now).alias("ingestion_date"),
    )


RACES_COLUMNS = [
    "race_id", "race_year", "round", "circuit_id", "name", "ingestion_date",
    "race_timestamp",
]


def shape_races(raw: DataFrame, now: Column | None = None, keep_file_date: bool = False) -> DataFrame:
    """Combine date and time into ``race_timestamp``; drop date, time, url."""
    cols = [
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        F.col("round"),
        F.col("circuitId").alias("circuit_id"),
        F.col("name"),
        _now(now).alias("ingestion_date"),
        race_timestamp("date", "time").alias("race_timestamp"),
    ]
    if keep_file_date:
        cols.append(F.col("file_date"))
    return raw.select(*cols)


CONSTRUCTOR_COLUMNS = [
    "constructor_id", "constructor_ref", "name", "nationality", "ingestion_date",
    "file_date",
]


def shape_constructors(raw: DataFrame, now: Column | None = None) -> DataFrame:
    return raw.select(
        F.col("constructorId").alias("constructor_id"),
        F.col("constructorRef").alias("constructor_ref"),
        F.col("name"),
        F.col("nationality"),
        _now(now).alias("ingestion_date"),
        F.col("file_date"),
    )


DRIVER_COLUMNS = [
    "driver_id", "driver_ref", "number", "code", "name", "dob", "nationality",
    "ingestion_date", "file_date",
]


def shape_drivers(raw: DataFrame, now: Column | None = None, separator: str = "") -> DataFrame:
    """Collapse the name struct into forename + surname (no separator by default)."""
    return raw.select(
        F.col("driverId").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        F.col("number"),
        F.col("code"),
        full_name("name", separator).alias("name"),
        F.col("dob"),
        F.col("nationality"),
        _now(now).alias("ingestion_date"),
        F.col("file_date"),
    )


def latest_drop(raw: RawDrops, dataset: str) -> str:
    """The most recent drop date of a dataset (a one-row aggregate)."""
    return raw.table(dataset).agg(F.max("file_date")).first()[0]


def ingest_circuits(spark, raw_dir: str, file_date: str | None = None) -> DataFrame:
    """Processed circuits for drop ``file_date`` (default: the latest drop)."""
    raw = RawDrops(spark, raw_dir)
    d = file_date or latest_drop(raw, "circuits")
    return shape_circuits(raw.drop("circuits", d))


def ingest_races(spark, raw_dir: str, file_date: str | None = None) -> DataFrame:
    raw = RawDrops(spark, raw_dir)
    d = file_date or latest_drop(raw, "races")
    return shape_races(raw.drop("races", d))


def ingest_constructors(spark, raw_dir: str, file_date: str | None = None) -> DataFrame:
    raw = RawDrops(spark, raw_dir)
    d = file_date or latest_drop(raw, "constructors")
    return shape_constructors(raw.drop("constructors", d))


def ingest_drivers(spark, raw_dir: str, file_date: str | None = None) -> DataFrame:
    raw = RawDrops(spark, raw_dir)
    d = file_date or latest_drop(raw, "drivers")
    return shape_drivers(raw.drop("drivers", d))


# --------------------------------------------------------------------- facts

RESULTS_COLUMNS = [
    "result_id", "race_id", "driver_id", "constructor_id", "number", "grid",
    "position", "position_text", "position_order", "points", "laps", "time",
    "milliseconds", "fastest_lap", "rank", "fastest_lap_time",
    "fastest_lap_speed", "file_date", "ingestion_date",
]
RESULTS_KEYS = ["result_id", "race_id"]


def prepare_results(raw: DataFrame, now: Column | None = None) -> DataFrame:
    """Rename, drop ``statusId``, reject NULL keys, one row per race and driver.

    Within a drop the highest ``result_id`` per (race, driver) survives; the
    grouping includes ``file_date`` so many drops can be prepared at once.
    """
    shaped = raw.where(F.col("resultId").isNotNull() & F.col("raceId").isNotNull()).select(
        F.col("resultId").alias("result_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        F.col("number"),
        F.col("grid"),
        F.col("position"),
        F.col("positionText").alias("position_text"),
        F.col("positionOrder").alias("position_order"),
        F.col("points"),
        F.col("laps"),
        F.col("time"),
        F.col("milliseconds"),
        F.col("fastestLap").alias("fastest_lap"),
        F.col("rank"),
        F.col("fastestLapTime").alias("fastest_lap_time"),
        F.col("fastestLapSpeed").alias("fastest_lap_speed"),
        F.col("file_date"),
    )
    one = latest_per_key(shaped, ["file_date", "race_id", "driver_id"], ["result_id"])
    return one.withColumn("ingestion_date", _now(now)).select(*RESULTS_COLUMNS)


PIT_STOPS_COLUMNS = [
    "race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds",
    "ingestion_date", "file_date",
]
PIT_STOPS_KEYS = ["race_id", "driver_id", "stop"]


def prepare_pit_stops(raw: DataFrame, now: Column | None = None) -> DataFrame:
    shaped = raw.where(
        F.col("raceId").isNotNull() & F.col("driverId").isNotNull() & F.col("stop").isNotNull()
    ).select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "stop", "lap", "time", "duration", "milliseconds", "file_date",
    )
    return shaped.withColumn("ingestion_date", _now(now)).select(*PIT_STOPS_COLUMNS)


LAP_TIMES_COLUMNS = [
    "race_id", "driver_id", "lap", "position", "time", "milliseconds",
    "ingestion_date", "file_date",
]
LAP_TIMES_KEYS = ["race_id", "driver_id", "lap"]


def prepare_lap_times(raw: DataFrame, now: Column | None = None) -> DataFrame:
    shaped = raw.where(
        F.col("raceId").isNotNull() & F.col("driverId").isNotNull() & F.col("lap").isNotNull()
    ).select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "lap", "position", "time", "milliseconds", "file_date",
    )
    return shaped.withColumn("ingestion_date", _now(now)).select(*LAP_TIMES_COLUMNS)


QUALIFYING_COLUMNS = [
    "qualify_id", "race_id", "driver_id", "constructor_id", "number", "position",
    "q1", "q2", "q3", "ingestion_date", "file_date",
]
QUALIFYING_KEYS = ["qualify_id", "race_id"]


def prepare_qualifying(raw: DataFrame, now: Column | None = None) -> DataFrame:
    shaped = raw.where(F.col("qualifyId").isNotNull() & F.col("raceId").isNotNull()).select(
        F.col("qualifyId").alias("qualify_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "number", "position", "q1", "q2", "q3", "file_date",
    )
    return shaped.withColumn("ingestion_date", _now(now)).select(*QUALIFYING_COLUMNS)


FACT_SPECS = {
    "results": (prepare_results, RESULTS_KEYS, RESULTS_COLUMNS),
    "pit_stops": (prepare_pit_stops, PIT_STOPS_KEYS, PIT_STOPS_COLUMNS),
    "lap_times": (prepare_lap_times, LAP_TIMES_KEYS, LAP_TIMES_COLUMNS),
    "qualifying": (prepare_qualifying, QUALIFYING_KEYS, QUALIFYING_COLUMNS),
}


#: Keys by which laps and stops, nearly all of them unlike, are brought together.
GATHER = {"lap_times": ["race_id", "driver_id"], "pit_stops": ["race_id", "driver_id"]}


def one_per_drop(prepared: DataFrame, dataset: str) -> DataFrame:
    """One prepared row per drop and table key."""
    if dataset == "lap_times":
        return one_per_numbered_key(prepared, ["file_date", *LAP_TIMES_KEYS], "lap", GATHER[dataset])
    return latest_per_key(prepared, ["file_date", *FACT_SPECS[dataset][1]], [], GATHER.get(dataset, ()))


def fact_after_drops(raw: DataFrame, dataset: str, now: Column | None = None) -> DataFrame:
    """The processed fact table after applying the given drops in date order.

    Equivalent to upserting drop after drop: per key, the prepared row of the
    latest drop that delivered the key.
    """
    prepare, keys, columns = FACT_SPECS[dataset]
    prepared = prepare(raw, now).drop("ingestion_date")
    latest = latest_per_key(prepared, keys, ["file_date"], GATHER.get(dataset, ()))
    return latest.withColumn("ingestion_date", _now(now)).select(*columns)


def results_final(raw: RawDrops, up_to: str | None = None, now: Column | None = None) -> DataFrame:
    src = raw.table("results") if up_to is None else raw.drops_before("results", up_to)
    return fact_after_drops(src, "results", now)


def ingest_results(spark, raw_dir: str) -> DataFrame:
    """Processed results after every results drop, applied in date order."""
    return results_final(RawDrops(spark, raw_dir))


def ingest_pit_stops(spark, raw_dir: str) -> DataFrame:
    return fact_after_drops(RawDrops(spark, raw_dir).table("pit_stops"), "pit_stops")


def ingest_lap_times(spark, raw_dir: str) -> DataFrame:
    return fact_after_drops(RawDrops(spark, raw_dir).table("lap_times"), "lap_times")


def ingest_qualifying(spark, raw_dir: str) -> DataFrame:
    return fact_after_drops(RawDrops(spark, raw_dir).table("qualifying"), "qualifying")
