"""Load the calendar of the old CSV feed, whose circuits have number ids.

The old feed has two files with a header line. Its circuits carry the text id
that is used today as ``circuitRef``; its races name circuits by number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators.tables import Layers
from pitlane.plans.datasets import replace_snapshot
from pitlane.sources.landing import CSV_READING

CIRCUITS = "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, lat STRING, lng STRING"
RACES = "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, time STRING, url STRING"
#: Quotes are doubled, and text may hold line breaks.
CSV = {**CSV_READING, "header": "true", "multiLine": "true", "escape": '"'}


def load_calendar(spark: SparkSession, circuits_csv: str, races_csv: str, file_date: str,
                  store: Layers | None = None) -> DataFrame:
    """Replace the processed circuits and races by the old feed's; gives the races.

    A race whose circuit number is unknown keeps its row, without a circuit.
    """
    store = store or Layers.fresh(spark, "legacy")
    circuits = spark.read.options(**CSV).schema(CIRCUITS).csv(circuits_csv)
    races = spark.read.options(**CSV).schema(RACES).csv(races_csv)
    place = F.struct(F.col("lat"), F.col("lng").alias("long"), F.col("location").alias("locality"), F.col("country"))
    replace_snapshot(spark, "circuits", circuits.select(
        F.col("circuitRef").alias("circuitId"), F.col("name").alias("circuitName"), place.alias("Location"),
        F.lit(file_date).alias("file_date")), store)
    text_ids = circuits.groupBy("circuitId").agg(F.min("circuitRef").alias("circuitRef"))
    named = races.join(text_ids, "circuitId", "left").drop("circuitId").withColumnRenamed("circuitRef", "circuitId")
    return replace_snapshot(spark, "races", named.withColumn("file_date", F.lit(file_date)), store)
