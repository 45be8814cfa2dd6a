"""Raw drops: the feed's records, one row per record, tagged by ``file_date``.

A *drop* is one dated delivery. The raw tables hold every drop of a dataset
side by side; ``file_date`` (``YYYY-MM-DD`` text) names the drop. Field names
and types are the feed's own. Reading always applies the fixed schema below,
so a drifted source fails loudly instead of changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Feed schemas per dataset (field names as delivered; ids widened to BIGINT).
RAW_SCHEMAS: dict[str, str] = {
    "circuits": (
        "circuitId STRING, circuitName STRING, url STRING, "
        "Location STRUCT<lat: STRING, long: STRING, locality: STRING, country: STRING>"
    ),
    "races": (
        "raceId BIGINT, year INT, round INT, circuitId STRING, name STRING, "
        "date DATE, time STRING, url STRING"
    ),
    "constructors": (
        "constructorId BIGINT, constructorRef STRING, name STRING, "
        "nationality STRING, url STRING"
    ),
    "drivers": (
        "driverId BIGINT, driverRef STRING, number INT, code STRING, "
        "name STRUCT<forename: STRING, surname: STRING>, dob DATE, "
        "nationality STRING, url STRING"
    ),
    "results": (
        "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, "
        "number INT, grid INT, position INT, positionText STRING, positionOrder INT, "
        "points FLOAT, laps INT, time STRING, milliseconds INT, fastestLap INT, "
        "rank INT, fastestLapTime STRING, fastestLapSpeed FLOAT, statusId STRING"
    ),
    "pit_stops": (
        "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, "
        "duration STRING, milliseconds INT"
    ),
    "lap_times": (
        "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, "
        "milliseconds INT"
    ),
    "qualifying": (
        "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, "
        "number INT, position INT, q1 STRING, q2 STRING, q3 STRING"
    ),
}

DIMENSIONS = ("circuits", "races", "constructors", "drivers")
FACTS = ("results", "pit_stops", "lap_times", "qualifying")
DATASETS = DIMENSIONS + FACTS

# Key fields per dataset: a record with any of them NULL cannot be loaded.
RAW_KEYS: dict[str, tuple[str, ...]] = {
    "circuits": ("circuitId",),
    "races": ("raceId",),
    "constructors": ("constructorId",),
    "drivers": ("driverId",),
    "results": ("resultId", "raceId"),
    "pit_stops": ("raceId", "driverId", "stop"),
    "lap_times": ("raceId", "driverId", "lap"),
    "qualifying": ("qualifyId", "raceId"),
}


def raw_schema(dataset: str, with_file_date: bool = False) -> StructType:
    ddl = RAW_SCHEMAS[dataset] + (", file_date STRING" if with_file_date else "")
    return StructType.fromDDL(ddl)


def conform(df: DataFrame, dataset: str) -> DataFrame:
    """Select the feed fields plus ``file_date`` in schema order and types."""
    schema = raw_schema(dataset, with_file_date=True)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


class RawDrops:
    """All drops of the raw datasets stored as one Parquet table per dataset.

    ``root`` holds ``<dataset>.parquet`` for each dataset. Reads are lazy; a
    filter on ``file_date`` is pushed into the Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, dataset: str) -> str:
        return f"{self.root}/{dataset}.parquet"

    def table(self, dataset: str) -> DataFrame:
        return conform(self.spark.read.parquet(self.path(dataset)), dataset)

    def drop(self, dataset: str, file_date: str) -> DataFrame:
        return self.table(dataset).where(F.col("file_date") == F.lit(file_date))

    def drops_before(self, dataset: str, file_date: str, inclusive: bool = True) -> DataFrame:
        fd = F.col("file_date")
        cond = fd <= F.lit(file_date) if inclusive else fd < F.lit(file_date)
        return self.table(dataset).where(cond)

    def drop_dates(self, datasets: tuple[str, ...] = DATASETS) -> list[str]:
        """Distinct drop dates across datasets, ascending.

        One value per delivery, so the collected list is bounded by the
        number of drops, never by the data.
        """
        dates = None
        for name in datasets:
            d = self.table(name).select("file_date")
            dates = d if dates is None else dates.unionByName(d)
        rows = dates.distinct().where(F.col("file_date").isNotNull()).collect()
        return sorted(r.file_date for r in rows)
