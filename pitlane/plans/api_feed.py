"""Jobs over landed API pages: records, the dimension tables they fill, and how
they differ from the file feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.functions.columns import text_to_double
from pitlane.operators.tables import Layers, new_run_dir, replace_table, stored
from pitlane.plans import ingest
from pitlane.plans.pipeline import PROCESSED_TABLES, SHAPE_DIMENSION, load_time
from pitlane.sources import api_pages
from pitlane.sources.raw import DIMENSIONS, RAW_KEYS, RawDrops


def _pages(spark, raw_dir: str) -> DataFrame:
    return spark.read.parquet(f"{raw_dir}/api_pages.parquet")


def flatten_api_pages(spark, raw_dir: str) -> DataFrame:
    """One row per record of the landed API pages, as JSON text.

    The records also land as JSON Lines per drop and dataset, and pages
    without a readable record list are set aside with their problem.
    """
    pages = _pages(spark, raw_dir)
    records = stored(api_pages.flatten_pages(pages), "api-records")
    api_pages.land_records(records, new_run_dir(spark, "api-landing"))
    stored(api_pages.broken_pages(pages), "api-broken-pages")
    return records


def page_fetch_audit(spark, raw_dir: str) -> DataFrame:
    return api_pages.page_audit(_pages(spark, raw_dir))


DIMENSION_COLUMNS = [
    "table_name", "file_date", "circuit_id", "race_id", "constructor_id", "driver_id", "name", "location",
    "country", "latitude", "longitude", "race_year", "round", "race_timestamp", "constructor_ref",
    "driver_ref", "number", "code", "dob", "nationality",
]


def load_api_dimensions(spark, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Replace the four dimension tables by the API's latest drop of each.

    Gives the rows of all four together. Unreadable pages are kept in the
    table ``broken_pages`` beside them.
    """
    layers = layers or Layers.fresh(spark, "api")
    layers.create()
    pages = _pages(spark, raw_dir)
    replace_table(api_pages.broken_pages(pages), layers.p("broken_pages"))
    api = api_pages.ApiDrops(stored(api_pages.flatten_pages(pages), "api-records"))
    now, out = load_time(spark), None
    for ds in DIMENSIONS:
        last, table = ingest.latest_drop(api, ds), layers.p(PROCESSED_TABLES[ds])
        replace_table(SHAPE_DIMENSION[ds](api.drop(ds, last), now), table)
        rows = spark.table(table).drop("ingestion_date").withColumn("file_date", F.lit(last)).withColumn(
            "table_name", F.lit(PROCESSED_TABLES[ds]))
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out.select(*DIMENSION_COLUMNS)


#: Fields in which the API and the feed are compared.
COMPARED = {
    "circuits": ["circuitName", "Location.lat", "Location.long", "Location.locality", "Location.country"],
    "races": ["year", "round", "circuitId", "name", "date"],
    "constructors": ["constructorRef", "name", "nationality"],
    "drivers": ["driverRef", "name.forename", "name.surname", "dob", "nationality"],
}
COORDINATES = ("Location.lat", "Location.long")


def _field_values(rows: DataFrame, dataset: str, side: str) -> DataFrame:
    """One row per record and compared field, marked with the side it is from."""

    def value(field: str) -> Column:
        return (text_to_double(field) if field in COORDINATES else F.col(field)).cast("string")

    fields = F.array(*[F.struct(F.lit(f).alias("field"), value(f).alias("value")) for f in COMPARED[dataset]])
    key = F.col(RAW_KEYS[dataset][0]).cast("string")
    return rows.where(key.isNotNull()).select(
        "file_date", key.alias("id"), F.inline(fields),
        F.lit(side == "api").alias("in_api"), F.lit(side == "feed").alias("in_feed"),
    )


def api_feed_reconciliation(spark, raw_dir: str) -> DataFrame:
    """Where the API and the file feed disagree on the same drop of a dimension.

    Both sides are stacked and grouped by value, so a record repeated any
    number of times is one row after the first, partial aggregate.
    """
    pages, raw, out = _pages(spark, raw_dir), RawDrops(spark, raw_dir), None
    api = api_pages.ApiDrops(stored(api_pages.flatten_pages(pages), "api-records"))
    for ds in DIMENSIONS:
        fetched = pages.where(F.col("dataset") == ds).select("file_date").distinct()
        feed = raw.table(ds).join(fetched, "file_date", "left_semi")
        both = _field_values(api.table(ds), ds, "api").unionByName(_field_values(feed, ds, "feed"))
        values = both.groupBy("file_date", "id", "field", "value").agg(
            F.bool_or("in_api").alias("in_api"), F.bool_or("in_feed").alias("in_feed"))
        fields = values.groupBy("file_date", "id", "field").agg(
            F.bool_or("in_api").alias("in_api"), F.bool_or("in_feed").alias("in_feed"),
            F.bool_and(F.col("in_api") & F.col("in_feed")).alias("same"))
        finding = (
            F.when(~F.col("in_api"), "feed_only").when(~F.col("in_feed"), "api_only")
            .when(~F.col("same"), F.col("field"))
        )
        found = fields.select(F.lit(ds).alias("dataset"), "file_date", "id", finding.alias("finding")).where(
            F.col("finding").isNotNull()).distinct()
        out = found if out is None else out.unionByName(found)
    return out
