"""Landed API pages: unwrap the paged JSON envelope into records.

A page body is one JSON document ``{"MRData": {"limit", "offset", "total",
"<X>Table": {"<Records>": [...]}}}`` with every value as text. Bodies are
parsed once into Spark's VARIANT type (``try_parse_json``: broken bodies
become NULL instead of failing the job), and records are exploded with
their position in the page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pitlane.operators.changes import latest_per_key
from pitlane.sources.raw import RawDrops, raw_schema

# Where each dataset's record list sits inside the MRData envelope.
RECORD_PATHS = {
    "circuits": "$.MRData.CircuitTable.Circuits",
    "constructors": "$.MRData.ConstructorTable.Constructors",
    "drivers": "$.MRData.DriverTable.Drivers",
    "races": "$.MRData.RaceTable.Races",
}


def _records_of(dataset: Column, body: Column) -> Column:
    arr = None
    for name, path in RECORD_PATHS.items():
        got = F.try_variant_get(body, path, "array<variant>")
        arr = F.when(dataset == name, got) if arr is None else arr.when(dataset == name, got)
    return arr


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``doc`` (VARIANT, NULL when the body is not valid JSON),
    ``total`` (announced record count) and ``records`` (the record list)."""
    doc = pages.withColumn("doc", F.try_parse_json("body"))
    return doc.withColumn(
        "total", F.try_variant_get("doc", "$.MRData.total", "bigint")
    ).withColumn("records", _records_of(F.col("dataset"), F.col("doc")))


def broken_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is not valid JSON or lacks its record list."""
    p = parse_pages(pages)
    return p.where(F.col("records").isNull()).select(
        "page_id", "dataset", "file_date", "page_offset", "fetched_at",
        F.when(F.col("doc").isNull(), "invalid_json").otherwise("no_records").alias("problem"),
    )


def counted_pages(pages: DataFrame) -> DataFrame:
    """One valid page per (dataset, file_date, page_offset): the latest fetch,
    ties to the higher page id."""
    valid = parse_pages(pages).where(F.col("records").isNotNull())
    return latest_per_key(
        valid.select("dataset", "file_date", "page_offset", "fetched_at", "page_id", "records",
                     "total"),
        ["dataset", "file_date", "page_offset"], ["fetched_at", "page_id"],
    )


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per record: dataset, file_date, page_offset, ordinal, record (JSON text)."""
    chosen = counted_pages(pages)
    return chosen.select(
        "dataset", "file_date", "page_offset", F.posexplode("records").alias("ordinal", "_rec")
    ).select(
        "dataset", "file_date", "page_offset", F.col("ordinal").cast("int").alias("ordinal"),
        F.to_json("_rec").alias("record"),
    )


def page_audit(pages: DataFrame) -> DataFrame:
    """Per (dataset, file_date): pages, repeats, broken bodies, announced total,
    records in distinct valid pages, and whether they add up."""
    parsed = parse_pages(pages)
    base = parsed.groupBy("dataset", "file_date").agg(
        F.count("*").alias("pages"),
        (F.count("*") - F.count_distinct("page_offset")).alias("repeated"),
        F.count_if(F.col("doc").isNull()).alias("broken"),
        F.max(F.when(F.col("doc").isNotNull(), F.col("total"))).alias("announced_total"),
    )
    recs = counted_pages(pages).groupBy("dataset", "file_date").agg(
        F.sum(F.size("records")).cast("bigint").alias("records")
    )
    j = base.join(recs, ["dataset", "file_date"], "left")
    records = F.coalesce(F.col("records"), F.lit(0).cast("bigint"))
    return j.select(
        "dataset", "file_date", "pages", "repeated", "broken", "announced_total",
        records.alias("records"),
        F.coalesce(records == F.col("announced_total"), F.lit(False)).alias("complete"),
    )


def land_records(records: DataFrame, root: str) -> list[str]:
    """Write each (file_date, dataset)'s records as JSON Lines under
    ``<root>/<file_date>/<dataset>/``, which must be new."""
    pairs = records.select("file_date", "dataset").distinct().collect()
    paths = []
    for p in pairs:
        path = f"{root}/{p.file_date}/{p.dataset}"
        records.where(
            (F.col("file_date") == p.file_date) & (F.col("dataset") == p.dataset)
        ).select("record").write.text(path)
        paths.append(path)
    return paths


def _as_text(schema: StructType) -> StructType:
    """The same fields, all of them text."""
    return StructType([
        StructField(f.name, _as_text(f.dataType) if isinstance(f.dataType, StructType) else StringType())
        for f in schema
    ])


class ApiDrops(RawDrops):
    """Dimension drops as the API delivers them, in the feed's fields and types.

    The API sends every value as text; what does not parse becomes NULL.
    """

    def __init__(self, records: DataFrame):
        super().__init__(records.sparkSession, "")
        self.records = records

    def table(self, dataset: str) -> DataFrame:
        schema = raw_schema(dataset)
        rows = self.records.where(F.col("dataset") == dataset).select(
            "file_date", F.from_json("record", _as_text(schema)).alias("r"))
        typed = [
            (F.col(f"r.{f.name}") if isinstance(f.dataType, StructType)
             else F.col(f"r.{f.name}").try_cast(f.dataType)).alias(f.name)
            for f in schema
        ]
        return rows.select(*typed, "file_date")
