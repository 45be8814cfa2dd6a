"""Landing drops in the feed's own file formats, and reading them back.

Layout: ``<root>/<file_date>/<file>`` where the file (a Spark output folder)
is per dataset:

=============  ==================================================
circuits       ``circuits.json``      JSON Lines
races          ``races.csv``          CSV with a header row
constructors   ``constructors.json``  JSON Lines
drivers        ``drivers.json``       JSON Lines
results        ``results.json``       JSON Lines
pit_stops      ``pit_stops.json``     multi-line JSON arrays
lap_times      ``lap_times``          headerless CSV part files
qualifying     ``qualifying``         multi-line JSON arrays
=============  ==================================================

Part files are written gzipped, as text of many records takes a third of the
space or less; readers take plain and gzipped ones alike.

``file_date`` lives only in the folder name; readers recover it from the
file path. Readers always apply the fixed feed schema.

Landing a dataset's drop again replaces it: the new files go into a folder
beside the old one, ``results.json~2`` and so on, and batch readers take the
newest. Old files are left to whoever cleans up the landing area.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pitlane.sources.raw import DATASETS, RawDrops, conform, raw_schema

FORMATS = {
    "circuits": ("circuits.json", "jsonl"),
    "races": ("races.csv", "csv_header"),
    "constructors": ("constructors.json", "jsonl"),
    "drivers": ("drivers.json", "jsonl"),
    "results": ("results.json", "jsonl"),
    "pit_stops": ("pit_stops.json", "json_array"),
    "lap_times": ("lap_times", "csv_parts"),
    "qualifying": ("qualifying", "json_array"),
}

COMPRESSION = "gzip"

DATE_IN_PATH = r"/(\d{4}-\d{2}-\d{2})/"

# Text is kept exactly: CSV must not trim leading or trailing spaces.
CSV_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# An empty field is NULL and a quoted one empty text, which Spark tells apart
# only if NULL is read as some text that no file holds.
CSV_READING = {**CSV_KEEP_SPACES, "nullValue": "\0"}


def folder(root: str, file_date: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/{file_date}/{FORMATS[dataset][0]}"


def newest(spark: SparkSession, root: str, file_date: str, dataset: str) -> list[str]:
    """The folder of a dataset's last landing for each matching drop, by listing folder names only."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder(root, file_date, dataset)}*")
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found: dict[str, tuple[int, str]] = {}
    for status in system.globStatus(path) or []:
        landed = status.getPath().toString()
        date, name = landed.rsplit("/", 2)[-2:]
        name, _, number = name.partition("~")
        if name == FORMATS[dataset][0]:
            found[date] = max(found.get(date, (0, "")), (int(number or 1), landed))
    return [landed for _, landed in found.values()]


def _json_arrays(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn a partition's JSON records into the lines of one array document."""
    mark = "["
    for pdf in batches:
        if len(pdf):
            yield pd.DataFrame({"value": [mark + pdf["j"].iloc[0], *("," + pdf["j"].iloc[1:])]})
            mark = ","
    if mark == ",":
        yield pd.DataFrame({"value": ["]"]})


def write_drop(df: DataFrame, root: str, file_date: str, dataset: str) -> str:
    """Write one drop of one dataset (feed columns, no file_date) in its format.

    Takes the place of an earlier landing of that drop. Returns its folder.
    """
    path = folder(root, file_date, dataset)
    if before := newest(df.sparkSession, root, file_date, dataset):
        path += f"~{int(before[0].rpartition('~')[2]) + 1 if '~' in before[0].rsplit('/', 1)[-1] else 2}"
    cols = [f.name for f in raw_schema(dataset)]
    rows = df.select(*cols)
    kind = FORMATS[dataset][1]
    if kind == "jsonl":
        rows.write.option("ignoreNullFields", "false").json(path, compression=COMPRESSION)
    elif kind == "csv_header":
        rows.write.options(**CSV_KEEP_SPACES).option("header", True).csv(path, compression=COMPRESSION)
    elif kind == "csv_parts":
        rows.write.options(**CSV_KEEP_SPACES).csv(path, compression=COMPRESSION)
    else:
        records = rows.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("j"))
        records.mapInPandas(_json_arrays, "value string").write.text(path, compression=COMPRESSION)
    return path


UNREADABLE = "_unreadable"


def read_dataset(spark: SparkSession, root: str, dataset: str,
                 file_date: str | None = None, schema=None) -> DataFrame:
    """Read a dataset's landed files with the fixed schema, adding ``file_date``.

    Without ``file_date`` every dated folder is read at once, and each row
    takes the date of the folder its file sits in. A record that cannot be
    read has NULL fields; see :func:`readable` and :func:`unreadable`.
    """
    return _read(spark, root, dataset, file_date, schema if schema is not None else raw_schema(dataset))


def _read(spark: SparkSession, root: str, dataset: str, file_date: str | None, schema: StructType) -> DataFrame:
    paths = newest(spark, root, file_date or "*", dataset) or [folder(root, file_date or "*", dataset)]
    kind = FORMATS[dataset][1]
    reader = spark.read.schema(schema).option("columnNameOfCorruptRecord", UNREADABLE)
    if kind == "jsonl":
        df = reader.json(paths)
    elif kind == "csv_header":
        df = reader.options(**CSV_READING).option("header", True).csv(paths)
    elif kind == "csv_parts":
        df = reader.options(**CSV_READING).csv(paths)
    else:
        df = reader.option("multiLine", True).json(paths)
    date = F.lit(file_date) if file_date else F.regexp_extract(
        F.col("_metadata.file_path"), DATE_IN_PATH, 1
    )
    return df.withColumns({"file_date": date, "file": F.col("_metadata.file_path")}).drop(
        *([] if UNREADABLE in schema.names else ["file"]))


def _marked(spark: SparkSession, root: str, dataset: str, file_date: str | None) -> DataFrame:
    """JSON records with ``content``, the text of those that are no valid JSON.

    Spark tells such records only while it reads their fields, so ``content``
    refers to all of them.
    """
    schema = raw_schema(dataset)
    rows = _read(spark, root, dataset, file_date, StructType([*schema.fields, StructField(UNREADABLE, StringType())]))
    nothing = F.substring(F.to_json(F.struct(*schema.names)), 1, 0)
    broken = F.when(F.col(UNREADABLE).isNotNull(), F.concat(UNREADABLE, nothing))
    return rows.withColumn("content", broken).drop(UNREADABLE)


def readable(spark: SparkSession, root: str, dataset: str, file_date: str | None = None) -> DataFrame:
    """The landed records of a JSON dataset without those that cannot be read.

    A record whose fields are all NULL is readable.
    """
    return _marked(spark, root, dataset, file_date).where(F.col("content").isNull()).drop("content", "file")


def unreadable(spark: SparkSession, root: str, datasets: Sequence[str]) -> DataFrame:
    """(dataset, file_date, file, content) of every landed JSON record that cannot be read.

    ``content`` is the broken line, or the whole text of a broken document.
    """
    found = [
        _marked(spark, root, ds, None).where(F.col("content").isNotNull()).select(
            F.lit(ds).alias("dataset"), "file_date", "file", "content") for ds in datasets]
    return reduce(DataFrame.unionByName, found)


class LandedDrops(RawDrops):
    """The drops that landed under ``root`` as files of the feed's own formats.

    A drop's date is part of its path, so a filter on ``file_date`` leaves
    out the other drops' files.
    """

    def table(self, dataset: str) -> DataFrame:
        """All records that can be read."""
        read = readable if "json" in FORMATS[dataset][1] else read_dataset
        return conform(read(self.spark, self.root, dataset), dataset)

    def drop_dates(self, datasets: tuple[str, ...] = DATASETS) -> list[str]:
        """Dates of the landed drops, from the list of files alone."""
        names = [FORMATS[d][0] for d in datasets]
        files = self.spark.read.format("binaryFile").load(f"{self.root}/*/*").select(
            F.regexp_extract("path", DATE_IN_PATH, 1).alias("d"), F.split("path", "/").alias("p"))
        landed = files.where(F.substring_index(F.element_at("p", -2), "~", 1).isin(names)).select("d").distinct()
        return sorted(r.d for r in landed.collect())


#: A drop lands in about one file per so many records, or one per task that reads it if those are fewer.
RECORDS_PER_FILE = 500_000


def land_all(raw_tables: dict[str, DataFrame], root: str) -> list[tuple[str, str]]:
    """Land every drop of every dataset; returns the (file_date, dataset) pairs.

    The pair list is one entry per delivered file, so collecting it is
    bounded by the number of drops.
    """
    written = []
    for dataset, table in raw_tables.items():
        records = dict(table.groupBy("file_date").count().collect())
        for d in sorted(records):
            rows, files = table.where(F.col("file_date") == d), ceil(records[d] / RECORDS_PER_FILE)
            if files < table.sparkSession.sparkContext.defaultParallelism:
                rows = rows.repartition(files)
            write_drop(rows, root, d, dataset)
            written.append((d, dataset))
    return written


def manifest(spark: SparkSession, root: str, datasets: list[str]) -> DataFrame:
    """Per (file_date, dataset) landed: data files, records, unparsable records.

    Files are listed with the binary-file source (content pruned, so only
    paths are read); a record is unparsable when every field read NULL.
    """
    out = None
    for ds in datasets:
        fields = [f.name for f in raw_schema(ds)]
        rows = read_dataset(spark, root, ds)
        all_null = F.lit(True)
        for f in fields:
            all_null = all_null & F.col(f).isNull()
        recs = rows.groupBy("file_date").agg(
            F.count("*").alias("records"), F.count_if(all_null).alias("unparsable")
        )
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "part-*")
            .load(newest(spark, root, "*", ds))
            .select(F.regexp_extract("path", DATE_IN_PATH, 1).alias("file_date"), "path")
            .groupBy("file_date").agg(F.count_distinct("path").alias("files"))
        )
        m = files.join(recs, "file_date", "left").select(
            "file_date", F.lit(ds).alias("dataset"), "files",
            F.coalesce("records", F.lit(0).cast("bigint")).alias("records"),
            F.coalesce("unparsable", F.lit(0).cast("bigint")).alias("unparsable"),
        )
        out = m if out is None else out.unionByName(m)
    return out
