"""Helpers shared by the text operators: Arrow maps and written intermediates."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitlane.operators.tables import new_run_dir

SLICE_CHARS = 1_000_000


def slices(texts: Sequence[str], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts of about ``limit`` characters.

    Working arrays are many times larger than the text they describe, so a
    task handles a batch piece by piece. A text longer than the limit makes a
    range of its own; it is never cut.
    """
    lo = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield lo, i
            lo, size = i, 0
        size += len(text)
    if lo < len(texts):
        yield lo, len(texts)


def parts(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def map_texts(
    docs: DataFrame, text_col: str, schema: str, fn: Callable[[list[str]], dict[str, list]],
    limit: int = SLICE_CHARS, keep_text: bool = False, rows: int | None = None,
) -> DataFrame:
    """Add the columns that ``fn`` makes of each slice of texts.

    ``fn`` gets a list of texts (null reads as empty) and returns one list or
    array per new column. The text itself goes unless ``keep_text``. ``rows``
    bounds how many texts are unpacked at a time, to spare memory. All other
    columns pass through; one named like a new column gives way to it.
    """
    new = StructType.fromDDL(schema)
    names = new.names
    rest = [c for c in docs.columns if c not in names and (keep_text or c != text_col)]
    text = [] if text_col in rest else [F.col(text_col).alias("__text")]
    source, at = docs.select(*[f"`{c}`" for c in rest], *text), len(rest) if text else rest.index(text_col)
    out = StructType([*(docs.schema[c] for c in rest), *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if rows is None else parts(batches, rows):
            texts = [v or "" for v in batch.column(at).to_pylist()]
            for lo, hi in slices(texts, limit):
                made = fn(texts[lo:hi])
                same = [batch.column(i).slice(lo, hi - lo) for i in range(len(rest))]
                added = [made[n] if isinstance(made[n], pa.Array) else pa.array(made[n]) for n in names]
                yield pa.RecordBatch.from_arrays([*same, *added], names=[*rest, *names])

    return source.mapInArrow(run, out)


def bounded_sample(docs: DataFrame, rows: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``rows`` rows, the same ones each time: those with the smallest hashed ids."""
    order = F.xxhash64(id_col)
    ids = docs.select(id_col).where(F.col(id_col).isNotNull()).distinct().orderBy(order, id_col).limit(rows)
    return docs.join(ids, id_col, "left_semi").orderBy(order, id_col).limit(rows)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and read it back.

    Later steps then read files that outlive any executor, instead of
    computing ``df`` again.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
