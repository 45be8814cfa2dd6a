"""Remove long passages that occur more than once, by sorting suffixes.

Every window of ``length`` bytes is represented by the suffixes that start at
its anchors: the places where the hash of the next ``GRAM`` bytes is minimal
within the window. Equal windows have equal anchors, so only suffixes whose
first ``GRAM`` bytes occur twice take part. Tasks exchange them as sorted,
front-coded runs; a loser tree merges the runs without comparing again what
is known to be common. The common prefixes of neighbours in that order,
together with the bytes before each anchor, tell which windows repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.llm.batches import slices

LENGTH = 400
GRAM = 128
BLOCK = 1 << 18
RUN_CHARS = 16_000_000
_ODD = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    up, down = np.full(n, _ODD, np.uint64), np.full(n, pow(_ODD, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``width`` consecutive values."""
    step = 1
    while 2 * step <= width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return pick(values[: len(values) - (width - step)], values[width - step :]) if width > step else values


def anchors(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all windows of a text."""
    up, down = _powers(BLOCK + length + 1)
    grams, found, hashes = length - GRAM + 1, [], []
    for lo in range(0, len(text) - length + 1, BLOCK):
        part = np.frombuffer(text, np.uint8, min(BLOCK + length - 1, len(text) - lo), lo).astype(np.uint64)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((part + np.uint64(1)) * up[: len(part)], dtype=np.uint64)))
        h = (sums[GRAM:] - sums[:-GRAM]) * down[: len(part) - GRAM + 1]
        h ^= h >> np.uint64(32)
        h *= np.uint64(_ODD)
        h ^= h >> np.uint64(29)
        least = _sliding(h, grams, np.minimum)
        padded = np.concatenate((np.zeros(grams - 1, np.uint64), least, np.zeros(grams - 1, np.uint64)))
        at = np.flatnonzero(_sliding(padded, grams, np.maximum) == h)
        found.append(at + lo)
        hashes.append(h[at])
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at, first = np.unique(np.concatenate(found), return_index=True)
    return at, np.concatenate(hashes)[first]


def _common(a: bytes, b: bytes, i: int = 0) -> int:
    """Length of the common prefix, of which ``i`` bytes are known."""
    n = min(len(a), len(b))
    while i < n and a[i : i + 32] == b[i : i + 32]:
        i += 32
    while i < n and a[i] == b[i]:
        i += 1
    return min(i, n)


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted front-coded runs with a loser tree.

    A run lists for each suffix how many bytes it shares with the one before
    and the rest. Yields (run, row, bytes shared with the suffix before) in
    sorted order. Every loser remembers how much it shares with the winner
    that beat it. Of two suffixes the one that shares more with the last
    output comes first; bytes are compared only on a tie, from there on.
    """
    k = len(runs)
    row, suffix = [-1] * k, [b""] * k
    shared = [0] * k

    def advance(r: int) -> None:
        row[r] += 1
        heads, rests = runs[r]
        if row[r] == len(heads):
            shared[r] = -1
        else:
            shared[r] = heads[row[r]]
            suffix[r] = suffix[r][: shared[r]] + rests[row[r]]

    def play(a: int, b: int) -> tuple[int, int]:
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if shared[a] < 0:
            return a, b
        same = _common(suffix[a], suffix[b], shared[a])
        if suffix[b][same : same + 1] < suffix[a][same : same + 1]:
            a, b = b, a
        shared[b] = same
        return a, b

    losers = [0] * k
    winners = [0] * (2 * k)
    for r in range(k):
        advance(r)
        winners[k + r] = r
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if k > 1 else 0
    while shared[best] >= 0:
        yield best, row[best], shared[best]
        advance(best)
        node = (best + k) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def repeated_windows(
    shared: np.ndarray, sizes: np.ndarray, lefts: list[bytes], times: np.ndarray, length: int = LENGTH
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which windows around sorted suffixes occur twice.

    Gives (suffix, from, to): the windows that start from ``to`` down to
    ``from`` bytes before that suffix are repeated. A window that starts l
    bytes before is equal to another if l bytes to the left and the remaining
    bytes to the right agree; the right side's classes follow from the common
    prefixes, the left side's from a running hash.
    """
    n, reach = len(sizes), length - GRAM
    left = np.zeros((reach, n), np.uint8)
    room = np.fromiter(map(len, lefts), np.int64, n)
    padded = np.frombuffer(b"".join(x[::-1].ljust(reach, b"\0") for x in lefts), np.uint8)
    left[:] = padded.reshape(n, reach).T
    hit = np.zeros((reach + 3, n), np.int8)
    before = np.zeros(n, np.uint64)
    for back in range(reach + 1):
        if back:
            before = (before ^ (left[back - 1].astype(np.uint64) + np.uint64(1))) * np.uint64(_ODD)
            before ^= before >> np.uint64(31)
        fits = np.flatnonzero((sizes >= length - back) & (room >= back))
        group = np.cumsum(shared < length - back).astype(np.uint64)
        key = (before + group * np.uint64(0xD6E8FEB86659FD93)) * np.uint64(_ODD)
        key ^= key >> np.uint64(32)
        twice = pd.Index(key[fits]).duplicated(keep=False) | (times[fits] > 1)
        hit[back + 1, fits[twice]] = 1
    change = np.diff(hit.T, axis=1)
    which, start = np.nonzero(change == 1)
    return which, start, np.nonzero(change == -1)[1] - 1


RUNS = "bucket int, run bigint, place int, shared int, rest binary, before binary, texts array<binary>, positions array<int>"


def _sorted_runs(buckets: int, length: int):
    """Cut the suffixes at anchors out of texts; one sorted run per bucket and slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            keys, texts, places = (batch.column(i).to_pylist() for i in range(3))
            for lo, hi in slices(texts, RUN_CHARS):
                found: dict[tuple[int, bytes, bytes], tuple[list, list]] = {}
                for key, text, at in zip(keys[lo:hi], texts[lo:hi], places[lo:hi]):
                    for p in at:
                        last = -1
                        for pos in p["positions"]:
                            # Windows that reach an equal anchor further left belong to that one.
                            before = text[max(last + 1, pos - length + GRAM) : pos]
                            own = found.setdefault((p["gram"] % buckets, text[pos : pos + length], before), ([], []))
                            own[0].append(key)
                            own[1].append(pos)
                            last = pos
                order = sorted(found)
                shared, last = [], (None, b"")
                for bucket, suffix, _ in order:
                    shared.append(_common(last[1], suffix) if bucket == last[0] else 0)
                    last = bucket, suffix
                number += 1
                for i in range(0, len(order), 20_000):
                    part = order[i : i + 20_000]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([x[0] for x in part], pa.int32()),
                        pa.array([number] * len(part), pa.int64()),
                        pa.array(range(i, i + len(part)), pa.int32()),
                        pa.array(shared[i : i + 20_000], pa.int32()),
                        pa.array([x[1][s:] for x, s in zip(part, shared[i : i + 20_000])], pa.binary()),
                        pa.array([x[2] for x in part], pa.binary()),
                        pa.array([found[x][0] for x in part], pa.list_(pa.binary())),
                        pa.array([found[x][1] for x in part], pa.list_(pa.int32())),
                    ], names=["bucket", "run", "place", "shared", "rest", "before", "texts", "positions"])

    return run


def _repeats(length: int):
    """Merge a bucket's runs and list the repeated spans of each text."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("run", "ascending"), ("place", "ascending")])
        shared, rests = table["shared"].to_pylist(), table["rest"].to_pylist()
        number = table["run"].to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], number[1:] != number[:-1]))).tolist()
        runs = [(shared[a:b], rests[a:b]) for a, b in zip(starts, [*starts[1:], len(number)])]
        sizes = np.array(shared) + np.fromiter(map(len, rests), np.int64, len(rests))
        merged = np.array([(starts[r] + i, same) for r, i, same in merge_runs(runs)], np.int64)
        order, common = merged[:, 0], merged[:, 1]
        texts, positions = table["texts"].combine_chunks(), table["positions"].combine_chunks()
        first = np.concatenate(([0], np.cumsum(texts.value_lengths().to_numpy(zero_copy_only=False))))
        times = np.diff(first)[order]
        near = np.concatenate((common[1:], [0]))
        alive = np.flatnonzero((common >= GRAM) | (near >= GRAM) | (times > 1))
        before = table["before"].combine_chunks().take(pa.array(order[alive])).to_pylist()
        least = np.minimum.reduceat(common, np.concatenate(([0], alive[:-1] + 1))) if len(alive) else common[:0]
        which, start, end = repeated_windows(least, sizes[order[alive]], before, times[alive], length)
        rows = order[alive][which]
        copies = np.diff(first)[rows]
        pick = np.repeat(first[rows] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
        at = positions.flatten().to_numpy()[pick]
        return pa.table({
            "key": texts.flatten().take(pa.array(pick)),
            "start": pa.array((at - np.repeat(end, copies)).astype(np.int32)),
            "end": pa.array((at - np.repeat(start, copies) + length).astype(np.int32)),
        })

    return run


def repeated_spans(docs: DataFrame, text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """(key, spans) of every distinct text with bytes to remove.

    ``key`` is the MD5 of the text, ``spans`` its separate spans of bytes
    (start, end exclusive, from 0) in order.
    """
    spark = docs.sparkSession
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.unhex(F.md5(text_col)).alias("key"), F.col(text_col).cast("binary").alias("body"))
    # Stated here because the join below implies it: the plans stay equal and share one shuffle of the texts.
    keyed = keyed.where((F.octet_length("body") >= length) & F.col("key").isNotNull())
    distinct = keyed.dropDuplicates(["key"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1)
            for lo in range(0, len(keys), 256):
                made = [anchors(t.as_py(), length) for t in texts.slice(lo, 256)]
                text_of = np.repeat(np.arange(len(made)), [len(at) for at, _ in made])
                gram = np.concatenate([h for _, h in made]).view(np.int64) & np.int64(2**63 - 1)
                order = np.lexsort((gram, text_of))
                text_of, gram = text_of[order], gram[order]
                new = np.ones(len(order), bool)
                new[1:] = (text_of[1:] != text_of[:-1]) | (gram[1:] != gram[:-1])
                first = np.flatnonzero(new)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[lo : lo + 256], pa.binary()).take(pa.array(text_of[first])),
                    pa.array(gram[first]),
                    pa.ListArray.from_arrays(
                        pa.array(np.append(first, len(order)).astype(np.int32)),
                        pa.array(np.concatenate([at for at, _ in made])[order].astype(np.int32))),
                ], names=["key", "gram", "positions"])

    # One row per text and string, however often a text repeats it.
    found = distinct.mapInArrow(find, "key binary, gram bigint, positions array<int>")
    twice = found.groupBy("gram").agg(F.sum(F.size("positions")).alias("n")).where("n > 1").select("gram")
    places = found.join(twice, "gram").groupBy("key").agg(F.collect_list(F.struct("gram", "positions")).alias("places"))
    runs = distinct.join(places, "key").select("key", "body", "places").mapInArrow(_sorted_runs(buckets, length), RUNS)
    spans = runs.groupBy("bucket").applyInArrow(_repeats(length), "key binary, start int, end int")
    copies = keyed.select("key", F.octet_length("body").alias("end")).groupBy("key", "end").count().where("count > 1")
    return merged_spans(spans.unionByName(copies.select("key", F.lit(0).alias("start"), "end")))


def merged_spans(spans: DataFrame) -> DataFrame:
    """Union of the spans of each key, as one ordered array of them."""
    in_order = Window.partitionBy("key").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    island = F.sum(F.when(F.col("start") <= F.col("reached"), 0).otherwise(1)).over(in_order)
    islands = spans.withColumn("reached", reached).withColumn("island", island).groupBy("key", "island").agg(
        F.min("start").alias("start"), F.max("end").alias("end"))
    return islands.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def without_repeats(docs: DataFrame, text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Replace each text by its bytes outside repeated passages.

    A byte goes if any ``length``-byte string that covers it also starts
    anywhere else, in another row or in the same text. Passages never cross
    rows; all strings are judged on the input, so every copy of a passage
    goes. Adds kept (binary; a cut can fall inside a character), n_bytes,
    n_removed and n_spans. Null reads as empty. Repeated rows are copies of
    each other. Other columns pass through.
    """
    rest = [f"`{c}`" for c in docs.columns if c != text_col]
    spans = repeated_spans(docs.select(text_col), text_col, length)
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    joined = docs.select(*rest, body.alias("__body"), F.unhex(F.md5(text_col)).alias("__key")).join(
        spans.withColumnsRenamed({"key": "__key", "spans": "__spans"}), "__key", "left")
    removed = F.aggregate("__spans", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    gaps = F.transform(F.sequence(F.lit(0), F.size("__spans")), lambda i: F.substring(
        F.col("__body"),
        F.coalesce(F.get("__spans", i - 1)["end"], F.lit(0)) + 1,
        F.coalesce(F.get("__spans", i)["start"], F.octet_length("__body"))
        - F.coalesce(F.get("__spans", i - 1)["end"], F.lit(0))))
    kept = F.unhex(F.array_join(F.transform(gaps, F.hex), ""))
    return joined.select(
        *rest,
        F.when(F.col("__spans").isNull(), F.col("__body")).otherwise(kept).alias("kept"),
        F.octet_length("__body").cast("bigint").alias("n_bytes"),
        F.coalesce(removed, F.lit(0)).cast("bigint").alias("n_removed"),
        F.coalesce(F.size("__spans"), F.lit(0)).cast("bigint").alias("n_spans"),
    )


def readable(kept: str) -> Column:
    """Remaining bytes as text, without the parts of characters that a cut left behind."""
    return F.regexp_replace(F.make_valid_utf8(F.col(kept).cast("string")), "\ufffd", "")
