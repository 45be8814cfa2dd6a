"""Ranked search of all documents for a set of texts, by a K2-treap over terms and documents."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pitlane.llm.batches import map_texts, written

#: Documents in one grid, and the searched texts and their bytes answered in one pass.
GRID_DOCUMENTS = 16_384
PASS_ITEMS = 10_000
PASS_BYTES = 16 << 20
#: ASCII letters and digits and all other scripts make up terms; only A-Z are lower-cased.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Place of a quadrant's child among those present, by the parent's mask of quadrants; 4 if absent.
CHILD = np.array([[(m & (1 << q) - 1).bit_count() if m >> q & 1 else 4 for q in range(4)] for m in range(16)], np.int8)


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


def _spread(bits: np.ndarray) -> np.ndarray:
    """Put a zero before every bit of numbers below 2**32."""
    out = bits.astype(np.uint64)
    for shift, mask in [(16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)]:
        out = (out | out << np.uint64(shift)) & np.uint64(mask)
    return out


class K2Treap:
    """Quadtree over a square grid that keeps only cells with entries, each with its largest value.

    Rows are terms and columns documents. The cells of a level lie in order
    of their place along a Z curve, so the children of a cell are neighbours:
    a mask of four quadrants and the first child's number find them all. Cell
    0 stands for every empty one.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int, n_columns: int):
        height = max(1, (n_rows - 1).bit_length(), (n_columns - 1).bit_length())
        self.height, self.gap = height, height - (n_rows - 1).bit_length()
        place = _spread(self.spaced(rows)) << np.uint64(1) | _spread(columns)
        order = np.argsort(place)
        place, largest = place[order], values[order]
        levels = [(largest, np.zeros(len(place), np.uint8), np.zeros(len(place), np.int64))]
        for _ in range(height):
            quadrant, place = np.uint8(1) << (place & np.uint64(3)).astype(np.uint8), place >> np.uint64(2)
            starts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
            largest = np.maximum.reduceat(largest, starts)
            levels.append((largest, np.bitwise_or.reduceat(quadrant, starts), starts))
            place = place[starts]
        begins = np.cumsum([1, *(len(largest) for largest, _, _ in reversed(levels))])[1:]
        self.largest, self.masks, self.first = (np.concatenate(([0], *parts)) for parts in zip(*[
            (largest, masks, starts + begin) for (largest, masks, starts), begin in zip(reversed(levels), begins)]))

    def spaced(self, rows: np.ndarray) -> np.ndarray:
        """Spread few rows over the whole height, so that upper cells already tell them apart."""
        return rows << self.gap

    def best(self, rows: np.ndarray, weights: np.ndarray, k: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """(sums, columns) of the k columns with the largest weighted sums of the rows' values.

        Sums are at least ``floor``; equal ones go by ascending column. The
        paths of all rows descend together through ranges of columns, those
        with the highest possible sum first, and end when no range left can
        reach the k-th best column found.
        """
        rows = self.spaced(rows)
        cells = np.ones((1, len(rows)), np.int64)
        depth, start, bound = np.zeros(1, np.int64), np.zeros(1, np.int64), self.largest[cells] @ weights
        sums = columns = np.zeros(0, np.int64)
        width = 8
        while True:
            last = columns[-1] if len(columns) == k else 1 << self.height
            open_ = (bound > floor) | ((bound == floor) & (start <= last))
            if not open_.all():
                cells, depth, start, bound = cells[open_], depth[open_], start[open_], bound[open_]
            if not len(bound):
                return sums, columns
            chosen = np.zeros(len(bound), bool)
            chosen[np.argpartition(-bound, width)[:width] if len(bound) > width else slice(None)] = True
            width = min(2 * width, 512)
            at, level = cells[chosen], depth[chosen]
            quadrants = 2 * (rows >> (self.height - 1 - level)[:, None] & 1)
            masks, first = self.masks[at], self.first[at]
            halves = []
            for side in (0, 1):
                child = CHILD[masks, quadrants + side]
                halves.append(np.where(child < 4, first + child, 0))
            below = np.concatenate(halves)
            reach = self.largest[below] @ weights
            begin = np.concatenate([start[chosen], start[chosen] + (1 << self.height - 1 - level)])
            level = np.concatenate([level, level]) + 1
            done = level == self.height
            if done.any():
                sums, columns = np.concatenate([sums, reach[done]]), np.concatenate([columns, begin[done]])
                order = np.lexsort((columns, -sums))[:k]
                order = order[sums[order] >= floor]
                sums, columns = sums[order], columns[order]
                if len(sums) == k:
                    floor = max(floor, int(sums[-1]))
            on = ~done & (reach >= floor)
            cells, depth = np.concatenate([cells[~chosen], below[on]]), np.concatenate([depth[~chosen], level[on]])
            start, bound = np.concatenate([start[~chosen], begin[on]]), np.concatenate([bound[~chosen], reach[on]])


def postings(docs: DataFrame, vocabulary: list[bytes], text_col: str = "text") -> DataFrame:
    """Replace each text by its number of terms, ``n``, and how often it holds those of the vocabulary.

    ``terms`` are their numbers in the vocabulary and ``counts`` the occurrences.
    """
    numbers = {term: i for i, term in enumerate(vocabulary)}

    def run(texts: list[str]) -> dict:
        n, found, counts = [], [], []
        for text in texts:
            words = terms(text)
            known = Counter(map(numbers.get, words))
            known.pop(None, None)
            n.append(len(words))
            found.append(list(known))
            counts.append(list(known.values()))
        return {"n": n, "terms": pa.array(found, pa.list_(pa.int32())), "counts": pa.array(counts, pa.list_(pa.int32()))}

    return map_texts(docs, text_col, "n bigint, terms array<int>, counts array<int>", run)


def _search_pass(docs: DataFrame, items: list, k: int) -> DataFrame:
    """The best documents for a bounded list of (id, text) rows; see ``search``."""
    asked = [sorted(set(terms(text))) for _, text in items]
    vocabulary = sorted(set().union(*asked))
    numbers = {term: i for i, term in enumerate(vocabulary)}
    found = written(postings(docs, vocabulary), "postings")
    n_docs, n_terms = found.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(found.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
    queries = [np.array([numbers[t] for t in row], np.int64) for row in asked]
    id_type = docs.schema["doc_id"].dataType

    def block_best(ids: pa.Array, block: pa.Table, floors: list[int]) -> Iterator[tuple[int, np.ndarray, list]]:
        """(query, sums, ids) over the documents of one grid."""
        order = pc.sort_indices(ids)
        block, ids = block.take(order), ids.take(order)
        lists = block["terms"].combine_chunks()
        rows = lists.flatten().to_numpy().astype(np.int64)
        if not len(rows):
            return
        columns = np.repeat(np.arange(len(ids)), pc.list_value_length(lists).to_numpy())
        times = block["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        length = 10 + 90 * block["n"].to_numpy() * n_docs // n_terms
        grid = K2Treap(rows, columns, 1_000_000_000 * times // (1000 * times + 8 * length[columns]), len(vocabulary), len(ids))
        for i, query in enumerate(queries):
            if len(query):
                sums, at = grid.best(query, weights[query], k, floors[i])
                yield i, sums, ids.take(pa.array(at)).to_pylist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries]
        waiting: list[pa.RecordBatch] = []

        def answer() -> None:
            block = pa.Table.from_batches(waiting)
            for lo in range(0, len(block), GRID_DOCUMENTS):
                part = block.slice(lo, GRID_DOCUMENTS)
                floors = [-rows[k - 1][0] if len(rows) == k else 1 for rows in best]
                for i, sums, ids in block_best(part["doc_id"].combine_chunks(), part, floors):
                    best[i] = sorted([*best[i], *((-s, d is None, d) for s, d in zip(sums.tolist(), ids))], key=_rank)[:k]
            waiting.clear()

        schema = None
        for batch in batches:
            schema = batch.schema
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= GRID_DOCUMENTS:
                answer()
        if waiting:
            answer()
        if schema is not None:
            rows = [(i, d, -s) for i, found in enumerate(best) for s, _, d in found]
            yield pa.RecordBatch.from_arrays([
                pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], schema.field("doc_id").type),
                pa.array([r[2] for r in rows], pa.int64())], names=["query", "doc_id", "score"])

    out = StructType([*StructType.fromDDL("query int").fields, StructField("doc_id", id_type), *StructType.fromDDL("score bigint").fields])
    candidates = found.where("size(terms) > 0").mapInArrow(run, out)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked


def _rank(row: tuple) -> tuple:
    """Sort key of (-score, has no id, id) in which a missing id comes last."""
    return row[:2] if row[1] else row


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents that match each item best.

    ``docs`` has doc_id and text, ``items`` item_id and text. A document's
    score sums, over an item's distinct terms, the term's weight, which falls
    with the number of documents that hold it, times its frequency in the
    document, which saturates and counts less in long documents. Documents
    without a common term are left out; equal scores go by ascending doc_id,
    missing ids last. Null texts have no terms. Repeated documents and items
    each count as a row of their own.

    Every task builds grids of its documents, keeps the k best per item and
    passes only these on. Items are taken in passes of bounded size.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    n, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(1, -(-n // PASS_ITEMS), -(-size // PASS_BYTES))
    numbered = items.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)).alias("pass"))
    id_field = StructField("item_id", items.schema["item_id"].dataType)
    made = None
    for i in range(passes):
        rows = [(r.item_id, r.text) for r in numbered.where(F.col("pass") == i).collect()]
        names = spark.createDataFrame(
            [(q, item) for q, (item, _) in enumerate(rows)], StructType([*StructType.fromDDL("query int").fields, id_field]))
        part = _search_pass(docs, rows, k).join(names, "query").select("item_id", "rank", "doc_id", "score")
        made = part if made is None else made.unionByName(part)
    return made
