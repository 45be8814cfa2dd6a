"""Measure texts in one pass over their bytes, and audit how filters on them interact."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.llm.batches import map_texts

SYMBOLS = b"#$%&*|"
SPACES = b" \t\n\v\f\r"
#: What the transducer may emit on reading a byte.
STARTS_WORD, ENDS_WORD, CODE_POINT, CAPITAL, SYMBOL = 1, 2, 4, 8, 16
#: Words longer than this are hashed and compared one by one.
LONG_WORD = 64
#: Characters measured at a time; the working arrays then stay in the processor's cache.
SLICE = 250_000
TAILS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)
FOLD = np.uint64(32)


def _transducer() -> tuple[np.ndarray, np.ndarray]:
    """(state after each byte, output of each state and byte); state 1 is inside a word.

    White space leads to state 0 and every other byte to state 1, whatever
    the state before. So all states of a text come from one table look-up.
    """
    after = np.ones(256, np.uint8)
    after[list(SPACES)] = 0
    out = np.zeros((2, 256), np.uint8)
    lead = np.ones(256, bool)
    lead[0x80:0xC0] = False
    out[:, lead] |= CODE_POINT
    out[:, ord("A"):ord("Z") + 1] |= CAPITAL
    out[:, list(SYMBOLS)] |= SYMBOL
    out[0, after == 1] |= STARTS_WORD
    out[1, after == 0] |= ENDS_WORD
    return after, out.ravel()


AFTER, OUTPUT = _transducer()


class WordTable:
    """Hash table of the words of a buffer, for counting distinct ones per text.

    Words are spans of the buffer. All are inserted at once, by linear
    probing: each round, a span either takes a free slot, meets an equal word
    there, checked byte by byte, or moves on to the next slot.
    """

    def __init__(self, data: bytes, starts: np.ndarray, lengths: np.ndarray, texts: np.ndarray):
        self.data, self.starts, self.lengths, self.texts = data, starts, lengths, texts
        self.octets = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        self.hashes = self._hashes()

    def _octet(self, words: np.ndarray, k: int) -> np.ndarray:
        """The k-th eight bytes of each word, zeros after its end."""
        left = np.minimum(self.lengths[words] - 8 * k, 8)
        return self.octets[self.starts[words] + 8 * k] & TAILS[left]

    def _word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.starts[i] + self.lengths[i]]

    def _hashes(self) -> np.ndarray:
        made = (self.texts.astype(np.uint64) << FOLD) ^ self.lengths.astype(np.uint64)
        words, k = np.flatnonzero(self.lengths <= LONG_WORD), 0
        while len(words):
            mixed = (made[words] ^ self._octet(words, k)) * MIX
            made[words] = mixed ^ (mixed >> FOLD)
            k += 1
            words = words[self.lengths[words] > 8 * k]
        for i in np.flatnonzero(self.lengths > LONG_WORD).tolist():
            made[i] ^= np.uint64(xxhash.xxh64_intdigest(self._word(i)))
        return made

    def _equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        same = (self.hashes[a] == self.hashes[b]) & (self.texts[a] == self.texts[b]) & (self.lengths[a] == self.lengths[b])
        long = self.lengths[a] > LONG_WORD
        at, k = np.flatnonzero(same & ~long), 0
        while len(at):
            same[at] = self._octet(a[at], k) == self._octet(b[at], k)
            k += 1
            at = at[same[at] & (self.lengths[a[at]] > 8 * k)]
        for i in np.flatnonzero(same & long & (a != b)).tolist():
            same[i] = self._word(a[i]) == self._word(b[i])
        return same

    def first_of_each(self) -> np.ndarray:
        """One word, by number, for each distinct word of each text."""
        n = len(self.starts)
        size = 1 << (2 * n + 1).bit_length()
        slots, owners = (self.hashes & np.uint64(size - 1)).astype(np.int64), np.full(size, -1)
        words = np.arange(n)
        while len(words):
            at = slots[words]
            free = owners[at] < 0
            owners[at[free]] = words[free]
            words = words[~self._equal(owners[at], words)]
            slots[words] = (slots[words] + 1) & (size - 1)
        return owners[owners >= 0]


def measure(texts: list[str]) -> dict[str, np.ndarray]:
    """n_words, n_distinct_words, n_capitals, n_code_points and n_symbols of each text."""
    data = "\n".join([*texts, "\0" * 8]).encode()
    ends = np.cumsum(pc.binary_length(pa.array(texts, pa.string())).to_numpy().astype(np.int64) + 1)
    read = np.frombuffer(data, np.uint8)[: ends[-1]]
    state = np.concatenate(([0], AFTER[read[:-1]])).astype(np.int16)
    out = OUTPUT[(state << 8) | read]

    def count(flag: int) -> np.ndarray:
        return np.add.reduceat((out & flag) // flag, np.concatenate(([0], ends[:-1])), dtype=np.int64)

    n_words = count(STARTS_WORD)
    starts = np.flatnonzero(out & STARTS_WORD)
    words = WordTable(data, starts, np.flatnonzero(out & ENDS_WORD) - starts, np.repeat(np.arange(len(texts)), n_words))
    return {
        "n_words": n_words,
        "n_distinct_words": np.bincount(words.texts[words.first_of_each()], minlength=len(texts)),
        "n_capitals": count(CAPITAL),
        "n_code_points": count(CODE_POINT) - 1,
        "n_symbols": count(SYMBOL),
    }


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by its measures (all bigint).

    Words are runs of characters other than ASCII white space, told apart by
    case. ``n_capitals`` counts A-Z, ``n_symbols`` the characters #$%&*|. A
    null text reads as empty: all zero. Repeated rows stay, other columns
    pass through, and one named like a measure gives way to it.
    """
    names = ["n_words", "n_distinct_words", "n_capitals", "n_code_points", "n_symbols"]
    return map_texts(docs, text_col, ", ".join(f"{n} bigint" for n in names), measure, SLICE)


def failure_counts(checked: DataFrame, filters: Sequence[str], by: Sequence[str], copies: str, digest_col: str, id_col: str) -> DataFrame:
    """Number of rows (``n``) per combination of the columns ``by`` and of failed filters.

    ``checked`` has a boolean column per filter, true where a row fails it;
    null counts as passing. To these the filter ``copies`` is added: it fails
    a row if one with a smaller id has the same digest. Rows without an id
    come after all others and do not fail by one another, nor do rows that
    share an id. Rows must have equal digests only if their texts are equal.

    A digest shared by very many rows is counted in parts before these meet,
    and its rows are never gathered.
    """
    keys = [*by, *filters]
    rows = checked.select(
        *[f"`{c}`" for c in by], *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in filters],
        F.col(digest_col).alias("__digest"), F.col(id_col).alias("__id"))
    of_id = rows.groupBy(*keys, "__digest", "__id").agg(F.count("*").alias("__n"))
    order = F.struct(F.col("__id").isNull(), "__id")
    alike = of_id.groupBy(*keys, "__digest").agg(
        F.sum("__n").alias("__n"), F.min(F.struct(order.alias("id"), F.col("__n").alias("n"))).alias("__first"))
    first = F.min("__first.id").over(Window.partitionBy("__digest"))
    kept = F.when(F.col("__first.id") == first, F.col("__first.n")).otherwise(0)
    split = alike.withColumn("__kept", kept).select(*keys, F.inline(F.array(
        F.struct(F.lit(False).alias(copies), F.col("__kept").alias("n")),
        F.struct(F.lit(True).alias(copies), (F.col("__n") - F.col("__kept")).alias("n")))))
    return split.where("n > 0").groupBy(*keys, copies).agg(F.sum("n").alias("n"))


def interactions(counts: DataFrame, filters: Sequence[str], part_col: str, losses: Sequence[str] = ()) -> DataFrame:
    """What each filter removes at each step, in every order of the filters.

    ``counts`` holds numbers of rows (``n``) per part, failed filters and
    boolean ``losses`` (null counts as false). Gives one row per part, order
    (the filters' names joined) and step: kept, removed, redundant (fails it
    but was removed earlier), unique_fails (fails it alone), ``<loss>_lost``
    for each loss (removed here), and shapley: the filter's removals over all
    orders. A part is one small group: it has at most two to the power of
    filters and losses rows, however many documents there are. No rows give
    no parts. The number of orders is the factorial of the filters.
    """
    bits = {f: 1 << i for i, f in enumerate(filters)}
    numbers = ["kept", "removed", "redundant", "unique_fails", *[f"{c}_lost" for c in losses], "shapley"]

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        n = rows["n"].to_numpy(np.int64)
        failed = sum((rows[f].to_numpy(bool) * bit for f, bit in bits.items()), np.zeros(len(rows), np.int64))
        lost = {f"{c}_lost": rows[c].fillna(False).to_numpy(bool) for c in losses}
        out = []
        for order in permutations(filters):
            earlier = 0
            for step, name in enumerate(order, 1):
                fails, out_before = failed & bits[name] > 0, failed & earlier > 0
                earlier |= bits[name]
                here = fails & ~out_before
                out.append({
                    "order": "".join(order), "step": step, "filter": name,
                    "kept": n[failed & earlier == 0].sum(), "removed": n[here].sum(),
                    "redundant": n[fails & out_before].sum(), "unique_fails": n[failed == bits[name]].sum(),
                    **{c: n[here & is_loss].sum() for c, is_loss in lost.items()}})
        made = pd.DataFrame(out)
        made["shapley"] = made.groupby("filter")["removed"].transform("sum")
        made.insert(0, "part", rows["part"].iloc[0])
        return made[["part", "order", "step", "filter", *numbers]]

    kind = counts.schema[part_col].dataType.simpleString()
    schema = f"part {kind}, order string, step int, filter string, " + ", ".join(f"`{c}` bigint" for c in numbers)
    slim = counts.select(F.col(part_col).alias("part"), *filters, *losses, "n")
    return slim.groupBy("part").applyInPandas(audit, schema)
