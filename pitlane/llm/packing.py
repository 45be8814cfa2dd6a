"""Tokenise documents and pack them into fixed-length training sequences."""

from __future__ import annotations

import json
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitlane.llm.batches import map_texts, written

SEQUENCE = 4096
END_ID = 1
SLICE = 8_000_000
PLAIN_WORD = "^[!-~\xa1-\xff]+$"
#: How the tokenizer splits a word.
WORD_PARTS = r"('s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+)"
PIECES = pa.list_(pa.struct([
    ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]))


class WordTokenizer:
    """Ids of whole texts, found once per distinct word of a slice of texts.

    The tokenizer drops white space and never joins characters across it, so
    a text's ids are those of its words. Words of printable Latin-1
    characters, nearly all, take the vocabulary's merges directly: they are
    lower-cased, split as the tokenizer splits them, and each part closed
    with a newline that stands for its end-of-word mark. All others go
    through the tokenizer itself.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as f:
            model = json.load(f)["model"]
        mark = model["end_of_word_suffix"]
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in printable}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        ranks = {
            bytes(byte_of[c] for c in token.removesuffix(mark)) + b"\n" * token.endswith(mark): rank
            for token, rank in model["vocab"].items() if token not in special
        }
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
        self.closes = np.zeros(max(ranks.values()) + 1, bool)
        self.closes[[rank for token, rank in ranks.items() if len(token) > 1 and token.endswith(b"\n")]] = True

    def word_ids(self, words: pa.Array) -> pa.Array:
        """Little-endian unsigned 32-bit ids of each word, as binary."""
        plain = pc.and_(pc.match_substring_regex(words, PLAIN_WORD), pc.invert(pc.match_substring(words, "<|")))
        parts = pc.replace_substring_regex(pc.utf8_lower(words.filter(plain)), WORD_PARTS, "\\1\n")
        ids = self.merges.encode_to_numpy("".join(parts.to_pylist()))
        closed = np.concatenate(([0], np.flatnonzero(self.closes[ids]) + 1))
        ends = closed[np.concatenate(([0], np.cumsum(pc.count_substring(parts, "\n").to_numpy())))]
        found = pa.Array.from_buffers(pa.binary(), len(parts), [
            None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
        others = [
            np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes()
            for w in words.filter(pc.invert(plain)).to_pylist()
        ]
        is_plain = plain.to_numpy(zero_copy_only=False)
        place = np.where(is_plain, np.cumsum(is_plain) - 1, len(parts) + np.cumsum(~is_plain) - 1)
        return pa.concat_arrays([found, pa.array(others, pa.binary())]).take(pa.array(place))

    def ids(self, texts: list[str]) -> list[bytes]:
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words = split.flatten().dictionary_encode()
        if not len(words):
            return [b""] * len(texts)
        made = self.word_ids(words.dictionary).take(words.indices)
        ends = np.frombuffer(made.buffers()[1], np.int32)[split.offsets.to_numpy()].tolist()
        data = memoryview(made.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    """One per Python process."""
    return WordTokenizer(tokenizer_file)


def tokenized_pieces(
    docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE, end_id: int = END_ID, text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document, in place of its text.

    A document is its ids followed by ``end_id``; only one longer than
    ``length`` is cut, into full pieces and a last shorter one. Adds piece
    (from 0), start, length and ids (unsigned 32-bit little-endian binary).
    Null and empty texts are ``end_id`` alone. Other columns pass through.
    """

    def run(texts: list[str]) -> dict:
        tokenizer, end = word_tokenizer(tokenizer_file), np.array([end_id], "<u4").tobytes()
        out = []
        for ids in tokenizer.ids(texts):
            ids += end
            out.append([
                {"piece": k, "start": k * length, "length": len(part) // 4, "ids": part}
                for k in range(-(-len(ids) // (4 * length)))
                for part in [ids[4 * length * k : 4 * length * (k + 1)]]
            ])
        return {"pieces": pa.array(out, PIECES)}

    schema = "pieces array<struct<piece:int,start:bigint,length:bigint,ids:binary>>"
    made = map_texts(docs, text_col, schema, run, SLICE)
    rest = [c for c in made.columns if c not in ("pieces", "piece", "start", "length", "ids")]
    return made.select(*rest, F.inline("pieces"))


class Capacities:
    """Segment tree over remaining capacities: finds the tightest open one."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.any = bytearray(2 * self.size)

    def mark(self, capacity: int, is_open: bool) -> None:
        i = capacity + self.size
        self.any[i] = is_open
        while i > 1:
            i //= 2
            self.any[i] = self.any[2 * i] | self.any[2 * i + 1]

    def tightest(self, need: int) -> int | None:
        """The smallest open capacity of at least ``need``."""
        i = need + self.size
        if self.any[i]:
            return need
        while i > 1:
            if i % 2 == 0 and self.any[i + 1]:
                i += 1
                while i < self.size:
                    i = 2 * i if self.any[2 * i] else 2 * i + 1
                return i - self.size
            i //= 2
        return None


def best_fit_plan(counts: dict[int, int], length: int = SEQUENCE) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over piece lengths and how often each occurs.

    Gives rows (length, first, last, each, sequence, offset): pieces of that
    length numbered first to last go, ``each`` to a sequence, into sequences
    numbered from ``sequence`` on, from ``offset``. Equal sequences are placed
    together, which gives the same packing as one piece at a time, in work
    that depends on the number of lengths and not of pieces.
    """
    plan, sequences = [], 0
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)
    tree = Capacities(length)
    for size in sorted(counts, reverse=True):
        done, total = 0, counts[size]
        while done < total:
            room, left = tree.tightest(size), total - done
            if room is None:
                room, first, n = length, sequences, max(1, left // (length // size))
                sequences += n
            else:
                first, n = groups[room].pop()
            each = min(room // size, left)
            used = min(n, left // each)
            if used < n:
                groups[room].append((first + used, n - used))
            if room < length:
                tree.mark(room, bool(groups[room]))
            placed = each * used
            plan.append((size, done, done + placed - 1, each, first, length - room))
            done += placed
            if rest := room - each * size:
                groups[rest].append((first, used))
                tree.mark(rest, True)
    return plan


def pack(pieces: DataFrame, length: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces by best-fit decreasing.

    ``pieces`` (with a column ``length`` of 1 to ``length``) is read twice and
    must give the same rows each time. Only the number of pieces of each
    length reaches the driver, at most ``length`` rows. Pieces are numbered
    within a length in parts dealt out by a hash, so a very common length is
    no single task's work. No pieces give no rows.
    """
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row = F.xxhash64(*[f"`{c}`" for c in pieces.columns])
    dealt = pieces.withColumn("__row", row).withColumn("__part", F.pmod("__row", F.lit(parts)))
    sizes = dealt.groupBy("length", "__part").agg(F.count("*").alias("__n"))
    before = Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        best_fit_plan(counts, length),
        "length bigint, __first bigint, __last bigint, __each bigint, __sequence bigint, __offset bigint",
    )
    within = F.row_number().over(Window.partitionBy("length", "__part").orderBy("__row"))
    ranked = dealt.withColumn("__k", within - 1).join(offsets, ["length", "__part"]).withColumn(
        "__k", F.col("__k") + F.col("__before"))
    placed = ranked.join(plan, "length").where("__k between __first and __last")
    return placed.select(
        *[f"`{c}`" for c in pieces.columns],
        F.expr("__sequence + (__k - __first) div __each").alias("sequence_id"),
        F.expr("__offset + (__k - __first) % __each * length").alias("offset"),
    )


def packed_documents(
    docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE, end_id: int = END_ID, text_col: str = "text"
) -> DataFrame:
    """Tokenise and pack whole documents; see the two steps for the columns."""
    return pack(written(tokenized_pieces(docs, tokenizer_file, length, end_id, text_col), "pieces"), length)
