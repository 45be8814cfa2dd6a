"""SimHash near-duplicate groups by ball hashing that meets in the middle."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.llm.batches import map_texts, written
from pitlane.llm.components import components

BLOCK = 32_768


def fingerprint(text: str, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 without words.

    Words are separated by ASCII white space, A-Z count as a-z, and repeated
    shingles count as often as they occur. A bit is set if more than half of
    the shingles' hashes have it.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:n].tolist()
    ends = ends[-n:].tolist()
    counts, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for lo in range(0, n, BLOCK):
        spans = zip(starts[lo : lo + BLOCK], ends[lo : lo + BLOCK])
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """Add the text's ``fingerprint`` (bigint); null reads as empty. The text goes unless ``keep_text``."""
    return map_texts(
        docs, text_col, "fingerprint bigint",
        lambda texts: {"fingerprint": np.array([fingerprint(t, shingle) for t in texts], np.int64)},
        keep_text=keep_text,
    )


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) that connect all fingerprints at most ``max_bits`` apart.

    Every distinct fingerprint emits all its variants within half the
    distance. Two fingerprints within the distance share a variant, and all
    that share one lie within the distance of each other; so linking each to
    the smallest around a variant loses no connection and makes no pairs. At
    most one fingerprint per variant of a variant can meet, so groups are
    bounded however many documents share a fingerprint.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: each side covers half of it")
    masks = [sum(1 << b for b in bits) for k in range(max_bits // 2 + 1) for bits in combinations(range(64), k)]
    signed = F.array(*[F.lit(m - (m >> 63 << 64)) for m in masks])
    emitted = prints.select(F.col("fingerprint").alias("a")).distinct().select(
        "a", F.explode(signed).alias("mask")
    ).select("a", F.col("a").bitwiseXOR(F.col("mask")).alias("variant"))
    least = F.min("a").over(Window.partitionBy("variant"))
    pairs = emitted.select("a", least.alias("b")).where("a <> b").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, fingerprint, component, component_id) for every row of ``docs``.

    Rows whose fingerprints are connected by steps of at most ``max_bits``
    bits share a ``component``: the smallest fingerprint among them.
    ``component_id`` is their smallest id; where ids are null or repeat,
    several components can have the same one. Rows without words share
    fingerprint 0 and are linked like any other. A null id stays null and is
    a component's id only if the component has no other. Repeated rows stay.
    An empty table gives an empty result; columns other than id and text are
    ignored.
    """
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    prints = written(fingerprints(keyed, shingle), "fingerprints")
    joined = components(links(prints, max_bits))
    known = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).join(
        joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = known.groupBy("component").agg(F.min("least").alias("component_id"))
    of_print = known.join(smallest, "component").select("fingerprint", "component", "component_id")
    return prints.join(of_print, "fingerprint").select(
        F.col("doc_id").alias(id_col), "fingerprint", "component", "component_id"
    )
