"""Prepare a training corpus: from raw documents to packed token sequences.

Each stage takes what the one before it kept and has the columns of
``documents`` (the last returns packed pieces instead). ``n_chars`` follows
the text where a stage changes it. Extra columns pass through.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm import packing, quality, secret_scan, simhash, suffix_dedup
from pitlane.llm.batches import written


#: Repeated passages from this length on are removed: about 50 words.
PASSAGE_BYTES = 250


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """The text and the used columns; all others wait in ``__row``, where no stage's own columns clash with them."""
    return docs.select(
        "text", *[c for c in used if c in docs.columns], F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("__row"))


def _unpacked(rows: DataFrame, docs: DataFrame, text: Column | str = "text") -> DataFrame:
    """Rows in the columns of ``docs``, in their order."""
    text = F.col(text) if isinstance(text, str) else text
    return rows.select(*[text.alias(c) if c == "text" else F.col("__row")[c].alias(c) for c in docs.columns])


def _resized(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier takes for bad ones."""
    rows = _packed(docs, "doc_id", "source", "lang")
    model = quality.train(rows, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _unpacked(quality.scored(rows, model, keep_text=True).where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the smallest doc_id.

    Documents without an id count as having the smallest one. Of repeated
    rows one stays.
    """
    key = F.coalesce("doc_id", F.lit(-(2**63)))
    groups = simhash.near_duplicates(docs, shingle=3, max_bits=2)
    rows = _packed(docs, "doc_id")
    chosen = groups.withColumn("__key", key).groupBy("component").agg(
        F.min(F.struct("__key", "fingerprint")).alias("first")).select("first.*")
    marked = simhash.fingerprints(rows, 3, keep_text=True).withColumn("__key", key)
    one = marked.join(chosen, ["__key", "fingerprint"]).dropDuplicates(["__key", "fingerprint"])
    return _unpacked(one, docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of about 50 words or more that recur; drop documents left empty by it."""
    left = suffix_dedup.without_repeats(_packed(docs), length=PASSAGE_BYTES).where("n_removed = 0 or n_removed < n_bytes")
    text = F.when(F.col("n_removed") == 0, F.col("kept").cast("string")).otherwise(suffix_dedup.readable("kept"))
    return _resized(_unpacked(left, docs, text))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return _resized(secret_scan.masked(docs, secret_scan.train(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokenised documents into sequences of 4,096 tokens."""
    return packing.packed_documents(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("secret masking", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
