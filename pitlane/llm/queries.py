"""Corpus jobs: each applies one operator to a whole table of a folder.

The jobs return ids, counts and digests, which are small enough to compare
between runs; the operators themselves return the texts, ids and spans.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm import bpe, filter_audit, packing, quality, ranked_search, repetition, secret_scan, simhash, suffix_dedup, toxicity, warc
from pitlane.llm.batches import written
from pitlane.operators.tables import new_run_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document by 3-word SimHash within 2 bits."""
    found = simhash.near_duplicates(_documents(spark, folder), shingle=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))).drop("component")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 4,096 tokens."""
    pieces = packing.tokenized_pieces(_documents(spark, folder), _tokenizer("word_bpe_49k.json"))
    digests = written(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.pack(digests)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document's byte-level BPE ids and of their decoding."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    decoded = bpe.decode(bpe.encode(_documents(spark, folder), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that recur."""
    left = suffix_dedup.without_repeats(_documents(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document and whether it passes the rules."""
    return repetition.repetition_rules(_documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = _documents(spark, folder)
    return toxicity.severities(docs, toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good, and whether to keep it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source")
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.scored(docs, model).select("doc_id", "quality", "kept")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = _documents(spark, folder)
    found = secret_scan.scan(docs, secret_scan.train(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(findings: Column | str) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    base = F.filter("findings", lambda f: f["kind"] != "model")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed("findings").alias("spans"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """How five filters on documents overlap, per language and in every order.

    A: under 100 words. B: under 80 % of the words distinct. C: over 10 % of
    the characters capitals. D: any of #$%&*|. E: the text of an earlier
    document. Labels tell what good and toxic documents each filter removes.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    measured = filter_audit.text_measures(docs)
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    checked = measured.join(labels, "doc_id", "left").select(
        "doc_id", "digest", "part",
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
        (F.col("n_words") < 100).alias("A"),
        (100 * F.col("n_distinct_words") < 80 * F.col("n_words")).alias("B"),
        (100 * F.col("n_capitals") > 10 * F.col("n_code_points")).alias("C"),
        (F.col("n_symbols") > 0).alias("D"))
    counts = filter_audit.failure_counts(checked, list("ABCD"), ["part", "good", "toxic"], "E", "digest", "doc_id")
    audit = filter_audit.interactions(counts, list("ABCDE"), "part", ["good", "toxic"])
    return audit.withColumnRenamed("order", "filter_order")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC, read the archives back and list their captures."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    path = new_run_dir(spark, "archives")
    warc.write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return warc.capture_index(warc.read_captures(spark, path)).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "url_key", "part", "place")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
