"""Text measures and filter interactions against brute force."""

import random
import re
from itertools import permutations

import pytest

from pitlane.llm import filter_audit
from pitlane.llm.queries import filter_interactions

MEASURES = ["n_words", "n_distinct_words", "n_capitals", "n_code_points", "n_symbols"]
NUMBERS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def measured(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text)))


def made_up_texts() -> list[str]:
    """Words of 8, 64 and more bytes, controls, other scripts, and random mixtures."""
    rng = random.Random(1)
    long = "a" * 200
    odd = ["", " \n", "a", f"{long} {long} {long[1:]}b b", "é É\x85漢字 漢字 #", "x\0 \0 \0\0 \0", f"{'b' * 64} {'b' * 64} {'b' * 8} {'b' * 9}"]
    return odd + ["".join(rng.choice("ab cé#\n\x1cA") for _ in range(rng.randrange(300))) for _ in range(300)]


def test_measures_equal_counting_with_patterns():
    texts = made_up_texts()
    found = filter_audit.measure(texts)
    assert list(zip(*[found[m].tolist() for m in MEASURES])) == [measured(t) for t in texts]


def test_measures_of_odd_rows(spark):
    rows = [(1, None, "x"), (1, None, "x"), (None, "A b b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    found = sorted(tuple(r) for r in filter_audit.text_measures(docs.drop("n_words")).collect() if r.doc_id)
    assert found == [(1, 0, 0, 0, 0, 0)] * 2
    assert filter_audit.text_measures(docs).where("doc_id is null").select("n_words").first()[0] == 3
    assert filter_audit.text_measures(docs.limit(0)).count() == 0


def brute_force(docs: list[tuple], labels: dict) -> dict:
    """The audit by its definition: every order applied to every document in turn."""
    earliest = {}
    for doc_id, text, _ in docs:
        earliest[text or ""] = min(doc_id, earliest.get(text or "", doc_id))
    found = {}
    for doc_id, text, part in docs:
        n, distinct, capitals, chars, symbols = measured(text or "")
        fails = {"A": n < 100, "B": 100 * distinct < 80 * n, "C": 100 * capitals > 10 * chars, "D": symbols > 0,
                 "E": earliest[text or ""] < doc_id}
        quality, toxic = labels.get(doc_id, (None, None))
        for order in map("".join, permutations("ABCDE")):
            removed = False
            for step, name in enumerate(order, 1):
                row = found.setdefault((part or "", order, step), dict.fromkeys(NUMBERS, 0))
                here = fails[name] and not removed
                row["redundant"] += fails[name] and removed
                removed |= here
                row["kept"] += not removed
                row["removed"] += here
                row["unique_fails"] += fails[name] and sum(fails.values()) == 1
                row["good_lost"] += here and quality == 1
                row["toxic_lost"] += here and toxic == 1
    shapley = {}
    for (part, order, step), row in found.items():
        shapley[part, order[step - 1]] = shapley.get((part, order[step - 1]), 0) + row["removed"]
    return {k: [*list(row.values())[:-1], shapley[k[0], k[1][k[2] - 1]]] for k, row in found.items()}


@pytest.fixture
def folder(spark, tmp_path):
    """Documents that fail every mixture of the filters, with copies across languages."""
    rng = random.Random(2)
    texts = [None, "", "", "same words " * 60] + [
        " ".join(rng.choice(["Ab", "c#", "ABC"]) + (str(i) if rng.random() < 0.9 else "") for i in range(rng.choice([50, 150])))
        for _ in range(25)]
    docs = [(i, t, rng.choice(["en", "fr", None])) for i, t in enumerate(texts + texts[:12] + texts[:5])]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(docs), 2)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path), docs, {i: (q, t) for i, q, t in labels}


def test_interactions_equal_applying_every_order(spark, folder):
    path, docs, labels = folder
    rows = filter_interactions(spark, path).collect()
    assert {(r.part, r.filter_order, r.step): [r[n] for n in NUMBERS] for r in rows} == brute_force(docs, labels)


def test_copies_without_an_id_and_under_one_id(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (None, "a"), (None, "b"), (None, "b")]
    checked = spark.createDataFrame(rows, "doc_id long, digest string").selectExpr("*", "null as short", "'x' as part")
    counts = filter_audit.failure_counts(
        checked.withColumn("short", checked.short.cast("boolean")), ["short"], ["part"], "copy", "digest", "doc_id")
    assert {r.copy: r.n for r in counts.collect()} == {False: 4, True: 2}
