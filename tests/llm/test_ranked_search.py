"""Ranked search against scoring every document for every item."""

import math
import random
import re

import numpy as np
import pytest

from pitlane.llm import ranked_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(TERM, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k=10):
    """Items and documents by definition, all scores computed."""
    texts = [(doc_id, words(text)) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(w) for _, w in texts), sum(len(w) for _, w in texts)
    out = []
    for item_id, text in items:
        asked, scores = set(words(text)), []
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in w for _, w in texts) + 1))) for t in asked}
        for doc_id, held in texts:
            length = 100 - 90 + 90 * len(held) * n_docs // max(n_terms, 1)
            score = sum(weight[t] * (10**9 * held.count(t) // (1000 * held.count(t) + 8 * length)) for t in asked if t in held)
            scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, i, None if no_id else d, -s) for i, (s, no_id, d) in enumerate(sorted(scores)[:k], 1) if s]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with ties, repeated rows, missing ids and texts, other scripts and controls."""
    rng = random.Random(4)
    made = [" ".join(f"w{int(rng.paretovariate(0.7)) % 400}" for _ in range(rng.choice([3, 30, 300]))) for _ in range(400)]
    rows = [(rng.randrange(10**6), t) for t in made + made[:100]]
    odd = [(None, made[0]), (None, None), (7, None), (8, ""), (9, "--- \n"), (10, "É é Ab_aB漢字\x7fx İ"), (10, "É é Ab_aB漢字\x7fx İ")]
    items = [(i, " ".join(rng.sample(t.split(), 3)).upper()) for i, t in enumerate(made[:20])]
    return rows + odd, [*items, (50, None), (50, "É aB 漢字"), (50, "é X"), (None, "w1 w1 w2"), (60, "unheard of")]


@pytest.mark.parametrize("grid", [64, 16_384])
def test_search_equals_scoring_everything(spark, texts, grid, monkeypatch):
    monkeypatch.setattr(ranked_search, "GRID_DOCUMENTS", grid)
    docs, items = texts
    found = ranked_search.search(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as n", "2 as terms").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(docs, items)


def test_items_in_several_passes_and_empty_tables(spark, texts, monkeypatch):
    monkeypatch.setattr(ranked_search, "PASS_ITEMS", 3)
    docs = spark.createDataFrame(texts[0][:50], "doc_id long, text string")
    items = spark.createDataFrame(texts[1][:7], "item_id long, text string")
    assert sorted(map(tuple, ranked_search.search(docs, items, 3).collect()), key=str) == brute_force(texts[0][:50], texts[1][:7], 3)
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("shape", [(1, 1), (1, 9), (9, 1), (5, 300), (300, 5)])
def test_grid_finds_the_largest_sums(shape):
    rng = np.random.default_rng(5)
    dense = rng.integers(1, 6, shape) * (rng.random(shape) < 0.3)
    dense[0, 0] = 1
    rows, columns = np.nonzero(dense)
    grid = ranked_search.K2Treap(rows, columns, dense[rows, columns], *shape)
    for _ in range(20):
        asked = rng.choice(shape[0], min(3, shape[0]), replace=False)
        weights = rng.integers(1, 4, len(asked))
        sums = weights @ dense[asked]
        order = np.lexsort((np.arange(shape[1]), -sums))[:4]
        order = order[sums[order] > 0]
        found, at = grid.best(asked, weights, 4)
        assert found.tolist() == sums[order].tolist() and at.tolist() == order.tolist()
