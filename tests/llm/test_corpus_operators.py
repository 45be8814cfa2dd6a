"""Operators that compare documents or learn from labels."""

import hashlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from pitlane.llm import quality, simhash, suffix_dedup, toxicity

RNG = np.random.default_rng(5)
WORDS = ["".join(RNG.choice(list("abcdefghijklmnoprstu"), 6)) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS, n))


def frame(spark, texts, **more):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string")


def test_near_duplicates_equal_brute_force(spark):
    base = prose(300).split()
    texts = [None, "", "  ", prose(2), prose(200)] + [" ".join([*base[:i], "x", *base[i + 1 :]]) for i in range(0, 300, 4)]
    texts += texts[5:9] + [t.upper() for t in texts[9:12]]
    prints = [simhash.fingerprint(t or "", 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    assert got == {i: (prints[i], group[i]) for i in range(len(texts))}
    assert len(set(group)) > 4 and simhash.near_duplicates(frame(spark, texts).limit(0)).count() == 0


def test_one_document_of_each_group_stays_without_unique_ids(spark):
    a, b, c, d = (prose(200) for _ in range(4))
    docs = spark.createDataFrame([(None, a), (None, b), (None, b), (1, c), (1, d), (2, d)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, a), (0, b), (1, c), (1, d)])


CLASHES = {c: f"my {c}" for c in ("quality", "kept", "fingerprint", "n_removed", "component", "__text_view")}


def test_stages_remove_planted_passages_and_pass_columns_through(spark, tmp_path):
    shared = [prose(55) for _ in range(5)]
    texts = [f"{prose(80)} {shared[i % 5]} {prose(80)}" for i in range(20)] + [prose(200) for _ in range(10)]
    docs = spark.createDataFrame([(i, t, *CLASHES.values()) for i, t in enumerate(texts)],
                                 ", ".join(["doc_id long", "text string", *(f"`{c}` string" for c in CLASHES)]))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    stages = (corpus_pipeline.keep_good, corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages)
    for stage in stages:
        rows = {r.doc_id: r for r in stage(spark, docs, str(tmp_path)).collect()}
        # Without labels every text stays, and none is a near copy.
        assert len(rows) == 30 and all(r[c] == v for r in rows.values() for c, v in CLASHES.items())
    size = corpus_pipeline.PASSAGE_BYTES
    seen = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    for i, text in enumerate(texts):
        gone = {k for at in range(len(text) - size + 1) if seen[text[at : at + size]] > 1 for k in range(at, at + size)}
        assert rows[i].text == "".join(c for k, c in enumerate(text) if k not in gone)
        assert shared[i % 5] not in rows[i].text and bool(gone) == (i < 20)


def test_a_chain_of_links_is_one_component(spark):
    from pitlane.llm.components import components

    edges = spark.createDataFrame([(i + 1, i) for i in range(100, 140)] + [(7, 3), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, 3: 3, 7: 3}


def test_repeated_passages_equal_brute_force(spark):
    shared, own = prose(90), prose(60)
    texts = [None, "", shared[:399], prose(100) + shared + prose(80), shared + prose(50), "é" + prose(9) + shared[50:] + "ü",
             own + own, own[:399], "ab" * 500, prose(200), prose(200)]
    texts += [texts[-1], prose(10) + texts[-2][3:420], prose(10) + texts[-2][25:800]]
    # Runs of one short phrase, of several lengths, between other words.
    texts += [prose(n) + " over and" * (40 + n) + prose(20) for n in (0, 3, 9, 30)] + ["x" * 399, "x" * 400 + prose(5), "y" * 401]
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + 400] for b in raw for i in range(len(b) - 399))
    for row in suffix_dedup.without_repeats(frame(spark, texts)).collect():
        b = raw[row.doc_id]
        gone = {k for i in range(len(b) - 399) if seen[b[i : i + 400]] > 1 for k in range(i, i + 400)}
        runs = sum(k - 1 not in gone for k in gone)
        kept = bytes(c for k, c in enumerate(b) if k not in gone)
        assert (row.n_bytes, row.n_removed, row.n_spans, row.key) == (len(b), len(gone), runs, "clash")
        assert hashlib.sha256(row.kept).digest() == hashlib.sha256(kept).digest()
    assert suffix_dedup.without_repeats(frame(spark, texts).limit(0)).count() == 0


def test_merge_of_front_coded_runs_is_sorted():
    runs, all_of = [], []
    for _ in range(7):
        suffixes = sorted(bytes(RNG.choice(list(b"ab"), RNG.integers(0, 12)).tolist()) for _ in range(RNG.integers(0, 40)))
        shared = [suffix_dedup._common(a, b) for a, b in zip([b"", *suffixes], suffixes)]
        runs.append((shared, [s[n:] for n, s in zip(shared, suffixes)]))
        all_of.append(suffixes)
    merged = [(all_of[r][i], same) for r, i, same in suffix_dedup.merge_runs(runs)]
    assert [s for s, _ in merged] == sorted(s for x in all_of for s in x)
    assert all(n == suffix_dedup._common(a[0], b) for a, (b, n) in zip(merged, merged[1:]))


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: every fourth holds rude words, every third is mostly symbols."""
    texts = [
        prose(60) + (" you numbskull dimwit" * (1 + i % 5) if i % 4 == 0 else "") + (" ### $$$ |" * 40 if i % 3 == 0 else "")
        for i in range(2000)
    ]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 5}") for i, t in enumerate(texts)] + [(None, None, None, None), (2000, "", "en", "s1")],
                                 "doc_id long, text string, lang string, source string")
    known = [(i, int(i % 3 != 0), int(i % 4 == 0)) for i in range(1600)]
    return docs, spark.createDataFrame([*known, (1, None, None), known[2], (None, 1, 0)], "doc_id long, quality int, toxic int")


def test_severity_finds_held_out_toxic_texts(labelled):
    docs, labels = labelled
    rows = toxicity.severities(docs, toxicity.train(docs, labels)).collect()
    held = [r for r in rows if r.doc_id is not None and 1600 <= r.doc_id < 2000]
    assert np.mean([r.toxic == (r.doc_id % 4 == 0) for r in held]) > 0.98
    rude = [np.mean([r.severity for r in held if r.doc_id % 4 == 0 and r.doc_id % 5 in k]) for k in ((0, 1), (3, 4))]
    assert rude[0] > 1 and not any(r.toxic for r in rows if r.doc_id in (None, 2000)) and len(rows) == 2002


def test_quality_keeps_held_out_good_texts(labelled):
    docs, labels = labelled
    rows = quality.scored(docs, quality.train(docs, labels)).collect()
    held = [r for r in rows if r.doc_id is not None and 1600 <= r.doc_id < 2000]
    assert np.mean([r.kept == (r.doc_id % 3 != 0) for r in held]) > 0.98
    assert not any(r.kept for r in rows if r.doc_id in (None, 2000)) and len(rows) == 2002
