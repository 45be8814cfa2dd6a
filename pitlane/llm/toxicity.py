"""Severity of toxic language by cumulative-link ordinal regression."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.batches import bounded_sample, map_texts

SAMPLE_ROWS = 4_000
GRADES = 4
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def features(text: str) -> Counter:
    """Counts of a text's words and of their beginnings, which inflection leaves."""
    words = Counter(text.lower().encode().translate(LETTERS).split())
    for word, n in list(words.items()):
        for size in (4, 5):
            if len(word) > size:
                words[word[:size] + b"*"] += n
    return words


@dataclass
class Severity:
    """Word weights shared by all ordered thresholds between grades."""

    weights: dict[bytes, float]
    thresholds: np.ndarray

    def above(self, text: str) -> np.ndarray:
        """Probability that the text's grade is over 0, over 1, ..."""
        words = set(text.lower().encode().translate(LETTERS).split())
        words |= {w[:size] + b"*" for size in (4, 5) for w in words if len(w) > size}
        found = words & self.weights.keys()
        return _sigmoid(sum(self.weights[w] for w in sorted(found)) - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def grade(counts: list[Counter], toxic: np.ndarray) -> np.ndarray:
    """Severity grades for texts of which only toxic or not is known.

    0 is clean. Toxic texts are graded 1 to 3 by how many words and word
    beginnings they hold that are at least ten times as common in toxic texts as in clean ones.
    """
    in_toxic, in_clean = Counter(), Counter()
    for c, t in zip(counts, toxic):
        (in_toxic if t else in_clean).update(c.keys())
    n_toxic, n_clean = max(1, toxic.sum()), max(1, (~toxic).sum())
    telling = {w for w, k in in_toxic.items() if k >= 10 and k / n_toxic > 10 * (in_clean[w] + 1) / n_clean}
    hits = np.array([sum(c[w] for w in telling & c.keys()) for c in counts])
    cuts = np.quantile(hits[toxic], [1 / 3, 2 / 3]) if toxic.any() else [0, 0]
    return np.where(toxic, 1 + (hits > cuts[0]) + (hits > cuts[1]), 0)


def fit(counts: list[Counter], grades: np.ndarray, steps: int = 400, sparsity: float = 1e-3) -> Severity:
    """Fit weights and thresholds by proximal gradient steps.

    A feature counts if at least five texts have it and its share differs
    between toxic and clean texts by more than chance allows. The penalty on absolute
    weights leaves only those that tell grades apart.
    """
    bad, n = grades > 0, len(counts)
    common, in_bad = Counter(w for c in counts for w in c), Counter(w for c, b in zip(counts, bad) if b for w in c)

    def telling(w: bytes, k: int) -> bool:
        gap = in_bad[w] / max(1, bad.sum()) - (k - in_bad[w]) / max(1, n - bad.sum())
        noise = k / n * (1 - k / n) * n / max(1, bad.sum() * (n - bad.sum()))
        return k >= 5 and gap * gap > 12 * noise

    vocabulary = {w: i for i, w in enumerate(sorted(w for w, k in common.items() if telling(w, k)))}
    sizes = [len(c.keys() & vocabulary.keys()) for c in counts]
    column = np.array([vocabulary[w] for c in counts for w in sorted(c.keys() & vocabulary.keys())], np.int64)
    row = np.repeat(np.arange(len(counts)), sizes)
    w, theta = np.zeros(len(vocabulary)), np.arange(1.0, GRADES)
    over = grades[:, None] > np.arange(GRADES - 1)
    share = np.bincount(grades, minlength=GRADES)[grades]
    importance = 1 / share / len(np.unique(grades))
    square = np.full(len(w), 1e-8)
    for _ in range(steps):
        score = np.bincount(row, w[column], len(counts))
        miss = (_sigmoid(score[:, None] - theta) - over) * importance[:, None]
        slope = np.bincount(column, miss.sum(axis=1)[row], len(w))
        square += slope**2
        rate = 0.5 / np.sqrt(square)
        w = w - rate * slope
        w = np.sign(w) * np.maximum(np.abs(w) - rate * sparsity, 0)
        theta = np.sort(theta + 2.0 * miss.sum(axis=0))
    return Severity({word: w[i] for word, i in vocabulary.items() if w[i]}, theta)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Severity:
    """Fit on at most ``sample_rows`` labelled documents, half of them toxic."""
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    half = sample_rows // 2
    chosen = bounded_sample(known.where("toxic = 1"), half).unionByName(bounded_sample(known.where("toxic = 0"), half))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").limit(sample_rows).collect()
    rows = sorted(rows, key=lambda r: (r.doc_id, r.text or ""))
    shared: dict[bytes, bytes] = {}
    counts = [Counter({shared.setdefault(w, w): n for w, n in features(r.text or "").items()}) for r in rows]
    return fit(counts, grade(counts, np.array([r.toxic == 1 for r in rows], bool)))


def severities(docs: DataFrame, model: Severity, text_col: str = "text") -> DataFrame:
    """Replace the text by severity (0 to 3, expected grade) and toxic.

    ``toxic`` is true where a grade over 0 is more likely than not. Null and
    empty texts have no words and score by the thresholds alone, which is
    clean. Repeated rows stay; other columns pass through.
    """

    def run(texts: list[str]) -> dict:
        above = np.array([model.above(t) for t in texts])
        return {"severity": above.sum(axis=1), "toxic": above[:, 0] > 0.5}

    return map_texts(docs, text_col, "severity double, toxic boolean", run)
