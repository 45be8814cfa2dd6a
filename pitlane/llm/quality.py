"""Document quality by co-training on two views: the text and its metadata."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.batches import bounded_sample, map_texts, parts, slices, written

LABELLED_ROWS = 4_000
#: Texts unpacked at a time.
BATCH = 500
#: Bytes of a text whose classes are counted at a time.
BLOCK = 100_000
#: Length of the text view.
TEXT_SIZE = 517
ROUNDS, SURE, ADDED = 3, 0.97, 200
SOURCES, LANGUAGES, SIZES = 64, 16, 24


def _classes() -> bytes:
    """Eight classes of bytes: lower and upper case, digits, space, line end, stops, symbols, others."""
    table = bytearray([6] * 128 + [7] * 128)
    for k, chars in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".,;:'?")):
        for c in chars:
            table[ord(c)] = k
    return bytes(table)


CLASSES = _classes()


def text_view(text: str) -> np.ndarray:
    """How often classes of characters follow each other, and how words repeat."""
    raw = text.encode()
    classes, triples = np.frombuffer(raw.translate(CLASSES), np.uint8), np.zeros(512)
    for at in range(0, len(raw) - 2, BLOCK):  # the numbers take many times the room of the text
        kinds = classes[at : at + BLOCK + 2].astype(np.int64)
        triples += np.bincount(kinds[:-2] * 64 + kinds[1:-1] * 8 + kinds[2:], minlength=512)
    words = raw.split()
    n = max(1, len(words))
    twice = sum(a == b for a, b in zip(words, words[1:]))
    more = [len(set(words)) / n, twice / n, np.log1p(n) / 10, len(raw) / n / 50 if n > 1 else 1.0, float(not words)]
    return np.concatenate((np.sqrt(triples / max(1, len(raw))), more)).astype(np.float32)


def with_metadata_view(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the metadata view: buckets of source, language and size."""

    def bucket(column: str, size: int) -> Column:
        value = F.col(column).cast("string") if column in docs.columns else F.lit("")
        return F.pmod(F.xxhash64(F.coalesce(value, F.lit(""))), F.lit(size)).cast("int")

    size = F.least(F.floor(F.log2(F.length(F.coalesce(text_col, F.lit(""))) + 1)), F.lit(SIZES - 1)).cast("int")
    return docs.withColumn("__view", F.array(
        bucket("source", SOURCES), bucket("lang", LANGUAGES) + SOURCES, size + SOURCES + LANGUAGES))


@dataclass
class View:
    """Logistic regression on one view, with calibrated log odds."""

    weights: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def odds(self, x: np.ndarray) -> np.ndarray:
        return self.scale * (x @ self.weights[:-1] + self.weights[-1]) + self.shift


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_view(x: np.ndarray, y: np.ndarray, held_x: np.ndarray, held_y: np.ndarray, penalty: float = 0.1) -> View:
    """Newton steps for the weights, then for scale and shift on held-out rows."""
    return View(_logistic(x, y, penalty), *_logistic((held_x @ (w := _logistic(x, y, penalty))[:-1] + w[-1])[:, None], held_y, 0.1))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 12) -> np.ndarray:
    x = np.column_stack((x, np.ones(len(x)))).astype(np.float64)
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    for _ in range(steps):
        p = _sigmoid(x @ w)
        w -= np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + ridge, x.T @ (p - y) + ridge @ w)
    return w


@dataclass
class Quality:
    text: View
    metadata: View
    prior: float


def co_train(views: list[np.ndarray], y: np.ndarray, others: list[np.ndarray]) -> Quality:
    """Let each view teach the other on documents without a label.

    Every round fits both views, calibrates them on a held-out third of the
    labelled rows, and gives the labels a view is surest of to the other
    view's training rows, at most ``ADDED`` of each kind. A view that is sure
    of nothing teaches nothing. Without labels of both kinds there is nothing
    to learn: the model then gives every document one half.
    """
    if not 0 < y.sum() < len(y):
        return Quality(*[View(np.zeros(v.shape[1] + 1)) for v in views], 0.0)
    held = np.random.default_rng(0).random(len(y)) < 1 / 3
    rows = [(v[~held], y[~held].astype(float)) for v in views]
    for turn in range(ROUNDS + 1):
        fitted = [fit_view(x, t, v[held], y[held]) for (x, t), v in zip(rows, views)]
        if turn == ROUNDS:
            break
        for teacher, pupil in ((0, 1), (1, 0)):
            p = _sigmoid(fitted[teacher].odds(others[teacher]))
            order = np.argsort(p)
            good, bad = order[::-1][:ADDED], order[:ADDED]
            sure = np.concatenate((good[p[good] > SURE], bad[p[bad] < 1 - SURE]))
            x, t = rows[pupil]
            rows[pupil] = np.concatenate((x, others[pupil][sure])), np.concatenate((t, (p[sure] > 0.5).astype(float)))
            others = [np.delete(o, sure, axis=0) for o in others]
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    return Quality(*fitted, float(np.log(share / (1 - share))))


def _features(places: pa.ListArray) -> np.ndarray:
    """The metadata view as one column per bucket."""
    at = places.flatten().to_numpy().reshape(-1, 3)
    out = np.zeros((len(at), SOURCES + LANGUAGES + SIZES), np.float32)
    out[np.arange(len(at))[:, None], at] = 1
    return out


def _views(rows: pa.Table) -> list[np.ndarray]:
    text = rows["__text_view"].combine_chunks().flatten().to_numpy().reshape(-1, TEXT_SIZE)
    return [text, _features(rows["__view"].combine_chunks())]


def surest(docs: DataFrame, model: Quality, n: int) -> pa.Table:
    """The ``n`` documents that each view is surest are good, and as many it is surest are bad.

    All documents are scored. A task passes on only its own surest ones, so
    what reaches the driver does not grow with the corpus.
    """
    schema = "doc_id string, __view array<int>, __text_view array<float>, side int, odds double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.Table] = [None] * 4
        for batch in parts(batches, BATCH):
            for lo, hi in slices(texts := [t or "" for t in batch["text"].to_pylist()]):
                view = np.array([text_view(t) for t in texts[lo:hi]])
                places = batch["__view"].slice(lo, hi - lo)
                odds = (model.text.odds(view), model.metadata.odds(_features(places)))
                for side in range(4):
                    score = odds[side // 2] * (1 if side % 2 else -1)
                    top = np.argsort(-score, kind="stable")[:n]
                    made = pa.table({
                        "doc_id": batch["doc_id"].slice(lo, hi - lo).take(pa.array(top)), "__view": places.take(pa.array(top)),
                        "__text_view": pa.array(list(view[top]), pa.list_(pa.float32())),
                        "side": pa.array([side] * len(top), pa.int32()), "odds": pa.array(score[top], pa.float64())})
                    both = made if kept[side] is None else pa.concat_tables([kept[side], made])
                    kept[side] = both.sort_by([("odds", "descending"), ("doc_id", "ascending")]).slice(0, n)
        for table in kept:
            if table is not None:
                yield from table.combine_chunks().to_batches()

    rows = with_metadata_view(docs).select(F.col("doc_id").cast("string").alias("doc_id"), "__view", "text")
    found = written(rows.mapInArrow(run, schema), "surest")
    tops = [found.where(F.col("side") == side).orderBy(F.desc("odds"), "doc_id").limit(n).toArrow() for side in range(4)]
    return pa.concat_tables(tops)


def train(docs: DataFrame, labels: DataFrame) -> Quality:
    """Fit on at most 4,000 labelled documents, then co-train on the surest of all others.

    Views fitted on the labels alone choose, from the whole corpus, the
    documents that they can teach each other. Labels that are missing, null
    or all alike give a model that keeps every document with words.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = with_metadata_view(docs.join(F.broadcast(bounded_sample(known, LABELLED_ROWS)), "doc_id"))
    rows = map_texts(rows.select("doc_id", "quality", "__view", "text"), "text", "__text_view array<float>", lambda texts: {
        "__text_view": pa.array([text_view(t) for t in texts], pa.list_(pa.float32()))})
    made = rows.limit(LABELLED_ROWS).toArrow().sort_by([("doc_id", "ascending")])
    views, y = _views(made), made["quality"].to_numpy() == 1
    first = co_train(views, y, [v[:0] for v in views])
    if not 0 < y.sum() < len(y):
        return first
    pool = surest(docs, first, ADDED * ROUNDS)
    _, once = np.unique(pool["doc_id"].to_numpy(zero_copy_only=False).astype(str), return_index=True)
    pool = pool.take(pa.array(once))
    labelled = docs.sparkSession.createDataFrame(pool.select(["doc_id"])).join(
        known.select(F.col("doc_id").cast("string").alias("doc_id")), "doc_id", "left_semi").toArrow()["doc_id"]
    return co_train(views, y, _views(pool.filter(pc.invert(pc.is_in(pool["doc_id"], value_set=labelled.combine_chunks())))))


def scored(docs: DataFrame, model: Quality, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """Add quality (probability of good) and kept (at least one half).

    The views' calibrated log odds add up, less the prior they share. Null
    and empty texts have quality 0. Repeated rows stay;
    other columns pass through. The text goes unless ``keep_text``.
    """
    view = model.metadata
    weights = F.lit([float(w) for w in view.weights[:-1]])
    metadata = F.aggregate("__view", F.lit(float(view.weights[-1])), lambda s, i: s + F.get(weights, i))

    def odds_of(texts: list[str]) -> dict:
        odds = model.text.odds(np.array([text_view(t) for t in texts]))
        return {"__odds": np.where([not t or t.isspace() for t in texts], -1000.0, odds)}

    viewed = with_metadata_view(docs, text_col)
    made = map_texts(viewed, text_col, "__odds double", odds_of, keep_text=keep_text, rows=BATCH)
    odds = F.col("__odds") + metadata * view.scale + view.shift - model.prior
    out = made.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("kept", F.col("quality") >= 0.5)
    return out.drop("__odds", "__view")
