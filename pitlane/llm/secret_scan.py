"""Find secrets in texts: fixed patterns, and a small convolutional network."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.batches import map_texts, written

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "model")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=@-]{12,}")
DIGIT = re.compile(r"[0-9]")
BLANKS = re.compile(r" +")
BEFORE, WIDTH, STEP, AFTER = 24, 64, 20, 16
SAMPLE_WINDOWS = 4_000
RECALL, SURE = 0.99, 0.9
MASK = "[SECRET]"

FINDINGS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))


def pattern_findings(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of what the fixed patterns match, in order."""
    found = [(*m.span(), "hex") for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    if "=" in text or ":" in text:
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    return _in_order(found)


def _in_order(found: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[2]), f[1]))


def candidates(text: str) -> list[tuple[int, int]]:
    """Unbroken strings of 12 or more key-like characters with a digit."""
    return [m.span() for m in CANDIDATE.finditer(text) if DIGIT.search(m[0])]


def window(text: str, start: int) -> str:
    """The text around a place: 24 characters before it and 40 from it on."""
    return text[max(0, start - BEFORE) : start].rjust(BEFORE) + text[start : start + WIDTH - BEFORE].ljust(WIDTH - BEFORE)


def places_along(start: int, end: int) -> range:
    """Places whose overlapping windows show a whole candidate and at least 16 characters after it."""
    return range(start, max(start, end + AFTER - (WIDTH - BEFORE)) + STEP, STEP)


def without(text: str, findings: list[tuple[int, int, str]]) -> str:
    """The text with findings blanked out, all places kept."""
    out, at = [], 0
    for start, end, _ in findings:
        if end > at:
            out += [text[at:start], " " * (end - max(at, start))]
            at = end
    return "".join([*out, text[at:]])


def codes(windows: list[str]) -> np.ndarray:
    """Character numbers: printable ASCII apart, all others together."""
    points = np.frombuffer("".join(windows).encode("utf-32-le"), np.uint32).reshape(-1, WIDTH)
    return np.where((points >= 32) & (points < 127), points - 31, 0).astype(np.int64)


@dataclass
class Network:
    """Character embedding, one convolution, maximum over places, one output."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 1.0

    @classmethod
    def fresh(cls, seed: int = 7, size: int = 8, width: int = 5, filters: int = 24) -> Network:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.5, (96, size)), rng.normal(0, 0.2, (width * size, filters)),
                   np.zeros(filters), np.concatenate((rng.normal(0, 0.2, filters), [0.0])))

    def _forward(self, x: np.ndarray) -> tuple:
        size = self.embedding.shape[1]
        width = len(self.filters) // size
        spread = np.stack([x[:, i : x.shape[1] - width + 1 + i] for i in range(width)], axis=2)
        seen = self.embedding[spread].reshape(len(x), -1, width * size)
        active = seen @ self.filters + self.bias
        at = active.argmax(axis=1)
        best = np.maximum(np.take_along_axis(active, at[:, None], 1)[:, 0], 0)
        return spread, seen, at, best, best @ self.output[:-1] + self.output[-1]

    def scores(self, windows: list[str]) -> np.ndarray:
        """Calibrated probability that each window holds a secret."""
        parts = [self._forward(codes(windows[i : i + 512]))[-1] for i in range(0, len(windows), 512)]
        return _sigmoid(self.scale[0] * np.concatenate(parts) + self.scale[1]) if parts else np.zeros(0)

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 600, seed: int = 7) -> None:
        """Adam over batches with as many secrets as others."""
        rng = np.random.default_rng(seed)
        weights = [self.embedding, self.filters, self.bias, self.output]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        yes, no = np.flatnonzero(y), np.flatnonzero(~y)
        for t in range(1, steps + 1):
            pick = np.concatenate((rng.choice(yes, 64), rng.choice(no, 64)))
            spread, seen, at, best, out = self._forward(x[pick])
            miss = (_sigmoid(out) - y[pick]) / len(pick)
            back = miss[:, None] * self.output[:-1] * (best > 0)
            rows = np.arange(len(pick))[:, None]
            patch = seen[rows, at]
            to_seen = back[:, :, None] * self.filters.T
            to_embedding = np.zeros_like(self.embedding)
            np.add.at(to_embedding, spread[rows, at], to_seen.reshape(*spread[rows, at].shape, -1))
            slopes = [to_embedding, np.einsum("nf,nfd->df", back, patch), back.sum(axis=0),
                      np.concatenate((miss @ best, [miss.sum()]))]
            for w, g, a, b in zip(weights, slopes, first, second):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                w -= 0.01 * (a / (1 - 0.9**t)) / (np.sqrt(b / (1 - 0.999**t)) + 1e-8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def calibrated(scores: np.ndarray, y: np.ndarray, steps: int = 500) -> tuple[float, float]:
    """Scale and shift that turn raw scores into log odds on held-out rows."""
    a, b = 1.0, 0.0
    for _ in range(steps):
        miss = _sigmoid(a * scores + b) - y
        a, b = max(1e-3, a - 0.05 * (miss * scores).mean()), b - 0.5 * miss.mean()
    return a, b


def fit_network(windows: list[str], y: np.ndarray, recall: float = RECALL) -> Network | None:
    """Train on two thirds, calibrate on the rest, and set the threshold there.

    The threshold is ``SURE``, or lower if it takes that to find the share
    ``recall`` of the held-out secrets. Without enough findings of
    both kinds there is no network.
    """
    if min(y.sum(), (~y).sum()) < 10:
        return None
    held = np.zeros(len(y), bool)
    held[np.flatnonzero(y)[::3]] = held[np.flatnonzero(~y)[::3]] = True
    x, network = codes(windows), Network.fresh()
    network.fit(x[~held], y[~held])
    network.scale = calibrated(np.concatenate([network._forward(part)[-1] for part in np.array_split(x[held], 16)]), y[held])
    found = network.scores([w for w, h in zip(windows, held) if h])[y[held]]
    network.threshold = min(SURE, float(np.quantile(found, 1 - recall)))
    return network


def starting_windows(n: int = 100, seed: int = 11) -> list[tuple[str, bool]]:
    """Labelled windows that every training set begins with, so that there always is a network.

    Secrets are strings of random characters after words that often come
    before a key. The others are strings with digits that people write: dates,
    versions, file names, addresses and numbered words.
    """
    rng = random.Random(seed)
    letters, small = string.ascii_letters + string.digits, string.ascii_lowercase
    leads = ("key ", "the key is ", "Bearer ", "credentials: ", "export KEY=", "sig=", '"', "login with ", "/services/")

    def word() -> str:
        return "".join(rng.choice(small) for _ in range(rng.randint(2, 9)))

    ordinary = (
        lambda: f"{rng.randint(1990, 2040)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}T{rng.randint(0, 23):02}",
        lambda: f"{word()}-{rng.randint(0, 30)}.{rng.randint(0, 30)}.{rng.randint(0, 30)}.tar",
        lambda: f"{word()}.{word()}{rng.randint(1, 99)}@{word()}.org",
        lambda: f"{word()}/{word()}_{word()}/{rng.randint(1, 9999)}",
        lambda: "_".join([word(), word(), str(rng.randint(1, 99)), word()]),
        lambda: f"{rng.randint(10**11, 10**17)}",
    )
    out = []
    for i in range(n):
        lead = f"{word()} {word()} {rng.choice(leads)}"
        secret = "".join(rng.choice(letters) for _ in range(rng.randint(20, 44)))
        out.append((window(f"{lead}{secret} {word()} {word()}", len(lead)), True))
        lead = f"{word()} {word()} {word()} "
        out.append((window(f"{lead}{ordinary[i % len(ordinary)]()} {word()} {word()} {word()}", len(lead)), False))
    return out


def labelled_windows(text: str) -> Iterator[tuple[str, bool]]:
    """Windows along a text's candidates, and whether they show a secret that a fixed pattern found.

    Windows with only a small piece of a secret teach nothing and are left
    out, as is the rest of a candidate that holds one. The word in the middle
    of the text joins the others as an ordinary string.
    """
    rest = without(text, pattern_findings(text))
    for a, b in candidates(text):
        places = places_along(a, b)
        secrets = [m.span() for m in BLANKS.finditer(rest, a, b)]
        if not secrets:
            yield from ((window(rest, at), False) for at in places)
        for s, e in secrets:
            for at in places[max(0, s - a - WIDTH) // STEP : (e - a + BEFORE) // STEP + 1]:
                if min(e, at + WIDTH - BEFORE) - max(s, at - BEFORE) >= min(e - s, WIDTH - STEP):
                    yield window(text, at), True
    middle = text.rfind(" ", 0, len(text) // 2) + 1
    if rest[middle : middle + WIDTH] == text[middle : middle + WIDTH]:
        yield window(rest, middle), False


def train(docs: DataFrame, sample: int = SAMPLE_WINDOWS) -> Network:
    """Fit the network on made-up examples and on what the fixed patterns find in all documents.

    Of the different windows with a secret and of those without, the
    ``sample`` with the smallest hashes are taken, so neither kind can crowd
    out the other. Each task passes on no more than that of either kind.
    """

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[bool, dict[str, int]] = {True: {}, False: {}}
        limit = {True: 1 << 64, False: 1 << 64}

        def trim(y: bool) -> None:
            kept[y] = dict(sorted(kept[y].items(), key=lambda item: (item[1], item[0]))[:sample])
            if len(kept[y]) == sample:
                limit[y] = max(kept[y].values())

        for batch in batches:
            for text in batch.column(0).to_pylist():
                for w, y in labelled_windows(text or ""):
                    if (order := xxhash.xxh64_intdigest(w)) <= limit[y]:
                        kept[y][w] = order
                        if len(kept[y]) >= 2 * sample:
                            trim(y)
        for y in kept:
            trim(y)
            yield pa.RecordBatch.from_pydict({
                "w": pa.array(list(kept[y]), pa.string()), "y": pa.array([y] * len(kept[y]), pa.bool_()),
                "h": pa.array([h - (1 << 63) for h in kept[y].values()], pa.int64())})

    found = written(docs.select("text").mapInArrow(smallest, "w string, y boolean, h bigint"), "windows").distinct()
    rows = [r for y in (True, False) for r in found.where(F.col("y") == y).orderBy("h", "w").limit(sample).collect()]
    rows.sort(key=lambda r: (r.h, r.w))
    labelled = [*starting_windows(), *((r.w, r.y) for r in rows)]
    return fit_network([w for w, _ in labelled], np.array([y for _, y in labelled], bool))


def find_all(texts: list[str], network: Network | None) -> list[list[tuple[int, int, str]]]:
    """Findings of the patterns, and candidates beside them that the network takes for secrets.

    What a pattern found reads as blanks to the network, so the parts of a
    string around it are candidates of their own. The highest score along a
    candidate counts.
    """
    found = [pattern_findings(t) for t in texts]
    if network is None:
        return found
    rests = [without(t, f) for t, f in zip(texts, found)]
    open_spans = [(i, a, b) for i, t in enumerate(rests) for a, b in candidates(t)]
    along = [[window(rests[i], at) for at in places_along(a, b)] for i, a, b in open_spans]
    scores = network.scores([w for windows in along for w in windows])
    at = 0
    for (i, a, b), windows in zip(open_spans, along):
        if scores[at : at + len(windows)].max() >= network.threshold:
            found[i].append((a, b, "model"))
        at += len(windows)
    return [_in_order(f) for f in found]


def scan(docs: DataFrame, network: Network | None, text_col: str = "text") -> DataFrame:
    """Replace the text by ``findings``: array of start, end and kind.

    Positions count code points, ends exclusive. Spans of different kinds can
    overlap. Null and empty texts have none. Repeated rows stay; other
    columns pass through.
    """

    def run(texts: list[str]) -> dict:
        rows = [[{"start": a, "end": b, "kind": k} for a, b, k in found] for found in find_all(texts, network)]
        return {"findings": pa.array(rows, FINDINGS)}

    return map_texts(docs, text_col, "findings array<struct<start:bigint,end:bigint,kind:string>>", run)


def mask(text: str, findings: list[tuple[int, int, str]]) -> str:
    """The text with every run of overlapping findings replaced by a mark."""
    out, at = [], 0
    for start, end, _ in findings:
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*out, text[at:]])


def masked(docs: DataFrame, network: Network | None, text_col: str = "text") -> DataFrame:
    """``docs`` with all secrets in its texts masked; a null text becomes empty."""

    def run(texts: list[str]) -> dict:
        return {text_col: pa.array([mask(t, f) for t, f in zip(texts, find_all(texts, network))], pa.string())}

    return map_texts(docs, text_col, f"`{text_col}` string", run).select(*[f"`{c}`" for c in docs.columns])
