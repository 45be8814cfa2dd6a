"""Quality rules on a text's repetition, found with a suffix array of its words."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pitlane.llm.batches import map_texts

SPACE, SYMBOLS = b" \t\n\r\x0b\x0c", b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def longest_repeats(words: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest repeat that starts there.

    ``words`` holds word numbers of several texts one after another and
    ``text_of`` each word's text. Builds one suffix array per text by prefix
    doubling, re-sorting only suffixes that are still tied. The tie classes
    of each doubling give the common prefix of neighbours, and the longer of
    a suffix's two common prefixes is its widest interval's length. Suffixes
    of different texts never tie.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    order, rank = _ranked(text_of * (int(words.max()) + 1) + words)
    levels, step, tied = [rank], 1, _tied(order, rank)
    while len(tied):
        follow = np.where(tied + step < n, rank[np.minimum(tied + step, n - 1)] + 1, 0)
        inside = np.where(tied + step < n, text_of[np.minimum(tied + step, n - 1)] == text_of[tied], False)
        key = np.where(inside, follow, 0)
        by = np.lexsort((key, rank[tied]))
        tied, key = tied[by], key[by]
        first = np.ones(len(tied), bool)
        same_class = rank[tied][1:] == rank[tied][:-1]
        first[1:] = ~same_class | (key[1:] != key[:-1])
        place = rank[tied] + np.arange(len(tied)) - np.maximum.accumulate(
            np.where(np.concatenate(([True], ~same_class)), np.arange(len(tied)), 0)
        )
        order[place] = tied
        rank = rank.copy()
        rank[tied] = place[np.maximum.accumulate(np.where(first, np.arange(len(tied)), 0))]
        levels.append(rank)
        step *= 2
        last = np.concatenate((first[1:], [True]))
        tied = tied[~(first & last)]
    common = np.zeros(n + 1, np.int64)
    a, b = order[:-1], order[1:]
    length = np.zeros(n - 1, np.int64)
    for k in reversed(range(len(levels))):
        i, j = np.minimum(a + length, n - 1), np.minimum(b + length, n - 1)
        equal = (i != j) & (a + length < n) & (b + length < n) & (levels[k][i] == levels[k][j])
        length += equal * (1 << k)
    common[1:n] = length
    out = np.empty(n, np.int64)
    out[order] = np.maximum(common[:-1], common[1:])
    return out


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the keys, and for each the place of the first equal one."""
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    first = np.concatenate(([True], sorted_keys[1:] != sorted_keys[:-1]))
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))
    return order, rank


def _tied(order: np.ndarray, rank: np.ndarray) -> np.ndarray:
    r = rank[order]
    same = r[1:] == r[:-1]
    return order[np.concatenate(([False], same)) | np.concatenate((same, [False]))]


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of n words lie in the union of spans."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def measure(texts: list[str], min_repeat: int, max_covered: float, max_repeat: int) -> dict:
    """Counts and verdicts of a few texts, measured together."""
    raw = [t.encode() for t in texts]
    split = [b.split() for b in raw]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    text_of = np.repeat(np.arange(len(texts)), counts)
    words = np.array([w for ws in split for w in ws], dtype=object)
    repeat = longest_repeats(pd.factorize(words)[0].astype(np.int64) if len(words) else words, text_of)
    n = len(words)

    def per_text(hit: np.ndarray) -> np.ndarray:
        return np.bincount(text_of[hit], minlength=len(texts)).astype(np.int64)

    windows = np.flatnonzero(repeat >= WINDOW)
    repeated = per_text(covered(windows, np.full(len(windows), WINDOW), n))
    long = np.flatnonzero(repeat >= min_repeat)
    spanned = per_text(covered(long, repeat[long], n))
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, text_of, repeat)
    failed = (counts < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * counts)
    fine = (spanned <= max_covered * counts) & (longest <= max_repeat)
    return {
        "n_words": counts,
        "word_chars": [len(t) - len(b) + len(b.translate(None, SPACE)) for t, b in zip(texts, raw)],
        "n_symbols": [len(b) - len(b.translate(None, SYMBOLS)) for b in raw],
        "n_dup_lines": [_repeated_lines(b) for b in raw],
        "n_repeat_words": repeated,
        "base_failed": failed,
        "kept": ~failed & fine,
        "n_spanned_words": spanned,
        "longest_repeat": longest,
    }


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def repetition_rules(
    docs: DataFrame, min_repeat: int = 4, max_covered: float = 0.3, max_repeat: int = 100, text_col: str = "text"
) -> DataFrame:
    """Replace the text by its repetition measures and the verdict ``kept``.

    A text fails outright with fewer than 20 words, or if over 30 % of them
    lie in 8-word windows that occur twice. It also fails if repeats of
    ``min_repeat`` words or more together cover over ``max_covered`` of it,
    or if one repeat is longer than ``max_repeat`` words. Null and empty texts have
    no words and fail. Repeated rows stay; other columns pass through.
    """
    schema = (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "base_failed boolean, kept boolean, n_spanned_words bigint, longest_repeat bigint"
    )
    return map_texts(docs, text_col, schema, lambda texts: measure(texts, min_repeat, max_covered, max_repeat))
