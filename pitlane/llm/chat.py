"""Rebuild conversations from their event logs and render them for training."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def escape(text: str) -> str:
    """Put one backslash more into every ``<|``, so none is left as it is."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def fold(events: list[tuple[int, str, str, str]]) -> list[tuple[str, str]]:
    """Final (role, text) of each message from (message, kind, role, text) in order.

    A delta adds to the message, an edit replaces its text, a regeneration
    discards it so that later deltas build it anew. Messages stand in the
    order in which they first appear; the first role given counts.
    """
    roles: dict[int, str | None] = {}
    texts: dict[int, list[str]] = {}
    for message, kind, role, text in events:
        roles[message] = role if roles.get(message) is None else roles[message]
        parts = texts.setdefault(message, [])
        if kind in (EDIT, REGENERATE):
            parts.clear()
        if kind != REGENERATE:
            parts.append(text or "")
    return [(roles[m] or "", "".join(parts)) for m, parts in texts.items()]


def render(turns: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[dict]]:
    """The formatted conversation and the spans of text the loss covers."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{_role_line(role)}\n", escape(text)
        if role == learned:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        out += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(out), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        line = formatted.index("\n", at)
        end = formatted.index(END, line)
        turns.append((_role_of(formatted[at + len(START) : line]), unescape(formatted[line + 1 : end])))
        at = end + len(END) + 1
    return turns


def formatted_chats(events: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans) of every conversation in an event log.

    ``events`` has conv_id, seq, message, kind (delta, edit or regenerate),
    role and text. The log is dealt out by conversation and sorted, and each
    task folds one conversation after another while it reads. Null texts and
    roles are empty; a null conv_id is a conversation too; events with equal
    seq go by message, kind and text. Control strings inside texts are
    escaped reversibly. Other columns are ignored; an empty log gives no rows.
    """
    columns = ["conv_id", "message", "kind", "role", "text"]
    in_order = events.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "message", "kind", "text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, size = [], 0
        for conv, log in groupby(rows(batches), lambda row: row[0]):
            made.append((conv, *render(fold([row[1:] for row in log]))))
            size += len(made[-1][1])
            if size > 1_000_000:
                yield _batch(made)
                made, size = [], 0
        if made:
            yield _batch(made)

    return in_order.select(*columns[:1], F.col("message").cast("bigint"), *columns[2:]).mapInArrow(
        run, "conv_id bigint, formatted string, loss_spans array<struct<start:bigint,end:bigint>>")


def _batch(made: list[tuple]) -> pa.RecordBatch:
    conv, formatted, spans = zip(*made)
    return pa.RecordBatch.from_arrays(
        [pa.array(conv, pa.int64()), pa.array(formatted, pa.string()), pa.array(spans, SPANS)],
        names=["conv_id", "formatted", "loss_spans"])
