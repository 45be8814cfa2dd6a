"""Byte-level BPE: encode texts to token ids and ids back to bytes."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from pitlane.llm.batches import map_texts

#: The split pattern that belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 100_000
#: White space as the split pattern knows it, in runs too long for the library.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
_SAFE = re.compile(r"(?<=[^\s\x1c-\x1f\x85]) (?=[A-Za-z])")


@lru_cache(maxsize=4)
def encoding(rank_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a local rank file; one per Python process."""
    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text only where the split pattern always starts a new match.

    A space between a non-space and an ASCII letter starts a match whatever
    surrounds it, so the pieces' ids are those of the whole text. A stretch
    without such a place stays whole.
    """
    lo = 0
    while len(text) - lo > size and (cut := _SAFE.search(text, lo + size)):
        yield text[lo : cut.start()]
        lo = cut.start()
    yield text[lo:]


def text_ids(enc: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a whole text of any length.

    Of a run of white space before other characters, all but the last one
    form a single match of the split pattern, so a very long run is encoded
    apart.
    """
    parts, lo = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += [enc.encode_to_numpy(p, disallowed_special=()) for p in safe_pieces(text[lo : run.start()])]
        parts.append(np.array(enc._encode_single_piece(text[run.start() : end]), np.uint32))
        lo = end
    return np.concatenate([*parts, *(enc.encode_to_numpy(p, disallowed_special=()) for p in safe_pieces(text[lo:]))])


def encode(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """Replace the text by ``ids`` (array of int), without special tokens.

    Null and empty texts give an empty array. Strings that look like special
    tokens are ordinary text. Repeated rows stay; other columns pass through.
    """

    def run(texts: list[str]) -> dict:
        enc = encoding(rank_file)
        ids = [text_ids(enc, t) for t in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return {"ids": pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32))}

    return map_texts(docs, text_col, "ids array<int>", run)


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded`` (binary): the bytes of each row's ``ids``, exactly.

    Bytes are not read as text, so ids that end inside a character decode
    too. A null array gives empty bytes.
    """
    schema = encoded.schema.simpleString()[7:-1] + ",decoded:binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoding(rank_file)
        table = pa.array([enc.decode_single_token_bytes(i) for i in range(enc.n_vocab)], pa.large_binary())
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("ids"))
            decoded = []
            for row in column:
                ids = row.values
                if ids is None or not len(ids):
                    decoded.append(b"")
                    continue
                made = table.take(ids)
                decoded.append(made.buffers()[2].to_pybytes()[: _end(made)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(decoded, pa.binary())], names=[*batch.schema.names, "decoded"]
            )

    return encoded.mapInArrow(run, schema)


def _end(values: pa.Array) -> int:
    return int(np.frombuffer(values.buffers()[1], np.int64)[len(values)])
