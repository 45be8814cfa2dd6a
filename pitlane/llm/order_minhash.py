"""Order MinHash fingerprints built from DataFrame functions only.

Plain MinHash sees a text as a set. Here each signature part remembers in
which order its minimal k-mers stand in the text, so moving passages around
lowers the likeness as edits do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 64
POSITION_BITS = 26
POSITION = (1 << POSITION_BITS) - 1
EMPTY = "0000"
UNSPACED = "".join(rf"\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
#: Printable ASCII comes first because it is the quickest to tell.
WORD = rf"[!-~[^\s{UNSPACED}]]{{1,16}}|[{UNSPACED}]"


def _kmer(x: Column) -> Column:
    return F.shiftright(x, POSITION_BITS)


def _part(x: Column) -> Column:
    return F.shiftrightunsigned(x, 58)


def _packed(kmer_hash: Column, position: Column) -> Column:
    return kmer_hash.bitwiseAND(F.lit(~POSITION)).bitwiseOR(position.cast("bigint"))


def with_fingerprint(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the Order MinHash fingerprint of ``text_col``.

    A k-mer is three consecutive words. A run of over 16 characters counts as
    several words, and each character of a script written without spaces as
    one, so an edit there changes only the k-mers around it. A k-mer's second, third, ... occurrence in a text counts as a
    k-mer of its own. The hash space is cut into 64 parts; a part's signature
    hashes its two minimal k-mers in text order, as four hex digits. A part's
    only k-mer is paired with the next one in hash order (the last with the
    first), so that short texts keep their order too. Parts without k-mers
    are 0000, so a null or empty text is all zeros. Equal
    texts have equal fingerprints.
    """
    keep = df.columns
    a, b, c = (f"__{out_col}_{x}" for x in "abc")
    words = F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD), F.lit(0))
    df = df.withColumn(a, F.transform(words, lambda w: F.xxhash64(w)))
    kmers = F.transform(a, lambda h, i: _packed(F.xxhash64(h, F.get(a, i + 1), F.get(a, i + 2)), i))
    df = df.withColumn(b, F.sort_array(kmers)).drop(a)

    def again(x: Column, i: Column, of: str) -> Column:
        return (i > 0) & (_kmer(x) == _kmer(F.get(of, i - 1)))

    # Only k-mers that repeat, and the first two different ones of each part, can matter from here on.
    def matters(x: Column, i: Column) -> Column:
        last, before, after = F.get(b, i - 1), F.get(b, i - 2), F.get(b, i + 1)
        return ((i < 2) | (_part(x) != _part(before)) | (_kmer(x) == _kmer(last))
                | (_kmer(last) == _kmer(before)) | (after.isNotNull() & (_kmer(x) == _kmer(after))))

    df = df.withColumn(b, F.filter(b, matters))
    df = df.withColumn(a, F.filter(b, lambda x, i: again(x, i, b)))
    df = df.withColumn(c, F.filter(F.transform(
        a, lambda x, i: F.when(~again(x, i, a), i)), lambda i: i.isNotNull()))
    numbered = F.flatten(F.transform(c, lambda s, j: F.transform(
        F.slice(a, s + 1, F.coalesce(F.get(c, j + 1), F.size(a)) - s),
        lambda x, o: _packed(F.xxhash64(_kmer(x), o + 1), x.bitwiseAND(F.lit(POSITION))),
    )))
    df = df.withColumn(b, F.sort_array(F.concat(F.filter(b, lambda x, i: ~again(x, i, b)), numbered)))
    df = df.withColumn(c, F.filter(F.transform(b, lambda x, i: F.when(
        (i == 0) | (_part(x) != _part(F.get(b, i - 1))), i)), lambda i: i.isNotNull()))

    def signature(i: Column) -> Column:
        x, y = F.get(b, i), F.coalesce(F.get(b, i + 1), F.get(b, F.lit(0)))
        x_first = x.bitwiseAND(F.lit(POSITION)) < y.bitwiseAND(F.lit(POSITION))
        mixed = F.when(x_first, F.xxhash64(_kmer(x), _kmer(y))).otherwise(F.xxhash64(_kmer(y), _kmer(x)))
        return F.lpad(F.lower(F.hex(F.pmod(mixed, F.lit(65535)) + 1)), 4, "0")

    def spread(filled: Column) -> Column:
        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: F.coalesce(
            F.get(filled["signature"], F.array_position(filled["part"], p.cast("bigint")).cast("int") - 1),
            F.lit(EMPTY))), "")

    filled = F.struct(F.transform(c, lambda i: _part(F.get(b, i))).alias("part"),
                      F.transform(c, signature).alias("signature"))
    # A one-element array binds the struct to a variable, so it is computed once and not for each part.
    return df.withColumn(out_col, F.transform(F.array(filled), spread)[0]).select(*keep, out_col)


def likeness(left: str, right: str) -> Column:
    """Share of equal parts among those filled on either side; 1 if none is."""

    def part(c: str, p: Column) -> Column:
        return F.substring(F.col(c), p * 4 + 1, F.lit(4))

    parts = F.sequence(F.lit(0), F.lit(PARTS - 1))
    filled = F.size(F.filter(parts, lambda p: (part(left, p) != EMPTY) | (part(right, p) != EMPTY)))
    equal = F.size(F.filter(parts, lambda p: (part(left, p) != EMPTY) & (part(left, p) == part(right, p))))
    return F.when(filled == 0, F.lit(1.0)).otherwise(equal / filled)
