"""Row changes expressed as DataFrame transformations.

Each function maps DataFrames to a DataFrame; saving the result is left to
:mod:`pitlane.operators.tables`. Keys compare with ``=``, so NULL keys never
match (as in SQL ``MERGE``).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from pitlane.operators.tables import stored


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def _orderable(dtype: DataType) -> bool:
    if isinstance(dtype, (VariantType, MapType)):
        return False
    if isinstance(dtype, ArrayType):
        return _orderable(dtype.elementType)
    if isinstance(dtype, StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    return True


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], gather: Sequence[str] = ()
) -> DataFrame:
    """One row per key: the row that is greatest by ``order``.

    Remaining (orderable) columns break ties, so the survivor is deterministic. Runs as a
    grouped ``max`` with partial aggregation, so exact repeats of a hot key
    are combined map-side before the shuffle instead of landing in one task.
    NULL key values form their own group, as in ``GROUP BY``.

    Where most keys have one row, combining only sorts and spills. ``gather``
    then names the keys to bring rows together by as they are; coarse ones keep
    neighbouring rows side by side, which compress well.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    if gather:
        df = df.repartition(*gather)
    ordering = [(F.col(c) if isinstance(c, str) else c).alias(f"_o{i}") for i, c in enumerate(order)]
    if all(_orderable(df.schema[c].dataType) for c in rest):
        # Each value travels once: an ordering column that is also a result is read back from the ordering.
        sorts = {c: f"_o{i}" for i, c in enumerate(order) if isinstance(c, str) and c in rest}
        row = F.max(F.struct(*ordering, *[c for c in rest if c not in sorts]))
    else:
        sorts = {}
        ties = [F.col(c).alias(f"_t_{c}") for c in rest if _orderable(df.schema[c].dataType)]
        row = F.max_by(F.struct(*_cols(rest)), F.struct(*ordering, *ties))
    picked = df.groupBy(*keys).agg(row.alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{sorts.get(c, c)}").alias(c) for c in rest]).select(
        *df.columns
    )


#: Blocks with repeats whose hashes are sent to every task, at about 30 bytes each.
FEW_BLOCKS = 5_000_000


def one_per_numbered_key(df: DataFrame, keys: Sequence[str], number: str, gather: Sequence[str]) -> DataFrame:
    """One row per key, as :func:`latest_per_key` picks it, where few keys repeat.

    ``number`` is an integer key with neighbouring values, such as laps. A
    BIGINT marks which of 64 neighbours occur, so one short row per block of
    64 tells where keys repeat. Only rows of those blocks are brought
    together; all others stay where they are. Runs a job to find the blocks.
    """
    block = F.xxhash64(*[F.shiftright(number, 6) if k == number else F.col(k) for k in keys])
    rows = df.withColumn("_block", block)
    mark = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col(number).bitwiseAND(63).cast("int"))
    repeated = stored(
        rows.groupBy("_block").agg(F.count("*").alias("n"), F.bit_or(mark).alias("marks"))
        .where(F.col("n") > F.coalesce(F.bit_count("marks"), F.lit(0))).select("_block"), "repeated")
    if repeated.count() > FEW_BLOCKS:
        return latest_per_key(df, keys, [], gather)
    repeated = F.broadcast(repeated)
    settled = latest_per_key(rows.join(repeated, "_block", "left_semi").drop("_block"), keys, [], gather)
    return rows.join(repeated, "_block", "left_anti").select(*df.columns).unionByName(settled)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matched target rows whole, insert the rest, keep other rows.

    ``source`` must hold at most one row per key.
    """
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def guarded_upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Upsert where a source row never replaces a newer stored row.

    Per key the row with the greatest ``version_col`` survives, the incoming
    row winning a tie, so replaying an old batch late changes nothing and a
    batch applied twice is applied once. Keys must be non-NULL.
    """
    both = target.withColumn("_incoming", F.lit(0)).unionByName(
        source.select(*target.columns).withColumn("_incoming", F.lit(1))
    )
    return latest_per_key(both, keys, [version_col, "_incoming"]).drop("_incoming")


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-only merge: add source rows whose key is absent from target."""
    missing = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(missing.select(*target.columns))


def update_where(
    df: DataFrame, predicate: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Conditional update; right-hand sides see the old row.

    Rows where the predicate is false or NULL are unchanged.
    """
    cond = F.coalesce(predicate, F.lit(False))
    out = []
    for name in df.columns:
        if name in assignments:
            new = assignments[name].cast(df.schema[name].dataType)
            out.append(F.when(cond, new).otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where the predicate is true; a NULL predicate keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def merge_columns(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    on_match: Mapping[str, Callable[[Callable[[str], Column], Callable[[str], Column]], Column]],
    on_insert: Mapping[str, Callable[[Callable[[str], Column]], Column]],
) -> DataFrame:
    """``MERGE`` with per-column assignments, as one full outer join.

    ``on_match[col](t, s)`` gives the new value of a matched row, where
    ``t(name)`` and ``s(name)`` address the stored and incoming row. Columns
    not listed keep their value. ``on_insert[col](s)`` fills an inserted row;
    unlisted columns are NULL. ``source`` must hold at most one row per key.
    """
    tcols, scols = target.columns, source.columns
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in tcols], F.lit(True).alias("_in_t"))
    s = source.select(*[F.col(c).alias(f"s__{c}") for c in scols], F.lit(True).alias("_in_s"))
    cond = None
    for k in keys:
        c = F.col(f"t__{k}") == F.col(f"s__{k}")
        cond = c if cond is None else cond & c
    joined = t.join(s, cond, "full_outer")

    def tcol(n: str) -> Column:
        return F.col(f"t__{n}")

    def scol(n: str) -> Column:
        return F.col(f"s__{n}")

    matched = F.col("_in_t").isNotNull() & F.col("_in_s").isNotNull()
    only_s = F.col("_in_t").isNull()
    out = []
    for name in tcols:
        dtype = target.schema[name].dataType
        upd = on_match[name](tcol, scol).cast(dtype) if name in on_match else tcol(name)
        ins = on_insert[name](scol).cast(dtype) if name in on_insert else F.lit(None).cast(dtype)
        out.append(
            F.when(matched, upd).when(only_s, ins).otherwise(tcol(name)).alias(name)
        )
    return joined.select(*out)
