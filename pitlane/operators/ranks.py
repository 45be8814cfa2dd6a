"""Competition ranks that no single task has to order."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.tables import stored

RANGES = 64


def _join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join in which NULL keys match each other."""
    right = right.select(*[F.col(k).alias(f"_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return left.join(right, same).drop(*[f"_{k}" for k in keys])


def with_rank(df: DataFrame, order: Sequence[str], within: Sequence[str] = (), name: str = "rank") -> DataFrame:
    """Add the rank by ``order``, largest first and NULL last; ties share one and leave a gap.

    Equal values are counted first, so a tie of any size is one row. The
    values are ordered by ranges of the first column, which must be a number,
    and the row counts of the ranges above are added. ``df`` is written once,
    as three steps read it.
    """
    rows = stored(df, "ranked")
    bounds = rows.agg(F.percentile_approx(order[0], [k / RANGES for k in range(1, RANGES)])).first()[0] or []
    above = F.filter(F.array(*[F.lit(b) for b in sorted(set(bounds))]), lambda b: b > F.col(order[0]))
    values = rows.groupBy(*within, *order).agg(F.count("*").alias("_n")).withColumn(
        "_range", F.when(F.col(order[0]).isNull(), RANGES).otherwise(F.size(above)))
    down = [F.desc_nulls_last(c) for c in order]
    before = (Window.unboundedPreceding, -1)
    placed = values.withColumn("_before", F.sum("_n").over(Window.partitionBy(*within, "_range").orderBy(*down).rowsBetween(*before)))
    sizes = values.groupBy(*within, "_range").agg(F.sum("_n").alias("_n"))
    offsets = sizes.select(*within, "_range", F.sum("_n").over(
        Window.partitionBy(*within).orderBy("_range").rowsBetween(*before)).alias("_above"))
    zero = F.lit(0).cast("bigint")
    ranks = _join(placed, offsets, [*within, "_range"]).select(
        *within, *order, (1 + F.coalesce("_above", zero) + F.coalesce("_before", zero)).cast("int").alias(name))
    return _join(rows, ranks, [*within, *order])
