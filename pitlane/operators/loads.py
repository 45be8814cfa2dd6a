"""Keyed tables that keep the rows of every load apart and settle them on reading.

``<name>_loads`` holds what each load delivered, one partition per load, and
the view ``<name>`` shows the table those loads amount to. A load therefore
writes as many rows as it delivers, however large the table is, and can be
taken back. Merging all loads into one from time to time keeps reads fast.

Loads have even numbers and merged ones odd numbers, so the partitions alone
tell where reading starts: at the last merged load or else at the first one.
One writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators.tables import DYNAMIC, session_conf, table_exists

LOAD = "load"
#: SQL that reads a table from (its loads, its quoted columns, the load to start at).
Reading = Callable[[str, list[str], int], str]


def latest_snapshot(loads: str, columns: list[str], first: int) -> str:
    """Every load replaces the table whole."""
    return (f"SELECT {', '.join(columns)} FROM {loads} WHERE {LOAD} >= {first} "
            f"AND {LOAD} = (SELECT max({LOAD}) FROM {loads} WHERE {LOAD} >= {first})")


def latest_rows(keys: Sequence[str], within: str | None = None) -> Reading:
    """Per key the row of the last load that delivered it: an upsert.

    A load holds at most one row per key. Rows of the first load pass unless a
    later one has their key, so only the later loads, usually small, are
    grouped. NULL keys never match, so every load's row of such a key stays.

    ``within`` names a key with far fewer values than the table has rows. Rows
    of the first load whose value no later load has then pass as they are,
    without being brought together with the later keys. Those values are
    sent to every task.
    """

    def sql(loads: str, columns: list[str], first: int) -> str:
        rows, later = ", ".join(columns), f"(SELECT * FROM {loads} WHERE {LOAD} > {first})"
        oldest = f"(SELECT * FROM {loads} WHERE {LOAD} = {first})"
        untouched = ""
        if within:
            touched = f"(SELECT DISTINCT `{within}` FROM {later}) t ON f.`{within}` = t.`{within}`"
            untouched = f"SELECT /*+ BROADCAST(t) */ {rows} FROM {oldest} f LEFT ANTI JOIN {touched} UNION ALL"
            oldest = f"(SELECT /*+ BROADCAST(t) */ * FROM {oldest} f LEFT SEMI JOIN {touched})"
        same = " AND ".join(f"o.`{k}` = n.`{k}`" for k in keys)
        unmatched = f"CASE WHEN {' OR '.join(f'`{k}` IS NULL' for k in keys)} THEN {LOAD} END"
        return f"""
            {untouched}
            SELECT {rows} FROM {oldest} o LEFT ANTI JOIN {later} n ON {same}
            UNION ALL
            SELECT settled.* FROM (
                SELECT max_by(struct({rows}), {LOAD}) AS settled FROM {later}
                GROUP BY {', '.join(f'`{k}`' for k in keys)}, {unmatched})"""

    return sql


def latest_by(*steps: tuple[Sequence[str], str], gather: Sequence[str] = ()) -> Reading:
    """Per key the row that is greatest by a column, whatever load brought it.

    Several steps of (keys, column) apply one after another. Which rows show
    does not depend on how they were spread over loads; the other columns
    break ties. NULL key values form a group of their own. ``gather`` names
    keys to bring rows together by (see ``changes.latest_per_key``).
    """

    def sql(loads: str, columns: list[str], first: int) -> str:
        hint = f"/*+ REPARTITION({', '.join(gather)}) */ " if gather else ""
        query = f"SELECT {hint}{', '.join(columns)} FROM {loads} WHERE {LOAD} >= {first}"
        for keys, order in steps:
            by = [f"`{k}`" for k in keys]
            greatest = ", ".join([f"`{order}`", *[c for c in columns if c not in by and c != f"`{order}`"]])
            shown = ", ".join(c if c in by else f"settled.{c}" for c in columns)
            query = (f"SELECT {shown} FROM (SELECT {', '.join(by)}, max(struct({greatest})) AS settled "
                     f"FROM ({query}) GROUP BY {', '.join(by)})")
        return query

    return sql


def last_load_per(key: str) -> Reading:
    """Per value of a key, never NULL, all rows of the last load that delivered it."""

    def sql(loads: str, columns: list[str], first: int) -> str:
        last = f"SELECT `{key}`, max({LOAD}) AS {LOAD} FROM {loads} WHERE {LOAD} >= {first} GROUP BY `{key}`"
        return f"SELECT {', '.join(columns)} FROM {loads} LEFT SEMI JOIN ({last}) l ON {loads}.`{key}` = l.`{key}` AND {loads}.{LOAD} = l.{LOAD}"

    return sql


def rows_of_latest(column: str, *hidden: str) -> Reading:
    """All rows with the greatest value of a column, without the hidden columns."""

    def sql(loads: str, columns: list[str], first: int) -> str:
        shown = ", ".join(c for c in columns if c.strip("`") not in hidden)
        return (f"SELECT {shown} FROM {loads} WHERE {LOAD} >= {first} "
                f"AND `{column}` = (SELECT max(`{column}`) FROM {loads} WHERE {LOAD} >= {first})")

    return sql


class LoadedTable:
    """A table read from its loads by ``reading``.

    ``merging`` says how loads combine into one, where that differs.
    """

    def __init__(self, spark: SparkSession, name: str, reading: Reading, merging: Reading | None = None):
        self.spark, self.name, self.loads = spark, name, f"{name}_loads"
        self.reading, self.merging = reading, merging or reading

    def numbers(self) -> list[int]:
        """The loads held, from the list of partitions alone."""
        if not table_exists(self.spark, self.loads):
            return []
        return sorted(int(r[0].partition("=")[2]) for r in self.spark.sql(f"SHOW PARTITIONS {self.loads}").collect())

    def merged(self) -> int:
        """The last merged load, which earlier loads can no longer be taken out of; 0 without one."""
        return max([n for n in self.numbers() if n % 2], default=0)

    def first(self) -> int:
        """The load that reading starts at."""
        return self.merged() or min(self.numbers(), default=0)

    def next(self) -> int:
        """A number for a new load."""
        return max(self.numbers(), default=0) // 2 * 2 + 2

    def _columns(self) -> list[str]:
        return [f"`{c}`" for c in self.spark.table(self.loads).columns if c != LOAD]

    def _show(self) -> None:
        query = self.reading(self.loads, self._columns(), self.first())
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")

    def write(self, rows: DataFrame, load: int | None = None, gathered: bool = True) -> None:
        """Add a load, or replace it when it is written again after a stop.

        Without a number, ``rows`` names the loads itself in a column ``load``.
        Each load's rows are then gathered into few files, which costs a
        shuffle; tasks that hold much of few loads can do without.
        An empty load changes nothing.
        """
        if load is None and gathered:
            rows = rows.hint("rebalance", LOAD)
        elif load is not None:
            rows = rows.withColumn(LOAD, F.lit(load))
        if not table_exists(self.spark, self.loads):
            rows.write.partitionBy(LOAD).format("parquet").saveAsTable(self.loads)
        else:
            with session_conf(self.spark, **DYNAMIC):
                rows.select(*self.spark.table(self.loads).columns).write.mode("overwrite").insertInto(self.loads)
        self._show()

    def rows_of(self, load: int) -> DataFrame:
        """What one load delivered."""
        return self.spark.table(self.loads).where(F.col(LOAD) == load).drop(LOAD)

    def growth(self, keys: Sequence[str], gather: Sequence[str] = (), nulls_match: bool = False) -> DataFrame:
        """(load, delivered, added): each load's rows, and those whose key no earlier load has.

        One pass over the keys tells how the table grew, however many loads it
        has. ``gather`` is as in ``changes.latest_per_key``; keys of the first
        load are then compared only where a later load has the same value of
        the first of these columns. A load holds at most one row per key.
        """
        rows = self.spark.table(self.loads).where(F.col(LOAD) >= self.first()).select(LOAD, *keys)
        delivered = rows.groupBy(LOAD).agg(F.count("*").alias("delivered"))
        alone = None
        if gather and not nulls_match:
            touched = F.broadcast(rows.where(F.col(LOAD) > self.first()).select(gather[0]).distinct())
            alone = rows.join(touched, gather[0], "left_anti").groupBy(LOAD).agg(F.count("*").alias("added"))
            rows = rows.join(touched, gather[0], "left_semi")
        if gather:
            rows = rows.repartition(*gather)
        apart = [] if nulls_match else [
            F.when(reduce(or_, [F.col(k).isNull() for k in keys]), F.col(LOAD)).alias("apart")]
        added = rows.groupBy(*keys, *apart).agg(F.min(LOAD).alias(LOAD)).groupBy(LOAD).agg(F.count("*").alias("added"))
        if alone is not None:
            added = added.unionByName(alone).groupBy(LOAD).agg(F.sum("added").alias("added"))
        return delivered.join(added, LOAD, "left").select(LOAD, "delivered", F.coalesce("added", F.lit(0)).alias("added"))

    def remove(self, load: int) -> None:
        """Take a load back: the rows it had replaced show again.

        One that has been merged with others can no longer be told apart.
        """
        if load < self.merged():
            raise ValueError(f"load {load} of {self.name} has been merged with later ones")
        self._drop([load])
        self._show()

    def _drop(self, loads: Sequence[int]) -> None:
        for n in loads:
            self.spark.sql(f"ALTER TABLE {self.loads} DROP IF EXISTS PARTITION ({LOAD} = {n})")

    def replace_loads(self, rows: DataFrame, loads: Sequence[int]) -> None:
        """Put ``rows``, which name their loads, in place of all loads held; ``loads`` lists their numbers."""
        self.write(rows)
        self._drop(sorted(set(self.numbers()) - set(loads)))
        self._show()

    def merge_loads(self) -> None:
        """Replace all loads by one that holds the same table."""
        numbers = self.numbers()
        if len(numbers) < 2:
            return
        merged = self.spark.sql(self.merging(self.loads, self._columns(), self.first()))
        self.write(merged, numbers[-1] // 2 * 2 + 1 if numbers[-1] % 2 == 0 else numbers[-1] + 2)
        self._drop(numbers)


def upsert_table(spark: SparkSession, source: DataFrame, name: str, keys: Sequence[str]) -> None:
    """Keyed upsert: replaces stored rows of the same keys whole and inserts the rest.

    ``source`` holds at most one row per key. The table is created on first use.
    """
    table = LoadedTable(spark, name, latest_rows(keys))
    table.write(source, table.next())
