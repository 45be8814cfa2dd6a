"""The stored, incremental pipeline: apply one drop at a time.

Every table keeps the rows of each drop apart (:mod:`pitlane.operators.loads`)
and is read through a view: dimensions show the last drop's snapshot, facts
and race results the last row per key, and scored results what merging drop
after drop gives. So loading a drop writes about the rows it delivers, and a
faulty drop can be withdrawn. Standings are recomputed for the seasons a drop
touches and stored by season.

Each applied drop is recorded in ``load_log``, and the table sizes after it
in ``load_audit``; a replay resumes after the last logged drop.

Tables live in a run's processed and presentation databases
(:class:`pitlane.operators.tables.Layers`).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators.loads import LOAD, LoadedTable, last_load_per, latest_rows, latest_snapshot
from pitlane.operators.tables import (
    Layers,
    overwrite_partitions,
    replace_partitions_of,
    replace_table,
    rows_in,
    session_conf,
    side_by_side,
    stored,
    table_exists,
)
from pitlane.plans import ingest, presentation
from pitlane.plans.renames import CurrentNames
from pitlane.plans.sources_jobs import land_drops
from pitlane.plans.state import FinalState
from pitlane.sources.landing import LandedDrops
from pitlane.sources.raw import DATASETS, DIMENSIONS, FACTS, RawDrops

PROCESSED_TABLES = {
    "circuits": "circuits",
    "races": "races",
    "constructors": "constructor",
    "drivers": "driver",
    "results": "results",
    "pit_stops": "pit_stops",
    "lap_times": "lap_times",
    "qualifying": "qualifying",
}
PRESENTATION_TABLES = [
    "race_results", "driver_standings", "constructor_standings", "calculated_race_results",
]
ALL_TABLES = list(PROCESSED_TABLES.values()) + PRESENTATION_TABLES

TABLE_COLUMNS = {
    "circuits": ingest.CIRCUITS_COLUMNS,
    "races": ingest.RACES_COLUMNS,
    "constructor": ingest.CONSTRUCTOR_COLUMNS,
    "driver": ingest.DRIVER_COLUMNS,
    "results": ingest.RESULTS_COLUMNS,
    "pit_stops": ingest.PIT_STOPS_COLUMNS,
    "lap_times": ingest.LAP_TIMES_COLUMNS,
    "qualifying": ingest.QUALIFYING_COLUMNS,
    "race_results": presentation.RACE_RESULTS_COLUMNS,
    "driver_standings": presentation.DRIVER_STANDINGS_COLUMNS,
    "constructor_standings": presentation.CONSTRUCTOR_STANDINGS_COLUMNS,
    "calculated_race_results": presentation.SCORED_COLUMNS,
}

#: How each table is read from its loads. Standings are stored by season instead.
READINGS = {
    **{PROCESSED_TABLES[ds]: latest_snapshot for ds in DIMENSIONS},
    **{PROCESSED_TABLES[ds]: latest_rows(ingest.FACT_SPECS[ds][1], *ingest.GATHER.get(ds, ())[:1]) for ds in FACTS},
    "race_results": latest_rows(presentation.RACE_RESULTS_KEYS),
    "calculated_race_results": presentation.merged_scores,
}

#: Tables that loads add rows to: their keys, those to gather rows by, and whether NULL keys match.
GROWING = {
    **{PROCESSED_TABLES[ds]: (ingest.FACT_SPECS[ds][1], ingest.GATHER.get(ds, ()), False) for ds in FACTS},
    "race_results": (presentation.RACE_RESULTS_KEYS, (), False),
    "calculated_race_results": (presentation.SCORED_KEYS, (), True),
}

STANDINGS = {
    "driver_standings": presentation.driver_standings_from,
    "constructor_standings": presentation.constructor_standings_from,
}
#: What both standings read of the race results.
STANDINGS_INPUT = ["race_year", "driver_name", "driver_nationality", "constructor_name", "points", "position"]

#: Loads are merged into one whenever this many have gathered.
MERGE_AFTER = 50

#: A task writes the rows of up to so many loads as they come, without sorting them by load.
UNSORTED = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

SHAPE_DIMENSION = {
    "circuits": lambda df, now: ingest.shape_circuits(df, now),
    "races": lambda df, now: ingest.shape_races(df, now),
    "constructors": lambda df, now: ingest.shape_constructors(df, now),
    "drivers": lambda df, now: ingest.shape_drivers(df, now),
}


def load_time(spark: SparkSession) -> Column:
    """One fixed timestamp for a whole load, captured once."""
    text = spark.range(1).select(F.current_timestamp().cast("string")).first()[0]
    return F.lit(text).cast("timestamp")


class Pipeline:
    def __init__(self, spark: SparkSession, raw: RawDrops, layers: Layers):
        self.spark = spark
        self.raw = raw
        self.layers = layers
        layers.create()

    # ---------------------------------------------------------------- helpers
    def _table(self, name: str) -> str:
        return self.layers.g(name) if name in PRESENTATION_TABLES else self.layers.p(name)

    def stored(self, name: str) -> LoadedTable:
        return LoadedTable(self.spark, self._table(name), READINGS[name])

    def log(self) -> DataFrame:
        """The loads that are in: number, drop and time."""
        name = self.layers.p("load_log")
        if not table_exists(self.spark, name):
            return self.spark.createDataFrame([], "loaded_at timestamp, file_date string, load int")
        return self.spark.table(name)

    def applied_drops(self) -> set[str]:
        return {r.file_date for r in self.log().select("file_date").distinct().collect()}

    def next_load(self) -> int:
        """Number of the load to come; the same again if that one stopped half-way."""
        return (self.log().agg(F.max(LOAD)).first()[0] or 0) + 2

    def _record(self, file_date: str, load: int, now: Column) -> None:
        """Log a load with the table sizes after it; :meth:`settle_audit` adds those of growing tables."""
        counts = None
        for t in ALL_TABLES:
            if t in GROWING:
                c = self.spark.range(1).select(F.lit(None).cast("bigint").alias("row_count"))
            elif table_exists(self.spark, self._table(t)):
                c = self.spark.table(self._table(t)).agg(F.count("*").alias("row_count"))
            else:
                c = self.spark.range(1).select(F.lit(0).cast("bigint").alias("row_count"))
            c = c.select(F.lit(file_date).alias("file_date"), F.lit(t).alias("table_name"),
                         "row_count")
            counts = c if counts is None else counts.unionByName(c)
        overwrite_partitions(self.spark, counts, self.layers.p("load_audit"), "file_date")
        log = self.spark.range(1).select(now.alias("loaded_at"), F.lit(file_date).alias("file_date"), F.lit(load).alias(LOAD))
        overwrite_partitions(self.spark, log, self.layers.p("load_log"), LOAD)

    def settle_audit(self) -> None:
        """Add the sizes of growing tables after each drop loaded since the last call.

        Counting after every drop would compare all stored keys each time. The
        loads tell afterwards how each table grew, in one pass for all drops;
        so this comes before loads are merged, replaced or taken back.
        """
        name = self.layers.p("load_audit")
        if not table_exists(self.spark, name) or self.spark.table(name).where("row_count IS NULL").isEmpty():
            return
        grown = None
        for t, (keys, gather, nulls_match) in GROWING.items():
            g = self.stored(t).growth(keys, gather, nulls_match).select(F.lit(t).alias("table_name"), LOAD, "delivered", "added")
            grown = g if grown is None else grown.unionByName(g)
        last = self.log().groupBy("file_date").agg(F.max(LOAD).alias("last"))
        sizes = last.join(grown, F.col(LOAD) <= F.col("last")).groupBy("file_date", "table_name").agg(
            F.sum("added").alias("size"),
            F.sum(F.when(F.col(LOAD) == F.col("last"), F.col("added")).otherwise(0)).alias("added"),
            F.sum(F.when(F.col(LOAD) == F.col("last"), F.col("delivered")).otherwise(0)).alias("delivered"))
        self._fill(sizes.checkpoint(eager=True))

    def _fill(self, sizes: DataFrame) -> None:
        self._complete("load_audit", sizes, {"row_count": F.coalesce("size", F.lit(0))}, "file_date")

    def _complete(self, table: str, sizes: DataFrame, values: dict[str, Column], *partition_by: str) -> None:
        """Put ``values`` into the rows of a log that have no size yet."""
        name = self.layers.p(table)
        rows = self.spark.table(name).withColumn("file_date", F.col("file_date").cast("string"))
        due = rows.where("row_count IS NULL").select("file_date").distinct()
        filled = rows.join(due, "file_date", "left_semi").join(sizes, ["file_date", "table_name"], "left").select(*[
            F.when(F.col("row_count").isNull(), values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
            for c in rows.columns])
        overwrite_partitions(self.spark, filled.checkpoint(eager=True), name, *partition_by)

    def audit(self) -> DataFrame:
        """Table sizes after each drop; loading a drop again replaces its rows."""
        self.settle_audit()
        audit = self.spark.table(self.layers.p("load_audit"))
        return audit.select(F.col("file_date").cast("string"), "table_name", "row_count")

    # ------------------------------------------------------------ processed
    def load_dimension(self, dataset: str, file_date: str, now: Column, load: int | None = None) -> None:
        rows = SHAPE_DIMENSION[dataset](self.raw.drop(dataset, file_date), now)
        self.stored(PROCESSED_TABLES[dataset]).write(rows, load or self.next_load())

    def load_fact(self, dataset: str, file_date: str, now: Column, load: int | None = None) -> None:
        prepared = ingest.FACT_SPECS[dataset][0](self.raw.drop(dataset, file_date), now)
        if dataset == "lap_times" and isinstance(self.raw, LandedDrops):
            prepared = stored(prepared, dataset)  # finding repeats reads laps more than once, which is slow from text
        rows = ingest.one_per_drop(prepared, dataset)
        self.stored(PROCESSED_TABLES[dataset]).write(rows, load or self.next_load())

    # ---------------------------------------------------------- presentation
    def _dimension(self, dataset: str, load: int) -> DataFrame:
        """A dimension as it stood after a load: the last snapshot delivered by then."""
        table = self.stored(PROCESSED_TABLES[dataset])
        return table.rows_of(max((n for n in table.numbers() if n <= load), default=0))

    def refresh_race_results(self, load: int, now: Column) -> None:
        results = self.stored("results").rows_of(load)
        races, circuits, drivers, constructors = (
            self._dimension(ds, load) for ds in ("races", "circuits", "drivers", "constructors"))
        rows = presentation.race_results_for_drop(results, races, circuits, drivers, constructors, now)
        self.stored("race_results").write(rows, load)

    def merge_scored(self, load: int, now: Column) -> None:
        """Add a load's top-ten finishes to the scored table.

        A match updates position, points, score and ``updated_date`` only; an
        insert fills every column but ``updated_date``.
        """
        races, drivers, constructors = (self._dimension(ds, load) for ds in ("races", "drivers", "constructors"))
        rows = presentation.scored_candidates(self.stored("results").rows_of(load), races, drivers, constructors, by_drop=False)
        self.stored("calculated_race_results").write(scored_load(rows, now), load)

    def touched_seasons(self, load: int) -> DataFrame:
        """Seasons that hold or held a race result which a load delivers."""
        table = self.stored("race_results")
        keys = presentation.RACE_RESULTS_KEYS
        delivered = table.rows_of(load)
        held = self.spark.table(table.loads).join(delivered.select(*keys), keys, "left_semi")
        return held.select("race_year").union(delivered.select("race_year")).distinct()

    def refresh_standings(self, seasons: DataFrame) -> None:
        """Recompute both standings for the touched seasons only."""
        seasons = seasons.checkpoint(eager=True)
        results = self.spark.table(self.layers.g("race_results"))
        scope = rows_in(results, seasons, "race_year").select(*STANDINGS_INPUT).persist()
        try:
            side_by_side(self.spark, *[
                lambda name=name, make=make: replace_partitions_of(
                    self.spark, make(scope), self.layers.g(name), "race_year", seasons)
                for name, make in STANDINGS.items()])
        finally:
            scope.unpersist()

    # ------------------------------------------------------------------ drop
    def load_drop(self, file_date: str) -> None:
        now, load = load_time(self.spark), self.next_load()
        side_by_side(
            self.spark,
            *[partial(self.load_dimension, ds, file_date, now, load) for ds in DIMENSIONS],
            *[partial(self.load_fact, ds, file_date, now, load) for ds in FACTS],
        )

        def results_and_standings() -> None:
            self.refresh_race_results(load, now)
            self.refresh_standings(self.touched_seasons(load))

        side_by_side(self.spark, results_and_standings, lambda: self.merge_scored(load, now))
        self._record(file_date, load, now)
        if len(self.stored("results").numbers()) > MERGE_AFTER:
            self.merge_loads()

    def merge_loads(self) -> None:
        """Merge the loads of every table, so that reads stay fast; drops in them can no longer be withdrawn."""
        self.settle_audit()
        side_by_side(self.spark, *[self.stored(t).merge_loads for t in READINGS])

    def withdraw(self, file_date: str) -> None:
        """Take back a drop, so that every table stands as if it had never been loaded.

        Rows it had replaced show again and later drops stay in force. Race
        results of later drops are made anew only if they had used its
        dimensions, having none of their own. A drop that was never loaded
        changes nothing.
        """
        log = {r.load: r.file_date for r in self.log().collect()}
        gone = sorted(n for n, d in log.items() if d == file_date)
        if not gone:
            return
        if any(n < self.stored(t).merged() for t in READINGS for n in gone):
            raise ValueError(f"drop {file_date} has been merged with later ones")
        self.settle_audit()
        seasons = None
        for n in gone:
            touched = self.touched_seasons(n)
            seasons = touched if seasons is None else seasons.union(touched).distinct()
        snapshots = [set(self.stored(PROCESSED_TABLES[ds]).numbers()) for ds in DIMENSIONS]
        dependent = [n for n in sorted(log) if any(
            n not in held and max((m for m in held if m < n), default=0) in gone for held in snapshots)]
        for n in dependent:
            seasons = seasons.union(self.touched_seasons(n)).distinct()
        seasons = seasons.checkpoint(eager=True)
        side_by_side(self.spark, *[
            lambda t=t: [self.stored(t).remove(n) for n in gone] for t in READINGS])
        now = load_time(self.spark)
        for n in dependent:
            if log[n] != file_date:
                self.refresh_race_results(n, now)
                self.merge_scored(n, now)
                seasons = seasons.union(self.touched_seasons(n)).distinct()
        self.refresh_standings(seasons)
        for table, column, values in (("load_audit", "file_date", [f"'{file_date}'"]), ("load_log", LOAD, gone)):
            if table_exists(self.spark, self.layers.p(table)):
                for value in values:
                    self.spark.sql(f"ALTER TABLE {self.layers.p(table)} DROP IF EXISTS PARTITION ({column} = {value})")

    def replay(self, drops: list[str] | None = None) -> DataFrame:
        """Apply every drop not yet logged, in date order; resumable."""
        done = self.applied_drops()
        for d in drops if drops is not None else self.raw.drop_dates():
            if d not in done:
                self.load_drop(d)
        return self.audit()

    def bootstrap(self, up_to: str) -> None:
        """Write every table as it stands after the drops up to ``up_to``.

        Loads all of them in one pass (no per-drop loop), used to start a
        pipeline part-way through the drop sequence.
        """
        now = load_time(self.spark)
        st = FinalState(self.raw, up_to=up_to, now=now)
        drops = [d for d in self.raw.drop_dates() if d <= up_to]
        number = (2 * F.array_position(F.array(*map(F.lit, drops)), F.col("file_date"))).cast("int")

        def write(table: str, rows: DataFrame, *dropped: str) -> partial:
            return partial(self.stored(table).write, rows.withColumn(LOAD, number).drop(*dropped), gathered=table not in ingest.GATHER)

        facts = [
            write(PROCESSED_TABLES[ds], ingest.one_per_drop(prepare(st.raw_table(ds), now), ds))
            for ds, (prepare, _, _) in ingest.FACT_SPECS.items()]
        results = st.results_prepared.persist()
        try:
            race_results, scores = presentation_loads(st, results, now)
            with session_conf(self.spark, **UNSORTED):
                side_by_side(
                    self.spark, *facts,
                    write("races", st.races_by_drop, "file_date"), write("circuits", st.circuits_by_drop),
                    write("driver", st.drivers_by_drop), write("constructor", st.constructors_by_drop),
                    write("race_results", race_results), write("calculated_race_results", scores, "file_date"),
                )
        finally:
            results.unpersist()
        self.rebuild_standings()
        log = self.spark.createDataFrame([(d,) for d in drops], "file_date string").select(
            now.alias("loaded_at"), "file_date", number.alias(LOAD))
        overwrite_partitions(self.spark, log, self.layers.p("load_log"), LOAD)

    def rebuild_standings(self) -> None:
        """Make both standings of all seasons anew from the stored race results."""
        results = self.spark.table(self.layers.g("race_results"))
        side_by_side(self.spark, *[
            lambda name=name, make=make: replace_table(make(results), self.layers.g(name), ["race_year"])
            for name, make in STANDINGS.items()])

    def carry_renames(self) -> None:
        """Put every driver and team under its current name in all presentation tables.

        The tables then stand as if all drops loaded so far had carried the
        current names from the start. They are made anew from those drops, in
        one pass; processed tables stay as delivered. Drops that arrive later
        bring their own names, so run it again after a further renaming.
        """
        loads = {r.file_date: r.load for r in self.log().orderBy(LOAD).collect()}
        if not loads:
            return
        self.settle_audit()
        now = load_time(self.spark)
        st = CurrentNames(self.raw, list(loads), now)
        number = F.create_map(*[F.lit(v) for pair in loads.items() for v in pair])[F.col("file_date")]
        results = st.results_prepared.persist()
        try:
            race_results, scores = presentation_loads(st, results, now)
            side_by_side(
                self.spark,
                *[partial(self.stored(t).replace_loads, rows.withColumn(LOAD, number), list(loads.values()))
                  for t, rows in (("race_results", race_results), ("calculated_race_results", scores))])
        finally:
            results.unpersist()
        self.rebuild_standings()

    def table(self, name: str) -> DataFrame:
        """A stored table in its declared column order."""
        return self.spark.table(self._table(name)).select(*TABLE_COLUMNS[name])


def scored_load(candidates: DataFrame, now: Column) -> DataFrame:
    return candidates.withColumns({"created_date": now, "updated_date": F.lit(None).cast("timestamp")})


def presentation_loads(st: FinalState, results: DataFrame, now: Column) -> tuple[DataFrame, DataFrame]:
    """What every drop adds to race results and to the scored table, told apart by ``file_date``."""
    races, drivers, constructors = st.races_by_drop, st.drivers_by_drop, st.constructors_by_drop
    return (
        presentation.race_results_for_drop(results, races, st.circuits_by_drop, drivers, constructors, now, by_drop=True),
        scored_load(presentation.scored_candidates(results, races, drivers, constructors, by_drop=True), now),
    )


def write_processed(st: FinalState, layers: Layers, datasets: Sequence[str] = DATASETS) -> None:
    """Write processed tables as they stand after a run of drops."""
    side_by_side(st.spark, *[
        partial(replace_table, ingest.with_race_range(getattr(st, ds)), layers.p(PROCESSED_TABLES[ds]), [ingest.RACE_RANGE])
        if ds in FACTS else partial(replace_table, getattr(st, ds), layers.p(PROCESSED_TABLES[ds]))
        for ds in datasets])


class LoggedPipeline(Pipeline):
    """Also logs how many rows each drop adds to and replaces in every processed table.

    The figures come from the stored loads, so a load that stops half-way and
    starts anew logs what it would have without the stop.
    """

    def _record(self, file_date: str, load: int, now: Column) -> None:
        entries, unknown = None, F.lit(None).cast("bigint")
        for dataset, name in PROCESSED_TABLES.items():
            entry = self.raw.drop(dataset, file_date).agg(F.count("*").alias("records"))
            if dataset in FACTS:
                entry = entry.select("records", *[unknown.alias(c) for c in ("inserted", "updated", "row_count")])
            else:
                entry = entry.join(self.stored(name).rows_of(load).agg(F.count("*").alias("inserted")), F.lit(True)).join(
                    self.spark.table(self._table(name)).agg(F.count("*").alias("row_count")), F.lit(True)).select(
                    "records", "inserted", F.lit(0).cast("bigint").alias("updated"), "row_count")
            entry = entry.where("records > 0").select(
                "*", F.lit(file_date).alias("file_date"), F.lit(PROCESSED_TABLES[dataset]).alias("table_name"))
            entries = entry if entries is None else entries.unionByName(entry)
        overwrite_partitions(self.spark, entries, self.layers.p("load_changes"), "file_date", "table_name")
        super()._record(file_date, load, now)

    def _fill(self, sizes: DataFrame) -> None:
        zero = F.lit(0).cast("bigint")
        self._complete("load_changes", sizes, {
            "inserted": F.coalesce("added", zero), "updated": F.coalesce(F.col("delivered") - F.col("added"), zero),
            "row_count": F.coalesce("size", zero)}, "file_date", "table_name")
        super()._fill(sizes)

    def changes(self) -> DataFrame:
        self.settle_audit()
        return self.spark.table(self.layers.p("load_changes")).select(
            F.col("file_date").cast("string"), "table_name", "records", "inserted", "updated", "row_count")


# ----------------------------------------------------------------- queries

def load_drop(spark, raw_dir: str, file_date: str | None = None) -> DataFrame:
    """Apply drop ``file_date`` (default: the latest) on top of all earlier drops.

    The state before the drop is rebuilt in one pass; the drop itself goes
    through the incremental path. Returns the twelve table sizes after it.
    """
    raw = RawDrops(spark, raw_dir)
    drops = raw.drop_dates()
    d = file_date or drops[-1]
    pipe = Pipeline(spark, raw, Layers.fresh(spark, "load"))
    earlier = [x for x in drops if x < d]
    if earlier:
        pipe.bootstrap(earlier[-1])
    pipe.load_drop(d)
    return pipe.audit().where(F.col("file_date") == F.lit(d)).select("table_name", "row_count")


def replay_all_drops(spark, raw_dir: str) -> DataFrame:
    """Reset both layers and apply every drop in date order."""
    raw = RawDrops(spark, raw_dir)
    layers = Layers.fresh(spark, "replay")
    layers.reset()
    pipe = Pipeline(spark, raw, layers)
    return pipe.replay()


def load_landed_drops(landed: LandedDrops, layers: Layers) -> DataFrame:
    """Load the landed drops that a store lacks, in date order; gives its log."""
    pipe = LoggedPipeline(landed.spark, landed, layers)
    pipe.replay()
    return pipe.changes()


def load_new_drops(spark, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Land the raw tables' drops as feed files and load those the store lacks.

    ``layers`` is a lasting store (:meth:`Layers.named`), which keeps its
    tables and log between runs; without one a new store takes every drop.
    """
    root, _ = land_drops(spark, raw_dir)
    return load_landed_drops(LandedDrops(spark, root), layers or Layers.fresh(spark, "store"))


def withdraw_drop(spark, raw_dir: str, file_date: str | None = None) -> DataFrame:
    """Load all drops, withdraw one (default: the third), and tell where the rows left come from.

    One row per table and delivering drop; tables whose rows name no drop have
    one row without a date.
    """
    raw = RawDrops(spark, raw_dir)
    pipe, drops = Pipeline(spark, raw, Layers.fresh(spark, "withdraw")), raw.drop_dates()
    pipe.bootstrap(drops[-1])
    pipe.withdraw(file_date or drops[2])
    return rows_by_drop(pipe)


def carry_renames(spark, raw_dir: str) -> DataFrame:
    """Load all drops, carry the current names through the presentation tables, and return the teams' standings."""
    raw = RawDrops(spark, raw_dir)
    pipe = Pipeline(spark, raw, Layers.fresh(spark, "renames"))
    pipe.bootstrap(raw.drop_dates()[-1])
    pipe.carry_renames()
    return pipe.table("constructor_standings")


def rows_by_drop(pipe: Pipeline) -> DataFrame:
    """Rows of every table by the drop they come from."""
    out = None
    for name in ALL_TABLES:
        rows, dated = pipe.table(name), F.lit(None).cast("string")
        if name == "races":
            last = max(pipe.stored(name).numbers(), default=0)
            dated = F.lit(pipe.log().where(F.col(LOAD) == last).select("file_date").first()[0])
        elif "file_date" in rows.columns:
            dated = F.col("file_date")
        counts = rows.groupBy(dated.alias("file_date")).agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), "file_date", "row_count")
        out = counts if out is None else out.unionByName(counts)
    return out


def standings_as_of_drop(spark, raw_dir: str, file_date: str | None = None) -> DataFrame:
    """Driver standings as they stood right after drop ``file_date`` (default: third drop).

    Standings are recomputed for touched seasons from race results, so after
    drop D they equal the standings of race results after drops up to D.
    """
    raw = RawDrops(spark, raw_dir)
    d = file_date or raw.drop_dates()[2]
    return FinalState(raw, up_to=d).driver_standings


def reload_race_partitions(spark, raw_dir: str) -> DataFrame:
    """Results loaded by replacing every race a drop touches with the drop's rows.

    Every drop is stored as a partition of its own, which later drops leave
    as it is; reading takes each race from the last drop that carries it.
    """
    raw = RawDrops(spark, raw_dir)
    layers = Layers.fresh(spark, "reload")
    layers.create()
    table = LoadedTable(spark, layers.p("results"), last_load_per("race_id"))
    for d in raw.drop_dates(("results",)):
        table.write(ingest.prepare_results(raw.drop("results", d), load_time(spark)), table.next())
    return spark.table(table.name).select(*ingest.RESULTS_COLUMNS)
