"""The processed layer as it stands after a run of drops, computed in one pass.

``FinalState(raw)`` describes every processed table after all drops (or
after the drops up to ``up_to``) were applied in date order, without storing
anything: dimension tables are the last drop's snapshot, fact tables are the
latest prepared row per key. Presentation jobs read from it; the stored,
incremental pipeline produces the same rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.plans import ingest
from pitlane.sources.raw import RawDrops


class FinalState:
    def __init__(self, raw: RawDrops, up_to: str | None = None, now: Column | None = None):
        self.raw = raw
        self.spark = raw.spark
        self.up_to = up_to
        self.now = now if now is not None else F.current_timestamp()

    # raw drops within range ------------------------------------------------
    def raw_table(self, dataset: str) -> DataFrame:
        if self.up_to is None:
            return self.raw.table(dataset)
        return self.raw.drops_before(dataset, self.up_to)

    def last_drop(self, dataset: str) -> str | None:
        return self.raw_table(dataset).agg(F.max("file_date")).first()[0]

    def snapshot(self, dataset: str) -> DataFrame:
        """The raw rows of the dataset's latest drop within range."""
        d = self.last_drop(dataset)
        return self.raw_table(dataset).where(F.col("file_date") == F.lit(d))

    # dimensions (each drop's snapshot, keyed by file_date) -----------------
    @cached_property
    def circuits_by_drop(self) -> DataFrame:
        return ingest.shape_circuits(self.raw_table("circuits"), self.now)

    @cached_property
    def races_by_drop(self) -> DataFrame:
        return ingest.shape_races(self.raw_table("races"), self.now, keep_file_date=True)

    @cached_property
    def constructors_by_drop(self) -> DataFrame:
        return ingest.shape_constructors(self.raw_table("constructors"), self.now)

    @cached_property
    def drivers_by_drop(self) -> DataFrame:
        return ingest.shape_drivers(self.raw_table("drivers"), self.now)

    # processed dimensions: the latest snapshot ------------------------------
    @cached_property
    def circuits(self) -> DataFrame:
        return ingest.shape_circuits(self.snapshot("circuits"), self.now)

    @cached_property
    def races(self) -> DataFrame:
        return ingest.shape_races(self.snapshot("races"), self.now)

    @cached_property
    def constructors(self) -> DataFrame:
        return ingest.shape_constructors(self.snapshot("constructors"), self.now)

    @cached_property
    def drivers(self) -> DataFrame:
        return ingest.shape_drivers(self.snapshot("drivers"), self.now)

    # processed facts ---------------------------------------------------------
    @cached_property
    def results_prepared(self) -> DataFrame:
        """Every drop's prepared results rows (one per drop, race and driver)."""
        return ingest.prepare_results(self.raw_table("results"), self.now)

    @cached_property
    def results(self) -> DataFrame:
        return ingest.fact_after_drops(self.raw_table("results"), "results", self.now)

    @cached_property
    def pit_stops(self) -> DataFrame:
        return ingest.fact_after_drops(self.raw_table("pit_stops"), "pit_stops", self.now)

    @cached_property
    def lap_times(self) -> DataFrame:
        return ingest.fact_after_drops(self.raw_table("lap_times"), "lap_times", self.now)

    @cached_property
    def qualifying(self) -> DataFrame:
        return ingest.fact_after_drops(self.raw_table("qualifying"), "qualifying", self.now)

    # presentation --------------------------------------------------------------
    @cached_property
    def race_results(self) -> DataFrame:
        from pitlane.plans import presentation

        return presentation.race_results_after_drops(self)

    @cached_property
    def driver_standings(self) -> DataFrame:
        from pitlane.plans import presentation

        return presentation.driver_standings_from(self.race_results)

    @cached_property
    def constructor_standings(self) -> DataFrame:
        from pitlane.plans import presentation

        return presentation.constructor_standings_from(self.race_results)

    @cached_property
    def scored_results(self) -> DataFrame:
        from pitlane.plans import presentation

        return presentation.scored_results_after_drops(self)


def state(spark, raw_dir: str, up_to: str | None = None) -> FinalState:
    return FinalState(RawDrops(spark, raw_dir), up_to)
