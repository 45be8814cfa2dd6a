"""Sources and sinks: raw drops, landed feed files, API pages, raw catalog tables."""

from pitlane.sources.raw import DATASETS, DIMENSIONS, FACTS, RawDrops, raw_schema

__all__ = ["DATASETS", "DIMENSIONS", "FACTS", "RawDrops", "raw_schema"]
