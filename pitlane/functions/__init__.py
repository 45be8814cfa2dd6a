"""Column-level helpers: built-in Spark expressions only, so they stay inside
whole-stage code generation."""

from pitlane.functions.columns import (
    full_name,
    lap_text_to_ms,
    race_timestamp,
    text_to_double,
)

__all__ = [
    "full_name",
    "lap_text_to_ms",
    "race_timestamp",
    "text_to_double",
]
