"""Operators: row changes, versioned history and table storage."""

from pitlane.operators.changes import (
    delete_where,
    guarded_upsert,
    insert_missing,
    latest_per_key,
    merge_columns,
    update_where,
    upsert,
)

__all__ = [
    "delete_where",
    "guarded_upsert",
    "insert_missing",
    "latest_per_key",
    "merge_columns",
    "update_where",
    "upsert",
]
