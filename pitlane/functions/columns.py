"""Scalar column expressions shared by the jobs.

All of these compose built-in functions; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's text placeholder for "no value".
FEED_NULL = "\\N"

# Lap and qualifying times: minutes, a colon, seconds and milliseconds.
LAP_TIME_PATTERN = r"^\s*(\d+):(\d{2})\.(\d{3})\s*$"

# Pit stop durations: seconds, or minutes and two digits of seconds below 60.
DURATION_PATTERN = r"^\s*(?:(\d{1,6}):(?=[0-5]\d\.))?(\d{1,6})\.(\d{3})\s*$"


def text_to_double(c: Column | str) -> Column:
    """Parse text such as a coordinate into a DOUBLE.

    Surrounding white space is ignored; NULL, the feed placeholder and
    unparsable text give NULL instead of an error (ANSI-safe).
    """
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.trim(c)
    return F.when(trimmed == F.lit(FEED_NULL), F.lit(None).cast("double")).otherwise(
        trimmed.try_cast("double")
    )


def is_bad_number(c: Column | str) -> Column:
    """True when text is present, not the placeholder, yet does not parse."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.trim(c)
    return (
        c.isNotNull()
        & (trimmed != F.lit(FEED_NULL))
        & trimmed.try_cast("double").isNull()
    )


def duration_text_to_ms(c: Column | str) -> Column:
    """Milliseconds of a duration such as ``23.456`` or ``1:02.345``; NULL for other text."""
    c = F.col(c) if isinstance(c, str) else c
    minutes, seconds, millis = [F.regexp_extract(c, DURATION_PATTERN, i).try_cast("bigint") for i in (1, 2, 3)]
    return F.coalesce(minutes, F.lit(0)) * 60_000 + seconds * 1_000 + millis


def race_timestamp(date_col: Column | str, time_col: Column | str) -> Column:
    """Combine a DATE and an ``HH:mm:ss`` text into a UTC timestamp.

    NULL when either part is missing or the time is not of that form.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    well_formed = t.rlike(r"^\d{2}:\d{2}:\d{2}$")
    text = F.concat(d.cast("string"), F.lit(" "), t, F.lit(" +00:00"))
    return F.when(
        well_formed, F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss xxx"))
    )


def full_name(struct_col: Column | str, separator: str = "") -> Column:
    """Forename immediately followed by surname; NULL if any part is NULL."""
    s = F.col(struct_col) if isinstance(struct_col, str) else struct_col
    parts = [s.getField("forename"), s.getField("surname")]
    if separator:
        parts.insert(1, F.lit(separator))
    return F.concat(*parts)


def lap_text_to_ms(c: Column | str) -> Column:
    """Milliseconds from ``M:SS.mmm`` text; NULL for empty or other text."""
    c = F.col(c) if isinstance(c, str) else c
    minutes = F.regexp_extract(c, LAP_TIME_PATTERN, 1)
    seconds = F.regexp_extract(c, LAP_TIME_PATTERN, 2)
    millis = F.regexp_extract(c, LAP_TIME_PATTERN, 3)
    value = (
        minutes.cast("bigint") * F.lit(60000)
        + seconds.cast("bigint") * F.lit(1000)
        + millis.cast("bigint")
    )
    return F.when(c.rlike(LAP_TIME_PATTERN), value)
