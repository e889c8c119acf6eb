"""Column expressions shared by the jobs. All are built-in Spark expressions (JVM side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space in the Unicode sense (tabs, no-break spaces, ...).
# Spark's trim() only removes the space character.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def nan_to_null(col: Column) -> Column:
    """Double column with NaN turned into SQL NULL."""
    return F.nanvl(col.cast("double"), F.lit(None).cast("double"))


def to_double(col: Column) -> Column:
    """Text or number to double; anything unparsable, and NaN, becomes null."""
    return nan_to_null(col.try_cast("double"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def epoch_utc_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds.cast("double") / F.lit(86400)).cast("int"))
