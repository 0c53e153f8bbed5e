"""Date typing rules of the raw exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column) -> Column:
    """An empty text means "missing" for optional dates such as stops and deaths."""
    return F.nullif(c, F.lit(""))


def date_text(c: Column) -> Column:
    """The part of a timestamp text that :func:`date_of_prefix` reads."""
    return F.substring(c, 1, 10)


def date_of_prefix(c: Column) -> Column:
    """The calendar date written in the first ten characters of a date or timestamp
    text.  Zone offsets and clock times are ignored, so ``2020-01-01T23:30:00-05:00``
    is 1 January.  The cast is strict: a malformed date is an error, not a NULL."""
    return date_text(c).cast("date")


def iso_date(c: Column) -> Column:
    """A date printed as ``yyyy-MM-dd``."""
    return F.date_format(c, "yyyy-MM-dd")


def real_iso_date(c: Column) -> Column:
    """True when a text is exactly a real ``yyyy-MM-dd`` calendar day."""
    parsed = c.try_cast("date")
    return c.rlike(r"^\d{4}-\d{2}-\d{2}$") & parsed.isNotNull() & (
        F.date_format(parsed, "yyyy-MM-dd") == c
    )
