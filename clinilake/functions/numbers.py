"""Lenient reading of numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain or exponent decimal notation with optional surrounding blanks, plus the
# special values NaN and Infinity in any case.  Anything else ('12,5', '<5',
# '1d', '1.5f', 'n/a', '') is not a number.
NUMBER_PATTERN = (
    r"^\s*("
    r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
    r"|(?i:nan)"
    r"|[+-]?(?i:infinity)"
    r")\s*$"
)


def lenient_double(c: Column) -> Column:
    """The double a text spells, or NULL when it spells no number."""
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))


def strict_int(c: Column) -> Column:
    """The integer a text of decimal digits spells (optional sign), else NULL."""
    return F.when(c.rlike(r"^[+-]?\d+$"), c.try_cast("int"))
