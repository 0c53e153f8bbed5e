"""Case-insensitive term matching on labels, and digests of rows of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digest(*columns: Column | str) -> Column:
    """SHA-256 of some texts, as 32 bytes.  Their lengths are part of it, so that a text
    never runs into the next one; a NULL differs from an empty text."""
    parts = (F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in ((F.col(c) if isinstance(c, str) else c).cast("string") for c in columns))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def compact_key(c: Column) -> Column:
    """Bytes to join on that differ wherever the texts do.  A lower-case UUID takes 16
    bytes instead of 36; any other text gets a tail, so that it is never that short.  NULL
    becomes no bytes, so a join leaves out the NULLs of one side first."""
    uuid = c.rlike(r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z")
    short = F.when(uuid, F.unhex(F.replace(c, F.lit("-"), F.lit(""))))
    return F.coalesce(short.otherwise(F.concat(c.cast("binary"), F.lit(bytes(17)))), F.lit(b""))


def contains_term_pattern(term: Column) -> Column:
    """A LIKE pattern for "label contains term", ignoring case.

    ``%`` and ``_`` in the term keep their wildcard meaning; a backslash is a
    plain character, so it is doubled to escape Spark's default LIKE escape."""
    lowered = F.replace(F.lower(term), F.lit("\\"), F.lit("\\\\"))
    return F.concat(F.lit("%"), lowered, F.lit("%"))


def label_matches(description: Column, term: Column) -> Column:
    """True when the lower-cased description contains the lower-cased term."""
    return F.like(F.lower(description), contains_term_pattern(term))
