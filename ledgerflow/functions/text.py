"""Trimming and missing-marker handling for feed texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a feed text: space, tab, CR and LF.
# No-break and other Unicode spaces are deliberately kept.
TRIM_CHARS = " \t\r\n"

# The text a sender writes for an unknown value (case-sensitive).
MISSING_MARKER = "NULL"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing space, tab, CR and LF.

    Most texts begin and end with a character above the space.  They have nothing
    to remove and skip the costly trim.
    """
    bare = (F.substring(col, 1, 1) > " ") & (F.substring(col, -1, 1) > " ")
    return F.when(bare, col).otherwise(F.btrim(col, F.lit(TRIM_CHARS)))


def normalize_required(col: Column) -> Column:
    """Trimmed text, or NULL when missing: SQL NULL, blank, or the marker."""
    t = strip_ws(col)
    return F.when((t != "") & (t != MISSING_MARKER), t)


def normalize_optional(col: Column) -> Column:
    """Trimmed text, or NULL for SQL NULL or the marker.

    A blank optional value stays an empty string: it is malformed, not missing.
    """
    t = strip_ws(col)
    return F.when(t != MISSING_MARKER, t)


def is_blank(col: Column) -> Column:
    """True for a non-NULL text that is empty after trimming."""
    return strip_ws(col) == ""


def is_padded(col: Column) -> Column:
    """True for a non-blank text that starts or ends with trimmed characters."""
    return (strip_ws(col) != "") & (strip_ws(col) != col)
