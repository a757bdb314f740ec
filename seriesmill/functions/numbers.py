"""Lenient number reading, as the report job applies to API figures.

A JSON number arrives here as its text, a JSON string as its value.  Both are read
as a decimal number (surrounding blanks allowed) and truncated toward zero;
anything else - words, thousands separators, out-of-range magnitudes - is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any year or head count; 28 integer digits before the point.
LENIENT_DECIMAL = "decimal(38,10)"


def lenient_whole(c, type_name: str) -> Column:
    """Text or number -> whole number of ``type_name`` ('int' or 'bigint'), truncated."""
    col = F.col(c) if isinstance(c, str) else c
    # Digits beyond the decimal's scale are cut off, as the cast would round them up.
    short = F.regexp_replace(F.trim(col.cast("string")), r"^([+-]?[0-9]*\.[0-9]{10})[0-9]+\z", "$1")
    return short.try_cast(LENIENT_DECIMAL).try_cast(type_name)


def lenient_int(c) -> Column:
    return lenient_whole(c, "int")


def lenient_bigint(c) -> Column:
    return lenient_whole(c, "bigint")


def is_nan_safe(c) -> Column:
    """True for NaN, false for null and numbers."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.isnan(col), F.lit(False))

