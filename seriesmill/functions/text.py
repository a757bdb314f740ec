"""String helpers for codes as the sources write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c) -> Column:
    """Remove leading and trailing blanks (U+0020 only; tabs and other characters stay)."""
    return F.btrim(_col(c), F.lit(" "))


def has_padding(c) -> Column:
    """True when the text starts or ends with a blank."""
    col = _col(c)
    return col.startswith(" ") | col.endswith(" ")


def first_segment(c, sep: str = "/") -> Column:
    """Text up to the first separator, or all of it when there is none."""
    return F.substring_index(_col(c), sep, 1)


def last_segment(c, sep: str = "/") -> Column:
    """Text after the last separator, or all of it when there is none."""
    return F.substring_index(_col(c), sep, -1)


def dataset_of_file_key(c="file_key") -> Column:
    """Dataset folder of a landed file key ``<dataset>/<file name>``."""
    return first_segment(c, "/")


def matches_trimmed_prefilter(c, value: str) -> Column:
    """A predicate Parquet can evaluate from row-group statistics.

    ``strip_blanks(c) == value`` holds only for text that starts with ``value`` or
    with a blank, so this superset can be pushed into the scan ahead of the exact test.
    """
    col = _col(c)
    if value.startswith(" "):
        return col.isNotNull()
    return col.startswith(value) | col.startswith(" ")
