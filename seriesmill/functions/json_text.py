"""Validity tests for JSON held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(text) -> Column:
    """True when the whole text is one JSON object (trailing whitespace allowed).

    Put into an array the text must count as one element, alone and before another one.  That
    rejects a second value or other text after the object, also text that closes the array
    itself; the strict parse rejects single-quoted strings.
    """
    col = _col(text)
    elements = lambda end: F.json_array_length(F.concat(F.lit("["), col, F.lit(end)))
    alone = (elements("]") == 1) & (elements(",0]") == 2)
    strict = F.from_json(col, "map<string,string>", {"allowSingleQuotes": "false"}).isNotNull()
    return F.coalesce(F.json_object_keys(col).isNotNull() & alone & strict, F.lit(False))


def parses_as_json(text) -> Column:
    """True when the text is one JSON value of any kind (object, array, string, number...)."""
    col = _col(text)
    not_object = ~F.ltrim(col).startswith("{")
    return is_json_object(col) | F.coalesce(F.try_parse_json(col).isNotNull() & not_object, F.lit(False))
