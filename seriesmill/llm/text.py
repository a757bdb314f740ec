"""Text helpers shared by the corpus operators, as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLANK_WORD = r"[^\x20\x09-\x0D]+"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case.  Null becomes empty text.

    Pure ASCII text takes the quick built-in path, where both rules agree.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def blank_word_count(text: Column) -> Column:
    """Number of runs of characters other than blanks and line or page breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(BLANK_WORD)), F.lit(0)).cast("long")


def word_line(text: Column) -> Column:
    """The text's words (digits, letters a-z after lower-casing, anything beyond ASCII),
    each followed by one blank; empty when there is none."""
    line = F.trim(F.regexp_replace(ascii_lower(text), NOT_WORD, " "))
    return F.when(line == "", F.lit("")).otherwise(F.concat(line, F.lit(" ")))


def line_word_count(line: Column) -> Column:
    """Number of words in a ``word_line``."""
    return (F.char_length(line) - F.char_length(F.replace(line, F.lit(" "), F.lit("")))).cast("long")
