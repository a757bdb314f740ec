"""The report output bucket: per-day publication counts, unreadable parts and records read back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.json_text import is_json_object

RESULT_RECORD_SCHEMA = "struct<series_id: string, year: int, value: double>"


def _lines(files: DataFrame) -> DataFrame:
    """``key, line, text`` for every line of valid UTF-8 files (LF split, trailing CR dropped)."""
    raw = F.col("content").cast("string")
    valid = files.where(F.is_valid_utf8(raw)).select("key", raw.alias("_text"))
    return valid.select("key", F.posexplode(F.split("_text", "\n")).alias("_pos", "_line")).select(
        "key",
        (F.col("_pos") + 1).cast("int").alias("line"),
        F.regexp_replace("_line", "\r$", "").alias("text"),
    )


def _is_json_object_line(text) -> "F.Column":
    return is_json_object(text)


def invalid_result_files(files: DataFrame) -> DataFrame:
    """``.json`` parts a reader would reject: bad UTF-8, or lines that are not JSON objects."""
    parts = files.where(F.col("key").endswith(".json"))
    bad_utf8 = parts.where(~F.is_valid_utf8(F.col("content").cast("string"))).select(
        "key", F.lit("bad_utf8").alias("problem"), F.lit(None).cast("bigint").alias("bad_lines")
    )
    bad_json = (
        _lines(parts)
        .where((F.col("text") != "") & ~_is_json_object_line(F.col("text")))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("bad_lines"))
        .select("key", F.lit("bad_json").alias("problem"), "bad_lines")
    )
    return bad_utf8.unionByName(bad_json)


def best_years_records(files: DataFrame) -> DataFrame:
    """Published best-years parts read back: ``key, line, series_id, year, value``."""
    parts = files.where((F.split_part("key", F.lit("/"), F.lit(2)) == "best_years") & F.col("key").endswith(".json"))
    lines = _lines(parts).where((F.col("text") != "") & _is_json_object_line(F.col("text")))
    return lines.select("key", "line", F.from_json("text", RESULT_RECORD_SCHEMA).alias("r")).select(
        "key", "line", "r.series_id", "r.year", "r.value"
    )


def files_per_day(files: DataFrame) -> DataFrame:
    """Parts, markers and part bytes per dataset, report and day folder."""
    segments = F.split("key", "/")
    named = files.where(F.size(segments) >= 4).select(
        F.get(segments, 0).alias("dataset"),
        F.get(segments, 1).alias("report"),
        F.get(segments, 2).alias("day"),
        F.element_at(segments, -1).alias("name"),
        "key",
        "size",
    )
    is_part = F.col("key").endswith(".json")
    return named.groupBy("dataset", "report", "day").agg(
        F.count_if(is_part).alias("parts"),
        F.count_if(F.col("name") == "_SUCCESS").alias("markers"),
        F.coalesce(F.sum(F.when(is_part, F.col("size"))), F.lit(0)).cast("bigint").alias("bytes"),
    )
