"""Streaming log of the report output bucket: each new .json file once, with its text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def result_log_rows(objects: DataFrame) -> DataFrame:
    """``key, content_text, size`` for non-empty ``.json`` objects.

    Invalid UTF-8 sequences become U+FFFD, so every file is logged.
    """
    parts = objects.where(F.col("key").endswith(".json") & (F.length("content") > 0))
    return parts.select(
        "key",
        F.make_valid_utf8(F.col("content").cast("string")).alias("content_text"),
        F.length("content").cast("bigint").alias("size"),
    )


def start_result_log(objects_stream: DataFrame, log_path: str, checkpoint: str, available_now: bool = True):
    """Append each new result file to the log table exactly once.

    A key already logged is dropped (its id is kept in checkpointed state), so the
    same files fed again add nothing; the file sink commits each batch once.
    """
    rows = result_log_rows(objects_stream).dropDuplicates(["key"])
    writer = (
        rows.writeStream.format("parquet")
        .option("path", log_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
