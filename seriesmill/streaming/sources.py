"""Streaming inputs: tables landing as Parquet files, and objects landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_stream(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_trigger: int | None = None
) -> DataFrame:
    """Rows of Parquet files as they appear in ``folder`` (each file read once)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def object_stream(spark: SparkSession, folder: str, glob: str = "*.json", files_per_trigger: int | None = None) -> DataFrame:
    """``key, content`` of files created under ``folder`` (key relative to the folder).

    The binary file source skips zero-byte files and names starting with '_' or '.'.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    base = folder.rstrip("/") + "/"
    stream = reader.load(folder)
    key = F.regexp_replace(F.col("path"), r"^.*?" + _escape(base.split("://")[-1].lstrip("/")), "")
    return stream.select(key.alias("key"), "content")


def _escape(text: str) -> str:
    import re

    return re.escape(text)


def run_until_idle(query) -> None:
    """Wait for a query started with ``availableNow`` to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
