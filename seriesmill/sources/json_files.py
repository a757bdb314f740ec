"""JSON documents and JSON Lines report folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_json_document(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read whole-file JSON documents, one nested row per file.

    Without a schema Spark infers one with an extra pass; pass a schema to skip it.
    """
    reader = spark.read.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def sink_json(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace a folder with the rows as JSON Lines; null fields are omitted.

    ``single_file`` gathers the result into one part file and is meant for small
    reports; large ones keep their partitioning so writes stay parallel.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").option("ignoreNullFields", "true").json(path)


def count_json_lines(spark: SparkSession, path: str) -> int:
    """Records written to a JSON Lines folder (one per line)."""
    return spark.read.text(path).count()
