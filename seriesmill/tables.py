"""Access to the warehouse tables kept as one Parquet dataset per table under a root folder.

Reads are lazy, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

OBSERVATIONS = "observations"
POPULATION_DOCS = "population_docs"
LISTING_PAGES = "listing_pages"
FETCHED_FILES = "fetched_files"
BUCKET_LISTING = "bucket_listing"
RESULT_FILES = "result_files"
NOTIFICATIONS = "notifications"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The dataset at ``path``; none if the path is missing or holds no files.  Other faults are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def observations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, OBSERVATIONS)


def population_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, POPULATION_DOCS)


def listing_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LISTING_PAGES)


def fetched_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FETCHED_FILES)


def bucket_listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BUCKET_LISTING)


def result_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RESULT_FILES)


def notifications(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, NOTIFICATIONS)
