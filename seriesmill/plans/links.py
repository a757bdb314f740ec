"""Queries over the fetched directory listings and the download plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill import tables
from seriesmill.operators import links
from seriesmill.session import run_dir
from seriesmill.sources.http import fetch_objects


def _pages(spark, root):
    return tables.listing_pages(spark, root)


def extract_listing_links(spark: SparkSession, root: str) -> DataFrame:
    return links.extract_links(_pages(spark, root))


def filter_file_links(spark: SparkSession, root: str) -> DataFrame:
    return links.filter_file_links(_pages(spark, root))


def plan_downloads(spark: SparkSession, root: str) -> DataFrame:
    return links.plan_downloads(_pages(spark, root))


def colliding_download_names(spark: SparkSession, root: str) -> DataFrame:
    return links.colliding_download_names(_pages(spark, root))


def listing_link_summary(spark: SparkSession, root: str) -> DataFrame:
    return links.listing_link_summary(_pages(spark, root))


def listing_changes(spark: SparkSession, root: str) -> DataFrame:
    return links.listing_changes(_pages(spark, root))


def plan_incremental_fetch(spark: SparkSession, root: str) -> DataFrame:
    return links.plan_incremental_fetch(_pages(spark, root), tables.fetched_files(spark, root))


def planned_not_staged(spark: SparkSession, root: str) -> DataFrame:
    return links.planned_not_staged(links.plan_downloads(_pages(spark, root)), tables.fetched_files(spark, root))


def fetch_listed_files(spark: SparkSession, root: str, max_concurrent: int = 5, timeout: float = 30.0) -> DataFrame:
    """Fetch every planned URL; the staged rows are written once and returned."""
    plan = links.plan_downloads(_pages(spark, root))
    fetched = fetch_objects(plan, max_concurrent, timeout)
    out = f"{run_dir(spark, 'fetch')}/staged"
    fetched.withColumn("fetched_at", F.current_timestamp()).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def retry_failed_fetches(
    spark: SparkSession, root: str, max_attempts: int = 3, max_concurrent: int = 5, timeout: float = 30.0
) -> DataFrame:
    """Fetch again the staged files whose fetch failed, up to ``max_attempts`` times.

    The URL of a staged key comes from the download plan of the listings.  Files
    that succeed are restaged (written with their bytes); the result has one row
    per failed key with the attempts used and the last error.
    """
    staged = tables.fetched_files(spark, root)
    plan = links.plan_downloads(_pages(spark, root)).select("key", "url")
    failed = staged.where(F.col("error").isNotNull()).select("key", "dataset").join(plan, "key", "left")
    work = run_dir(spark, "refetch")
    no_url = failed.where(F.col("url").isNull()).select(
        "key", "dataset", F.lit(0).alias("attempts"), F.lit(False).alias("restaged"),
        F.lit("no listed url").alias("last_error"),
    )
    pending = failed.where(F.col("url").isNotNull()).select("key", "dataset", "url")
    settled = []
    for attempt in range(1, max_attempts + 1):
        path = f"{work}/attempt-{attempt}"
        fetch_objects(pending, max_concurrent, timeout).write.mode("overwrite").parquet(path)
        result = spark.read.parquet(path)
        ok = result.where(F.col("error").isNull())
        ok.withColumn("fetched_at", F.current_timestamp()).write.mode("append").parquet(f"{work}/restaged")
        settled.append(ok.select("key", "dataset", F.lit(attempt).alias("attempts"), F.lit(True).alias("restaged"),
                                 F.lit(None).cast("string").alias("last_error")))
        failing = result.where(F.col("error").isNotNull())
        if attempt == max_attempts:
            settled.append(failing.select("key", "dataset", F.lit(attempt).alias("attempts"),
                                          F.lit(False).alias("restaged"), F.col("error").alias("last_error")))
        else:
            pending = failing.select("key", "dataset", "url")
    out = no_url
    for part in settled:
        out = out.unionByName(part)
    return out
