"""The scheduled refresh: fetch what changed, mirror the raw datasets, land new series files, then report.

Each step runs only when the one before succeeded: every planned file arrived, and every
copy and delete of the allowed datasets took effect.  Datasets refused by the empty-source guard are
left as they were and reported, not treated as failures.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill import tables
from seriesmill.functions.text import first_segment
from seriesmill.operators import links
from seriesmill.operators.population import staged_document
from seriesmill.plans.landing import land_staged_files
from seriesmill.plans.report_job import publish
from seriesmill.plans.sync_job import mirror
from seriesmill.session import run_dir
from seriesmill.sources.http import fetch_objects
from seriesmill.tables import read_if_exists


class RefreshFailed(RuntimeError):
    """A step did not complete; the later ones were not run."""


def fetch_changes(
    spark: SparkSession,
    pages: DataFrame,
    staged: DataFrame,
    work: str,
    max_concurrent: int = 5,
    timeout: float = 60.0,
    opener: Callable[[str, float, dict[str, str]], bytes] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Fetches the listed files that are new, changed or failed last time.

    Returns the staged files brought up to date and the new ones among them.  Files that a listing
    no longer names leave the staged set, so the mirror deletes them; datasets without any listed
    file keep theirs.  A file that cannot be fetched raises ``RefreshFailed``.
    """
    links.plan_incremental_fetch(pages, staged).select("key", "url", first_segment("key").alias("dataset")).write.parquet(f"{work}/plan")
    fetched = fetch_objects(spark.read.parquet(f"{work}/plan"), max_concurrent, timeout, opener)
    fetched.withColumn("fetched_at", F.current_timestamp()).write.parquet(f"{work}/fetched")
    new = spark.read.parquet(f"{work}/fetched")
    failed = new.where("error IS NOT NULL").agg(F.count("*"), F.min(F.struct("key", "error"))).first()
    if failed[0]:
        raise RefreshFailed(f"{failed[0]} files could not be fetched, such as {failed[1].key}: {failed[1].error}; nothing else was run")
    links.plan_downloads(pages).select("key", "dataset").write.parquet(f"{work}/listed")
    listed = spark.read.parquet(f"{work}/listed")
    gone = staged.select("key", "dataset").join(listed.select("dataset").distinct(), "dataset", "left_semi").join(listed, "key", "left_anti")
    replaced = new.select("key").unionByName(gone.select("key"))
    return staged.join(replaced, "key", "left_anti").unionByName(new.drop("url"), allowMissingColumns=True), new


def refresh(
    spark: SparkSession,
    staged: DataFrame,
    listing: DataFrame,
    observations: DataFrame,
    population_docs: DataFrame,
    target_root: str,
    work: str,
) -> DataFrame:
    """Mirror, land and report; ``step, name, metric, value`` rows describe the run.

    The reports take the population file staged with the datasets; ``population_docs``
    serves only where none was staged.
    """
    run = mirror(spark, staged, listing, target_root, f"{work}/mirror")
    failures = run.outcomes.where(F.col("action").isin("failed", "rejected")).count()
    if failures:
        raise RefreshFailed(f"{failures} objects could not be mirrored; reports were not run")
    landed_path = f"{work}/landed"
    landed = land_staged_files(spark, staged, observations, landed_path)
    new_rows = read_if_exists(spark, landed_path)  # nothing is written when every file version was landed before
    refreshed = observations if new_rows is None else observations.unionByName(new_rows.drop("load_id"))
    population = staged_document(staged)
    reports = publish(spark, refreshed, population_docs if population.isEmpty() else population, f"{work}/reports")
    sync_rows = run.report.select(
        F.lit("sync").alias("step"),
        "dataset",
        F.stack(F.lit(3), F.lit("added_or_updated"), "added_or_updated", F.lit("removed"), "removed",
                F.lit("allowed"), F.col("ok").cast("bigint")).alias("metric", "value"),
    ).withColumnRenamed("dataset", "name")
    land_rows = landed.groupBy().agg(
        F.count_if("landed").cast("bigint").alias("files_landed"),
        F.coalesce(F.sum(F.when(F.col("landed"), F.col("rows"))), F.lit(0)).cast("bigint").alias("rows_landed"),
    ).select(
        F.lit("land").alias("step"), F.lit("observations").alias("name"),
        F.stack(F.lit(2), F.lit("files_landed"), "files_landed", F.lit("rows_landed"), "rows_landed").alias("metric", "value"),
    )
    report_rows = reports.select(
        F.lit("report").alias("step"), F.col("report").alias("name"), F.lit("rows").alias("metric"), F.col("rows").alias("value")
    )
    return sync_rows.unionByName(land_rows).unionByName(report_rows)


def daily_refresh(
    spark: SparkSession,
    root: str,
    target_root: str | None = None,
    work: str | None = None,
    opener: Callable[[str, float, dict[str, str]], bytes] | None = None,
) -> DataFrame:
    """The whole scheduled run on the warehouse tables; ``step, name, metric, value`` rows describe it.

    Without a target the mirror goes to a fresh folder.  ``opener`` fetches one URL, as in ``fetch_objects``.
    """
    work = work or run_dir(spark, "daily-refresh")
    staged, new = fetch_changes(spark, tables.listing_pages(spark, root), tables.fetched_files(spark, root), f"{work}/fetch", opener=opener)
    done = refresh(
        spark,
        staged,
        tables.bucket_listing(spark, root),
        tables.observations(spark, root),
        tables.population_docs(spark, root),
        target_root or f"{work}/bucket",
        work,
    )
    fetched = new.groupBy(F.col("dataset").alias("name")).agg(F.count("*").alias("value"))
    return fetched.select(F.lit("fetch").alias("step"), "name", F.lit("files_fetched").alias("metric"), "value").unionByName(done)
