"""Mirroring staged files into a bucket: manifests, the guard, the change set and summaries.

A sync compares two manifests of ``(key, hash)`` rows - the staged files' content
MD5 and the bucket's normalised entity tags - per dataset folder.  Only keys and
hashes are shuffled; file bytes stay out of every join until an upload needs them.
A dataset whose fetch produced no usable file is blocked, so an empty listing can
never wipe its mirror.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.functions.hashing import is_md5_hex, md5_hex, multipart_count, normalise_etag
from seriesmill.functions.text import first_segment

NEW, MODIFIED, UNCHANGED, DELETED = "NEW", "MODIFIED", "UNCHANGED", "DELETED"


def source_manifest(staged: DataFrame) -> DataFrame:
    """``dataset, key, hash`` of every successfully fetched file (zero bytes included)."""
    ok = staged.where(F.col("error").isNull() & F.col("content").isNotNull())
    return ok.select("dataset", "key", md5_hex("content").alias("hash"))


def datasets_of(staged: DataFrame) -> DataFrame:
    return staged.select("dataset").distinct()


def target_manifest(listing: DataFrame, datasets: DataFrame) -> DataFrame:
    """``dataset, key, hash`` of bucket objects under each dataset folder ``<dataset>/``.

    The folder is matched as exact text, so ``ab/`` does not claim ``ab2/...``; the
    match is an equi-join on the key's first segment, which scales with the listing.
    """
    tagged = listing.where(F.col("key").contains("/")).withColumn("dataset", first_segment("key"))
    return tagged.join(datasets, "dataset", "inner").select(
        "dataset", "key", normalise_etag("etag").alias("hash")
    )


def listing_manifest(listing: DataFrame, prefix: str) -> DataFrame:
    """Bucket objects under one folder prefix (ending in '/'), tagged with its dataset."""
    dataset = prefix.rstrip("/")
    return listing.where(F.col("key").startswith(prefix)).select(
        F.lit(dataset).alias("dataset"), "key", normalise_etag("etag").alias("hash")
    )


def guard_nonempty_source(staged: DataFrame) -> DataFrame:
    """``dataset, n_files, ok``: a dataset may sync only if some fetch succeeded."""
    return (
        staged.groupBy("dataset")
        .agg(F.count_if(F.col("error").isNull()).alias("n_files"))
        .select("dataset", "n_files", (F.col("n_files") > 0).alias("ok"))
    )


def sync_changes(staged: DataFrame, listing: DataFrame) -> DataFrame:
    """Every key of every allowed dataset with its status and both hashes.

    NEW: staged only; MODIFIED: both, hashes differ (every multipart tag differs);
    UNCHANGED: equal hashes; DELETED: in the bucket folder with no staged row at all.
    Keys of failed fetches, blocked datasets and keys outside any dataset folder
    give no row.
    """
    guard = guard_nonempty_source(staged)
    allowed = guard.where("ok").select("dataset")
    source = source_manifest(staged).join(allowed, "dataset", "left_semi")
    target = target_manifest(listing, allowed)
    failed_keys = staged.where(F.col("error").isNotNull() | F.col("content").isNull()).select("key")
    target = target.join(failed_keys, "key", "left_anti")
    s = source.select("key", F.col("dataset").alias("s_dataset"), F.col("hash").alias("source_hash"))
    t = target.select("key", F.col("dataset").alias("t_dataset"), F.col("hash").alias("target_hash"))
    both = s.join(t, "key", "full_outer")
    status = (
        F.when(F.col("target_hash").isNull(), F.lit(NEW))
        .when(F.col("source_hash").isNull(), F.lit(DELETED))
        .when(F.col("source_hash") == F.col("target_hash"), F.lit(UNCHANGED))
        .otherwise(F.lit(MODIFIED))
    )
    return both.select(
        F.coalesce("s_dataset", "t_dataset").alias("dataset"),
        "key",
        status.alias("status"),
        "source_hash",
        "target_hash",
    )


def diff_uploads(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("status").isin(NEW, MODIFIED)).select("dataset", "key", "status")


def diff_deletes(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("status") == DELETED).select("dataset", "key", "status")


def sync_summary(changes: DataFrame, staged: DataFrame) -> DataFrame:
    """Per dataset (blocked ones with zeros) and in total: objects added or updated, removed."""
    counts = changes.groupBy("dataset").agg(
        F.count_if(F.col("status").isin(NEW, MODIFIED)).alias("added_or_updated"),
        F.count_if(F.col("status") == DELETED).alias("removed"),
    )
    per_dataset = datasets_of(staged).join(counts, "dataset", "left").select(
        "dataset",
        F.coalesce("added_or_updated", F.lit(0)).cast("bigint").alias("added_or_updated"),
        F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"),
    )
    total = per_dataset.agg(
        F.lit(None).cast("string").alias("dataset"),
        F.coalesce(F.sum("added_or_updated"), F.lit(0)).cast("bigint").alias("added_or_updated"),
        F.coalesce(F.sum("removed"), F.lit(0)).cast("bigint").alias("removed"),
    )
    return per_dataset.unionByName(total)


def mirror_report(changes: DataFrame, staged: DataFrame) -> DataFrame:
    """Per dataset: added_or_updated, removed and whether the guard allowed the sync."""
    guard = guard_nonempty_source(staged)
    counts = changes.groupBy("dataset").agg(
        F.count_if(F.col("status").isin(NEW, MODIFIED)).alias("added_or_updated"),
        F.count_if(F.col("status") == DELETED).alias("removed"),
    )
    return guard.join(counts, "dataset", "left").select(
        "dataset",
        F.coalesce("added_or_updated", F.lit(0)).cast("bigint").alias("added_or_updated"),
        F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"),
        "ok",
    )


def apply_to_listing(listing: DataFrame, applied: DataFrame) -> DataFrame:
    """The bucket manifest ``key, hash`` after copies and deletes took effect.

    ``applied`` holds ``key, action, hash`` rows of achieved outcomes: 'copied'
    keys take the new hash, 'deleted' keys disappear, every other key keeps its own.
    """
    current = listing.select("key", normalise_etag("etag").alias("hash"))
    touched = applied.where(F.col("action").isin("copied", "deleted")).select("key")
    kept = current.join(touched, "key", "left_anti")
    copied = applied.where(F.col("action") == "copied").select("key", "hash")
    return kept.unionByName(copied)


def planned_outcomes(changes: DataFrame) -> DataFrame:
    """Outcome rows a fully successful run of the change set would produce."""
    return changes.where(F.col("status").isin(NEW, MODIFIED, DELETED)).select(
        "key",
        F.when(F.col("status") == DELETED, F.lit("deleted")).otherwise(F.lit("copied")).alias("action"),
        F.col("source_hash").alias("hash"),
    )


def non_md5_etags(listing: DataFrame) -> DataFrame:
    """Objects whose normalised tag is not a 32-digit hex MD5, with any multipart count."""
    tagged = listing.select("key", normalise_etag("etag").alias("hash"), "size")
    return tagged.where(~is_md5_hex("hash")).select("key", "hash", "size", multipart_count("hash").alias("parts"))


def storage_by_prefix(listing: DataFrame) -> DataFrame:
    """Objects, bytes and newest write per top-level folder and storage class, with totals."""
    folder = F.when(F.col("key").contains("/"), first_segment("key")).otherwise(F.lit(""))
    return (
        listing.withColumn("folder", folder)
        .rollup("folder", "storage_class")
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.sum("size").cast("bigint").alias("bytes"),
            F.max("last_modified").alias("newest"),
        )
    )


def largest_objects(listing: DataFrame, n: int = 20) -> DataFrame:
    """The n largest objects by size (ties by key), ranked from 1."""
    order = [F.col("size").desc(), F.col("key").asc()]
    # Top-n per task then a merge of n rows; the ranking window sees only those n rows.
    top = listing.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "key", "size", "last_modified"
    )


def fetch_outcomes(staged: DataFrame) -> DataFrame:
    """Per dataset: files tried, succeeded, empty and failed, distinct errors, last fetch."""
    ok = F.col("error").isNull()
    return staged.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(ok).alias("ok"),
        F.count_if(ok & (F.length("content") == 0)).alias("empty"),
        F.count_if(~ok).alias("failed"),
        F.array_sort(F.collect_set("error")).alias("errors"),
        F.max("fetched_at").alias("last_fetch"),
    )
