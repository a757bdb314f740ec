"""Link discovery on HTML directory listings and the download plan built from it.

Pages are parsed where they lie; the only shuffles are the groupings the queries
ask for (latest page per listing, one link per object key), each keyed finely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.functions.html import anchor_hrefs_udf, texts_before_anchors_udf
from seriesmill.functions.urls import authority, last_nonempty_segment, last_path_segment, resolve_url

# Date, time and size as a directory listing shows them: 3/14/2026 9:05 AM 12345
LISTED_STAMP = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}) (AM|PM) ([0-9]+)\z"


def extract_links(pages: DataFrame) -> DataFrame:
    """``page_id, pos, href`` for every anchor start tag, in document order."""
    return pages.select("page_id", F.posexplode(anchor_hrefs_udf("html")).alias("pos", "href")).select(
        "page_id", F.col("pos").cast("int").alias("pos"), "href"
    )


def filter_file_links(pages: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Links that name files on the listing's own host, resolved to absolute URLs.

    The raw href must be non-empty, not start with '?' and not end with '/'; the
    resolved URL's authority must equal the page's exactly (case and port count,
    the scheme does not).
    """
    links = extract_links(pages) if links is None else links
    candidates = links.where(
        F.col("href").isNotNull()
        & (F.col("href") != "")
        & ~F.col("href").startswith("?")
        & ~F.col("href").endswith("/")
    )
    with_page = candidates.join(pages.select("page_id", F.col("url").alias("page_url")), "page_id")
    resolved = with_page.withColumn("url", resolve_url("page_url", "href"))
    return resolved.where(authority("url") == authority("page_url")).select("page_id", "pos", "href", "url")


def latest_pages(pages: DataFrame) -> DataFrame:
    """The most recent fetch of each listing URL (greatest fetched_at, then page_id)."""
    latest = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).getField("page_id").alias("page_id"))
    return pages.join(latest.select("page_id"), "page_id", "left_semi")


def named_links(pages: DataFrame, kept: DataFrame) -> DataFrame:
    """Kept links with the object key they would be stored under; empty names dropped."""
    datasets = pages.select("page_id", last_nonempty_segment("url").alias("dataset"))
    named = kept.join(datasets, "page_id").withColumn("name", last_path_segment("url"))
    return named.where(F.col("name") != "").withColumn("key", F.concat_ws("/", "dataset", "name"))


def plan_downloads(pages: DataFrame) -> DataFrame:
    """One link per object key from the latest listing of each dataset (smallest pos wins)."""
    latest = latest_pages(pages)
    named = named_links(latest, filter_file_links(latest))
    return (
        named.groupBy("key")
        .agg(F.min(F.struct("pos", "page_id", "url", "dataset")).alias("_v"))
        .select("key", "_v.dataset", "_v.page_id", "_v.pos", "_v.url")
    )


def rename_downloads(plan: DataFrame, names: DataFrame) -> DataFrame:
    """The plan with chosen object names: a ``url, name`` row replaces the name taken from the URL.

    Where a URL is given several names the smallest holds; null names are ignored.
    """
    chosen = names.where("name IS NOT NULL").groupBy("url").agg(F.min("name").alias("_name"))
    key = F.coalesce(F.concat("dataset", F.lit("/"), "_name"), "key")
    return plan.join(chosen, "url", "left").withColumn("key", key).select(plan.columns)


def listed_stamps(pages: DataFrame) -> DataFrame:
    """``page_id, pos, modified, size`` of the anchors that follow a directory listing's date and size.

    The text before the anchor must be exactly month/day/year, hour:minute, AM or PM, and bytes,
    with a date and time that exist; times are UTC.
    """
    texts = pages.select("page_id", F.posexplode(texts_before_anchors_udf("html")).alias("pos", "text"))
    part = lambda n: F.regexp_extract("text", LISTED_STAMP, n).try_cast("int")
    hour = F.when(part(4).between(1, 12), part(4) % 12 + F.when(F.regexp_extract("text", LISTED_STAMP, 6) == "PM", 12).otherwise(0))
    modified = F.try_make_timestamp(part(3), part(1), part(2), hour, part(5), F.lit(0).cast("decimal(16,6)"), F.lit("UTC"))
    size = F.regexp_extract("text", LISTED_STAMP, 7).try_cast("bigint")
    return texts.where(F.col("text").rlike(LISTED_STAMP)).select("page_id", "pos", modified.alias("modified"), size.alias("size")).dropna()


def plan_incremental_fetch(pages: DataFrame, staged: DataFrame) -> DataFrame:
    """The planned downloads that are needed, with the reason: ``key, url, reason, modified, size``.

    A file is fetched when it is new, when its last fetch failed, when the listing does not date it,
    or when it changed since.  Listings leave out seconds, so a file counts as changed until a
    minute after its date.
    """
    last = staged.select("key", (F.col("error").isNotNull() | F.col("content").isNull()).alias("failed"), "fetched_at")
    planned = plan_downloads(pages).join(listed_stamps(pages), ["page_id", "pos"], "left").join(last, "key", "left")
    reason = (
        F.when(F.col("failed").isNull(), "new").when(F.col("failed"), "failed").when(F.col("modified").isNull(), "undated")
        .when(F.col("fetched_at") < F.col("modified") + F.expr("INTERVAL 1 MINUTE"), "changed")
    )
    return planned.select("key", "url", reason.alias("reason"), "modified", "size").where("reason IS NOT NULL")


def colliding_download_names(pages: DataFrame) -> DataFrame:
    """Object keys that two or more distinct URLs would write."""
    latest = latest_pages(pages)
    named = named_links(latest, filter_file_links(latest))
    return (
        named.select("key", "url")
        .distinct()
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n_urls"), F.array_sort(F.collect_list("url")).alias("urls"))
        .where(F.col("n_urls") >= 2)
    )


def listing_link_summary(pages: DataFrame) -> DataFrame:
    """Per page: anchors, anchors with an href, kept file links and planned object names."""
    links = extract_links(pages).cache()
    kept = filter_file_links(pages, links)
    anchor_counts = links.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("anchors"), F.count("href").alias("with_href")
    )
    named = kept.withColumn("name", last_path_segment("url"))
    kept_counts = named.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_distinct(F.when(F.col("name") != "", F.col("name"))).alias("planned"),
    )
    return (
        pages.select("page_id")
        .join(anchor_counts, "page_id", "left")
        .join(kept_counts, "page_id", "left")
        .select(
            "page_id",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("anchors", "with_href", "kept", "planned")],
        )
    )


def listing_changes(pages: DataFrame) -> DataFrame:
    """File links that appeared or disappeared between consecutive fetches of one listing."""
    w = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    pairs = pages.select(
        F.col("url").alias("listing_url"), "page_id", F.lag("page_id").over(w).alias("prev_page_id")
    ).where(F.col("prev_page_id").isNotNull())
    links = filter_file_links(pages).select("page_id", "url").distinct().cache()
    later = pairs.join(links, "page_id")
    earlier = pairs.join(links.withColumnRenamed("page_id", "prev_page_id"), "prev_page_id")
    added = later.join(
        links.withColumnRenamed("page_id", "prev_page_id"), ["prev_page_id", "url"], "left_anti"
    ).select("listing_url", "page_id", "url", F.lit("added").alias("change"))
    removed = earlier.join(links, ["page_id", "url"], "left_anti").select(
        "listing_url", "page_id", "url", F.lit("removed").alias("change")
    )
    return added.unionByName(removed)


def planned_not_staged(plan: DataFrame, staged: DataFrame) -> DataFrame:
    """Planned object keys with no staged file row at all."""
    return plan.join(staged.select("key"), "key", "left_anti").select("key", "url")
