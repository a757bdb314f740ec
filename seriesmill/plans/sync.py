"""Queries over the staged files and the mirror bucket listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesmill import tables
from seriesmill.operators import sync


def _staged(spark, root):
    return tables.fetched_files(spark, root)


def _listing(spark, root):
    return tables.bucket_listing(spark, root)


def source_manifest(spark: SparkSession, root: str) -> DataFrame:
    return sync.source_manifest(_staged(spark, root))


SOURCE_MANIFEST_SQL = """
SELECT dataset, key, lower(md5(content)) AS hash FROM fetched_files
WHERE error IS NULL AND content IS NOT NULL
"""


def target_manifest(spark: SparkSession, root: str) -> DataFrame:
    return sync.target_manifest(_listing(spark, root), sync.datasets_of(_staged(spark, root)))


TARGET_MANIFEST_SQL = """
SELECT d.dataset, b.key, lower(trim(b.etag, '"')) AS hash
FROM bucket_listing b JOIN (SELECT DISTINCT dataset FROM fetched_files) d
  ON starts_with(b.key, d.dataset || '/')
"""


def guard_nonempty_source(spark: SparkSession, root: str) -> DataFrame:
    return sync.guard_nonempty_source(_staged(spark, root))


GUARD_SQL = """
SELECT dataset, count(*) FILTER (WHERE error IS NULL) AS n_files,
       count(*) FILTER (WHERE error IS NULL) > 0 AS ok
FROM fetched_files GROUP BY dataset
"""


def sync_changes(spark: SparkSession, root: str) -> DataFrame:
    return sync.sync_changes(_staged(spark, root), _listing(spark, root))


SYNC_CHANGES_SQL = f"""
WITH g AS ({GUARD_SQL}),
s AS (SELECT f.dataset, f.key, lower(md5(f.content)) AS hash FROM fetched_files f
      JOIN g ON g.dataset = f.dataset AND g.ok WHERE f.error IS NULL AND f.content IS NOT NULL),
t AS (SELECT g.dataset, b.key, lower(trim(b.etag, '"')) AS hash FROM bucket_listing b
      JOIN g ON g.ok AND starts_with(b.key, g.dataset || '/')
      WHERE b.key NOT IN (SELECT key FROM fetched_files WHERE error IS NOT NULL OR content IS NULL))
SELECT coalesce(s.dataset, t.dataset) AS dataset, coalesce(s.key, t.key) AS key,
       CASE WHEN t.key IS NULL THEN 'NEW' WHEN s.key IS NULL THEN 'DELETED'
            WHEN s.hash = t.hash THEN 'UNCHANGED' ELSE 'MODIFIED' END AS status,
       s.hash AS source_hash, t.hash AS target_hash
FROM s FULL OUTER JOIN t ON s.key = t.key
"""


def diff_uploads(spark: SparkSession, root: str) -> DataFrame:
    return sync.diff_uploads(sync_changes(spark, root))


DIFF_UPLOADS_SQL = f"SELECT dataset, key, status FROM ({SYNC_CHANGES_SQL}) WHERE status IN ('NEW', 'MODIFIED')"


def diff_deletes(spark: SparkSession, root: str) -> DataFrame:
    return sync.diff_deletes(sync_changes(spark, root))


DIFF_DELETES_SQL = f"SELECT dataset, key, status FROM ({SYNC_CHANGES_SQL}) WHERE status = 'DELETED'"


def sync_summary(spark: SparkSession, root: str) -> DataFrame:
    return sync.sync_summary(sync_changes(spark, root), _staged(spark, root))


SYNC_SUMMARY_SQL = f"""
WITH c AS ({SYNC_CHANGES_SQL}),
d AS (SELECT f.dataset,
             (SELECT count(*) FROM c WHERE c.dataset = f.dataset AND c.status IN ('NEW', 'MODIFIED')) AS added_or_updated,
             (SELECT count(*) FROM c WHERE c.dataset = f.dataset AND c.status = 'DELETED') AS removed
      FROM (SELECT DISTINCT dataset FROM fetched_files) f)
SELECT dataset, added_or_updated, removed FROM d
UNION ALL
SELECT NULL, CAST(coalesce(sum(added_or_updated), 0) AS BIGINT), CAST(coalesce(sum(removed), 0) AS BIGINT) FROM d
"""

SYNC_MIRROR_SQL = f"""
WITH c AS ({SYNC_CHANGES_SQL}), g AS ({GUARD_SQL})
SELECT g.dataset,
       (SELECT count(*) FROM c WHERE c.dataset = g.dataset AND c.status IN ('NEW', 'MODIFIED')) AS added_or_updated,
       (SELECT count(*) FROM c WHERE c.dataset = g.dataset AND c.status = 'DELETED') AS removed,
       g.ok
FROM g
"""

MIRRORED_LISTING_SQL = f"""
WITH c AS ({SYNC_CHANGES_SQL})
SELECT b.key, lower(trim(b.etag, '"')) AS hash FROM bucket_listing b
WHERE b.key NOT IN (SELECT key FROM c WHERE status IN ('MODIFIED', 'DELETED'))
UNION ALL
SELECT key, source_hash FROM c WHERE status IN ('NEW', 'MODIFIED')
"""


def non_md5_etags(spark: SparkSession, root: str) -> DataFrame:
    return sync.non_md5_etags(_listing(spark, root))


NON_MD5_ETAGS_SQL = """
SELECT key, lower(trim(etag, '"')) AS hash, size,
       CASE WHEN regexp_matches(lower(trim(etag, '"')), '-[0-9]+$')
            THEN TRY_CAST(regexp_extract(lower(trim(etag, '"')), '-([0-9]+)$', 1) AS INTEGER) END AS parts
FROM bucket_listing WHERE NOT regexp_full_match(lower(trim(etag, '"')), '[0-9a-f]{32}')
"""


def storage_by_prefix(spark: SparkSession, root: str) -> DataFrame:
    return sync.storage_by_prefix(_listing(spark, root))


STORAGE_BY_PREFIX_SQL = """
SELECT CASE WHEN contains(key, '/') THEN split_part(key, '/', 1) ELSE '' END AS folder, storage_class,
       count(*) AS objects, CAST(sum(size) AS BIGINT) AS bytes, max(last_modified) AS newest
FROM bucket_listing GROUP BY ROLLUP (1, storage_class)
"""


def largest_objects(spark: SparkSession, root: str) -> DataFrame:
    return sync.largest_objects(_listing(spark, root))


LARGEST_OBJECTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY size DESC, key ASC) AS INTEGER) AS rank, key, size, last_modified
FROM bucket_listing ORDER BY rank LIMIT 20
"""


def fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return sync.fetch_outcomes(_staged(spark, root))


FETCH_OUTCOMES_SQL = """
SELECT dataset, count(*) AS files, count(*) FILTER (WHERE error IS NULL) AS ok,
       count(*) FILTER (WHERE error IS NULL AND octet_length(content) = 0) AS empty,
       count(*) FILTER (WHERE error IS NOT NULL) AS failed,
       coalesce(list_sort(list_distinct(list(error) FILTER (WHERE error IS NOT NULL))), []) AS errors,
       max(fetched_at) AS last_fetch
FROM fetched_files GROUP BY dataset
"""
