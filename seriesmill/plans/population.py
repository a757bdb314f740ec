"""Queries over the fetched population documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from seriesmill import tables
from seriesmill.operators import population as pop
from seriesmill.plans.reports import POPULATION_BY_YEAR_SQL
from seriesmill.session import run_dir
from seriesmill.sources.http import download_objects


def scan_population_documents(spark: SparkSession, root: str) -> DataFrame:
    return pop.document_envelope(tables.population_docs(spark, root))


SCAN_POPULATION_DOCUMENTS_SQL = """
WITH v AS (SELECT doc_id, CASE WHEN json_valid(body) THEN body END AS j FROM population_docs),
o AS (SELECT doc_id, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j FROM v)
SELECT doc_id, j IS NOT NULL AS valid_json,
       CASE WHEN json_type(j, '$.data') = 'ARRAY' THEN CAST(json_array_length(j, '$.data') AS BIGINT) END AS n_records,
       json_extract_string(j, '$.annotations.dataset_link') AS dataset_link,
       CASE WHEN json_type(j, '$.columns') = 'ARRAY' THEN CAST(json_extract_string(j, '$.columns[*]') AS VARCHAR[]) END AS column_names,
       TRY_CAST(json_extract_string(j, '$.page.limit') AS BIGINT) AS page_limit
FROM o
"""


def population_doc_quality(spark: SparkSession, root: str) -> DataFrame:
    return pop.document_quality(tables.population_docs(spark, root))


POPULATION_DOC_QUALITY_SQL = f"""
WITH p AS ({POPULATION_BY_YEAR_SQL}),
r AS (SELECT doc_id, year, population, count(*) OVER (PARTITION BY doc_id, year) AS n FROM p),
a AS (SELECT doc_id, count(*) FILTER (WHERE year IS NULL) AS bad_year,
             count(*) FILTER (WHERE population IS NULL) AS bad_population,
             count(*) FILTER (WHERE year IS NOT NULL AND n > 1) AS repeated_years
      FROM r GROUP BY doc_id),
v AS (SELECT doc_id, CASE WHEN json_valid(body) THEN body END AS j FROM population_docs),
o AS (SELECT doc_id, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j FROM v)
SELECT o.doc_id, o.j IS NOT NULL AS valid_json,
       CAST(coalesce(CASE WHEN json_type(o.j, '$.data') = 'ARRAY' THEN json_array_length(o.j, '$.data') END, 0) AS BIGINT) AS records,
       coalesce(a.bad_year, 0) AS bad_year, coalesce(a.bad_population, 0) AS bad_population,
       coalesce(a.repeated_years, 0) AS repeated_years
FROM o LEFT JOIN a ON a.doc_id = o.doc_id
"""


def population_growth(spark: SparkSession, root: str) -> DataFrame:
    return pop.population_growth(tables.population_docs(spark, root))


POPULATION_GROWTH_SQL = f"""
WITH p AS ({POPULATION_BY_YEAR_SQL}),
u AS (SELECT doc_id, year, any_value(population) AS population FROM p
      WHERE year IS NOT NULL AND population IS NOT NULL GROUP BY doc_id, year HAVING count(*) = 1)
SELECT u.doc_id, u.year, u.population, v.population AS prev_population,
       CASE WHEN v.population <> 0 THEN (u.population - v.population) / CAST(v.population AS DOUBLE) END AS growth
FROM u LEFT JOIN u v ON v.doc_id = u.doc_id AND v.year = u.year - 1
"""


def population_latest_by_area(spark: SparkSession, root: str) -> DataFrame:
    return pop.latest_by_area(tables.population_docs(spark, root))


POPULATION_LATEST_BY_AREA_SQL = f"""
WITH c AS (SELECT geo_name, doc_id FROM (
             SELECT geo_name, doc_id, row_number() OVER (PARTITION BY geo_name ORDER BY fetched_at DESC, doc_id DESC) AS rn
             FROM population_docs WHERE json_valid(body)) WHERE rn = 1),
p AS ({POPULATION_BY_YEAR_SQL})
SELECT c.geo_name, p.year, c.doc_id, max(p.population) AS population
FROM c JOIN p ON p.doc_id = c.doc_id
WHERE p.year IS NOT NULL AND p.population IS NOT NULL
GROUP BY c.geo_name, p.year, c.doc_id
"""


def fetch_population_data(
    spark: SparkSession,
    root: str,
    target_root: str | None = None,
    reader: Callable[[str, int, float, dict[str, str]], Iterator[bytes]] | None = None,
) -> DataFrame:
    """Asks the population API again for every area known and stages the answers as files, one outcome row each.

    Without a target they go to a fresh folder.  ``reader`` reads one address, as in ``download_objects``.
    """
    requests = pop.population_requests(tables.population_docs(spark, root), {"Accept": "application/json"})
    work = run_dir(spark, "population")
    # Written, so that no answer is asked for twice.
    download_objects(requests, target_root or f"{work}/staged", reader=reader).write.parquet(f"{work}/outcomes")
    return spark.read.parquet(f"{work}/outcomes")
