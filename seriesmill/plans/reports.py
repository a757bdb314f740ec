"""The report job's queries: yearly totals, best years, the population join and friends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesmill import tables
from seriesmill.operators import population as pop
from seriesmill.operators import reports

# The report parameters used against the warehouse tables.
SERIES_ID = "QXS30006032"
PERIOD = "Q01"
NATIONAL_DOC_ID = 1


def yearly_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.yearly_totals(tables.observations(spark, root))


YEARLY_TOTALS_SQL = """
SELECT series_id, year, sum(value) AS total_value
FROM observations GROUP BY series_id, year
"""


def report_best_years(spark: SparkSession, root: str) -> DataFrame:
    return reports.best_years(tables.observations(spark, root))


BEST_YEARS_SQL = """
WITH t AS (SELECT series_id, year, sum(value) AS total_value FROM observations GROUP BY series_id, year),
r AS (SELECT *, row_number() OVER (PARTITION BY series_id
        ORDER BY total_value DESC NULLS LAST, year DESC NULLS LAST) AS rn FROM t)
SELECT series_id, year, total_value AS value FROM r WHERE rn = 1
"""


def report_best_years_trimmed(spark: SparkSession, root: str) -> DataFrame:
    return reports.best_years_trimmed(tables.observations(spark, root))


BEST_YEARS_TRIMMED_SQL = """
WITH t AS (SELECT trim(series_id, ' ') AS series_id, year, sum(value) AS total_value
           FROM observations GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY series_id
        ORDER BY total_value DESC NULLS LAST, year DESC NULLS LAST) AS rn FROM t)
SELECT series_id, year, total_value AS value FROM r WHERE rn = 1
"""


def filter_series_period(spark: SparkSession, root: str) -> DataFrame:
    return reports.filter_series_period(tables.observations(spark, root), SERIES_ID, PERIOD)


SERIES_PERIOD_SQL = f"""
SELECT trim(series_id, ' ') AS series_id, year, trim(period, ' ') AS period, value
FROM observations
WHERE trim(series_id, ' ') = '{SERIES_ID}' AND trim(period, ' ') = '{PERIOD}'
"""

# Lenient whole numbers from a JSON field: numbers and numeric text, truncated.
_LENIENT = """CAST(trunc(TRY_CAST(trim(json_extract_string(e, '$.{field}'), ' ') AS DECIMAL(38,10))) AS {type})"""

POPULATION_BY_YEAR_SQL = f"""
WITH v AS (SELECT doc_id, CASE WHEN json_valid(body) THEN body END AS j FROM population_docs),
d AS (
  SELECT doc_id, CAST(json_extract(j, '$.data') AS JSON[]) AS arr FROM v
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'ARRAY'
), e AS (
  SELECT doc_id, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos, unnest(arr) AS e FROM d
)
SELECT doc_id, pos,
       TRY_CAST({_LENIENT.format(field='Year', type='DECIMAL(38,0)')} AS INTEGER) AS year,
       TRY_CAST({_LENIENT.format(field='Population', type='DECIMAL(38,0)')} AS BIGINT) AS population
FROM e
"""


def population_by_year(spark: SparkSession, root: str) -> DataFrame:
    return pop.population_by_year(tables.population_docs(spark, root))


def report_population_join(spark: SparkSession, root: str) -> DataFrame:
    docs = tables.population_docs(spark, root)
    return reports.population_report(
        tables.observations(spark, root), pop.document_population(docs, NATIONAL_DOC_ID), SERIES_ID, PERIOD
    )


POPULATION_JOIN_SQL = f"""
WITH p AS ({POPULATION_BY_YEAR_SQL}),
l AS ({SERIES_PERIOD_SQL})
SELECT l.series_id, l.year, l.period, l.value, p.population AS "Population"
FROM l JOIN p ON l.year = p.year WHERE p.doc_id = {NATIONAL_DOC_ID}
"""


def population_join_all_series(spark: SparkSession, root: str) -> DataFrame:
    docs = tables.population_docs(spark, root)
    return reports.population_join_all_series(
        tables.observations(spark, root), pop.document_population(docs, NATIONAL_DOC_ID), PERIOD
    )


POPULATION_JOIN_ALL_SQL = f"""
WITH p AS ({POPULATION_BY_YEAR_SQL})
SELECT trim(o.series_id, ' ') AS series_id, o.year, trim(o.period, ' ') AS period, o.value,
       p.population AS "Population"
FROM observations o JOIN p ON o.year = p.year
WHERE p.doc_id = {NATIONAL_DOC_ID} AND trim(o.period, ' ') = '{PERIOD}'
"""


def value_per_capita(spark: SparkSession, root: str) -> DataFrame:
    docs = tables.population_docs(spark, root)
    return reports.value_per_capita(tables.observations(spark, root), pop.document_population(docs, NATIONAL_DOC_ID))


VALUE_PER_CAPITA_SQL = f"""
WITH p AS ({POPULATION_BY_YEAR_SQL}),
py AS (SELECT year, count(*) AS n, max(population) AS population FROM p
       WHERE doc_id = {NATIONAL_DOC_ID} AND year IS NOT NULL GROUP BY year),
t AS (SELECT series_id, year, sum(value) AS total_value FROM observations
      WHERE year IS NOT NULL GROUP BY series_id, year)
SELECT t.series_id, t.year, t.total_value, py.population,
       t.total_value / CAST(py.population AS DOUBLE) AS per_capita
FROM t JOIN py ON t.year = py.year
WHERE py.n = 1 AND py.population IS NOT NULL
"""


def top_series_by_best_value(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_by_value(reports.best_years(tables.observations(spark, root)), 100)


TOP_SERIES_BY_BEST_VALUE_SQL = f"""
WITH b AS ({BEST_YEARS_SQL})
SELECT CAST(row_number() OVER (ORDER BY value DESC, series_id ASC) AS INTEGER) AS rank, series_id, year, value
FROM b WHERE value IS NOT NULL AND NOT isnan(value)
ORDER BY rank LIMIT 100
"""


def population_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample standard deviation of national population, 2013 to 2018."""
    docs = tables.population_docs(spark, root)
    return reports.population_stats(pop.document_population(docs, NATIONAL_DOC_ID))


POPULATION_STATS_SQL = f"""
WITH p AS ({POPULATION_BY_YEAR_SQL})
SELECT avg(population) AS "Population Mean", stddev_samp(population) AS "Population Standard Deviation"
FROM p WHERE doc_id = {NATIONAL_DOC_ID} AND year BETWEEN 2013 AND 2018
"""
