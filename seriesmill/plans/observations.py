"""Queries over the landed observation rows: versions, repeats, revisions and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesmill import tables
from seriesmill.operators import catalogue, history, observations, series
from seriesmill.operators.current_table import CurrentTable
from seriesmill.operators.history import ObservationHistory
from seriesmill.session import run_dir


def current_observations(spark: SparkSession, root: str) -> DataFrame:
    """The current table, built by merging the landed rows into an empty table."""
    table = CurrentTable(spark, run_dir(spark, "current-observations"))
    table.merge(tables.observations(spark, root))
    return table.read()


CURRENT_OBSERVATIONS_SQL = """
SELECT file_key, line_no, series_id, year, period, value, footnote_codes, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY file_key, line_no ORDER BY loaded_at DESC) AS rn
  FROM observations) WHERE rn = 1
"""


def observation_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each file line with the time it was valid, from a persisted history table."""
    table = ObservationHistory(spark, run_dir(spark, "observation-history"))
    table.merge(tables.observations(spark, root))
    return table.read()


OBSERVATION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT file_key, line_no, loaded_at, series_id, year, period, value, footnote_codes FROM observations),
o AS (SELECT *, lag(loaded_at) OVER w IS NULL OR lag(series_id) OVER w IS DISTINCT FROM series_id
             OR lag(year) OVER w IS DISTINCT FROM year OR lag(period) OVER w IS DISTINCT FROM period
             OR lag(value) OVER w IS DISTINCT FROM value OR lag(footnote_codes) OVER w IS DISTINCT FROM footnote_codes AS opens
      FROM v WINDOW w AS (PARTITION BY file_key, line_no ORDER BY loaded_at))
SELECT file_key, line_no, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY file_key, line_no ORDER BY loaded_at) AS valid_to,
       series_id, year, period, value, footnote_codes
FROM o WHERE opens
"""


def best_year_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Each time a load changed a series' best year or its total, with the old and new figures."""
    return history.best_year_restatements(observation_history(spark, root))


# The report is computed anew at every load time and compared with the one before.
BEST_YEAR_RESTATEMENTS_SQL = """
WITH t AS (SELECT load, lag(load) OVER (ORDER BY load) AS before FROM (SELECT DISTINCT loaded_at AS load FROM observations)),
v AS (SELECT DISTINCT file_key, line_no, loaded_at, trim(series_id, ' ') AS series_id, year, value FROM observations),
h AS (SELECT *, lead(loaded_at) OVER (PARTITION BY file_key, line_no ORDER BY loaded_at) AS until FROM v),
k AS (SELECT load, before, series_id, year, round(sum(value), 6) AS total
      FROM t JOIN h ON loaded_at <= load AND (until IS NULL OR until > load) GROUP BY ALL),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY load, series_id
        ORDER BY total DESC NULLS LAST, year DESC NULLS LAST) AS rn FROM k) WHERE rn = 1)
SELECT n.series_id, n.load AS changed_at, o.year AS old_year, o.total AS old_value, n.year AS new_year, n.total AS new_value
FROM r n JOIN r o ON o.series_id = n.series_id AND o.load = n.before
WHERE o.year IS DISTINCT FROM n.year OR o.total IS DISTINCT FROM n.total
"""


def series_current_values(spark: SparkSession, root: str) -> DataFrame:
    return observations.series_current_values(tables.observations(spark, root))


SERIES_CURRENT_SQL = """
SELECT series_id, year, period, value, footnote_codes, file_key, loaded_at FROM (
  SELECT trim(series_id, ' ') AS series_id, year, trim(period, ' ') AS period, value, footnote_codes,
         file_key, loaded_at,
         row_number() OVER (PARTITION BY trim(series_id, ' '), year, trim(period, ' ')
                            ORDER BY loaded_at DESC, file_key DESC, line_no DESC) AS rn
  FROM observations WHERE year IS NOT NULL AND period IS NOT NULL) WHERE rn = 1
"""


def value_revisions(spark: SparkSession, root: str) -> DataFrame:
    return observations.value_revisions(tables.observations(spark, root))


VALUE_REVISIONS_SQL = """
WITH v AS (SELECT DISTINCT file_key, line_no, loaded_at, series_id, value FROM observations),
p AS (SELECT file_key, line_no, series_id,
             lag(loaded_at) OVER w AS old_loaded_at, loaded_at AS new_loaded_at,
             lag(value) OVER w AS old_value, value AS new_value
      FROM v WINDOW w AS (PARTITION BY file_key, line_no ORDER BY loaded_at))
SELECT * FROM p WHERE old_loaded_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""


def conflicting_observations(spark: SparkSession, root: str) -> DataFrame:
    return observations.conflicting_observations(tables.observations(spark, root))


CONFLICTING_SQL = f"""
WITH c AS ({CURRENT_OBSERVATIONS_SQL}),
k AS (SELECT DISTINCT trim(series_id, ' ') AS series_id, year, trim(period, ' ') AS period, value
      FROM c WHERE year IS NOT NULL AND period IS NOT NULL AND value IS NOT NULL)
SELECT series_id, year, period, count(*) AS n_values, min(value) AS min_value, max(value) AS max_value
FROM k GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


def duplicate_observations(spark: SparkSession, root: str) -> DataFrame:
    return observations.duplicate_rows(tables.observations(spark, root))


DUPLICATES_SQL = """
SELECT file_key, line_no, loaded_at, count(*) AS copies FROM observations
GROUP BY file_key, line_no, loaded_at, series_id, year, period, value, footnote_codes
HAVING count(*) >= 2
"""


def observation_quality_by_file(spark: SparkSession, root: str) -> DataFrame:
    return observations.quality_by_file(tables.observations(spark, root))


QUALITY_BY_FILE_SQL = """
SELECT file_key, count(*) AS rows, count(DISTINCT line_no) AS lines,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM observations o2 WHERE o2.file_key = o.file_key)) AS exact_repeats,
       count(*) FILTER (WHERE year IS NULL) AS null_year,
       count(*) FILTER (WHERE value IS NULL) AS null_value,
       count(*) FILTER (WHERE period IS NULL) AS null_period,
       count(*) FILTER (WHERE starts_with(series_id, ' ') OR ends_with(series_id, ' ')) AS padded_series,
       count(*) FILTER (WHERE starts_with(period, ' ') OR ends_with(period, ' ')) AS padded_period,
       count(DISTINCT loaded_at) AS loads
FROM observations o GROUP BY file_key
"""


def validate_observations(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the rows that break the source format; return the quarantined rows."""
    path = f"{run_dir(spark, 'quarantine')}/observations"
    observations.quarantine(tables.observations(spark, root), path)
    return spark.read.parquet(path).select(*observations.ROW_KEY, "reasons")


VALIDATE_SQL = """
WITH r AS (SELECT DISTINCT file_key, line_no, loaded_at, year, period, value FROM observations),
c AS (SELECT file_key, line_no, loaded_at, list_filter([
        CASE WHEN year IS NULL THEN 'year_null' END,
        CASE WHEN year IS NOT NULL AND (year < 1900 OR year > 2100) THEN 'year_range' END,
        CASE WHEN period IS NULL OR NOT regexp_full_match(rtrim(period, ' '), '(Q0[1-5]|M0[1-9]|M1[0-3]|A01)')
             THEN 'period_bad' END,
        CASE WHEN value IS NULL OR isnan(value) THEN 'value_null' END], lambda x: x IS NOT NULL) AS reasons
      FROM r)
SELECT * FROM c WHERE len(reasons) > 0
"""


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    return series.series_coverage(tables.observations(spark, root))


SERIES_COVERAGE_SQL = """
SELECT trim(series_id, ' ') AS series_id, min(year) AS first_year, max(year) AS last_year, count(*) AS rows,
       count(DISTINCT trim(period, ' ')) AS periods, count(DISTINCT file_key) AS files,
       count(DISTINCT year) AS years
FROM observations GROUP BY 1
"""


def series_year_gaps(spark: SparkSession, root: str) -> DataFrame:
    return series.series_year_gaps(tables.observations(spark, root))


SERIES_YEAR_GAPS_SQL = """
WITH y AS (SELECT DISTINCT trim(series_id, ' ') AS series_id, year FROM observations WHERE year IS NOT NULL),
s AS (SELECT series_id, min(year) AS lo, max(year) AS hi FROM y GROUP BY 1),
c AS (SELECT series_id, CAST(unnest(range(lo + 1, hi)) AS INTEGER) AS missing_year FROM s WHERE hi - lo > 1)
SELECT c.series_id, c.missing_year FROM c
WHERE NOT EXISTS (SELECT 1 FROM y WHERE y.series_id = c.series_id AND y.year = c.missing_year)
"""


def _current(spark: SparkSession, root: str) -> DataFrame:
    return observations.series_current_values(tables.observations(spark, root))


def latest_value_per_series(spark: SparkSession, root: str) -> DataFrame:
    return series.latest_value_per_series(_current(spark, root))


LATEST_VALUE_SQL = f"""
WITH c AS ({SERIES_CURRENT_SQL})
SELECT series_id, year, period, value FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY year DESC, period DESC) AS rn
  FROM c WHERE value IS NOT NULL AND NOT isnan(value)) WHERE rn = 1
"""


def quarterly_pivot(spark: SparkSession, root: str) -> DataFrame:
    return series.quarterly_pivot(_current(spark, root))


QUARTERLY_PIVOT_SQL = f"""
WITH c AS ({SERIES_CURRENT_SQL})
SELECT series_id, year,
       max(value) FILTER (WHERE period = 'Q01') AS q1, max(value) FILTER (WHERE period = 'Q02') AS q2,
       max(value) FILTER (WHERE period = 'Q03') AS q3, max(value) FILTER (WHERE period = 'Q04') AS q4,
       max(value) FILTER (WHERE period = 'Q05') AS q5
FROM c WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04', 'Q05') GROUP BY series_id, year
"""


def series_value_stats(spark: SparkSession, root: str) -> DataFrame:
    return series.series_value_stats(_current(spark, root))


SERIES_VALUE_STATS_SQL = f"""
WITH c AS ({SERIES_CURRENT_SQL}),
f AS (SELECT series_id, CASE WHEN NOT isnan(value) THEN value END AS v FROM c)
SELECT series_id, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min_value, max(v) AS max_value
FROM f GROUP BY series_id
"""


def series_linear_trend(spark: SparkSession, root: str) -> DataFrame:
    return series.series_linear_trend(_current(spark, root))


SERIES_LINEAR_TREND_SQL = f"""
WITH c AS ({SERIES_CURRENT_SQL}),
t AS (SELECT series_id, year, sum(value) AS total FROM c GROUP BY series_id, year),
p AS (SELECT series_id, CAST(year AS DOUBLE) AS x, total AS y FROM t
      WHERE year IS NOT NULL AND total IS NOT NULL AND NOT isnan(total))
SELECT series_id, count(*) AS n_years, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN regr_syy(y, x) > 0
            THEN regr_sxy(y, x) * regr_sxy(y, x) / (regr_sxx(y, x) * regr_syy(y, x)) END AS r2
FROM p GROUP BY series_id HAVING count(*) >= 2
"""


def year_over_year_change(spark: SparkSession, root: str) -> DataFrame:
    return series.year_over_year_change(_current(spark, root))


YEAR_OVER_YEAR_SQL = f"""
WITH c AS ({SERIES_CURRENT_SQL})
SELECT c.series_id, c.period, c.year, c.value, p.value AS prev_value, c.value - p.value AS change,
       CASE WHEN p.value <> 0 THEN (c.value - p.value) / p.value END AS pct_change
FROM c LEFT JOIN c p ON p.series_id = c.series_id AND p.period = c.period AND p.year = c.year - 1
"""


def implausible_changes(spark: SparkSession, root: str) -> DataFrame:
    """Values that jump from a year earlier as their series never does, to be checked before they are reported."""
    return series.implausible_changes(observations.series_current_values(tables.observations(spark, root)))


IMPLAUSIBLE_CHANGES_SQL = f"""
WITH y AS (SELECT * FROM ({YEAR_OVER_YEAR_SQL}) WHERE change IS NOT NULL AND isfinite(change)),
m AS (SELECT series_id, median(change) AS median_change FROM y GROUP BY 1),
s AS (SELECT series_id, any_value(median_change) AS median_change, median(abs(change - median_change)) AS spread
      FROM y JOIN m USING (series_id) GROUP BY 1)
SELECT series_id, period, year, value, prev_value, round(change, 6) AS change, round(median_change, 6) AS median_change,
       round(spread, 6) AS spread
FROM y JOIN s USING (series_id) WHERE round(abs(change - median_change), 6) > round(5 * spread, 6)
"""


def forecast_next_year(spark: SparkSession, root: str, last_year: int = 2025) -> DataFrame:
    """Every series' expected figures for the coming year, per period."""
    return series.forecast_next_year(observations.series_current_values(tables.observations(spark, root)), last_year)


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.dataset_summary(tables.observations(spark, root))


DATASET_SUMMARY_SQL = """
SELECT split_part(file_key, '/', 1) AS dataset, count(DISTINCT file_key) AS files,
       count(DISTINCT trim(series_id, ' ')) AS series, count(*) AS rows,
       min(year) AS first_year, max(year) AS last_year, max(loaded_at) AS last_load
FROM observations GROUP BY 1
"""


def footnote_code_counts(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.footnote_code_counts(tables.observations(spark, root))


FOOTNOTE_CODE_COUNTS_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, split_part(file_key, '/', 1) AS dataset, footnote_codes
           FROM observations WHERE footnote_codes IS NOT NULL),
c AS (SELECT DISTINCT rid, dataset, trim(unnest(string_split(footnote_codes, ',')), ' ') AS code FROM r)
SELECT dataset, code, count(*) AS rows FROM c WHERE code <> '' GROUP BY 1, 2
"""


def approx_distinct_series(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.approx_distinct_series(tables.observations(spark, root))


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.approx_value_quantiles(tables.observations(spark, root))


def approx_top_series_by_rows(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.approx_top_series_by_rows(tables.observations(spark, root))


def stale_series(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.stale_series(tables.observations(spark, root))


STALE_SERIES_SQL = """
WITH s AS (SELECT split_part(file_key, '/', 1) AS dataset, trim(series_id, ' ') AS series_id, max(year) AS last_year
           FROM observations WHERE year IS NOT NULL GROUP BY 1, 2),
d AS (SELECT dataset, max(last_year) AS dataset_last_year FROM s GROUP BY dataset)
SELECT s.dataset, s.series_id, s.last_year, d.dataset_last_year, d.dataset_last_year - s.last_year AS years_behind
FROM s JOIN d ON s.dataset = d.dataset WHERE s.last_year < d.dataset_last_year
"""
