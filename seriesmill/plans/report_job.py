"""The daily report job: three reports, each published as a JSON Lines folder.

Inputs are the landed observation rows (or the raw tab-separated file, read with
its fixed schema) and one population document.  The observation side is scanned once
per report that needs it, with pruned columns and pushed-down filters.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from seriesmill import tables
from seriesmill.operators import population as pop
from seriesmill.operators import reports
from seriesmill.session import run_dir
from seriesmill.sources.json_files import count_json_lines, sink_json
from seriesmill.sources.object_store import folder_files, write_small_file

STATS_FOLDER = "population_mean_and_std"
BEST_YEARS_FOLDER = "best_years"
JOIN_FOLDER = "population_report"
SETS, PUBLISHED = "sets", "published"


@dataclass(frozen=True)
class ReportParameters:
    doc_id: int = 1
    first_year: int = reports.DEFAULT_FIRST_YEAR
    last_year: int = reports.DEFAULT_LAST_YEAR
    series_id: str = "QXS30006032"
    period: str = reports.DEFAULT_PERIOD


def build_reports(
    observations: DataFrame, population_docs: DataFrame, params: ReportParameters = ReportParameters()
) -> dict[str, DataFrame]:
    """The three report frames, keyed by their output folder name."""
    population = pop.document_population(population_docs, params.doc_id)
    return {
        STATS_FOLDER: reports.population_stats(population, params.first_year, params.last_year),
        BEST_YEARS_FOLDER: reports.best_years(observations),
        JOIN_FOLDER: reports.population_report(observations, population, params.series_id, params.period),
    }


def publish(
    spark: SparkSession,
    observations: DataFrame,
    population_docs: DataFrame,
    output_root: str,
    params: ReportParameters = ReportParameters(),
) -> DataFrame:
    """Writes the reports as one set and under ``output_root/<folder>``, where they replace earlier output.

    A set is a folder of its own, which counts once a small file names it, after all its reports are
    written.  Readers that go by :func:`current_set` therefore never see a missing report or reports of
    two runs; those that read the plain folders may while these are replaced.  A run that fails while
    computing leaves everything as it was.  Returns one row per report with the number of records
    written; a rerun on unchanged input writes the same records.
    """
    root = output_root.rstrip("/")
    number = max((int(name.split("-")[0]) for name, _ in folder_files(f"{root}/{PUBLISHED}")), default=0) + 1
    name = f"{number:09d}-{uuid.uuid4().hex[:12]}"
    frames = build_reports(observations, population_docs, params)
    for folder, frame in frames.items():
        sink_json(frame, f"{root}/{SETS}/{name}/{folder}", single_file=folder == STATS_FOLDER)
    write_small_file(f"{root}/{PUBLISHED}/{name}")
    written = []
    for folder in frames:
        lines = spark.read.text(f"{root}/{SETS}/{name}/{folder}")
        (lines.coalesce(1) if folder == STATS_FOLDER else lines).write.mode("overwrite").text(f"{root}/{folder}")
        written.append((folder, count_json_lines(spark, f"{root}/{folder}")))
    return spark.createDataFrame(written, "report string, rows bigint")


def current_set(output_root: str) -> str | None:
    """The folder with the newest complete set of reports; none before the first."""
    root = output_root.rstrip("/")
    names = [name for name, _ in folder_files(f"{root}/{PUBLISHED}")]
    return f"{root}/{SETS}/{max(names)}" if names else None


def publish_reports(spark: SparkSession, root: str) -> DataFrame:
    """Run the report job on the warehouse tables into a fresh output folder."""
    out = run_dir(spark, "reports")
    return publish(spark, tables.observations(spark, root), tables.population_docs(spark, root), out)


PUBLISH_REPORTS_SQL = """
WITH p AS (
  SELECT CAST(trunc(TRY_CAST(trim(json_extract_string(e, '$.Year'), ' ') AS DECIMAL(38,10))) AS INTEGER) AS year,
         TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(e, '$.Population'), ' ') AS DECIMAL(38,10))) AS BIGINT) AS population
  FROM (SELECT unnest(CAST(json_extract(j, '$.data') AS JSON[])) AS e
        FROM (SELECT CASE WHEN json_valid(body) THEN body END AS j FROM population_docs WHERE doc_id = 1)
        WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'ARRAY'))
SELECT 'population_mean_and_std' AS report, CAST(1 AS BIGINT) AS rows
UNION ALL
SELECT 'best_years', count(DISTINCT series_id) FROM observations
UNION ALL
SELECT 'population_report', count(*) FROM observations o JOIN p ON o.year = p.year
WHERE trim(o.series_id, ' ') = 'QXS30006032' AND trim(o.period, ' ') = 'Q01'
"""


def read_published(spark: SparkSession, output_root: str, folder: str) -> DataFrame:
    """A report of the newest complete set (null fields come back as nulls)."""
    return spark.read.json(f"{current_set(output_root)}/{folder}")
