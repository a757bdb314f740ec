"""Population document queries and the report job."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from seriesmill.operators import population
from seriesmill.plans import population as plans
from seriesmill.plans import report_job
from tests.conftest import data_root
from tests.support import assert_same_rows, duck_rows, spark_rows

CASES = [
    (plans.scan_population_documents, plans.SCAN_POPULATION_DOCUMENTS_SQL),
    (plans.population_doc_quality, plans.POPULATION_DOC_QUALITY_SQL),
    (plans.population_growth, plans.POPULATION_GROWTH_SQL),
    (plans.population_latest_by_area, plans.POPULATION_LATEST_BY_AREA_SQL),
    (report_job.publish_reports, report_job.PUBLISH_REPORTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, folder):
    root = os.path.join(data_root(), folder)
    assert_same_rows(spark_rows(query(spark, root)), duck_rows(root, sql))


def test_published_folders_round_trip(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.01")
    obs = spark.read.parquet(f"{root}/observations.parquet")
    docs = spark.read.parquet(f"{root}/population_docs.parquet")
    params = report_job.ReportParameters(first_year=2030, last_year=2030)
    counts = dict(report_job.publish(spark, obs, docs, scratch_dir, params).collect())
    assert counts["population_mean_and_std"] == 1
    with open(_single_part(os.path.join(scratch_dir, "population_mean_and_std"))) as fh:
        assert fh.read().strip() == "{}"
    best = report_job.read_published(spark, scratch_dir, "best_years")
    assert best.count() == counts["best_years"]
    again = dict(report_job.publish(spark, obs, docs, scratch_dir, params).collect())
    assert again == counts
    joined = report_job.read_published(spark, scratch_dir, "population_report")
    assert set(joined.columns) <= {"series_id", "year", "period", "value", "Population"}


def _single_part(folder: str) -> str:
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(parts) == 1
    return os.path.join(folder, parts[0])


def test_empty_join_writes_empty_part(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.01")
    obs = spark.read.parquet(f"{root}/observations.parquet")
    docs = spark.read.parquet(f"{root}/population_docs.parquet")
    params = report_job.ReportParameters(series_id="NO-SUCH-SERIES")
    counts = dict(report_job.publish(spark, obs, docs, scratch_dir, params).collect())
    assert counts["population_report"] == 0
    stats_line = open(_single_part(os.path.join(scratch_dir, "population_mean_and_std"))).read()
    assert set(json.loads(stats_line)) == {"Population Mean", "Population Standard Deviation"}


def test_readers_see_whole_sets_only(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.001")
    obs = spark.read.parquet(f"{root}/observations.parquet")
    docs = spark.read.parquet(f"{root}/population_docs.parquet")
    assert report_job.current_set(scratch_dir) is None
    report_job.publish(spark, obs, docs, scratch_dir)
    first = report_job.current_set(scratch_dir)
    before = sorted(report_job.read_published(spark, scratch_dir, "best_years").collect())
    # A run that breaks in its last report leaves a set that nothing names.
    broken = obs.withColumn("period", F.when(F.col("series_id").isNotNull(), F.raise_error(F.lit("unreadable"))).otherwise(F.col("period")))
    with pytest.raises(Exception, match="unreadable"):
        report_job.publish(spark, broken, docs, scratch_dir)
    assert report_job.current_set(scratch_dir) == first
    assert sorted(report_job.read_published(spark, scratch_dir, "best_years").collect()) == before
    assert sorted(spark.read.json(f"{scratch_dir}/best_years").collect()) == before
    counts = dict(report_job.publish(spark, obs.limit(0), docs, scratch_dir).collect())
    assert counts["best_years"] == 0 and report_job.current_set(scratch_dir) > first


def test_population_is_fetched_by_address_parameters_and_header(spark, scratch_dir):
    # Made-up addresses; the reader answers with what it was asked.
    rows = [
        (1, "http://api.test/v1?geo=1&by=Year%2CArea", "Old Name", 1),
        (2, "http://api.test/v1?geo=1&by=Year%2CArea", "New Name", 2),
        (3, "http://api.test/v1?geo=2&geo=3", "New Name", 1),
        (4, "http://api.test/plain", None, 1),
        (5, None, "Nowhere", 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, source_url string, geo_name string, fetched_at long")
    docs.write.parquet(f"{scratch_dir}/population_docs.parquet")
    requests = {r.url: r for r in population.population_requests(docs, {"Accept": "application/json"}).collect()}
    assert requests["http://api.test/v1"].params == {"geo": "1", "by": "Year,Area"}
    assert requests["http://api.test/v1?geo=2&geo=3"].params is None

    def echo(url, start, timeout, headers):
        yield f"{url} {headers['Accept']}"[start:].encode()

    done = plans.fetch_population_data(spark, scratch_dir, f"{scratch_dir}/staged", echo).collect()
    assert [r.error for r in done] == [None] * 3
    texts = {r.key.rsplit("-", 1)[0]: open(f"{scratch_dir}/staged/{r.key}").read() for r in done if "geo=2" not in r.url}
    assert texts == {
        "population/new-name": "http://api.test/v1?geo=1&by=Year%2CArea application/json",
        "population/": "http://api.test/plain application/json",
    }
