"""Scanning staged series files, landing them once, and the scheduled refresh."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from seriesmill.plans import refresh_job
from seriesmill.plans.links import plan_incremental_fetch
from seriesmill.plans.report_job import read_published
from tests.conftest import data_root


def test_refresh_fetches_then_mirrors_then_reports(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.01")
    # Made up: every address answers with the same small series file.
    out = refresh_job.daily_refresh(spark, root, opener=lambda url, timeout, headers: b"series_id\tyear\tperiod\tvalue\tfootnote_codes\n").collect()
    assert {r.step for r in out} == {"fetch", "sync", "land", "report"}
    assert sum(r.value for r in out if r.step == "fetch") == plan_incremental_fetch(spark, root).count() > 0
    assert {r.name for r in out if r.step == "report"} == {"population_mean_and_std", "best_years", "population_report"}


def test_fetch_follows_the_listing(spark, scratch_dir):
    # A made-up listing of local files: one unchanged, one changed, one new; a fourth is no longer listed.
    web = os.path.join(scratch_dir, "web", "ts")
    os.makedirs(web)
    for name in ("same", "edited", "new"):
        with open(os.path.join(web, name), "w") as fh:
            fh.write(f"{name} today")
    line = '{} 9:05 AM 12 <A HREF="{}">{}</A><br>'
    html = "<pre>" + "".join(line.format(day, n, n) for day, n in (("1/1/2026", "same"), ("3/1/2026", "edited"), ("1/1/2026", "new")))
    pages = spark.createDataFrame([(1, f"file://{web}/", html, dt.datetime(2026, 3, 2))], "page_id long, url string, html string, fetched_at timestamp")
    old = [("ts", "ts/same"), ("ts", "ts/edited"), ("ts", "ts/gone"), ("other", "other/x")]
    staged = spark.createDataFrame(
        [(d, k, bytearray(b"before"), None, dt.datetime(2026, 2, 1)) for d, k in old],
        "dataset string, key string, content binary, error string, fetched_at timestamp",
    )
    now, new = refresh_job.fetch_changes(spark, pages, staged, os.path.join(scratch_dir, "first"))
    assert {r.key for r in new.collect()} == {"ts/edited", "ts/new"}
    assert {r.key: bytes(r.content) for r in now.collect()} == {
        "ts/same": b"before", "ts/edited": b"edited today", "ts/new": b"new today", "other/x": b"before",
    }
    again, none = refresh_job.fetch_changes(spark, pages, now, os.path.join(scratch_dir, "second"))
    assert none.count() == 0 and again.count() == 4
    os.rename(os.path.join(web, "new"), os.path.join(web, "moved"))
    with pytest.raises(refresh_job.RefreshFailed, match="ts/new"):
        refresh_job.fetch_changes(spark, pages, staged, os.path.join(scratch_dir, "third"))


def test_refresh_stops_when_mirror_fails(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.01")
    staged = spark.read.parquet(f"{root}/fetched_files.parquet")
    listing = spark.read.parquet(f"{root}/bucket_listing.parquet")
    blocker = os.path.join(scratch_dir, "not-a-folder")
    with open(blocker, "w") as fh:
        fh.write("a file where the target folder should be")
    with pytest.raises(refresh_job.RefreshFailed):
        refresh_job.refresh(
            spark, staged, listing, spark.read.parquet(f"{root}/observations.parquet"),
            spark.read.parquet(f"{root}/population_docs.parquet"), blocker, os.path.join(scratch_dir, "work"),
        )
    assert not os.path.exists(os.path.join(scratch_dir, "work", "reports"))


def test_refresh_reports_the_staged_population(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.01")
    read = lambda name: spark.read.parquet(f"{root}/{name}.parquet")
    # Made-up figures, so that they differ from those in the documents table.
    body = '{"data": [{"Year": 2013, "Population": 10}, {"Year": 2014, "Population": 30}]}'
    staged = read("fetched_files").where("dataset = 'population' OR dataset = 'qx'").withColumn(
        "content", F.when(F.col("dataset") == "population", F.lit(body).cast("binary")).otherwise(F.col("content"))
    )
    work = os.path.join(scratch_dir, "staged-population")
    refresh_job.refresh(
        spark, staged, read("bucket_listing").limit(0), read("observations").limit(100), read("population_docs"), f"{work}/bucket", work
    )
    stats = read_published(spark, f"{work}/reports", "population_mean_and_std").first()
    assert 20.0 in stats.asDict().values()
