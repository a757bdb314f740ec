"""The change log and the tables built on it: history of file lines and restated reports."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from seriesmill.operators import history
from seriesmill.operators.change_log import ChangeLog, newest_batch
from seriesmill.operators.observations import latest_per_line
from seriesmill.plans import observations as plans
from tests.support import assert_same_rows, duck_rows, spark_rows

COLUMNS = "file_key string, line_no bigint, series_id string, year int, period string, value double, footnote_codes string, loaded_at timestamp"


def _t(n):
    return dt.datetime(2026, 1, 1) + dt.timedelta(hours=n)


def _files(path):
    return {os.path.join(d, n): os.path.getmtime(os.path.join(d, n)) for d, _, names in os.walk(path) for n in names}


def test_small_changes_leave_old_files_untouched(spark, scratch_dir):
    log = ChangeLog(spark, os.path.join(scratch_dir, "log"), "id long, n long", newest_batch(["id"]))
    assert log.read().count() == 0
    log.append(spark.range(20_000).selectExpr("id", "0L AS n"))
    before = _files(log.path)
    want = {i: 0 for i in range(20_000)}
    for n in range(1, 10):
        log.append(spark.range(n, n + 3).selectExpr("id", f"{n}L AS n"))
        want |= {i: n for i in range(n, n + 3)}
    assert before.items() <= _files(log.path).items()
    assert len(log.segments()) < 6 and log.superseded()
    assert {r.id: r.n for r in log.read().collect()} == want


def test_a_replayed_batch_counts_once(spark, scratch_dir):
    log = ChangeLog(spark, os.path.join(scratch_dir, "log"), "id long, n long", newest_batch(["id"]))
    for batch, n in ((0, 1), (1, 2), (1, 3)):
        log.append(spark.range(n).selectExpr("id", f"{n}L AS n"), batch)
    assert {r.id: r.n for r in log.read().collect()} == {0: 3, 1: 3, 2: 3}
    log.merge()
    log.append(spark.range(3).selectExpr("id", "3L AS n"), 1)
    assert len(log.segments()) == 1 and {r.id: r.n for r in log.read().collect()} == {0: 3, 1: 3, 2: 3}


def _versions():
    """Made-up loads: repeats, revisions that are taken back, nulls, NaN and series that change their name."""
    draw = random.Random(8)
    rows = []
    for line in range(12):
        for hour in draw.sample(range(10), draw.randint(1, 7)):
            series = draw.choice(["A", "A ", "B"]) if line < 9 else "C"
            value = draw.choice([1.0, 1.0, 2.5, 0.1, None, float("nan") if line == 3 else 4.0])
            rows.append((f"d/f{line % 2}", line, series, draw.choice([2000, 2001, 2002, None]), "Q01", value, None, _t(hour)))
    return rows + rows[::4]


def test_history_does_not_depend_on_the_order_of_loads(spark, scratch_dir):
    rows = _versions()
    whole = history.ObservationHistory(spark, os.path.join(scratch_dir, "whole"))
    whole.merge(spark.createDataFrame(rows, COLUMNS))
    parts = history.ObservationHistory(spark, os.path.join(scratch_dir, "parts"))
    random.Random(1).shuffle(rows)
    for n in range(6):
        parts.merge(spark.createDataFrame(rows[n::6], COLUMNS))
    parts.merge(spark.createDataFrame(rows[:9], COLUMNS))
    want = spark_rows(whole.read())
    assert_same_rows(spark_rows(parts.read()), want)
    for hour in (0, 4, 9):
        known = latest_per_line(spark.createDataFrame([r for r in rows if r[-1] <= _t(hour)], COLUMNS)).drop("loaded_at")
        assert_same_rows(spark_rows(parts.as_of(F.lit(_t(hour))).select(*known.columns)), spark_rows(known))


@pytest.mark.parametrize("name", ["observation_history", "best_year_restatements"])
def test_history_queries_match_their_sql(spark, sf001, odd, name):
    for root in (sf001, odd) if os.path.isdir(odd) else (sf001,):
        assert_same_rows(spark_rows(getattr(plans, name)(spark, root)), duck_rows(root, getattr(plans, f"{name.upper()}_SQL")))


def test_changes_are_written_as_they_are_dealt(spark, scratch_dir):
    """Appending does not shuffle the changes once more."""
    log = ChangeLog(spark, os.path.join(scratch_dir, "log"), "id long, n long", newest_batch(["id"]))
    log.append(spark.range(0, 90, 1, 3).selectExpr("id", "0L AS n"))
    assert sum(os.path.basename(f).startswith("part-") for f in _files(log.path)) == 3


def test_versions_are_shuffled_once(spark, capsys):
    rows = spark.createDataFrame([("d/f", 2, "A", 2001, "Q01", 1.0, None, _t(1))] * 2, COLUMNS)
    intervals = history.version_intervals(rows)
    assert intervals.count() == 1
    capsys.readouterr()
    intervals.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_restatements_are_dealt_to_tasks_by_number(spark, monkeypatch, capsys):
    # A made-up line whose value rises with every load.
    rows = spark.createDataFrame([("d/f", 2, "A", 2001, "Q01", float(n), None, _t(n)) for n in range(40)], COLUMNS)
    monkeypatch.setattr(history, "TASK_BLOCKS", 2)
    intervals = history.version_intervals(rows).where("opens").withColumnRenamed("loaded_at", "valid_from")
    changed = history.best_year_restatements(intervals)
    changed.explain()
    assert ", 140), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert [(r.old_value, r.new_value) for r in changed.orderBy("changed_at").collect()] == [(n - 1.0, float(n)) for n in range(1, 40)]
