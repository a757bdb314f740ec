"""Observation hygiene and series analytics against their SQL statements and edge cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from seriesmill.operators import catalogue, current_table, observations
from seriesmill.operators.current_table import CurrentTable
from seriesmill.plans import observations as plans
from tests.conftest import data_root
from tests.support import assert_same_rows, duck_rows, spark_rows

CASES = [
    (plans.current_observations, plans.CURRENT_OBSERVATIONS_SQL),
    (plans.series_current_values, plans.SERIES_CURRENT_SQL),
    (plans.value_revisions, plans.VALUE_REVISIONS_SQL),
    (plans.conflicting_observations, plans.CONFLICTING_SQL),
    (plans.duplicate_observations, plans.DUPLICATES_SQL),
    (plans.observation_quality_by_file, plans.QUALITY_BY_FILE_SQL),
    (plans.validate_observations, plans.VALIDATE_SQL),
    (plans.series_coverage, plans.SERIES_COVERAGE_SQL),
    (plans.series_year_gaps, plans.SERIES_YEAR_GAPS_SQL),
    (plans.latest_value_per_series, plans.LATEST_VALUE_SQL),
    (plans.quarterly_pivot, plans.QUARTERLY_PIVOT_SQL),
    (plans.series_value_stats, plans.SERIES_VALUE_STATS_SQL),
    (plans.series_linear_trend, plans.SERIES_LINEAR_TREND_SQL),
    (plans.year_over_year_change, plans.YEAR_OVER_YEAR_SQL),
    (plans.implausible_changes, plans.IMPLAUSIBLE_CHANGES_SQL),
    (plans.dataset_summary, plans.DATASET_SUMMARY_SQL),
    (plans.footnote_code_counts, plans.FOOTNOTE_CODE_COUNTS_SQL),
    (plans.stale_series, plans.STALE_SERIES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, folder):
    root = os.path.join(data_root(), folder)
    assert_same_rows(spark_rows(query(spark, root)), duck_rows(root, sql), rel=1e-7, abs_=1e-6)


COLUMNS = "file_key string, line_no bigint, series_id string, year int, period string, value double, footnote_codes string, loaded_at timestamp"


def _t(h):
    return dt.datetime(2026, 1, 1, h)


def _rows(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


def test_current_table_merge_is_order_free(spark, scratch_dir):
    rows = [
        ("d/f", 2, "A", 2001, "Q01", 1.0, None, _t(1)),
        ("d/f", 2, "A", 2001, "Q01", 1.0, None, _t(1)),
        ("d/f", 2, "A", 2001, "Q01", 2.0, "R", _t(3)),
        ("d/f", 3, "B ", 2001, "Q02", None, None, _t(2)),
        ("d/f", 2, "A", 2001, "Q01", 0.5, None, _t(0)),
        ("e/g", 2, "C", None, None, float("nan"), None, _t(5)),
    ]
    expected = sorted(tuple(r) for r in observations.latest_per_line(_rows(spark, rows)).collect())
    assert [r[5] for r in expected if r[0] == "d/f" and r[1] == 2] == [2.0]
    forward = CurrentTable(spark, os.path.join(scratch_dir, "fwd"))
    for i in range(len(rows)):
        forward.merge(_rows(spark, rows[i : i + 1]))
    backward = CurrentTable(spark, os.path.join(scratch_dir, "bwd"))
    backward.merge(_rows(spark, rows[3:]))
    backward.merge(_rows(spark, rows[:3]))
    backward.merge(_rows(spark, rows[:3]))
    for table in (forward, backward):
        got = sorted(tuple(r) for r in table.read().collect())
        assert len(got) == len(expected)
        assert_same_rows(got, expected)


def test_merge_leaves_other_files_and_ignores_empty_input(spark, scratch_dir):
    # Made-up files of a few lines each.
    rows = [(f"d/f{i}", line, "A", 2001, "Q01", 1.0, None, _t(1)) for i in range(30) for line in (2, 3)]
    path = os.path.join(scratch_dir, "t")
    table = CurrentTable(spark, path)
    table.merge(_rows(spark, rows))

    def files():
        return {os.path.join(d, n) for d, _, names in os.walk(path) for n in names if n.startswith("part-")}

    before = files()
    table.merge(_rows(spark, rows).where("false"))
    assert files() == before
    table.merge(_rows(spark, [("d/f3", 2, "A", 2001, "Q01", 9.0, "R", _t(2))]))
    assert before < files()
    assert table.read().count() == len(rows)


def test_a_merge_task_holds_few_rows(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(current_table, "MERGE_TASK_ROWS", 50)
    table = CurrentTable(spark, os.path.join(scratch_dir, "many"))
    for load in range(4):
        # Made-up loads; each revises a quarter of the lines of the one before.
        table.merge(_rows(spark, [("d/f", load * 75 + i, "A", 2001, "Q01", float(load), None, _t(load)) for i in range(100)]))
    (merged,) = table.log.segments()
    files = [n for n in os.listdir(f"{table.log.path}/{merged.name}") if n.startswith("part-")]
    assert len(files) == 8
    assert {r.line_no: r.value for r in table.read().collect()} == {i: float(min(i // 75, 3)) for i in range(325)}


def test_revisions_and_rules(spark):
    rows = [
        ("d/f", 2, "A", 2001, "Q01", 1.0, None, _t(1)),
        ("d/f", 2, "A", 2001, "Q01", 1.0, None, _t(1)),
        ("d/f", 2, "A", 2001, "Q01", None, None, _t(2)),
        ("d/f", 2, "A", 2001, "Q01", None, None, _t(3)),
        ("d/f", 2, "A2", 2001, "Q01", float("nan"), None, _t(4)),
        ("d/f", 2, "A2", 2001, "Q01", float("nan"), None, _t(5)),
        ("d/f", 3, "B", 1800, "q01", 1.0, None, _t(1)),
        ("d/f", 4, "B", None, "Q06 ", None, None, _t(1)),
        ("d/f", 5, "B", 2000, "M13  ", 1.0, None, _t(1)),
        ("d/f", 6, "B", 2000, " M12", 1.0, None, _t(1)),
    ]
    df = _rows(spark, rows)
    rev = [(r.old_value, r.new_value) for r in observations.value_revisions(df).orderBy("new_loaded_at").collect()]
    assert rev[0] == (1.0, None)
    assert len(rev) == 2 and rev[1][0] is None
    bad = {r.line_no: list(r.reasons) for r in observations.invalid_observations(df).collect()}
    assert bad[3] == ["year_range", "period_bad"]
    assert bad[4] == ["year_null", "period_bad", "value_null"]
    assert 5 not in bad
    assert bad[6] == ["period_bad"]
    assert bad[2] == ["value_null"]


def test_approximate_catalogue_within_bounds(spark):
    root = os.path.join(data_root(), "sf0.01")
    obs = spark.read.parquet(f"{root}/observations.parquet")
    exact = {
        r[0]: r[1]
        for r in duck_rows(
            root,
            "SELECT split_part(file_key, '/', 1), count(DISTINCT trim(series_id, ' ')) FROM observations GROUP BY 1",
        )
    }
    for r in catalogue.approx_distinct_series(obs).collect():
        assert abs(r.approx_series - exact[r.dataset]) <= 0.05 * exact[r.dataset]
    counts = dict(duck_rows(root, "SELECT trim(series_id, ' '), count(*) FROM observations GROUP BY 1"))
    n = sum(counts.values())
    top = {r.series_id: r.approx_rows for r in catalogue.approx_top_series_by_rows(obs).collect()}
    assert len(top) <= 50
    for s, c in counts.items():
        if c > 0.02 * n:
            assert s in top
    for s, c in top.items():
        assert counts[s] >= 0.01 * n
        assert abs(c - counts[s]) <= 0.001 * n
    values = duck_rows(
        root,
        "SELECT split_part(file_key, '/', 1), list(value ORDER BY value) FROM observations "
        "WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1",
    )
    sorted_values = dict(values)
    for r in catalogue.approx_value_quantiles(obs).collect():
        vals = sorted_values[r.dataset]
        n_v = len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo = vals.index(got)
            hi = n_v - 1 - vals[::-1].index(got)
            target = q * n_v
            assert lo - 0.01 * n_v - 1 <= target <= hi + 0.01 * n_v + 1


def test_quarantine_passes_good_rows_unchanged(spark, scratch_dir):
    rows = [
        ("d/f", 1, "A", 2001, "Q01", 1.0, None, _t(1)),
        ("d/f", 2, "A", None, "Q01", 1.0, None, _t(1)),
        ("d/f", 2, "A", None, "Q01", 1.0, None, _t(1)),
        ("d/f", 3, "A", 2001, "Q09", float("nan"), None, _t(1)),
    ]
    path = os.path.join(scratch_dir, "quarantine")
    good = observations.quarantine(_rows(spark, rows), path)
    assert [tuple(r) for r in good.collect()] == [rows[0]]
    bad = sorted((r.line_no, list(r.reasons)) for r in spark.read.parquet(path).collect())
    assert bad == [(2, ["year_null"]), (3, ["period_bad", "value_null"])]


def test_heavy_hitters_with_a_hot_series(spark):
    n = 30_000
    # One series holds a third of the rows, spread over every partition.
    ids = [("HOT" if i % 3 == 0 else f"S{i % 997}", i) for i in range(n)]
    rows = spark.createDataFrame(
        [("d/f", i, s + ("  " if i % 2 else ""), 2000, "Q01", 1.0, None, _t(1)) for s, i in ids], COLUMNS
    ).repartition(7)
    top = {r.series_id: r.approx_rows for r in catalogue.approx_top_series_by_rows(rows, counters=50).collect()}
    assert set(top) == {"HOT"}
    assert abs(top["HOT"] - n // 3) <= 0.001 * n + n / 51


def test_heavy_hitter_summary_stays_small_with_many_series():
    import pyarrow as pa

    # One count per series and a hot one: after every merge at most ten counters remain.
    summary = pa.table({"series_id": ["HOT"], "c": [0]})
    for start in range(0, 1000, 100):
        seen = pa.table({"series_id": ["HOT", *map(str, range(start, start + 100))], "c": [50] + [1] * 100})
        summary = catalogue._misra_gries(pa.concat_tables([summary, seen]), 10)
        assert len(summary) <= 10
    assert 500 - 1500 // 11 <= dict(zip(*summary.to_pydict().values()))["HOT"] <= 500


CURRENT = "series_id string, period string, year int, value double"


def test_forecast_beats_repeating_the_last_value(spark, sf001):
    held_out = {(r.series_id, r.period): r.value for r in plans.series_current_values(spark, sf001).where("year = 2026 AND abs(value) < double('inf')").collect()}
    last = {(r.series_id, r.period): r.value for r in plans.series_current_values(spark, sf001).where("year = 2025").collect()}
    forecast = {(r.series_id, r.period): r.forecast for r in plans.forecast_next_year(spark, sf001).collect()}
    known = forecast.keys() & held_out.keys()
    error = lambda made: sum(abs(made[k] - held_out[k]) / ((abs(made[k]) + abs(held_out[k])) or 1) for k in known)
    assert len(known) > 100 and error(forecast) <= 0.85 * error(last)


def test_copies_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    # Made-up lines, one of them landed 200 times.
    monkeypatch.setattr(observations, "TASK_ROWS", 10)
    rows = _rows(spark, [("d/f", line, "A ", 2001, None, 1.0, None, _t(1)) for line in [*range(300), *[7] * 199]])
    counted = observations.counted_copies(rows, observations.ROW_KEY)
    assert counted.rdd.getNumPartitions() == 50
    assert [tuple(r) for r in observations.duplicate_rows(rows).collect()] == [("d/f", 7, _t(1), 200)]


def test_quality_is_counted_without_multiplying_rows(spark, capsys):
    rows = _rows(spark, [("d/f", line, "A ", 2001, None, None, None, _t(load)) for line, load in [(2, 1), (2, 1), (2, 2), (3, 1)]])
    quality = observations.quality_by_file(rows)
    assert [tuple(r) for r in quality.collect()] == [("d/f", 4, 3 - 1, 1, 0, 4, 4, 4, 0, 2)]
    quality.explain()
    assert "Expand" not in capsys.readouterr().out


def test_latest_lines_carry_only_the_columns_given(spark):
    rows = _rows(spark, [("d/f", 2, "A", 2001, "Q01", float(load), None, _t(load)) for load in (1, 2)])
    latest = observations.latest_per_line(rows.select("file_key", "line_no", "value", "loaded_at"))
    assert [r.asDict() for r in latest.collect()] == [{"file_key": "d/f", "line_no": 2, "value": 2.0, "loaded_at": _t(2)}]
