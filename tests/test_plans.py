"""Physical-plan properties the jobs rely on at scale, read from ``explain`` output."""

from __future__ import annotations

import os
from seriesmill.operators.current_table import latest_of_segments, latest_version
from tests.conftest import data_root


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def _observations(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.01", "observations.parquet"))


def test_current_table_collapses_copies_before_shuffling(spark, capsys):
    plan = _plan(latest_version(_observations(spark)), capsys)
    lines = [line.strip() for line in plan.splitlines()]
    first_exchange = max(i for i, line in enumerate(lines) if "Exchange" in line)
    assert any("partial_max" in line for line in lines[first_exchange + 1 :])


def test_merging_segments_does_not_sort_before_shuffling(spark, capsys):
    lines = _plan(latest_of_segments(_observations(spark)), capsys).splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange" in line]
    assert len(exchanges) == 1
    assert not any("Sort" in line for line in lines[exchanges[0] :])
