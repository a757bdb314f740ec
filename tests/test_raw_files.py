"""The report kept current by arriving files, against SQL and a recomputation."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from seriesmill import tables
from seriesmill.streaming.raw_files import RAW_FILE_REFRESH_SQL, RawFileReport
from tests.conftest import data_root
from tests.support import assert_same_rows, duck_rows, spark_rows

HEADER = "series_id\tyear\tperiod\tvalue\tfootnote_codes\n"
LANDED = "file_key string, line_no bigint, series_id string, year int, period string, value double, footnote_codes string, loaded_at timestamp"
FETCHED = "fetch_id long, key string, fetched_at timestamp, content binary"


def _t(hour):
    return dt.datetime(2026, 1, 1, hour)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, scratch_dir, folder):
    root = os.path.join(data_root(), folder)
    report = RawFileReport(spark, scratch_dir)
    report.begin(tables.observations(spark, root))
    report.replace_files(tables.fetched_files(spark, root), 1)
    assert_same_rows(spark_rows(report.read()), duck_rows(root, RAW_FILE_REFRESH_SQL))


def test_files_replace_their_rows_in_any_order(spark, scratch_dir):
    # Made-up series files for the test.
    landed = spark.createDataFrame(
        [("d/x.data.1", 2, "A", 2001, "Q01", 5.0, None, _t(3)), ("d/x.data.1", 3, "B ", 2001, "Q01", 1.0, None, _t(1)),
         ("d/y.data.1", 2, " B", 2001, "Q01", 2.0, None, _t(1)), ("d/z.data.1", 2, "Z", 2001, "Q01", 9.0, None, _t(1))], LANDED)
    files = [
        (1, "d/x.data.1", _t(3), HEADER + "A\t2009\tQ01\t99\t\n"),  # not newer than the landed rows
        (2, "d/x.data.1", _t(5), HEADER + "C\t2002\tQ01\t7\t\n\t2002\tQ01\t4\t\n"),
        (3, "d/x.data.1", _t(4), HEADER + "D\t2002\tQ01\t7\t\n"),  # older than the one above
        (4, "d/z.data.1", _t(5), HEADER),
        (5, "d/y.data.1", _t(5), HEADER + "B\t2002\tQ01\n"),  # wrong layout
    ]
    expected = [("B", 2001, 2.0), ("C", 2002, 7.0), (None, 2002, 4.0)]
    for n, order in enumerate([[files], [files[:3], files[3:]], [files[i : i + 1] for i in (1, 2, 0, 4, 3)]]):
        report = RawFileReport(spark, f"{scratch_dir}/{n}")
        report.begin(landed)
        assert_same_rows(spark_rows(report.read()), [("A", 2001, 5.0), ("B", 2001, 3.0), ("Z", 2001, 9.0)])
        for batch, part in enumerate(order, 1):
            rows = spark.createDataFrame([(*f[:3], bytearray(f[3].encode())) for f in part], FETCHED)
            for _ in range(2 if n else 1):  # a batch repeated after a restart changes nothing
                report.replace_files(rows, batch)
        assert_same_rows(spark_rows(report.read()), expected)
