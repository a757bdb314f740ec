"""A persisted current-observations table with merge (upsert) semantics.

The table keeps the latest loaded version of every ``(file_key, line_no)`` as a
:class:`~seriesmill.operators.change_log.ChangeLog`: a merge adds only the rows it brings.
Because the greatest ``loaded_at`` per line counts, merging is idempotent and order-free:
replaying a batch after a failure, or merging batches in any order, yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesmill.operators.change_log import BATCH, ChangeLog
from seriesmill.operators.observations import LINE_KEY, OBSERVATION_COLUMNS, latest_per_line

OBSERVATION_SCHEMA = (
    "file_key string, line_no bigint, series_id string, year int, period string, "
    "value double, footnote_codes string, loaded_at timestamp"
)
MERGE_TASK_ROWS = 500_000


class CurrentTable:
    """Current version of each file line, persisted under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.log = ChangeLog(spark, path, OBSERVATION_SCHEMA, latest_of_segments)

    def read(self) -> DataFrame:
        return self.log.read().select(*OBSERVATION_COLUMNS)

    def merge(self, rows: DataFrame) -> None:
        """Upsert rows: a later ``loaded_at`` replaces, an older one is ignored; no rows, no change."""
        if not rows.isEmpty():
            self.log.append(latest_per_line(rows))


def latest_version(rows: DataFrame) -> DataFrame:
    """The latest loaded version of each line; the batch plays no part."""
    return latest_per_line(rows).selectExpr("*", f"CAST(NULL AS BIGINT) AS {BATCH}")


def latest_of_segments(rows: DataFrame) -> DataFrame:
    """:func:`latest_version` for segments put together, in which a line occurs at most once each.

    Sorting rows to combine them before the shuffle would save next to nothing there, and take
    memory that grows with the files a task reads.  So rows are dealt out by line first, about
    ``MERGE_TASK_ROWS`` to a task.
    """
    tasks = max(1, -(-rows.count() // MERGE_TASK_ROWS))
    return latest_version(rows.repartition(tasks, *LINE_KEY))
