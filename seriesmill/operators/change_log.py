"""A table kept as a log of changes, so that a small change never rewrites the whole.

Each append adds one segment of files.  Reading puts the live segments together and
reduces them by the table's own rule, such as "the latest version of a line counts".  The
rule must give the same rows whether it is applied to all changes at once or step by step;
then it does not matter how segments were merged.

Once the newest segments are of similar size they are merged into one, like the digits of
a counter: large old segments stay untouched, there are few segments at any time, and a row
is rewritten only a few times while the table grows.  A merged segment counts as soon as its
success marker is written, so readers see either the old segments or the new one.  Replaced
segments stay on storage for readers that still use them; ``superseded`` lists them for
whoever cleans up.

A table has one writer at a time.  Appending a batch again replaces it, and a batch that has
been merged already is left out, so a stream may replay its last batch after a restart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.sources.object_store import folder_files

BATCH = "_batch"
MERGED_AT_ONCE = 4
SIMILAR = 4


class Segment(NamedTuple):
    first: int
    last: int
    size: int

    @property
    def name(self) -> str:
        return f"changes-{self.first:012d}-{self.last:012d}"


def newest_batch(keys: Iterable[str]) -> Callable[[DataFrame], DataFrame]:
    """The rule that for each key the row of the latest batch counts; a batch has a key once."""
    keys = list(keys)

    def rule(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in keys]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(BATCH)).alias("_newest"))
        return newest.select(*keys, *[F.col(f"_newest.{c}").alias(c) for c in others])

    return rule


class ChangeLog:
    """Rows of ``schema`` under ``path``, reduced by ``rule``, which keeps the batch column."""

    def __init__(self, spark: SparkSession, path: str, schema: str, rule: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.rule = spark, path.rstrip("/"), rule
        self.schema = f"{schema}, {BATCH} long"

    def _complete(self) -> list[Segment]:
        sizes: dict[str, int] = {}
        done = set()
        for key, size in folder_files(self.path):
            name, _, file = key.partition("/")
            sizes[name] = sizes.get(name, 0) + size
            if file == "_SUCCESS":
                done.add(name)
        return [Segment(*map(int, name.split("-")[1:]), sizes[name]) for name in done if name.startswith("changes-")]

    def segments(self) -> list[Segment]:
        """Live segments, oldest first: those that no merged segment covers."""
        live: list[Segment] = []
        for segment in sorted(self._complete(), key=lambda s: (s.first, -s.last)):
            if not live or segment.last > live[-1].last:
                live.append(segment)
        return live

    def superseded(self) -> list[str]:
        """Folders whose rows a merged segment holds."""
        live = set(self.segments())
        return sorted(f"{self.path}/{s.name}" for s in self._complete() if s not in live)

    def _rows(self, segments: list[Segment]) -> DataFrame:
        rows = self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{s.name}" for s in segments])
        return self.rule(rows) if len(segments) > 1 else rows

    def read(self) -> DataFrame:
        """The table as it stands now."""
        live = self.segments()
        return (self._rows(live) if live else self.spark.createDataFrame([], self.schema)).drop(BATCH)

    def append(self, changes: DataFrame, batch: int | None = None) -> None:
        """Add changes that already follow the table's rule; ``batch`` numbers them and rises."""
        live = self.segments()
        last = live[-1].last if live else -1
        batch = last + 1 if batch is None else batch
        if any(s.first < s.last and s.first <= batch <= s.last for s in live):
            return
        self._write(changes.withColumn(BATCH, F.lit(batch).cast("long")), batch, batch)
        self.merge_similar()

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        columns = self.spark.createDataFrame([], self.schema).columns
        rows.select(*columns).write.mode("overwrite").parquet(f"{self.path}/{Segment(first, last, 0).name}")

    def merge_similar(self) -> None:
        """Merge the newest segments if there are enough of similar size."""
        newest, size = [], 0
        for segment in reversed(self.segments()):
            if newest and segment.size > SIMILAR * size:
                break
            newest.append(segment)
            size += segment.size
        if len(newest) >= MERGED_AT_ONCE:
            self.merge(newest[::-1])

    def merge(self, segments: list[Segment] | None = None) -> None:
        """Merge neighbouring segments, or all of them, into one."""
        segments = segments or self.segments()
        if len(segments) > 1:
            self._write(self._rows(segments), segments[0].first, segments[-1].last)
