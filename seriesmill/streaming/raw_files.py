"""The best-years report kept current while raw series files arrive.

A new version of a file replaces all rows of the version before, so lines and series that it no
longer holds disappear from the report.  What a file adds to each series and year is kept in a
table of its own, a change log in which the latest version of a file counts; a batch reads that
table and the new files, never the old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.functions.text import strip_blanks
from seriesmill.operators.change_log import ChangeLog, newest_batch
from seriesmill.operators.observations import latest_per_line
from seriesmill.operators.reports import best_of_totals
from seriesmill.plans.landing import CHECK_STAGED_LAYOUT_SQL, SCAN_OBSERVATION_FILES_SQL, staged_layout
from seriesmill.plans.observations import CURRENT_OBSERVATIONS_SQL
from seriesmill.sources.tsv import parse_staged_series

VERSION = ("file_key", "version", "fetch")
SHARES = "file_key string, version timestamp, fetch long, series_id string, year int, amount double, numbers long, nans long, lines long"
LANDED = (1 << 63) - 1


def latest_version(rows: DataFrame) -> DataFrame:
    """The rows of each file's latest version."""
    latest = rows.groupBy("file_key").agg(F.max(F.struct("version", "fetch")).alias("_latest"))
    return rows.join(latest, "file_key").where(F.struct("version", "fetch") == F.col("_latest")).select(rows.columns)


def file_shares(rows: DataFrame) -> DataFrame:
    """What each file version adds to every series and year."""
    nan = F.coalesce(F.isnan("value"), F.lit(False))
    return rows.groupBy(*VERSION, strip_blanks("series_id").alias("series_id"), "year").agg(
        F.sum(F.when(F.col("value").isNotNull() & ~nan, F.col("value")).otherwise(0.0)).alias("amount"),
        F.count("value").alias("numbers"),
        F.count_if(nan).alias("nans"),
        F.count("*").alias("lines"),
    )


def best_of_shares(shares: DataFrame) -> DataFrame:
    """``series_id, year, value`` over the shares of all files, totals rounded to six decimals."""
    sums = shares.where("lines > 0").groupBy("series_id", "year").agg(*[F.sum(c).alias(c) for c in ("amount", "numbers", "nans")])
    total = F.when(F.col("nans") > 0, F.lit(float("nan"))).when(F.col("numbers") > 0, F.round("amount", 6))
    return best_of_totals(sums.select("series_id", "year", total.alias("total_value")))


class RawFileReport:
    """The report under ``path`` and the shares it is computed from."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.shares = ChangeLog(spark, f"{path}/shares", SHARES, latest_version)
        self.report = ChangeLog(spark, f"{path}/report", "series_id string, year int, value double, present boolean", newest_batch(["series_id"]))

    def begin(self, observations: DataFrame) -> None:
        """Starts from the landed observations, unless that was done before.

        A landed file counts as the version of its latest load; a file fetched at that time or earlier is ignored.
        """
        if self.shares.segments():
            return
        loads = observations.groupBy("file_key").agg(F.max("loaded_at").alias("version"))
        rows = latest_per_line(observations.select("file_key", "line_no", "series_id", "year", "value", "loaded_at"))
        undated = rows.withColumns({"version": F.lit(None).cast("timestamp"), "fetch": F.lit(LANDED)})
        # Load times are added to the shares, which are far fewer than the lines.
        self._apply(file_shares(undated).drop("version").join(loads, "file_key"), 0)

    def replace_files(self, staged: DataFrame, batch: int) -> None:
        """Takes over the files of a batch (numbered from 1) whose layout is right and publishes what changed.

        The shares are written last and tell that a batch is done: one that was stopped before is
        computed again from the same table, and one repeated after that changes nothing.
        """
        if self.shares.segments()[-1].last >= batch:
            return
        identity = ["fetched_at", "fetch_id"]
        accepted = staged_layout(staged, keep=identity).where("accepted").select("key", *identity)
        names = [F.col("key").alias("file_key"), F.col("fetched_at").alias("version"), F.col("fetch_id").alias("fetch")]
        files = staged.join(accepted, ["key", *identity], "left_semi")
        lines = parse_staged_series(files, keep=tuple(identity)).select(*names, "series_id", "year", "value")
        # A row without lines stands for each version, or a file without data would leave no trace.
        marks = accepted.select(*names, *[F.lit(0).alias(c) for c in ("amount", "numbers", "nans", "lines")])
        self._apply(file_shares(lines).unionByName(marks, allowMissingColumns=True), batch)

    def _apply(self, new: DataFrame, batch: int) -> None:
        work = f"{self.shares.path}-new/{batch}"
        new.write.mode("overwrite").parquet(work)
        new = self.spark.read.parquet(work)
        before = self.shares.read()
        old = before.join(new.select("file_key").distinct(), "file_key", "left_semi")
        touched = old.select("series_id").unionByName(new.select("series_id")).distinct().select(F.col("series_id").alias("_series"))
        same = F.col("series_id").eqNullSafe(F.col("_series"))
        best = best_of_shares(latest_version(before.unionByName(new)).join(touched, same, "left_semi")).withColumn("present", F.lit(True))
        gone = touched.join(best.select("series_id"), same, "left_anti").select(F.col("_series").alias("series_id"), F.lit(False).alias("present"))
        self.report.append(best.unionByName(gone, allowMissingColumns=True), batch)
        self.shares.append(new, batch)

    def read(self) -> DataFrame:
        """``series_id, year, value`` of every series that some file holds."""
        return self.report.read().where("present").drop("present")


def start_raw_file_refresh(files_stream: DataFrame, report: RawFileReport, checkpoint: str, available_now: bool = True):
    """Publishes the updated report after every batch of arriving files (``fetch_id, key, fetched_at, content``)."""
    writer = files_stream.writeStream.foreachBatch(lambda batch, number: report.replace_files(batch, number + 1)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")).start()


# States the final report where every file was fetched once.
RAW_FILE_REFRESH_SQL = f"""
WITH s AS ({SCAN_OBSERVATION_FILES_SQL}), c AS ({CHECK_STAGED_LAYOUT_SQL}),
n AS (SELECT f.key FROM fetched_files f JOIN c ON c.key = f.key WHERE c.accepted
      AND NOT EXISTS (SELECT 1 FROM observations o WHERE o.file_key = f.key AND o.loaded_at >= f.fetched_at)),
r AS (SELECT series_id, year, value FROM ({CURRENT_OBSERVATIONS_SQL}) WHERE file_key NOT IN (SELECT key FROM n)
      UNION ALL SELECT series_id, year, value FROM s WHERE key IN (SELECT key FROM n)),
t AS (SELECT trim(series_id, ' ') AS series_id, year, round(sum(value), 6) AS value FROM r GROUP BY 1, 2)
SELECT series_id, year, value FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY value DESC NULLS LAST, year DESC NULLS LAST) AS rn FROM t) WHERE rn = 1
"""
