"""Observation tables kept current while landed rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.operators.change_log import BATCH, ChangeLog, newest_batch
from seriesmill.operators.current_table import CurrentTable
from seriesmill.operators.reports import best_of_totals

REPORT_SCHEMA = "series_id string, year int, value double"
TOTALS_SCHEMA = "series_id string, year int, amount double, numbers long, nans long"
PARTS = ("amount", "numbers", "nans")


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")


def start_current_observations(
    rows_stream: DataFrame, table: CurrentTable, checkpoint: str, available_now: bool = True
):
    """Merge every micro-batch into the current table (later loads win, older are ignored)."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    writer = rows_stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def _summed(rows: DataFrame) -> DataFrame:
    """The rule of the totals: what batches add to a series and year is summed up."""
    return rows.groupBy("series_id", "year").agg(*[F.sum(p).alias(p) for p in PARTS], F.max(BATCH).alias(BATCH))


def yearly_totals_log(spark: SparkSession, checkpoint: str) -> ChangeLog:
    """The running yearly totals, which are part of the stream's checkpoint."""
    return ChangeLog(spark, f"{checkpoint.rstrip('/')}/yearly_totals", TOTALS_SCHEMA, _summed)


def best_years_log(spark: SparkSession, path: str) -> ChangeLog:
    return ChangeLog(spark, path, REPORT_SCHEMA, newest_batch(["series_id"]))


def start_best_years(rows_stream: DataFrame, report_path: str, checkpoint: str, available_now: bool = True):
    """Keep the best-years report current as observation rows stream in.

    The running yearly totals are kept on storage with the checkpoint, so that memory does not grow
    with the number of series.  A micro-batch adds its sums to them, then appends the best year of
    the series it touched to the report, a change log; see :func:`read_best_years`.  A batch
    repeated after a restart replaces its sums.
    """
    log = best_years_log(rows_stream.sparkSession, report_path)
    totals = yearly_totals_log(rows_stream.sparkSession, checkpoint)
    nan = F.coalesce(F.isnan("value"), F.lit(False))
    rows = rows_stream.select(
        "series_id",
        "year",
        F.when(F.col("value").isNull() | nan, 0.0).otherwise(F.col("value")).alias("amount"),
        F.col("value").isNotNull().cast("long").alias("numbers"),
        nan.cast("long").alias("nans"),
    )
    total = F.when(F.col("nans") > 0, F.lit(float("nan"))).when(F.col("numbers") > 0, F.col("amount"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        totals.append(batch.groupBy("series_id", "year").agg(*[F.sum(p).alias(p) for p in PARTS]), batch_id)
        touched = batch.select(F.col("series_id").alias("_series")).distinct()
        known = totals.read().join(touched, F.col("series_id").eqNullSafe(F.col("_series")), "left_semi")
        log.append(best_of_totals(known.select("series_id", "year", total.alias("total_value"))), batch_id)

    writer = rows.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_best_years(spark: SparkSession, report_path: str) -> DataFrame:
    """``series_id, year, value`` of every series seen so far."""
    return best_years_log(spark, report_path).read()
