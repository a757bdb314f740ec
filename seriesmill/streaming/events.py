"""Streaming views of the notification queue: created-object events, hourly counts, unique deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.operators.change_log import ChangeLog, newest_batch
from seriesmill.operators.notifications import filter_object_events, records_of


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_object_events(messages_stream: DataFrame, events_path: str, checkpoint: str, available_now: bool = True):
    """Append the created ``.json`` events of each message's first delivery to a table."""
    events = filter_object_events(records_of(messages_stream.dropDuplicates(["message_id"])))
    writer = (
        events.writeStream.format("parquet")
        .option("path", events_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now).start()


def _deliveries_log(spark: SparkSession, path: str) -> ChangeLog:
    return ChangeLog(spark, path, "message_id string, sent_at timestamp, body string", newest_batch(["message_id"]))


def start_unique_deliveries(messages_stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Keep one row per message id: ``sent_at`` and ``body`` of its smallest ``receive_count``.

    A later delivery may arrive first, so the earliest one seen is kept as state and added to
    the table's change log when it changes.  Read the table with :func:`read_unique_deliveries`.
    """
    log = _deliveries_log(messages_stream.sparkSession, out_path)
    first = messages_stream.groupBy("message_id").agg(F.min(F.struct("receive_count", "sent_at", "body")).alias("first"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        log.append(batch.select("message_id", "first.sent_at", "first.body"), batch_id)

    writer = first.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_unique_deliveries(spark: SparkSession, out_path: str) -> DataFrame:
    return _deliveries_log(spark, out_path).read()


def _hourly_log(spark: SparkSession, path: str) -> ChangeLog:
    return ChangeLog(spark, path, "window_start timestamp, key string, n long", newest_batch(["window_start", "key"]))


def start_hourly_event_counts(messages_stream: DataFrame, counts_path: str, checkpoint: str, available_now: bool = True):
    """Running count of created ``.json`` events and distinct keys per UTC hour of event time.

    A tumbling one-hour window per (window, key) count is streaming aggregation
    state with no watermark, so events arriving hours late still count.  Each
    micro-batch adds its changed counts to a change log; :func:`read_hourly_counts`
    rolls them up into hours.
    """
    log = _hourly_log(messages_stream.sparkSession, counts_path)
    events = filter_object_events(records_of(messages_stream.dropDuplicates(["message_id"]))).where(
        F.col("event_time").isNotNull()
    )
    per_key = events.groupBy(F.window("event_time", "1 hour").alias("w"), "key").agg(
        F.count(F.lit(1)).alias("n")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        log.append(batch.select(F.col("w.start").alias("window_start"), "key", "n"), batch_id)

    writer = per_key.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def hourly_counts(per_key_counts: DataFrame) -> DataFrame:
    """``window_start, events, keys`` from per (window, key) counts."""
    return per_key_counts.groupBy("window_start").agg(
        F.sum("n").cast("bigint").alias("events"), F.count("key").cast("bigint").alias("keys")
    )


def read_hourly_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    return hourly_counts(_hourly_log(spark, counts_path).read())
