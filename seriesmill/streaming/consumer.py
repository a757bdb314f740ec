"""Streaming report consumer with delayed retries.

The stream's state holds which attempts of each message were made.  With a delay between attempts
each message has a keyed state of its own: the number of attempts, and while it waits for a retry
its body and a timer.  A micro-batch attempts the messages that are new or due: it looks
their objects up, and writes delivered rows and dead letters to two tables.  Failed attempts
go to a third table, which the stream reads as well; that is how a message learns that it has
to wait.  An object that appears while its message waits is thus delivered on the next attempt.

After a restart a repeated batch replaces its rows, and a failure that is reported twice counts
once, since it names the attempt.  A redelivered message id adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from seriesmill.operators import notifications as note
from seriesmill.sources.object_store import folder_files
from seriesmill.streaming.sources import run_until_idle, table_stream

ATTEMPT_SCHEMA = "message_id string, body string, attempt int"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def next_attempts(delay_ms: int, max_attempts: int) -> Callable:
    """State function: which attempts of one message are due, with a delay between them.

    Rows with ``attempt`` 0 are messages, others report that this attempt failed.
    """

    def due(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        made, waiting = state.get if state.exists else (0, None)
        attempts = []
        if state.hasTimedOut:
            made, attempts, waiting = made + 1, [(waiting, made + 1)], None
        for batch in batches:
            for body, failed in zip(batch["body"], batch["attempt"]):
                if failed != made or failed >= max_attempts or waiting is not None:
                    continue  # a redelivery, or a failure that was reported before
                if failed and delay_ms:
                    waiting = body
                else:
                    made += 1
                    attempts.append((body, made))
        state.update((made, waiting))
        if waiting is not None:
            state.setTimeoutDuration(delay_ms)
        yield pd.DataFrame([(key[0], *a) for a in attempts], columns=["message_id", "body", "attempt"])

    return due


def start_report_consumer(
    messages_stream: DataFrame,
    objects: DataFrame | Callable[[], DataFrame],
    log_path: str,
    dead_letter_path: str,
    checkpoint: str,
    max_attempts: int = note.MAX_ATTEMPTS,
    retry_delay_ms: int = 0,
    available_now: bool = True,
    interval: str = "30 seconds",
):
    """Start the consumer; returns the ``StreamingQuery``.

    ``objects`` is the bucket, or a function that reads it anew for each micro-batch.  Without a
    delay, failed messages are attempted again in the next micro-batch.  A run over what is
    available now ends with the messages it found; :func:`consume_available` also makes their retries.
    """
    spark = messages_stream.sparkSession
    look = objects if callable(objects) else lambda: objects
    retries = f"{dead_letter_path.rstrip('/')}_retries"
    if not folder_files(retries):
        spark.createDataFrame([], ATTEMPT_SCHEMA).write.mode("append").parquet(retries)
    events = messages_stream.select("message_id", "body", F.lit(0).alias("attempt")).unionByName(table_stream(spark, retries, ATTEMPT_SCHEMA))
    if retry_delay_ms:
        due = events.groupBy("message_id").applyInPandasWithState(
            next_attempts(retry_delay_ms, max_attempts), ATTEMPT_SCHEMA, "made int, waiting string", "update", GroupStateTimeout.ProcessingTimeTimeout
        )
    else:
        # Nothing has to wait, so an attempt is due once the one before is known to have failed.
        due = events.where(F.col("attempt") < max_attempts).dropDuplicates(["message_id", "attempt"]).withColumn("attempt", F.col("attempt") + 1)

    def attempt(batch: DataFrame, batch_id: int) -> None:
        # A body that cannot be read stays so: its further attempts are not made.
        last = (F.col("attempt") >= max_attempts) | (F.col("error") == note.BAD_BODY)
        # Each use of the batch would read the stream and its state again.
        batch = batch.persist()
        resolved = note.resolve(batch, look()).persist()
        try:
            failed = resolved.where("error IS NOT NULL")
            _write_batch(resolved.where("error IS NULL").select("message_id", "bucket", "key", F.lit(note.DELIVERED).alias("status"), "error", "content"), log_path, batch_id)
            dead = failed.where(last).select("message_id", "body", "bucket", "key", "error", F.lit(max_attempts).alias("attempts"))
            _write_batch(dead, dead_letter_path, batch_id)
            again = failed.where(~last)
            if not again.isEmpty():
                again.select("message_id", "body", "attempt").write.mode("append").parquet(retries)
        finally:
            resolved.unpersist()
            batch.unpersist()

    writer = due.writeStream.outputMode("update").foreachBatch(attempt).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def consume_available(start: Callable, max_attempts: int = note.MAX_ATTEMPTS) -> None:
    """Run the consumer that ``start`` starts until the messages now available have used their attempts."""
    for _ in range(max_attempts):
        run_until_idle(start())


def read_consumer_tables(spark: SparkSession, log_path: str, dead_letter_path: str) -> DataFrame:
    """Both output tables in the consumer's per-message shape."""
    delivered = spark.read.parquet(log_path).drop("batch_id")
    dead = spark.read.parquet(dead_letter_path).select(
        "message_id",
        "bucket",
        "key",
        F.lit(note.DEAD_LETTER).alias("status"),
        "error",
        F.lit(None).cast("string").alias("content"),
    )
    return delivered.unionByName(dead)
