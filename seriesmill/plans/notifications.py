"""Queries over the queue messages and the report output bucket."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill import tables
from seriesmill.operators import notifications as note
from seriesmill.operators import result_files as results
from seriesmill.operators.change_log import ChangeLog, newest_batch
from seriesmill.session import run_dir


def _messages(spark, root):
    return tables.notifications(spark, root)


def _objects(spark, root):
    return tables.result_files(spark, root)


# First delivery per message and its parsed records, as DuckDB statements.
_FIRSTS_SQL = """
SELECT message_id, body FROM (
  SELECT message_id, body, row_number() OVER (PARTITION BY message_id ORDER BY receive_count, sent_at) AS rn
  FROM notifications) WHERE rn = 1
"""

RECORDS_SQL = f"""
WITH f AS ({_FIRSTS_SQL}),
v AS (SELECT message_id, CASE WHEN json_valid(body) THEN body END AS j FROM f),
a AS (SELECT message_id, CAST(json_extract(j, '$.Records') AS JSON[]) AS arr FROM v
      WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.Records') = 'ARRAY'),
r AS (SELECT message_id, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos, unnest(arr) AS r FROM a)
SELECT message_id, pos, json_extract_string(r, '$.eventName') AS event_name,
       TRY_CAST(json_extract_string(r, '$.eventTime') AS TIMESTAMPTZ) AS event_time,
       json_extract_string(r, '$.s3.bucket.name') AS bucket,
       json_extract_string(r, '$.s3.object.key') AS key,
       TRY_CAST(json_extract_string(r, '$.s3.object.size') AS BIGINT) AS size
FROM r
"""


def parse_notification_records(spark: SparkSession, root: str) -> DataFrame:
    return note.notification_records(_messages(spark, root))


def filter_object_events(spark: SparkSession, root: str) -> DataFrame:
    return note.filter_object_events(note.notification_records(_messages(spark, root)))


OBJECT_EVENTS_SQL = f"""
SELECT * FROM ({RECORDS_SQL}) WHERE starts_with(event_name, 'ObjectCreated:') AND ends_with(key, '.json')
"""

# Resolution of one body to its object, as DuckDB sees it.
_RESOLVE_SQL = """
WITH v AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM {source}),
p AS (SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.Records[0].s3.bucket.name') END AS bucket,
              CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.Records[0].s3.object.key') END AS key
      FROM v),
o AS (SELECT key AS okey, TRY(decode(content)) IS NOT NULL AS valid, TRY(decode(content)) AS text FROM result_files),
x AS (SELECT p.*, o.okey, o.valid, o.text FROM p LEFT JOIN o ON p.bucket = 'report-output-store' AND p.key = o.okey)
SELECT *, CASE WHEN bucket IS NULL OR key IS NULL THEN 'bad_body' WHEN okey IS NULL THEN 'missing_object'
               WHEN NOT valid THEN 'bad_utf8' END AS error FROM x
"""


def resolve_notifications(spark: SparkSession, root: str) -> DataFrame:
    return note.resolve_deliveries(_messages(spark, root), _objects(spark, root))


RESOLVE_NOTIFICATIONS_SQL = f"""
SELECT message_id, receive_count, bucket, key, CASE WHEN error IS NULL THEN text END AS content, error
FROM ({_RESOLVE_SQL.format(source='notifications')})
"""


def consume(
    spark: SparkSession,
    messages: DataFrame,
    objects: DataFrame | Callable[[], DataFrame],
    log_path: str,
    dead_letter_path: str,
    max_attempts: int = note.MAX_ATTEMPTS,
) -> DataFrame:
    """Consumer run: delivered messages to the log table, failures to the dead-letter table.

    Each message lands in exactly one of the two tables.  Returns the union of both
    in the consumer's per-message shape.
    """
    attempted_path = f"{log_path.rstrip('/')}_attempts"
    note.attempt_deliveries(messages, objects, max_attempts).write.mode("overwrite").parquet(attempted_path)
    attempted = spark.read.parquet(attempted_path)
    note.consumer_view(attempted.where(~F.col("dead_letter"))).write.mode("overwrite").parquet(log_path)
    attempted.where(F.col("dead_letter")).select(
        "message_id", "body", "bucket", "key", "error", "attempts"
    ).write.mode("overwrite").parquet(dead_letter_path)
    delivered = spark.read.parquet(log_path)
    dead = spark.read.parquet(dead_letter_path).select(
        "message_id", "bucket", "key", F.lit(note.DEAD_LETTER).alias("status"), "error",
        F.lit(None).cast("string").alias("content"),
    )
    return delivered.unionByName(dead)


def consume_report_notifications(spark: SparkSession, root: str) -> DataFrame:
    work = run_dir(spark, "consumer")
    return consume(spark, _messages(spark, root), lambda: _objects(spark, root), f"{work}/log", f"{work}/dead_letters")


CONSUME_SQL = f"""
SELECT message_id, bucket, key, CASE WHEN error IS NULL THEN 'delivered' ELSE 'dead_letter' END AS status, error,
       CASE WHEN error IS NULL THEN text END AS content
FROM ({_RESOLVE_SQL.format(source='(' + _FIRSTS_SQL + ')')})
"""


def delivery_tables(spark: SparkSession, folder: str) -> tuple[ChangeLog, ChangeLog]:
    """The log of delivered messages and the dead letters; a dead letter leaves its table by ``moved``."""
    rule = newest_batch(["message_id"])
    log = ChangeLog(spark, f"{folder}/log", "message_id string, key string, content string", rule)
    return log, ChangeLog(spark, f"{folder}/dead_letters", "message_id string, body string, error string, moved boolean", rule)


def redrive(log: ChangeLog, dead_letters: ChangeLog, objects: DataFrame, work: str) -> DataFrame:
    """Try the dead letters once more with decoded keys; those that resolve move to the log.

    They are written to the log before they leave the dead letters.  A run that was stopped in
    between finds them again and replaces its own rows, so after the next run each message is in
    one table.  Returns ``message_id, key, recovered, error, content`` of the letters tried.
    """
    letters = dead_letters.read().where("NOT moved")
    tried = note.resolve(letters.select("message_id", "body"), objects, read_key=note.decoded_key)
    tried.withColumn("key", F.when(F.col("error").isNull() | (F.col("error") != note.BAD_BODY), F.col("key"))).write.parquet(work)
    tried = letters.sparkSession.read.parquet(work)
    recovered = tried.where("error IS NULL")
    log.append(recovered.select("message_id", "key", "content"))
    dead_letters.append(recovered.select("message_id", "body", "error", F.lit(True).alias("moved")))
    return tried.select("message_id", "key", F.col("error").isNull().alias("recovered"), "error", "content")


def redrive_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Consume the queue, then recover the messages that failed only because their keys are encoded."""
    work = run_dir(spark, "redrive")
    log, dead_letters = delivery_tables(spark, work)
    note.attempt_deliveries(_messages(spark, root), lambda: _objects(spark, root)).write.parquet(f"{work}/attempts")
    attempted = spark.read.parquet(f"{work}/attempts")
    log.append(attempted.where("NOT dead_letter").select("message_id", "key", "content"))
    dead_letters.append(attempted.where("dead_letter").select("message_id", "body", "error", F.lit(False).alias("moved")))
    return redrive(log, dead_letters, _objects(spark, root), f"{work}/tried")


def route_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Attempts per message; dead-lettered messages are written with their bodies."""
    work = run_dir(spark, "dead-letters")
    attempted_path = f"{work}/attempts"
    note.attempt_deliveries(_messages(spark, root), lambda: _objects(spark, root)).write.mode("overwrite").parquet(attempted_path)
    attempted = spark.read.parquet(attempted_path)
    attempted.where("dead_letter").select("message_id", "body", "error", "attempts").write.mode(
        "overwrite"
    ).parquet(f"{work}/dead_letters")
    return note.dead_letter_view(attempted)


ROUTE_DEAD_LETTERS_SQL = f"""
SELECT message_id, CAST(CASE WHEN error IS NULL THEN 1 ELSE 5 END AS INTEGER) AS attempts,
       error IS NOT NULL AS dead_letter, error AS last_error
FROM ({_RESOLVE_SQL.format(source='(' + _FIRSTS_SQL + ')')})
"""


def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    return note.redelivered_messages(_messages(spark, root))


REDELIVERED_SQL = """
SELECT message_id, count(*) AS deliveries, max(receive_count) AS max_receive_count, min(sent_at) AS first_sent
FROM notifications GROUP BY message_id HAVING count(*) > 1
"""


def duplicate_events(spark: SparkSession, root: str) -> DataFrame:
    return note.duplicate_events(note.notification_records(_messages(spark, root)))


DUPLICATE_EVENTS_SQL = f"""
SELECT bucket, key, event_name, event_time, count(DISTINCT message_id) AS messages
FROM ({RECORDS_SQL}) GROUP BY bucket, key, event_name, event_time HAVING count(DISTINCT message_id) >= 2
"""


def notification_lag(spark: SparkSession, root: str) -> DataFrame:
    return note.notification_lag(_messages(spark, root))


NOTIFICATION_LAG_SQL = f"""
WITH e AS ({OBJECT_EVENTS_SQL}),
s AS (SELECT message_id, sent_at FROM (
        SELECT message_id, sent_at, row_number() OVER (PARTITION BY message_id ORDER BY receive_count, sent_at) AS rn
        FROM notifications) WHERE rn = 1),
l AS (SELECT date_trunc('hour', e.event_time) AS hour,
             (epoch_us(s.sent_at) - epoch_us(e.event_time)) / 1e6 AS lag
      FROM e JOIN s ON s.message_id = e.message_id WHERE e.event_time IS NOT NULL)
SELECT hour, count(*) AS events, max(lag) AS max_lag_seconds, avg(lag) AS mean_lag_seconds FROM l GROUP BY hour
"""


def missing_result_objects(spark: SparkSession, root: str) -> DataFrame:
    return note.missing_result_objects(_messages(spark, root), _objects(spark, root))


MISSING_RESULT_OBJECTS_SQL = f"""
SELECT bucket, key, count(DISTINCT message_id) AS messages FROM ({OBJECT_EVENTS_SQL}) e
WHERE bucket IS DISTINCT FROM 'report-output-store' OR key IS NULL OR key NOT IN (SELECT key FROM result_files)
GROUP BY bucket, key
"""


def invalid_result_files(spark: SparkSession, root: str) -> DataFrame:
    return results.invalid_result_files(_objects(spark, root))


def result_file_records(spark: SparkSession, root: str) -> DataFrame:
    return results.best_years_records(_objects(spark, root))


def result_files_per_day(spark: SparkSession, root: str) -> DataFrame:
    return results.files_per_day(_objects(spark, root))


RESULT_FILES_PER_DAY_SQL = """
WITH s AS (SELECT string_split(key, '/') AS seg, key, size FROM result_files)
SELECT seg[1] AS dataset, seg[2] AS report, seg[3] AS day,
       count(*) FILTER (WHERE ends_with(key, '.json')) AS parts,
       count(*) FILTER (WHERE seg[len(seg)] = '_SUCCESS') AS markers,
       CAST(coalesce(sum(size) FILTER (WHERE ends_with(key, '.json')), 0) AS BIGINT) AS bytes
FROM s WHERE len(seg) >= 4 GROUP BY 1, 2, 3
"""


def result_file_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Which published report files reached the consumer's log, once, repeatedly or never."""
    return note.result_file_delivery(_messages(spark, root), _objects(spark, root))


RESULT_FILE_DELIVERY_SQL = f"""
WITH r AS ({RECORDS_SQL}),
a AS (SELECT url_decode(replace(key, '+', ' ')) AS key, count(DISTINCT message_id) AS n FROM r
      WHERE starts_with(event_name, 'ObjectCreated:') AND bucket = 'report-output-store' GROUP BY 1),
l AS (SELECT key, count(DISTINCT message_id) AS n FROM ({CONSUME_SQL}) WHERE status = 'delivered' GROUP BY 1),
c AS (SELECT f.key, coalesce(a.n, 0) AS announced, coalesce(l.n, 0) AS logged
      FROM result_files f LEFT JOIN a ON a.key = f.key LEFT JOIN l ON l.key = f.key WHERE ends_with(f.key, '.json'))
SELECT *, CASE WHEN logged > 1 THEN 'repeated' WHEN logged = 1 THEN 'logged' WHEN announced > 0 THEN 'lost' ELSE 'unannounced' END AS outcome FROM c
"""


def backfill(spark: SparkSession, queue: str, objects: DataFrame, work: str) -> DataFrame:
    """Appends a message to the queue's table for every readable report file that the consumer never logged.

    The table at ``queue`` is read first, messages of earlier runs included, so a repeated run adds only
    what is still missing.  Returns ``key, message_id, body`` of the messages added.
    """
    note.backfill_notifications(spark.read.parquet(queue), objects).write.parquet(work)
    new = spark.read.parquet(work)
    new.select("message_id", F.current_timestamp().alias("sent_at"), F.lit(1).alias("receive_count"), "body").write.mode("append").parquet(queue)
    return new


def backfill_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Repair of the queue, which forgets messages after a day: the announcements that were never delivered."""
    work = run_dir(spark, "backfill")
    _messages(spark, root).write.parquet(f"{work}/queue")
    return backfill(spark, f"{work}/queue", _objects(spark, root), f"{work}/new")
