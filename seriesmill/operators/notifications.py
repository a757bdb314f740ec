"""The report-file consumer: parse queue messages, resolve their objects, retry, dead-letter.

Messages are delivered at least once: a message keeps its id across deliveries and
all deliveries share one body.  A message names one object through the first record
of its body; later records are ignored and the key is used verbatim.  Resolution
first picks the objects that messages name, then joins their bytes on ``key``;
adaptive execution splits a key that many messages name.  Bytes are validated and
decoded in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.notification_body import event_time, parse_records
from seriesmill.session import ensure_checkpoint_dir

# The bucket the report files are published to, and the queue's maximum receive
# count before a failing message moves to the dead-letter table.
REPORT_BUCKET = "report-output-store"
MAX_ATTEMPTS = 5
BROADCAST_KEYS = 200_000
BACKFILL_PREFIX = "backfill-"
BAD_BODY, MISSING_OBJECT, BAD_UTF8 = "bad_body", "missing_object", "bad_utf8"
DELIVERED, DEAD_LETTER = "delivered", "dead_letter"


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per message id: the delivery with the smallest receive_count.

    A minimum over (receive_count, sent_at, body) combines map-side, so a message
    redelivered very many times still reaches the reducer as one row per task.
    """
    return (
        messages.groupBy("message_id")
        .agg(F.min(F.struct("receive_count", "sent_at", "body")).alias("_first"))
        .select("message_id", "_first.sent_at", "_first.receive_count", "_first.body")
    )


def notification_records(messages: DataFrame) -> DataFrame:
    """One row per record of each message's first delivery.

    Columns ``message_id, pos, event_name, event_time, bucket, key, size``; bodies
    that are not JSON objects, or whose Records is missing or empty, give no rows.
    """
    return records_of(first_deliveries(messages))


def records_of(messages: DataFrame) -> DataFrame:
    """One row per record of every message row (batch or streaming)."""
    exploded = messages.select("message_id", F.posexplode(parse_records("body")).alias("pos", "r"))
    return exploded.select(
        "message_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("r.eventName").alias("event_name"),
        event_time(F.col("r.eventTime")).alias("event_time"),
        F.col("r.s3.bucket.name").alias("bucket"),
        F.col("r.s3.object.key").alias("key"),
        F.col("r.s3.object.size").try_cast("bigint").alias("size"),
    )


def filter_object_events(records: DataFrame, suffix: str = ".json") -> DataFrame:
    """Object-creation events whose key ends with the suffix (both tests case-sensitive).

    Works on batch and streaming frames alike; ``_SUCCESS`` markers and ``.crc``
    files drop out.
    """
    return records.where(F.col("event_name").startswith("ObjectCreated:") & F.col("key").endswith(suffix))


def named_objects(objects: DataFrame, keys: DataFrame) -> DataFrame:
    """The objects whose ``key`` is in ``keys``.

    Up to ``BROADCAST_KEYS`` keys are sent to the scan, so the bytes of other objects are never
    shuffled; more keys are joined as usual.
    """
    few = keys.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS
    return objects.join(F.broadcast(keys) if few else keys, "key", "left_semi")


def decoded_key(key: Column) -> Column:
    """A key as the store encodes it in notifications, in plain text: '+' is a blank and %XX a byte
    of UTF-8; other '%' stay."""
    return F.url_decode(F.regexp_replace(key, "%(?![0-9A-Fa-f]{2})", "%25"))


def resolve(messages: DataFrame, objects: DataFrame, bucket: str = REPORT_BUCKET, read_key: Callable[[Column], Column] = lambda key: key) -> DataFrame:
    """Resolve each message row to its object: adds ``bucket, key, content, error``.

    ``read_key`` turns the key that a message carries into the object's; it is taken verbatim otherwise.

    error is 'bad_body' (not JSON, no first record, or bucket/key missing),
    'missing_object' (other bucket or no such key), 'bad_utf8', or null on success.
    """
    first = F.get(parse_records("body"), 0)
    parsed = messages.withColumns(
        {"bucket": first.getField("s3").getField("bucket").getField("name"),
         "key": read_key(first.getField("s3").getField("object").getField("key"))}
    )
    named = named_objects(objects, parsed.where(F.col("bucket") == bucket).select("key").distinct())
    texts = named.select(F.col("key").alias("_obj_key"), F.col("content").alias("_content"))
    joined = parsed.join(
        texts,
        (parsed["bucket"] == F.lit(bucket)) & (parsed["key"] == F.col("_obj_key")),
        "left",
    )
    # Bytes are checked and decoded after the join, only for the objects named.
    raw = F.col("_content").cast("string")
    error = (
        F.when(F.col("bucket").isNull() | F.col("key").isNull(), F.lit(BAD_BODY))
        .when(F.col("_obj_key").isNull(), F.lit(MISSING_OBJECT))
        .when(~F.is_valid_utf8(raw), F.lit(BAD_UTF8))
    )
    return joined.withColumn("error", error).withColumn(
        "content", F.when(F.col("error").isNull(), raw)
    ).drop("_obj_key", "_content")


def _state_of(objects: DataFrame, keys: DataFrame) -> tuple:
    """A digest of the named objects that changes when one of them appears, goes or is written again."""
    told = [c for c in objects.columns if c != "content"] if "last_modified" in objects.columns else objects.columns
    row = named_objects(objects.select(*told), keys).select(F.xxhash64(*told).alias("h")).agg(F.count("*"), F.sum(F.col("h").cast("decimal(20,0)"))).first()
    return tuple(row)


def resolve_deliveries(messages: DataFrame, objects: DataFrame) -> DataFrame:
    """Every delivery resolved: ``message_id, receive_count, bucket, key, content, error``."""
    return resolve(messages, objects).select("message_id", "receive_count", "bucket", "key", "content", "error")


def attempt_deliveries(
    messages: DataFrame,
    objects: DataFrame | Callable[[], DataFrame],
    max_attempts: int = MAX_ATTEMPTS,
    one_row_per_message: bool = False,
) -> DataFrame:
    """Resolve each message with bounded retries.

    A message that resolves is delivered on that attempt; one that keeps failing is
    retried until ``max_attempts`` are used and then dead-lettered.  A malformed
    body cannot change between attempts, so it uses its attempts without lookups.
    ``objects`` is the bucket, or a function that reads it: it is called before each
    attempt, so that an object written in the meantime is found.  Retries look only at
    the objects that failing messages name, and read their bytes only after a change.
    ``one_row_per_message`` skips the first-delivery reduction for input that
    already holds one row per message id (such as a de-duplicated stream).
    Returns ``message_id, body, bucket, key, content, error, attempts, dead_letter``.
    """
    look = objects if callable(objects) else lambda: objects
    firsts = messages if one_row_per_message else first_deliveries(messages)
    ensure_checkpoint_dir(messages.sparkSession)
    current = resolve(firsts.select("message_id", "body"), look()).withColumn("attempts", F.lit(1)).checkpoint()
    parts = [current.where(F.col("error").isNull() | (F.col("error") == BAD_BODY))]
    failing = current.where(F.col("error").isin(MISSING_OBJECT, BAD_UTF8))
    keys, state = failing.select("key").distinct(), None
    for attempt in range(2, max_attempts + 1):
        found = look()
        now = _state_of(found, keys)
        if now == state:
            continue  # nothing was written since the last attempt, so this one fails in the same way
        state = now
        current = resolve(failing.select("message_id", "body"), found).withColumn("attempts", F.lit(attempt)).checkpoint()
        parts.append(current.where(F.col("error").isNull()))
        failing = current.where(F.col("error").isNotNull())
    parts.append(failing)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    failed = F.col("error").isNotNull()
    return out.select(
        "message_id",
        "body",
        "bucket",
        "key",
        "content",
        "error",
        F.when(failed, F.lit(max_attempts)).otherwise(F.col("attempts")).cast("int").alias("attempts"),
        failed.alias("dead_letter"),
    )


def consumer_view(attempted: DataFrame) -> DataFrame:
    """The consumer's per-message result: status, error and decoded content."""
    return attempted.select(
        "message_id",
        "bucket",
        "key",
        F.when(F.col("dead_letter"), F.lit(DEAD_LETTER)).otherwise(F.lit(DELIVERED)).alias("status"),
        "error",
        "content",
    )


def dead_letter_view(attempted: DataFrame) -> DataFrame:
    return attempted.select(
        "message_id", "attempts", "dead_letter", F.col("error").alias("last_error")
    )


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Message ids delivered more than once, with delivery count, top receive count and first send."""
    return (
        messages.groupBy("message_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.max("receive_count").alias("max_receive_count"),
            F.min("sent_at").alias("first_sent"),
        )
        .where(F.col("deliveries") > 1)
    )


def duplicate_events(records: DataFrame) -> DataFrame:
    """Events announced by at least two distinct messages (null fields group together)."""
    keys = ["bucket", "key", "event_name", "event_time"]
    return (
        records.select(*keys, "message_id")
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("messages"))
        .where(F.col("messages") >= 2)
    )


def notification_lag(messages: DataFrame) -> DataFrame:
    """Per hour of event time: created .json events and how long they took to be enqueued."""
    events = filter_object_events(notification_records(messages)).where(F.col("event_time").isNotNull())
    sent = first_deliveries(messages).select("message_id", "sent_at")
    lag = (F.unix_micros("sent_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600)
    return (
        events.join(sent, "message_id")
        .select(hour.alias("hour"), lag.alias("lag"))
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.max("lag").alias("max_lag_seconds"),
            F.avg("lag").alias("mean_lag_seconds"),
        )
    )


def missing_result_objects(messages: DataFrame, objects: DataFrame, bucket: str = REPORT_BUCKET) -> DataFrame:
    """Created .json events naming an object absent from the output bucket."""
    events = filter_object_events(notification_records(messages))
    present = objects.select(F.col("key").alias("_obj_key")).distinct()
    joined = events.join(
        present, (events["key"] == present["_obj_key"]) & (events["bucket"] == F.lit(bucket)), "left"
    )
    return (
        joined.where(F.col("_obj_key").isNull())
        .groupBy("bucket", "key")
        .agg(F.countDistinct("message_id").alias("messages"))
    )


def result_file_delivery(messages: DataFrame, objects: DataFrame, bucket: str = REPORT_BUCKET) -> DataFrame:
    """Per published .json file how many messages announced it and how many the consumer logged.

    Any record of a message announces the file it names once decoded; the consumer looks only at the
    first record and takes its key verbatim, so files whose names the store encodes are lost.  Only
    keys and ids are shuffled; the files' bytes are checked where they lie.
    """
    records = first_deliveries(messages).select("message_id", F.posexplode(parse_records("body")).alias("pos", "r"))
    raw = F.col("r.s3.object.key")
    told = F.array(
        F.struct(F.when(F.col("r.eventName").startswith("ObjectCreated:"), decoded_key(raw)).alias("key"), F.lit(True).alias("announces")),
        F.struct(F.when(F.col("pos") == 0, raw).alias("key"), F.lit(False).alias("announces")),
    )
    mentions = records.where(F.col("r.s3.bucket.name") == bucket).select("message_id", F.inline(told)).where("key IS NOT NULL").distinct()
    counts = mentions.groupBy("key").agg(F.count_if("announces").alias("announced"), F.count_if(~F.col("announces")).alias("named"))
    readable = F.coalesce(F.is_valid_utf8(F.col("content").cast("string")), F.lit(True))
    files = objects.where(F.col("key").endswith(".json")).select("key", readable.alias("readable"))
    counted = files.join(counts, "key", "left").select(
        "key",
        F.coalesce("announced", F.lit(0)).cast("bigint").alias("announced"),
        F.when(F.col("readable"), F.coalesce("named", F.lit(0))).otherwise(0).cast("bigint").alias("logged"),
    )
    outcome = (
        F.when(F.col("logged") > 1, "repeated").when(F.col("logged") == 1, "logged")
        .when(F.col("announced") > 0, "lost").otherwise("unannounced")
    )
    return counted.withColumn("outcome", outcome)


def backfill_notifications(messages: DataFrame, objects: DataFrame, bucket: str = REPORT_BUCKET) -> DataFrame:
    """A new message (``key, message_id, body``) for every readable .json file that no message delivers.

    Ids are made from the keys, so a repeated run gives a file the same one, and are longer than any id
    in the queue that begins alike.  Keys stand in the body as stored, since the consumer does not decode them.
    """
    unlogged = result_file_delivery(messages, objects, bucket).where("logged = 0").select("key")
    readable = F.coalesce(F.is_valid_utf8(F.col("content").cast("string")), F.lit(True))
    files = objects.where(F.col("key").endswith(".json") & readable).select("key", "last_modified", "size").join(unlogged, "key", "left_semi")
    base = F.concat(F.lit(BACKFILL_PREFIX), F.sha2("key", 256))
    length = len(BACKFILL_PREFIX) + 64
    taken = messages.where(F.col("message_id").startswith(BACKFILL_PREFIX)).groupBy(F.substring("message_id", 1, length).alias("base"))
    record = F.struct(
        F.lit("ObjectCreated:Put").alias("eventName"),
        F.col("last_modified").alias("eventTime"),
        F.struct(F.struct(F.lit(bucket).alias("name")).alias("bucket"), F.struct("key", "size").alias("object")).alias("s3"),
    )
    stamps = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
    return (
        files.withColumn("base", base)
        .join(taken.agg(F.max(F.length("message_id")).alias("longest")), "base", "left")
        .select(
            "key",
            F.when(F.col("longest").isNull(), F.col("base")).otherwise(F.rpad("base", F.col("longest") + 1, F.lit("+"))).alias("message_id"),
            F.to_json(F.struct(F.array(record).alias("Records")), stamps).alias("body"),
        )
    )
