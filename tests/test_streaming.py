"""Streaming jobs on small made-up streams: restarts add nothing, replays replace, results
equal the batch forms."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

from seriesmill.operators import notifications as note
from seriesmill.sources.object_store import folder_files
from seriesmill.streaming import consumer, events, observations, result_log
from seriesmill.streaming.sources import run_until_idle, table_stream

MESSAGES = "message_id string, sent_at timestamp, receive_count int, body string"
OBJECTS = "key string, content binary, last_modified timestamp, size bigint"
T0 = dt.datetime(2026, 1, 1)


def _body(key, when="2026-01-01T00:10:00Z", name="ObjectCreated:Put"):
    return json.dumps(
        {"Records": [{"eventName": name, "eventTime": when,
                      "s3": {"bucket": {"name": "report-output-store"}, "object": {"key": key, "size": 1}}}]}
    )


def _append(spark, rows, schema, inbox):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(inbox)


def test_consumer_restart_and_redelivery(spark, scratch_dir):
    # Made-up queue messages and report objects.
    objects = spark.createDataFrame(
        [("d/r/1/a.json", bytearray(b'{"x":1}'), T0, 7), ("d/r/1/bad.json", bytearray(b"\xff"), T0, 1)], OBJECTS
    )
    inbox, ck = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "ck")
    log, dead = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "dead")
    first = [
        ("m1", T0, 1, _body("d/r/1/a.json")),
        ("m2", T0, 1, "not json"),
        ("m3", T0, 1, _body("d/r/1/bad.json")),
    ]
    later = [("m1", T0 + dt.timedelta(hours=3), 2, _body("d/r/1/a.json")), ("m4", T0, 1, _body("d/r/1/none.json"))]

    def start():
        return consumer.start_report_consumer(table_stream(spark, inbox, MESSAGES, 1), objects, log, dead, ck)

    _append(spark, first, MESSAGES, inbox)
    run_until_idle(start())
    run_until_idle(start())
    _append(spark, later, MESSAGES, inbox)
    consumer.consume_available(start)
    got = {r.message_id: (r.status, r.error, r.content) for r in consumer.read_consumer_tables(spark, log, dead).collect()}
    assert got == {
        "m1": ("delivered", None, '{"x":1}'),
        "m2": ("dead_letter", "bad_body", None),
        "m3": ("dead_letter", "bad_utf8", None),
        "m4": ("dead_letter", "missing_object", None),
    }
    batch = {r.message_id: r.status for r in note.consumer_view(
        note.attempt_deliveries(spark.createDataFrame(first + later, MESSAGES), objects)).collect()}
    assert batch == {k: v[0] for k, v in got.items()}


def test_retries_without_a_delay_call_no_function_per_message(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(consumer, "next_attempts", None)
    inbox, log, dead, ck = (os.path.join(scratch_dir, n) for n in ("inbox", "log", "dead", "ck"))
    # A made-up message, delivered twice, whose object is missing.
    _append(spark, [("m1", T0, n, _body("d/r/1/none.json")) for n in (1, 2)], MESSAGES, inbox)
    objects = spark.createDataFrame([], OBJECTS)
    consumer.consume_available(lambda: consumer.start_report_consumer(table_stream(spark, inbox, MESSAGES), objects, log, dead, ck, max_attempts=3), 3)
    assert [(r.message_id, r.attempts) for r in spark.read.parquet(dead).collect()] == [("m1", 3)]
    assert sorted(r.attempt for r in spark.read.parquet(f"{dead}_retries").collect()) == [1, 2]


def test_object_that_arrives_while_its_message_waits_is_delivered(spark, scratch_dir):
    # Made-up messages; the object of m1 is written after the first attempt failed.
    inbox, log, dead, ck, bucket = (os.path.join(scratch_dir, n) for n in ("inbox", "log", "dead", "ck", "bucket"))
    _append(spark, [], OBJECTS, bucket)
    _append(spark, [("m1", T0, 1, _body("d/r/1/a.json")), ("m2", T0, 1, _body("d/r/1/b.json"))], MESSAGES, inbox)
    query = consumer.start_report_consumer(
        table_stream(spark, inbox, MESSAGES), lambda: spark.read.schema(OBJECTS).parquet(bucket), log, dead, ck,
        max_attempts=3, retry_delay_ms=6000, available_now=False, interval="1 second",
    )

    def rows_when(path, found):
        for _ in range(240):
            time.sleep(0.5)
            rows = spark.read.parquet(path).collect() if folder_files(path) else []
            if found(rows):
                return rows
        raise AssertionError(f"nothing in {path}")

    try:
        rows_when(f"{dead}_retries", lambda rows: len(rows) == 2)
        _append(spark, [("d/r/1/a.json", bytearray(b"late"), T0, 4)], OBJECTS, bucket)
        assert [(r.message_id, r.content) for r in rows_when(log, len)] == [("m1", "late")]
        assert [(r.message_id, r.attempts) for r in rows_when(dead, len)] == [("m2", 3)]
    finally:
        query.stop()


def test_result_log_once_per_key(spark, scratch_dir):
    schema = "key string, content binary, last_modified timestamp"
    inbox, ck, log = (os.path.join(scratch_dir, n) for n in ("inbox", "ck", "log"))
    # Made-up report files; d.json deliberately holds invalid UTF-8.
    rows = [
        ("d/r/1/a.json", bytearray(b"ok"), T0),
        ("d/r/1/_SUCCESS", bytearray(b""), T0),
        ("d/r/1/b.json", bytearray(b""), T0),
        ("d/r/1/c.json.crc", bytearray(b"x"), T0),
        ("d/r/1/d.json", bytearray(b"a\xffb"), T0),
    ]
    _append(spark, rows, schema, inbox)
    run_until_idle(result_log.start_result_log(table_stream(spark, inbox, schema, 1), log, ck))
    _append(spark, rows[:1], schema, inbox)
    run_until_idle(result_log.start_result_log(table_stream(spark, inbox, schema, 1), log, ck))
    got = sorted(tuple(r) for r in spark.read.parquet(log).collect())
    assert got == [("d/r/1/a.json", "ok", 2), ("d/r/1/d.json", "a�b", 3)]


def test_running_totals_are_kept_on_storage_and_count_each_batch_once(spark, scratch_dir):
    schema = "series_id string, year int, value double"
    inbox, ck, report = (os.path.join(scratch_dir, n) for n in ("inbox", "ck", "report"))
    for value in (3.0, -2.5):
        _append(spark, [("A", 2001, value), ("A", 2002, 1.0 if value > 0 else None)], schema, inbox)
        run_until_idle(observations.start_best_years(table_stream(spark, inbox, schema, 1), report, ck))
    for name in ("1", ".1.crc"):  # as if the run had stopped before the batch was done
        os.remove(os.path.join(ck, "commits", name))
    run_until_idle(observations.start_best_years(table_stream(spark, inbox, schema, 1), report, ck))
    totals = observations.yearly_totals_log(spark, ck).read()
    assert sorted((r.year, r.amount, r.numbers) for r in totals.collect()) == [(2001, 0.5, 2), (2002, 1.0, 1)]
    assert [tuple(r) for r in observations.read_best_years(spark, report).collect()] == [("A", 2002, 1.0)]


def test_hourly_counts_keep_late_events(spark, scratch_dir):
    inbox, ck, counts = (os.path.join(scratch_dir, n) for n in ("inbox", "ck", "counts"))
    early = [("m1", T0, 1, _body("a.json")), ("m2", T0, 1, _body("b.json")), ("m3", T0, 1, _body("a.json", name="ObjectRemoved:Delete"))]
    late = [("m4", T0 + dt.timedelta(hours=9), 1, _body("a.json")), ("m1", T0 + dt.timedelta(hours=9), 2, _body("a.json"))]
    _append(spark, early, MESSAGES, inbox)
    run_until_idle(events.start_hourly_event_counts(table_stream(spark, inbox, MESSAGES, 1), counts, ck))
    _append(spark, late, MESSAGES, inbox)
    run_until_idle(events.start_hourly_event_counts(table_stream(spark, inbox, MESSAGES, 1), counts, ck))
    got = [tuple(r) for r in events.read_hourly_counts(spark, counts).collect()]
    assert got == [(dt.datetime(2026, 1, 1, 0, 0), 3, 2)]


def test_result_log_from_a_watched_folder(spark, scratch_dir):
    from seriesmill.streaming.sources import object_stream

    folder = os.path.join(scratch_dir, "bucket")
    # Made-up bucket contents; c.json deliberately holds invalid UTF-8.
    for key, data in {"d/r/1/a.json": b"ok", "d/r/1/_SUCCESS": b"", "d/r/1/b.json.crc": b"x", "d/r/2/c.json": b"\xffz"}.items():
        path = os.path.join(folder, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    log, ck = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "ck")
    run_until_idle(result_log.start_result_log(object_stream(spark, folder), log, ck))
    run_until_idle(result_log.start_result_log(object_stream(spark, folder), log, ck))
    got = sorted(tuple(r) for r in spark.read.parquet(log).collect())
    assert got == [("d/r/1/a.json", "ok", 2), ("d/r/2/c.json", "�z", 2)]


def test_unique_deliveries_keep_the_smallest_receive_count(spark, scratch_dir):
    # Made-up messages, each delivered twice in one trigger, the later delivery often first.
    inbox, out, ck = (os.path.join(scratch_dir, n) for n in ("inbox", "out", "ck"))
    sent = [(f"m{i}", T0 + dt.timedelta(minutes=n), n, f"{i}/{n}") for i in range(40) for n in ((2, 1) if i % 2 else (1, 2))]
    for part in range(4):
        _append(spark, sent[part::4], MESSAGES, inbox)
    run_until_idle(events.start_unique_deliveries(table_stream(spark, inbox, MESSAGES, 10), out, ck))
    _append(spark, [("m1", T0, 3, "late"), ("m99", T0, 2, "second")], MESSAGES, inbox)
    run_until_idle(events.start_unique_deliveries(table_stream(spark, inbox, MESSAGES, 10), out, ck))
    _append(spark, [("m99", T0, 1, "first")], MESSAGES, inbox)
    run_until_idle(events.start_unique_deliveries(table_stream(spark, inbox, MESSAGES, 10), out, ck))
    got = {r.message_id: r.body for r in events.read_unique_deliveries(spark, out).collect()}
    assert got == {f"m{i}": f"{i}/1" for i in range(40)} | {"m99": "first"}


def test_hourly_counts_survive_a_batch_of_redeliveries(spark, scratch_dir):
    inbox, out, ck = (os.path.join(scratch_dir, n) for n in ("inbox", "out", "ck"))
    for count in (1, 2):
        _append(spark, [("m1", T0, count, _body("a.json"))], MESSAGES, inbox)
        run_until_idle(events.start_hourly_event_counts(table_stream(spark, inbox, MESSAGES, 1), out, ck))
    assert [r.events for r in events.read_hourly_counts(spark, out).collect()] == [1]
