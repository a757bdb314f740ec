"""The consumer and the output-bucket queries, against SQL and hand-built messages."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from seriesmill.operators import notifications as note
from seriesmill.operators import result_files as results
from seriesmill.plans import notifications as plans
from tests.conftest import data_root
from tests.support import assert_same_rows, duck_rows, spark_rows

CASES = [
    (plans.parse_notification_records, plans.RECORDS_SQL),
    (plans.filter_object_events, plans.OBJECT_EVENTS_SQL),
    (plans.resolve_notifications, plans.RESOLVE_NOTIFICATIONS_SQL),
    (plans.consume_report_notifications, plans.CONSUME_SQL),
    (plans.route_dead_letters, plans.ROUTE_DEAD_LETTERS_SQL),
    (plans.redelivered_messages, plans.REDELIVERED_SQL),
    (plans.duplicate_events, plans.DUPLICATE_EVENTS_SQL),
    (plans.notification_lag, plans.NOTIFICATION_LAG_SQL),
    (plans.missing_result_objects, plans.MISSING_RESULT_OBJECTS_SQL),
    (plans.result_files_per_day, plans.RESULT_FILES_PER_DAY_SQL),
    (plans.result_file_delivery, plans.RESULT_FILE_DELIVERY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, folder):
    root = os.path.join(data_root(), folder)
    assert_same_rows(spark_rows(query(spark, root)), duck_rows(root, sql), rel=1e-9, abs_=1e-3)


MESSAGES = "message_id string, sent_at timestamp, receive_count int, body string"
OBJECTS = "key string, content binary, last_modified timestamp, size bigint"
T0 = dt.datetime(2026, 1, 1)


def _body(*keys, bucket="report-output-store"):
    return json.dumps(
        {"Records": [{"eventName": "ObjectCreated:Put", "eventTime": "2026-01-01T00:00:00Z",
                      "s3": {"bucket": {"name": bucket}, "object": {"key": k, "size": 3}}} for k in keys]}
    )


def test_consumer_cases(spark):
    # Made-up queue messages and objects for the test.
    messages = spark.createDataFrame(
        [
            ("m1", T0, 1, _body("out/a.json")),
            ("m2", T0, 1, _body("out/b.json", "out/a.json")),
            ("m3", T0, 1, _body("out/a.json")),
            ("m4", T0, 1, "not json"),
            ("m5", T0, 1, "{}"),
            ("m6", T0, 1, '{"Records":[]}'),
            ("m7", T0, 1, _body("out/missing.json")),
            ("m8", T0, 1, _body("out/bad.json")),
            ("m9", T0, 1, _body("out/a+b.json")),
            ("m10", T0, 1, _body("out/a.json", bucket="elsewhere")),
            ("m11", T0, 1, '{"Records":[{"s3":{}}]}'),
            ("m12", T0, 1, _body("out/empty.json")),
            ("m12", T0, 2, _body("out/empty.json")),
            ("m13", T0, 1, '{"Records":[{"s3":{"bucket":{"name":"report-output-store"},"object":{"key":"out/a.json"}}}'),
        ],
        MESSAGES,
    )
    objects = spark.createDataFrame(
        [
            ("out/a.json", bytearray(b'{"x":1}'), T0, 7),
            ("out/b.json", bytearray(b'{"y":2}'), T0, 7),
            ("out/bad.json", bytearray(b"\xff"), T0, 1),
            ("out/a b.json", bytearray(b"{}"), T0, 2),
            ("out/empty.json", bytearray(b""), T0, 0),
        ],
        OBJECTS,
    )
    got = {r.message_id: r for r in note.attempt_deliveries(messages, objects).collect()}
    assert len(got) == 13
    assert got["m1"].error is None and got["m1"].content == '{"x":1}' and got["m1"].attempts == 1
    assert got["m2"].key == "out/b.json" and got["m2"].content == '{"y":2}'
    for m in ("m4", "m5", "m6", "m11", "m13"):
        assert got[m].error == "bad_body" and got[m].attempts == 5 and got[m].dead_letter
    for m in ("m7", "m9", "m10"):
        assert got[m].error == "missing_object"
    assert got["m8"].error == "bad_utf8" and got["m8"].content is None
    assert got["m12"].error is None and got["m12"].content == ""
    deliveries = note.resolve_deliveries(messages, objects).collect()
    assert len(deliveries) == 14


def test_object_written_between_attempts_is_delivered(spark):
    # Made-up messages; the object of the first is written before the third attempt.
    messages = spark.createDataFrame([("late", T0, 1, _body("out/late.json")), ("never", T0, 1, _body("out/never.json"))], MESSAGES)
    looks = []

    def objects():
        looks.append(1)
        return spark.createDataFrame([("out/late.json", bytearray(b"{}"), T0, 2)] if len(looks) > 2 else [], OBJECTS)

    got = {r.message_id: (r.attempts, r.dead_letter, r.content) for r in note.attempt_deliveries(messages, objects).collect()}
    assert got == {"late": (3, False, "{}"), "never": (5, True, None)}
    assert len(looks) == 5


def test_result_file_checks(spark):
    # Made-up report files; the bytes of part-1 are deliberately invalid UTF-8.
    objects = spark.createDataFrame(
        [
            ("d/best_years/2026-01-01/part-0.json", bytearray(b'{"series_id":"A","year":2001,"value":1.5}\r\n\n[1]\n{"year":"x"}\n'), T0, 40),
            ("d/best_years/2026-01-01/part-1.json", bytearray(b"\xc3\x28"), T0, 2),
            ("d/best_years/2026-01-01/_SUCCESS", bytearray(b""), T0, 0),
            ("d/best_years/2026-01-01/part-2.json", bytearray(b""), T0, 0),
            ("d/other/2026-01-01/part-3.json", bytearray(b"nope\n"), T0, 5),
        ],
        OBJECTS,
    )
    bad = {r.key: (r.problem, r.bad_lines) for r in results.invalid_result_files(objects).collect()}
    assert bad == {
        "d/best_years/2026-01-01/part-0.json": ("bad_json", 1),
        "d/best_years/2026-01-01/part-1.json": ("bad_utf8", None),
        "d/other/2026-01-01/part-3.json": ("bad_json", 1),
    }
    recs = sorted((r.line, r.series_id, r.year, r.value) for r in results.best_years_records(objects).collect())
    assert recs == [(1, "A", 2001, 1.5), (4, None, None, None)]
    days = results.files_per_day(objects).collect()
    assert {(r.report, r.parts, r.markers, r.bytes) for r in days} == {("best_years", 3, 1, 42), ("other", 1, 0, 5)}


def test_result_file_queries_follow_python_rules(spark):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_root(), folder)
        files = spark.read.parquet(f"{root}/result_files.parquet").collect()
        want_bad, want_records = {}, set()
        for f in files:
            data = bytes(f.content)
            try:
                text = data.decode("utf-8")
            except UnicodeDecodeError:
                if f.key.endswith(".json"):
                    want_bad[f.key] = ("bad_utf8", None)
                continue
            lines = [line[:-1] if line.endswith("\r") else line for line in text.split("\n")]
            bad = 0
            for i, line in enumerate(lines, start=1):
                if not line:
                    continue
                try:
                    obj = json.loads(line)
                except ValueError:
                    obj = None
                if not isinstance(obj, dict):
                    bad += 1
                    continue
                parts = f.key.split("/")
                if len(parts) > 1 and parts[1] == "best_years" and f.key.endswith(".json"):
                    sid = obj.get("series_id")
                    year = obj.get("year")
                    value = obj.get("value")
                    want_records.add((
                        f.key, i, sid if isinstance(sid, str) else None,
                        year if isinstance(year, int) and not isinstance(year, bool) else None,
                        float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None,
                    ))
            if bad and f.key.endswith(".json"):
                want_bad[f.key] = ("bad_json", bad)
        got_bad = {r.key: (r.problem, r.bad_lines) for r in plans.invalid_result_files(spark, root).collect()}
        assert got_bad == want_bad
        assert {tuple(r) for r in plans.result_file_records(spark, root).collect()} == want_records


def test_bytes_of_objects_that_nobody_names_are_not_shuffled(spark, sf001, capsys):
    plans.resolve_notifications(spark, sf001).explain("simple")
    lines = [line.strip() for line in capsys.readouterr().out.splitlines()]
    scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line and "content" in line)
    joined = next(i for i in range(scan, -1, -1) if "BroadcastHashJoin" in lines[i] and "LeftSemi" in lines[i])
    assert not any("Exchange hashpartitioning" in line for line in lines[joined:scan])


def test_redrive_moves_each_message_once(spark, scratch_dir):
    # Made-up messages whose keys are encoded; the run is stopped between its two writes and repeated.
    objects = spark.createDataFrame([("a b.json", bytearray(b"1"), T0, 1), ("50%.json", bytearray(b""), T0, 0), ("\u00e9.json", bytearray(b"\xff"), T0, 1)], OBJECTS)
    bodies = {"m1": _body("a+b.json"), "m2": _body("50%.json"), "m3": _body("%C3%A9.json"), "m4": _body("none+x.json"), "m5": "not json"}
    log, dead = plans.delivery_tables(spark, scratch_dir)
    dead.append(spark.createDataFrame([(i, b, "missing_object", False) for i, b in bodies.items()], "message_id string, body string, error string, moved boolean"))
    letters = lambda: {r.message_id for r in dead.read().where("NOT moved").collect()}
    write, dead.append = dead.append, lambda *_: (_ for _ in ()).throw(OSError("stopped"))
    with pytest.raises(OSError):
        plans.redrive(log, dead, objects, os.path.join(scratch_dir, "w1"))
    dead.append = write
    got = {r.message_id: tuple(r)[1:] for r in plans.redrive(log, dead, objects, os.path.join(scratch_dir, "w2")).collect()}
    assert got == {
        "m1": ("a b.json", True, None, "1"), "m2": ("50%.json", True, None, ""), "m3": ("\u00e9.json", False, "bad_utf8", None),
        "m4": ("none x.json", False, "missing_object", None), "m5": (None, False, "bad_body", None),
    }
    assert sorted(r.message_id for r in log.read().collect()) == ["m1", "m2"] and letters() == {"m3", "m4", "m5"}
    assert not any(r.recovered for r in plans.redrive(log, dead, objects, os.path.join(scratch_dir, "w3")).collect())


def test_redrive_takes_all_dead_letters(spark, sf001):
    got = {r.message_id: r.recovered for r in plans.redrive_dead_letters(spark, sf001).collect()}
    assert got.keys() == {r[0] for r in duck_rows(sf001, f"SELECT message_id FROM ({plans.CONSUME_SQL}) WHERE status = 'dead_letter'")}
    assert any(got.values()) and not all(got.values())


def test_backfilled_messages_are_delivered_once(spark, scratch_dir):
    # Made-up report files and messages for the test.
    objects = spark.createDataFrame(
        [("out/a b.json", bytearray(b"{}"), T0, 2), ("out/seen.json", bytearray(b"{}"), T0, 2), ("out/bad.json", bytearray(b"\xff"), T0, 1),
         ("out/empty.json", bytearray(b""), T0, 0), ("out/_SUCCESS", bytearray(b""), T0, 0)], OBJECTS)
    queue = f"{scratch_dir}/queue"
    first = note.backfill_notifications(spark.createDataFrame([], MESSAGES), objects).where("key = 'out/empty.json'").first()
    # A message that already has the id a file would get, but names nothing.
    messages = [("m1", T0, 1, _body("out/seen.json")), ("m2", T0, 1, _body("out/a+b.json")), (first.message_id, T0, 1, "{}")]
    spark.createDataFrame(messages, MESSAGES).write.parquet(queue)
    added = {r.key: r.message_id for r in plans.backfill(spark, queue, objects, f"{scratch_dir}/1").collect()}
    assert set(added) == {"out/a b.json", "out/empty.json"} and len({*added.values(), first.message_id}) == 3
    assert plans.backfill(spark, queue, objects, f"{scratch_dir}/2").count() == 0
    consumed = plans.consume(spark, spark.read.parquet(queue), objects, f"{scratch_dir}/log", f"{scratch_dir}/dead").where("status = 'delivered'")
    assert sorted(r.key for r in consumed.collect()) == ["out/a b.json", "out/empty.json", "out/seen.json"]
    times = note.notification_records(spark.read.parquet(queue)).where("key = 'out/a b.json'").select("event_time").collect()
    assert [r.event_time for r in times] == [T0]
