"""The notification rule, the audit and the JSON event log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hourbook.operators import event_audit, notifications
from hourbook.schemas import EVENT_LOG_LINE_SCHEMA, MESSAGE_TEMPLATE, OBJECT_FINALIZED, STORAGE_EVENT_SCHEMA
from hourbook.sources import event_log_rejects, parse_event_lines
from hourbook.streaming import event_log_messages

BUCKET = "watched-bucket"
T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

# (id, name, expected table or None); made-up object names around the marker
# pattern, including near misses that must not notify.
CASES = [
    ("e1", "processed/t/_SUCCESS", "t"),
    ("e1", "processed/t/_SUCCESS", "t"),
    ("e2", "processed/été 1/_SUCCESS", "été 1"),
    ("e3", "processed/t/_SUCCESS\n", "t"),
    ("e4", "processed/t/_SUCCESS\r", None),
    ("e5", "processed/t/_SUCCESS\r\n", None),
    ("e6", "processed/a/b/_SUCCESS", None),
    ("e7", "processed//_SUCCESS", None),
    ("e8", "x/processed/t/_SUCCESS", None),
    ("e9", "processed/t/_success", None),
    ("e10", "processed/t/_SUCCESS.crc", None),
    ("e11", "", None),
    ("e12", None, None),
    ("e13", " processed/t/_SUCCESS", None),
    ("e14", "Processed/t/_SUCCESS", None),
    ("e15", "processed/t/_SUCCESS\n\n", None),
]


def _events(spark, rows):
    return spark.createDataFrame(rows, STORAGE_EVENT_SCHEMA)


def _marker_events(spark):
    rows = [(i, OBJECT_FINALIZED, T0, (BUCKET, name)) for i, name, _ in CASES]
    rows += [
        ("o1", "google.cloud.storage.object.v1.deleted", T0, (BUCKET, "processed/t/_SUCCESS")),
        ("o2", OBJECT_FINALIZED, T0, ("other-bucket", "processed/t/_SUCCESS")),
        ("o3", OBJECT_FINALIZED.upper(), T0, (BUCKET, "processed/t/_SUCCESS")),
        ("o4", OBJECT_FINALIZED, T0, None),
        ("o5", OBJECT_FINALIZED, T0, (None, "processed/t/_SUCCESS")),
    ]
    return _events(spark, rows)


def test_notifications_follow_the_marker_rule(spark):
    out = notifications(_marker_events(spark), BUCKET)
    assert out.columns == ["id", "table_name", "payload"]
    got = sorted((r["id"], r["table_name"], bytes(r["payload"])) for r in out.collect())
    want = sorted(
        (i, table, (MESSAGE_TEMPLATE % table).encode("utf-8")) for i, _, table in CASES if table is not None
    )
    assert got == want
    assert bytes(dict((r[0], r[2]) for r in out.collect())["e2"]).decode("utf-8") == (
        "Pipeline Spark terminé avec succès pour la table BigQuery 'été 1'."
    )


def test_audit_explains_every_delivery(spark):
    rows = {r["id"]: r for r in event_audit(_marker_events(spark), BUCKET).collect()}
    assert len(event_audit(_marker_events(spark), BUCKET).collect()) == len(CASES) + 5
    assert rows["e1"]["outcome"] == "notified" and rows["e1"]["table_name"] == "t"
    assert rows["e1"]["object_uri"] == f"gs://{BUCKET}/processed/t/_SUCCESS"
    assert rows["e4"]["outcome"] == "ignored" and rows["e4"]["table_name"] is None
    assert rows["e11"]["outcome"] == "no_name" and rows["e12"]["outcome"] == "no_name"
    assert rows["e12"]["object_uri"] is None
    for other in ("o1", "o2", "o3", "o4", "o5"):
        assert rows[other]["outcome"] == "not_routed"
    notified = sorted(i for i, r in rows.items() if r["outcome"] == "notified")
    assert notified == sorted({i for i, _, t in CASES if t is not None})


def test_notified_audit_rows_match_backfill(spark, sf01):
    from hourbook.plans import jobs

    audit = jobs.event_audit(spark, sf01).where(F.col("outcome") == "notified")
    backfill = jobs.notification_backfill(spark, sf01)
    assert sorted((r[0], r[1]) for r in audit.select("id", "table_name").collect()) == sorted(
        (r[0], r[1]) for r in backfill.select("id", "table_name").collect()
    )


# Made-up event-log lines: valid objects, objects lacking fields, and text
# that is not one JSON object (line 17 holds a raw control character).
LOG_LINES = [
    (0, '{"id":"1","type":"%s","time":"t","data":{"bucket":"%s","name":"processed/t/_SUCCESS"}}'
        % (OBJECT_FINALIZED, BUCKET)),
    (1, ' {"id":"2","type":"%s","data":{"bucket":"%s","name":"processed/\\u00e9t\\u00e9/_SUCCESS"},"x":1} '
        % (OBJECT_FINALIZED, BUCKET)),
    (2, '{"type":"%s","data":{"bucket":"%s","name":"processed/noid/_SUCCESS"}}' % (OBJECT_FINALIZED, BUCKET)),
    (3, '{"id":"4","type":"%s","data":null}' % OBJECT_FINALIZED),
    (4, '{"id":"5","type":"%s","data":{"bucket":"%s"}}' % (OBJECT_FINALIZED, BUCKET)),
    (5, "{}"),
    (6, '{"id":"7","type":"%s","time":"t","data":{"bucket":"%s","name":"processed/t/_SUCC'
        % (OBJECT_FINALIZED, BUCKET)),
    (7, ""),
    (8, "   "),
    (9, "null"),
    (10, "[]"),
    (11, "42"),
    (12, "not json"),
    (13, '{"id":}'),
    (14, '{"id":"15","type":"%s","data":{"bucket":"%s","name":"processed/t/_SUCCESS"}} trailing'
        % (OBJECT_FINALIZED, BUCKET)),
    (15, '{"a":1}{"b":2}'),
    (16, "{'id':'single quotes'}"),
    (17, '{"id":"raw\x01control"}'),
    (18, '{"id":"17"}]'),
    (19, '{"id":"19"}} , "x": {'),
    (20, '{"id":NaN}'),
    (21, '{"id":"21"}\n'),
]


def _log(spark):
    return spark.createDataFrame(LOG_LINES, EVENT_LOG_LINE_SCHEMA)


def test_event_log_rejects(spark):
    got = sorted(r["log_offset"] for r in event_log_rejects(_log(spark)).collect())
    assert got == [6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20]


def test_event_log_parse_and_messages(spark):
    parsed = parse_event_lines(_log(spark))
    assert parsed.columns == ["log_offset", "id", "type", "time", "data"]
    assert sorted(r["log_offset"] for r in parsed.collect()) == [0, 1, 2, 3, 4, 5, 21]
    messages = {r["log_offset"]: r for r in event_log_messages(_log(spark), BUCKET).collect()}
    assert sorted(messages) == [0, 1, 2]
    assert messages[1]["table_name"] == "été"
    assert messages[2]["id"] is None
