"""The rules re-stated with Python's own re, json and datetime, over the real tables."""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd
import pytest

from hourbook.plans import jobs

MARKER = re.compile(r"^processed/([^/]+)/_SUCCESS$")
FINALIZED = "google.cloud.storage.object.v1.finalized"
BUCKET = "fleet-data-q7r2"


def _is_object(text: str) -> bool:
    try:
        value = json.loads(text)
    except ValueError:
        return False
    return isinstance(value, dict)


def _valid_date(text) -> bool:
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return False
    try:
        dt.date(int(text[:4]), int(text[5:7]), int(text[8:]))
    except ValueError:
        return False
    return True


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_notifications_follow_python_re(spark, request, folder):
    tables = request.getfixturevalue(folder)
    events = pd.read_parquet(f"{tables}/storage_events.parquet")
    want = []
    for event_id, kind, data in zip(events["id"], events["type"], events["data"]):
        if kind != FINALIZED or data is None or data["bucket"] != BUCKET or not data["name"]:
            continue
        match = MARKER.match(data["name"])
        if match:
            want.append((event_id, match.group(1)))
    got = [(r["id"], r["table_name"]) for r in jobs.notification_backfill(spark, tables).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_event_log_rejects_follow_python_json(spark, request, folder):
    tables = request.getfixturevalue(folder)
    lines = pd.read_parquet(f"{tables}/event_log_lines.parquet")
    want = sorted(int(o) for o, v in zip(lines["log_offset"], lines["value"]) if not _is_object(v))
    got = sorted(r["log_offset"] for r in jobs.event_log_rejects(spark, tables).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_event_log_messages_follow_python_json(spark, request, folder):
    tables = request.getfixturevalue(folder)
    lines = pd.read_parquet(f"{tables}/event_log_lines.parquet")
    want = []
    for offset, text in zip(lines["log_offset"], lines["value"]):
        if not _is_object(text):
            continue
        event = json.loads(text)
        data = event.get("data")
        if not isinstance(data, dict) or event.get("type") != FINALIZED or data.get("bucket") != BUCKET:
            continue
        name = data.get("name")
        match = MARKER.match(name) if isinstance(name, str) and name else None
        if match:
            want.append((int(offset), event.get("id"), match.group(1)))
    got = [(r["log_offset"], r["id"], r["table_name"]) for r in jobs.event_log_notifications(spark, tables).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_invalid_dates_follow_python_datetime(spark, request, folder):
    tables = request.getfixturevalue(folder)
    flights = pd.read_parquet(f"{tables}/flight_log.parquet")
    want = sum(1 for d in flights["flight_date"] if not _valid_date(d))
    assert jobs.invalid_flight_dates(spark, tables).count() == want


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_spelling_variants_follow_python_strings(spark, request, folder):
    tables = request.getfixturevalue(folder)
    snapshot = pd.read_parquet(f"{tables}/fleet_snapshot.parquet")
    flights = pd.read_parquet(f"{tables}/flight_log.parquet")
    exact = {k for k in snapshot["aircraft_id"] if k is not None}
    norm = {k.strip(" \t\r\n").upper() for k in exact}
    keys = {k for k in flights["aircraft_id"] if k is not None}
    want = sorted(k for k in keys if k not in exact and k.strip(" \t\r\n").upper() in norm)
    got = sorted(r["aircraft_id"] for r in jobs.key_spelling_variants(spark, tables).collect())
    assert got == want
