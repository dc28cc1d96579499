"""Broker delivery and outbox delivery."""

from __future__ import annotations

import os
from concurrent.futures import Future

import pytest

from hourbook.operators import notifications
from hourbook.schemas import STORAGE_EVENT_SCHEMA
from hourbook.session import ship_package
from hourbook.sinks.broker import FolderPublisher, publish_and_record, publish_messages, read_receipts
from hourbook.sinks.outbox import read_delivered, start_outbox_delivery
from hourbook.sources import stream_parquet
from tests.compare import assert_same_rows


def _messages(spark, sf01):
    events = spark.read.schema(STORAGE_EVENT_SCHEMA).parquet(f"{sf01}/storage_events.parquet")
    return notifications(events, "fleet-data-q7r2")


def test_every_message_is_delivered_and_acknowledged(spark, sf01, scratch_dir):
    ship_package(spark)
    broker, receipts = os.path.join(scratch_dir, "broker"), os.path.join(scratch_dir, "receipts")
    messages = _messages(spark, sf01)
    publish_and_record(messages, lambda: FolderPublisher(broker), receipts)
    got = read_receipts(spark, receipts)
    assert got.count() == messages.count()
    assert got.select("message_id").distinct().count() == got.count()
    by_id = {r["message_id"]: bytes(r["data"]) for r in spark.read.parquet(broker).collect()}
    assert len(by_id) == got.count()
    payload_of = {r["id"]: bytes(r["payload"]) for r in messages.collect()}
    for receipt in got.collect():
        assert by_id[receipt["message_id"]] == payload_of[receipt["id"]]


def test_unacknowledged_message_fails_the_delivery(spark, sf01):
    class SilentPublisher:
        """A broker that never acknowledges."""

        def publish(self, data: bytes, **attributes: str) -> Future:
            return Future()

    ship_package(spark)
    messages = _messages(spark, sf01).limit(3)
    with pytest.raises(Exception, match="TimeoutError"):
        publish_messages(messages, SilentPublisher, timeout=0.5).collect()


def test_outbox_delivery_holds_each_message_once(spark, sf01, scratch_dir):
    events_path = f"{sf01}/storage_events.parquet"
    outbox, ckpt = os.path.join(scratch_dir, "outbox"), os.path.join(scratch_dir, "ckpt")
    for _ in range(2):
        stream = stream_parquet(spark, events_path, STORAGE_EVENT_SCHEMA)
        start_outbox_delivery(notifications(stream, "fleet-data-q7r2"), outbox, ckpt).awaitTermination()
    got = [tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r)
           for r in read_delivered(spark, outbox).collect()]
    want = [tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r)
            for r in _messages(spark, sf01).collect()]
    assert_same_rows(got, want)


def test_replayed_batch_leaves_one_receipt_per_message(spark, sf01, scratch_dir):
    ship_package(spark)
    messages = _messages(spark, sf01)
    for batch in (0, 1, 1):
        publish_and_record(messages, lambda: FolderPublisher(f"file://{scratch_dir}/broker"), f"{scratch_dir}/receipts", batch_id=batch)
    got = read_receipts(spark, f"{scratch_dir}/receipts")
    assert got.count() == 2 * messages.count() == got.select("message_id").distinct().count()


def test_messages_without_an_answer_are_published_again():
    import pandas as pd

    from hourbook.sinks.broker import _acknowledged

    class LossyPublisher:
        """A broker that loses the first message it gets."""

        def __init__(self):
            self.seen = []

        def publish(self, data: bytes, **attributes: str) -> Future:
            self.seen.append(data)
            answer = Future()
            if len(self.seen) > 1:
                answer.set_result(f"m{len(self.seen)}")
            return answer

    publisher = LossyPublisher()
    batch = pd.DataFrame({"id": ["1", "2"], "table_name": ["t", "t"], "payload": [b"a", b"b"]})
    assert _acknowledged(publisher, batch, 0.1) == ["m3", "m2"]
    assert publisher.seen == [b"a", b"b", b"a"]


def test_pubsub_factory_adapts_the_client(monkeypatch):
    import sys
    import types

    sent = []

    class FakeClient:
        """Stands in for the Pub/Sub client: records calls, acknowledges at once."""

        def topic_path(self, project, topic):
            return f"projects/{project}/topics/{topic}"

        def publish(self, topic_path, data, **attributes):
            sent.append((topic_path, data, attributes))
            future = Future()
            future.set_result("m-1")
            return future

    module = types.ModuleType("google.cloud.pubsub_v1")
    module.PublisherClient = FakeClient
    monkeypatch.setitem(sys.modules, "google.cloud.pubsub_v1", module)
    monkeypatch.setitem(sys.modules, "google.cloud", types.ModuleType("google.cloud"))
    sys.modules["google.cloud"].pubsub_v1 = module
    monkeypatch.setitem(sys.modules, "google", types.ModuleType("google"))
    sys.modules["google"].cloud = sys.modules["google.cloud"]

    from hourbook.sinks.broker import pubsub_publisher_factory

    publisher = pubsub_publisher_factory("proj", "done")()
    assert publisher.publish(b"x", event_id="e1").result(timeout=1) == "m-1"
    assert sent == [("projects/proj/topics/done", b"x", {"event_id": "e1"})]
