"""Deliver messages to an external broker and count a message sent only once acknowledged.

Two routes:

* ``publish_to_kafka``: Spark's own Kafka sink, with the producer told to
  wait for all replicas and to give up after 60 seconds.  Needs the Kafka
  connector on the class path.
* ``publish_messages``: any client that returns a future per message (cloud
  pub/sub clients do).  Each task opens one publisher, sends its whole Arrow
  batch without waiting, then waits up to ``timeout`` seconds for the
  acknowledgements.  Messages without one are published again; after
  ``ATTEMPTS`` rounds the task fails and Spark retries it.  Nothing is
  reported sent that was not acknowledged.  Delivery is therefore at least
  once; consumers de-duplicate on the event id carried as an attribute.

``pubsub_publisher_factory`` builds Cloud Pub/Sub publishers on the
executors (the client library must be installed there).
``FolderPublisher`` is a publisher whose broker is a shared folder on any file
system that Arrow can open: each batch of messages becomes one file, and its
messages are acknowledged once that is closed.  It lets a deployment without a
broker client (or a test) run the same code path.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from typing import Protocol

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hourbook.session import path_exists

ACK_TIMEOUT_SECONDS = 60.0
# How often a message is published before its task fails for want of an acknowledgement.
ATTEMPTS = 3
RECEIPT_SCHEMA = "id string, table_name string, payload binary, message_id string"


class Publisher(Protocol):
    def publish(self, data: bytes, **attributes: str) -> Future: ...


class FolderPublisher:
    """Writes the messages published since the last ``flush`` to one Parquet file: ``message_id`` and ``data``."""

    def __init__(self, folder: str):
        self._files, self._folder = FileSystem.from_uri(folder)
        self._files.create_dir(self._folder, recursive=True)
        self._pending: list[tuple[str, bytes, Future]] = []

    def publish(self, data: bytes, **attributes: str) -> Future:
        answer: Future = Future()
        self._pending.append((uuid.uuid4().hex, data, answer))
        return answer

    def flush(self) -> None:
        if not self._pending:
            return
        pending, self._pending = self._pending, []
        messages = pa.table({"message_id": [x[0] for x in pending], "data": pa.array([x[1] for x in pending], pa.binary())})
        pq.write_table(messages, f"{self._folder}/{uuid.uuid4().hex}.parquet", filesystem=self._files)
        for message_id, _, answer in pending:
            answer.set_result(message_id)


class _TopicPublisher:
    """Adapts a client whose ``publish(topic, data=..., **attributes)`` returns a future."""

    def __init__(self, client, topic_path: str):
        self._client = client
        self._topic_path = topic_path

    def publish(self, data: bytes, **attributes: str) -> Future:
        return self._client.publish(self._topic_path, data=data, **attributes)


def pubsub_publisher_factory(project: str, topic: str) -> Callable[[], Publisher]:
    """Publishers for a Cloud Pub/Sub topic; the client library is imported on the executors."""

    def make() -> Publisher:
        from google.cloud import pubsub_v1

        client = pubsub_v1.PublisherClient()
        return _TopicPublisher(client, client.topic_path(project, topic))

    return make


def _acknowledged(publisher: Publisher, batch: pd.DataFrame, timeout: float) -> list[str]:
    """The broker's answer to every message of a batch; those that get none in time are published again."""
    rows = list(batch.itertuples(index=False))
    answers: dict[int, str] = {}
    for _ in range(ATTEMPTS):
        waiting = [
            (i, publisher.publish(bytes(row.payload), event_id=str(row.id), table=str(row.table_name)))
            for i, row in enumerate(rows)
            if i not in answers
        ]
        flush = getattr(publisher, "flush", None)
        if flush is not None:
            flush()
        deadline = time.monotonic() + timeout
        for i, answer in waiting:
            try:
                answers[i] = str(answer.result(timeout=max(0.0, deadline - time.monotonic())))
            except TimeoutError:
                continue
        if len(answers) == len(rows):
            return [answers[i] for i in range(len(rows))]
    raise TimeoutError(f"{len(rows) - len(answers)} messages were not acknowledged within {timeout} seconds")


def publish_messages(
    messages: DataFrame,
    publisher_factory: Callable[[], Publisher],
    timeout: float = ACK_TIMEOUT_SECONDS,
) -> DataFrame:
    """Publish ``id, table_name, payload`` rows; returns one receipt per acknowledged message.

    Lazy: the messages go out when the receipts are computed, so compute
    them once (write them) rather than collecting twice.
    """

    def publish_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        publisher = publisher_factory()
        try:
            for batch in batches:
                yield batch.assign(message_id=_acknowledged(publisher, batch, timeout))
        finally:
            close = getattr(publisher, "close", None)
            if close is not None:
                close()

    return messages.select("id", "table_name", "payload").mapInPandas(publish_partition, RECEIPT_SCHEMA)


def publish_and_record(
    messages: DataFrame,
    publisher_factory: Callable[[], Publisher],
    receipts_path: str,
    timeout: float = ACK_TIMEOUT_SECONDS,
    batch_id: int = 0,
) -> None:
    """Publish once and write the receipts; a batch that is published again replaces its own receipts."""
    receipts = publish_messages(messages, publisher_factory, timeout)
    receipts.write.mode("overwrite").parquet(f"{receipts_path}/batch={batch_id}")


def read_receipts(spark: SparkSession, receipts_path: str) -> DataFrame:
    """The receipts of all batches, without the batch column."""
    if not path_exists(spark, receipts_path):
        return spark.createDataFrame([], RECEIPT_SCHEMA)
    return spark.read.schema(RECEIPT_SCHEMA).parquet(receipts_path).select("id", "table_name", "payload", "message_id")


def start_broker_stream(
    messages: DataFrame,
    publisher_factory: Callable[[], Publisher],
    receipts_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    timeout: float = ACK_TIMEOUT_SECONDS,
) -> StreamingQuery:
    """Publish a message stream batch by batch; a failed batch is replayed from the checkpoint."""

    def deliver(batch: DataFrame, epoch_id: int) -> None:
        publish_and_record(batch, publisher_factory, receipts_path, timeout, epoch_id)

    return (
        messages.writeStream.foreachBatch(deliver)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write messages to a Kafka topic, keyed by event id, acknowledged by all replicas."""
    (
        messages.selectExpr("CAST(id AS STRING) AS key", "payload AS value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
        .option("kafka.delivery.timeout.ms", str(int(ACK_TIMEOUT_SECONDS * 1000)))
        .save()
    )
