"""Outbox delivery through ``foreachBatch``, for targets without a streaming sink.

Each micro-batch is written to its own ``batch=<epoch>`` folder with
``overwrite``: when a batch is replayed after a failure it rewrites the same
folder, so the outbox ends with every message exactly once.  The same shape
serves any batch writer (a warehouse connector, a JDBC table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hourbook.schemas import NOTIFICATION_SCHEMA
from hourbook.session import path_exists


def start_outbox_delivery(
    messages: DataFrame,
    outbox_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    def deliver(batch: DataFrame, epoch_id: int) -> None:
        batch.write.format(fmt).mode("overwrite").save(f"{outbox_path}/batch={epoch_id}")

    return (
        messages.writeStream.foreachBatch(deliver)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_delivered(spark: SparkSession, outbox_path: str, fmt: str = "parquet") -> DataFrame:
    """All delivered messages, without the batch column."""
    columns = NOTIFICATION_SCHEMA.fieldNames()
    if not path_exists(spark, outbox_path):
        return spark.createDataFrame([], NOTIFICATION_SCHEMA)
    return spark.read.format(fmt).schema(NOTIFICATION_SCHEMA).load(outbox_path).select(*columns)
