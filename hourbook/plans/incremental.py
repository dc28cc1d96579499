"""The status table kept current by daily loads, without counting old flights again.

Every run applies the loads that no run before it has applied.  It looks up
only those flights that the new loads touch, withdraws the hours of replaced
versions and adds the new ones.  A run's results lie in a folder of their
own; a commit names that folder once everything in it is written.  A failed
run leaves no commit, so its repetition starts from the same state.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.operators import versions
from hourbook.schemas import AIRCRAFT_ID, DURATION, FLIGHT_ID, INITIAL_TOTAL, MODEL, UPDATED_TOTAL
from hourbook.session import path_exists

COMMIT_SCHEMA = "through date, run string"
COUNTED_SCHEMA = f"{FLIGHT_ID} string, alone bigint, delivery_offset bigint, {AIRCRAFT_ID} string, {DURATION} double"
SUMS_SCHEMA = f"{AIRCRAFT_ID} string, finite double, nans bigint, ups bigint, downs bigint"
LOG_SCHEMA = f"load_date date, {AIRCRAFT_ID} string, hours_added double, hours_withdrawn double, recent_flight_hours double"


class IncrementalStatus:
    """The state of the incremental status table under one folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def commits(self) -> list[tuple[dt.date, str]]:
        """The runs so far, each with its last load's date, in order: one row per run."""
        path = f"{self.root}/commits"
        if not path_exists(self.spark, path):
            return []
        return sorted(tuple(x) for x in self.spark.read.schema(COMMIT_SCHEMA).parquet(path).collect())

    def _read(self, name: str, schema: str, runs: list[str]) -> DataFrame:
        paths = [f"{self.root}/runs/{run}/{name}" for run in runs]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def log(self) -> DataFrame:
        """All changes so far: per load and aircraft, the hours added, withdrawn and counted since."""
        return self._read("log", LOG_SCHEMA, [run for _, run in self.commits()])

    def status(self) -> DataFrame:
        """The status table as the last run left it."""
        return self._read("status", f"{AIRCRAFT_ID} string, {MODEL} string, {UPDATED_TOTAL} double", [run for _, run in self.commits()[-1:]])

    def apply(self, aircraft: DataFrame, deliveries: DataFrame, until: dt.date | None = None) -> str | None:
        """Apply the loads up to ``until`` that are still open; returns the run, or None if there was nothing to do.

        A load must be complete when it is applied: rows that come for its
        day later are not seen.
        """
        done = self.commits()
        runs = [run for _, run in done]
        heads = versions.load_heads(deliveries)
        if done:
            # A plain comparison of the load time as well, so that old files need not be read.
            first = F.lit(dt.datetime.combine(done[-1][0] + dt.timedelta(days=1), dt.time(), dt.timezone.utc))
            heads = versions.load_heads(deliveries.where(F.col("loaded_at") >= first))
        if until is not None:
            heads = heads.where(F.col("load_date") <= F.lit(until))
        run = uuid.uuid4().hex
        folder = f"{self.root}/runs/{run}"
        heads.write.parquet(f"{folder}/heads")
        heads = self.spark.read.schema(heads.schema).parquet(f"{folder}/heads")
        through = heads.agg(F.max("load_date")).first()[0]
        if through is None:
            return None

        counted = self._read("counted", COUNTED_SCHEMA, runs).where(F.col(FLIGHT_ID).isNotNull())
        touched = counted.join(heads.select(FLIGHT_ID).distinct(), FLIGHT_ID, "left_semi")
        last = F.max_by(F.struct("alone", "delivery_offset", AIRCRAFT_ID, DURATION), "delivery_offset").alias("last")
        touched = touched.groupBy(FLIGHT_ID).agg(last).select(F.lit(None).cast("date").alias("load_date"), FLIGHT_ID, "last.*")
        changes = versions.counting_changes(heads.unionByName(touched))
        before = self._read("sums", SUMS_SCHEMA, runs[-1:])
        log = versions.change_log(changes, before)
        log.write.parquet(f"{folder}/changes")
        log = self.spark.read.schema(log.schema).parquet(f"{folder}/changes")

        log.select("load_date", AIRCRAFT_ID, "hours_added", "hours_withdrawn", "recent_flight_hours").write.parquet(f"{folder}/log")
        newest = F.max_by(F.struct(*versions.SUMS), "load_date").alias("sums")
        changed = log.groupBy(AIRCRAFT_ID).agg(newest).select(AIRCRAFT_ID, "sums.*")
        before.join(changed, AIRCRAFT_ID, "left_anti").union(changed).write.parquet(f"{folder}/sums")
        kept = F.max_by(F.struct("delivery_offset", AIRCRAFT_ID, DURATION), "delivery_offset").alias("last")
        heads.groupBy(FLIGHT_ID, "alone").agg(kept).select(FLIGHT_ID, "alone", "last.*").write.parquet(f"{folder}/counted")

        sums = self._read("sums", SUMS_SCHEMA, [run]).select(AIRCRAFT_ID, versions.total_hours(*map(F.col, versions.SUMS)).alias("hours"))
        status = aircraft.where(F.col(AIRCRAFT_ID).isNotNull()).join(sums, AIRCRAFT_ID, "left")
        total = F.col(INITIAL_TOTAL) + F.coalesce("hours", F.lit(0.0))
        status.select(AIRCRAFT_ID, MODEL, total.alias(UPDATED_TOTAL)).write.parquet(f"{folder}/status")
        commit = self.spark.createDataFrame([(through, run)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        return run
