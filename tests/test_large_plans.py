"""The joins as a large cluster runs them: sort-merge instead of broadcast.

Broadcasting is turned off, and the skew thresholds are lowered so far that
any uneven join partition would be split.  (The hot aircraft never reaches
the join as a skewed partition: the partial aggregate collapses it first.)
The results must stay exactly those of the result SQL.
"""

from __future__ import annotations

import pytest

from hourbook.plans import jobs
from tests.compare import assert_matches_sql

LARGE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "16",
}

JOINED = [
    "updated_status",
    "unmatched_flights",
    "key_spelling_variants",
    "unusable_totals",
    "left_join_recent",
    "derive_columns",
    "rollup_row_counts",
]


@pytest.fixture()
def large_plans(spark):
    before = {key: spark.conf.get(key, None) for key in LARGE}
    for key, value in LARGE.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in before.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.mark.parametrize("name", JOINED)
def test_sort_merge_plans_give_the_same_rows(large_plans, sf01, odd, name):
    for tables in (sf01, odd):
        df = getattr(jobs, name)(large_plans, tables)
        assert_matches_sql(df, tables, getattr(jobs, f"{name.upper()}_SQL"))


def test_rollup_uses_sort_merge_without_broadcast(large_plans, sf01):
    df = jobs.updated_status(large_plans, sf01)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan
