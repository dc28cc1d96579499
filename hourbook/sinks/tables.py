"""Sinks: replace a table, mark it complete, append to an outbox.

A table is addressed by a path (Parquet by default, or any file format) or
by a catalog name.  Other engines' formats go through ``fmt`` and
``options`` unchanged; a warehouse connector, for instance, takes its target
table and staging bucket as options.  The completion marker is written only
after the table write returned, and only by the caller that checked the
contract first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hourbook.session import qualified, touch_empty


def overwrite_table(
    df: DataFrame,
    path: str | None = None,
    table: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Replace the whole target with ``df``: a path, a catalog table, or a connector target."""
    writer = df.write.format(fmt).mode("overwrite")
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if path is not None:
        writer.save(path)
    elif table is not None:
        writer.saveAsTable(table)
    else:
        writer.save()


def marker_path(marker_root: str, table: str) -> str:
    return f"{marker_root.rstrip('/')}/processed/{table}/_SUCCESS"


def marker_object_name(table: str) -> str:
    """The marker's object name relative to its bucket root."""
    return f"processed/{table}/_SUCCESS"


def write_success_marker(spark: SparkSession, marker_root: str, table: str) -> str:
    """Create or replace the empty ``processed/<table>/_SUCCESS`` under ``marker_root``."""
    path = marker_path(marker_root, table)
    touch_empty(spark, path)
    return path


def append_outbox(df: DataFrame, path: str) -> None:
    """Append messages to a Parquet outbox folder."""
    df.write.mode("append").parquet(path)


def reject_target_among_inputs(spark: SparkSession, target: str, inputs: list[str]) -> None:
    """Refuse to overwrite a path that the same job reads: the write would empty it first."""
    dest = qualified(spark, target)
    for source in inputs:
        src = qualified(spark, source)
        if src == dest or src.startswith(dest + "/") or dest.startswith(src + "/"):
            raise ValueError(f"target {target} overlaps input {source}")


def replace_table_version(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    versions_root: str,
    fmt: str = "parquet",
) -> str:
    """Publish ``df`` as a new version of catalog table ``table``; returns its location.

    The rows go to a fresh folder under ``versions_root`` first.  Only when
    that write has succeeded is the table pointed at the new folder, in one
    catalog update, so readers see either the old or the new content and a
    failed write leaves the table exactly as it was.  Earlier versions stay
    where they are for their retention policy to handle.
    """
    location = f"{versions_root.rstrip('/')}/v={uuid.uuid4().hex}"
    df.write.format(fmt).save(location)
    table = ".".join(f"`{part.strip('`').replace('`', '``')}`" for part in table.split("."))
    if spark.catalog.tableExists(table):
        quoted = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{quoted}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=location, source=fmt)
    return location
