"""Helpers: run result SQL on DuckDB and compare results as multisets."""

from __future__ import annotations

import math

import duckdb

TABLES = ("fleet_snapshot", "flight_log", "storage_events", "event_log_lines", "csv_drops", "published_status", "flight_deliveries")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, [tuple(r) for r in cur.fetchall()]
    finally:
        con.close()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(value):
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    return value


def _sort_key(row):
    key = []
    for v in row:
        v = _norm(v)
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "nan") if math.isnan(v) else (2, round(v, 3)))
        elif isinstance(v, bool):
            key.append((3, int(v)))
        elif isinstance(v, (int,)):
            key.append((3, v))
        else:
            key.append((4, v if isinstance(v, (str, bytes)) else str(v)))
    return [str(k) for k in key]


def _same(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    left = sorted(actual, key=_sort_key)
    right = sorted(expected, key=_sort_key)
    for a, e in zip(left, right):
        assert len(a) == len(e)
        assert all(_same(x, y) for x, y in zip(a, e)), f"row {a!r} != {e!r}"


def assert_matches_sql(df, tables_dir: str, sql: str) -> None:
    names, rows = spark_rows(df)
    want_names, want_rows = duckdb_rows(tables_dir, sql)
    assert names == want_names, f"columns {names} != {want_names}"
    assert_same_rows(rows, want_rows)
