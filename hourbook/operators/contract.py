"""Output contract of the status table.

The warehouse declares the status table as ``aircraft_id STRING REQUIRED,
model STRING, updated_total_flight_hours FLOAT64``.  Spark readers mark every
column nullable and a label proves nothing, so the check looks at the data:
one aggregate pass counts the rows and the NULL keys.  The publishing job
runs it before it touches the target, so a bad result never replaces a good
table.  NULL or NaN totals and NULL models are allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourbook.schemas import STATUS_REQUIRED, STATUS_SCHEMA


class ContractViolation(RuntimeError):
    """The result does not satisfy the status table's contract."""


def schema_matches(df: DataFrame, schema: T.StructType = STATUS_SCHEMA) -> bool:
    """Exactly the contract's columns and types, in order, and nothing else."""
    have = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in schema.fields]
    return have == want


def status_contract_check(
    status: DataFrame,
    schema: T.StructType = STATUS_SCHEMA,
    required: tuple[str, ...] = STATUS_REQUIRED,
) -> DataFrame:
    """One row: checked_rows, null_key_rows, schema_ok, passed."""
    schema_ok = schema_matches(status, schema)
    present = set(status.columns)
    missing_key = F.lit(False)
    for name in required:
        missing_key = missing_key | (F.col(name).isNull() if name in present else F.lit(True))
    return status.agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.count_if(missing_key).alias("null_key_rows"),
    ).select(
        "checked_rows",
        "null_key_rows",
        F.lit(schema_ok).alias("schema_ok"),
        (F.lit(schema_ok) & (F.col("null_key_rows") == 0)).alias("passed"),
    )


def conform_to_contract(df: DataFrame, schema: T.StructType = STATUS_SCHEMA) -> DataFrame:
    """The contract's columns, in its order, cast to its types; other columns dropped."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class ContractReport:
    checked_rows: int
    null_key_rows: int
    schema_ok: bool
    passed: bool


def enforce_status_contract(
    status: DataFrame,
    schema: T.StructType = STATUS_SCHEMA,
    required: tuple[str, ...] = STATUS_REQUIRED,
) -> ContractReport:
    """Run the check (one Spark job) and raise ``ContractViolation`` if it fails."""
    row = status_contract_check(status, schema, required).first()
    report = ContractReport(
        int(row["checked_rows"]), int(row["null_key_rows"]), bool(row["schema_ok"]), bool(row["passed"])
    )
    if not report.passed:
        raise ContractViolation(
            f"status result breaks its contract: schema_ok={report.schema_ok}, "
            f"null_key_rows={report.null_key_rows} of {report.checked_rows}; "
            f"got columns {status.schema.simpleString()}"
        )
    return report
