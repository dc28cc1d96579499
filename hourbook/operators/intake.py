"""Clean flight rows from dropped CSV files, whatever the order of their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.csv_fields import field_value, split_fields, strip_leading_bom, strip_trailing_cr
from hourbook.functions.dates import is_iso_calendar_date
from hourbook.functions.numbers import parse_double
from hourbook.schemas import AIRCRAFT_ID, DURATION, FLIGHT_DATE, FLIGHT_ID, FLIGHT_SCHEMA
from hourbook.sources.csv_lines import FLIGHTS_PREFIX, data_lines

COLUMNS = FLIGHT_SCHEMA.fieldNames()


def read_flight_lines(lines: DataFrame) -> DataFrame:
    """Every flight data line with its values and, if it can't be used, the first ``reason``.

    Values are found by the file's header: bad_header means that it doesn't
    name exactly the four columns.  The others are wrong_field_count,
    missing_key (flight or aircraft) and bad_duration.
    """
    names = F.transform(split_fields(strip_leading_bom(strip_trailing_cr(F.col("line")))), lambda x: F.regexp_replace(x, '^"(.*)"$', "$1"))
    headers = lines.where((F.col("line_no") == 1) & F.col("file_path").startswith(FLIGHTS_PREFIX)).select("file_path", names.alias("names")).distinct()
    headers = headers.where(F.array_sort("names") == F.array(*map(F.lit, sorted(COLUMNS))))
    fields = data_lines(lines, FLIGHTS_PREFIX).select("file_path", "line_no", "line", split_fields(F.col("text")).alias("fields"))
    values = {x: field_value(F.col("fields"), (F.array_position("names", x) - 1).cast("int")).alias(x) for x in COLUMNS}
    rows = fields.join(headers, "file_path", "left").select("file_path", "line_no", "line", "names", F.size("fields").alias("width"), *values.values())
    hours = parse_double(F.col(DURATION))
    finite = F.coalesce(F.abs(hours) < float("inf"), F.lit(False))
    reason = (
        F.when(F.col("names").isNull(), "bad_header")
        .when(F.col("width") != len(COLUMNS), "wrong_field_count")
        .when(F.col(FLIGHT_ID).isNull() | F.col(AIRCRAFT_ID).isNull(), "missing_key")
        .when(F.col(DURATION).isNotNull() & ~finite, "bad_duration")
    )
    date = F.when(is_iso_calendar_date(F.col(FLIGHT_DATE)), F.col(FLIGHT_DATE).try_cast("date"))
    return rows.select("file_path", "line_no", "line", reason.alias("reason"), FLIGHT_ID, AIRCRAFT_ID, date.alias(FLIGHT_DATE), hours.alias(DURATION))
