"""Fixed schemas and names shared by the whole library.

The roll-up reads a state snapshot (one starting total per asset) and an
activity log (one row per flight), and publishes a status table.  The
notification side reads object-storage events and writes messages.  Every
source is read with one of these explicit schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column names of the roll-up.
AIRCRAFT_ID = "aircraft_id"
MODEL = "model"
INITIAL_TOTAL = "initial_total_flight_hours"
FLIGHT_ID = "flight_id"
FLIGHT_DATE = "flight_date"
DURATION = "flight_duration_hours"
RECENT_HOURS = "recent_flight_hours"
UPDATED_TOTAL = "updated_total_flight_hours"

# State snapshot: starting total per aircraft.  The key is declared
# required, but readers do not enforce it; the output contract does.
AIRCRAFT_SCHEMA = T.StructType(
    [
        T.StructField(AIRCRAFT_ID, T.StringType(), True),
        T.StructField(MODEL, T.StringType(), True),
        T.StructField(INITIAL_TOTAL, T.DoubleType(), True),
    ]
)

# Activity log: one row per flight.  The date stays text on purpose: it plays
# no part in the totals, and a bad date must never fail a run.
FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField(FLIGHT_ID, T.StringType(), True),
        T.StructField(AIRCRAFT_ID, T.StringType(), True),
        T.StructField(FLIGHT_DATE, T.StringType(), True),
        T.StructField(DURATION, T.DoubleType(), True),
    ]
)

# Flight rows as they were delivered; a later delivery of a flight id corrects the earlier ones.
DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("delivery_offset", T.LongType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
        *FLIGHT_SCHEMA.fields,
    ]
)

RECENT_HOURS_SCHEMA = T.StructType(
    [
        T.StructField(AIRCRAFT_ID, T.StringType(), True),
        T.StructField(RECENT_HOURS, T.DoubleType(), True),
    ]
)

# The status table as the warehouse declares it: key required, the rest
# nullable, the total a 64-bit float.
STATUS_SCHEMA = T.StructType(
    [
        T.StructField(AIRCRAFT_ID, T.StringType(), False),
        T.StructField(MODEL, T.StringType(), True),
        T.StructField(UPDATED_TOTAL, T.DoubleType(), True),
    ]
)
STATUS_REQUIRED = (AIRCRAFT_ID,)

# Object-storage notification as stored in a table: the event envelope plus
# the two payload fields the rule reads.
STORAGE_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("type", T.StringType(), True),
        T.StructField("time", T.TimestampType(), True),
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField("bucket", T.StringType(), True),
                    T.StructField("name", T.StringType(), True),
                ]
            ),
            True,
        ),
    ]
)

# The same event as one JSON text line; time stays text until it is needed.
EVENT_JSON_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("type", T.StringType(), True),
        T.StructField("time", T.StringType(), True),
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField("bucket", T.StringType(), True),
                    T.StructField("name", T.StringType(), True),
                ]
            ),
            True,
        ),
    ]
)

EVENT_LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("log_offset", T.LongType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

CSV_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

NOTIFICATION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("table_name", T.StringType(), True),
        T.StructField("payload", T.BinaryType(), True),
    ]
)

# Event type that announces a newly written object, and the default name of
# the published status table.
OBJECT_FINALIZED = "google.cloud.storage.object.v1.finalized"
DEFAULT_STATUS_TABLE = "aircraft_status_updated"

# A completion marker is processed/<table>/_SUCCESS.  The table segment is
# one non-empty path segment.  "$" follows Python's re semantics (end of text
# or before one final newline), which Java gets from the UNIX_LINES flag (?d).
SUCCESS_MARKER_PATTERN = r"^processed/([^/]+)/_SUCCESS$"
SUCCESS_MARKER_REGEX = "(?d)" + SUCCESS_MARKER_PATTERN

# Text of the completion message; %s is the table name.  Kept in the wording
# the downstream consumers already receive.
MESSAGE_TEMPLATE = "Pipeline Spark terminé avec succès pour la table BigQuery '%s'."
