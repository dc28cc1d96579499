"""Sources: typed Parquet tables, CSV files, CSV line tables and JSON event logs."""

from hourbook.sources.csv_files import csv_scan, read_aircraft_csv, read_flights_csv
from hourbook.sources.event_log import (
    event_log_rejects,
    is_json_object,
    parse_event_lines,
    read_event_text,
    stream_event_text,
)
from hourbook.sources.tables import read_parquet, read_table, stream_parquet, stream_table

__all__ = [
    "event_log_rejects",
    "is_json_object",
    "parse_event_lines",
    "read_aircraft_csv",
    "read_event_text",
    "read_flights_csv",
    "read_parquet",
    "read_table",
    "stream_event_text",
    "stream_parquet",
    "stream_table",
]
