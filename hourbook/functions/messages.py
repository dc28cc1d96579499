"""Column expressions for storage events and completion messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourbook.schemas import MESSAGE_TEMPLATE, SUCCESS_MARKER_REGEX


def object_uri(bucket: Column, name: Column) -> Column:
    """``gs://<bucket>/<name>``; NULL when either part is NULL."""
    return F.concat(F.lit("gs://"), bucket, F.lit("/"), name)


def is_success_marker(name: Column) -> Column:
    """True when ``name`` is ``processed/<table>/_SUCCESS`` (one non-empty segment)."""
    return name.rlike(SUCCESS_MARKER_REGEX)


def marker_table_name(name: Column) -> Column:
    """The table segment of a marker name.  Gives "" on a miss, so test first."""
    return F.regexp_extract(name, SUCCESS_MARKER_REGEX, 1)


def format_message(table_name: Column, template: str = MESSAGE_TEMPLATE) -> Column:
    """The completion sentence for ``table_name``; ``template`` holds one ``%s``."""
    return F.format_string(template, table_name)


def encode_utf8(text: Column) -> Column:
    return F.encode(text, "UTF-8")
