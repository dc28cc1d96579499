"""Storage events delivered as raw JSON text lines.

Each line should hold one JSON object ``{"id","type","time","data":{...}}``.
Lines are parsed with ``from_json`` and an explicit schema; extra keys are
ignored and escapes decoded.  A line that is not exactly one well-formed JSON
object is a reject: it yields no event (``from_json`` would otherwise keep
the fields it read before a truncation) and is listed for quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.schemas import EVENT_JSON_SCHEMA


# Strict JSON: double-quoted strings only, no raw control characters.  The
# only field read is the corrupt-record column, which is set for text that
# does not parse.
_STRICT = {
    "allowSingleQuotes": "false",
    "allowUnquotedControlChars": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "mode": "PERMISSIVE",
}
_CORRUPT_ONLY = "_corrupt_record string"


def _parses_strictly(text: Column) -> Column:
    """True when ``text`` is one JSON object at its root, read strictly.

    Blank text parses to NULL and bad text fills the corrupt-record field;
    a single null-safe comparison with the clean result tells both apart
    while referring to the parse only once.
    """
    clean = F.struct(F.lit(None).cast("string").alias("_corrupt_record"))
    return F.from_json(text, _CORRUPT_ONLY, _STRICT).eqNullSafe(clean)


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one well-formed JSON object.

    Three built-in checks, each a single JSON parse in the JVM:

    * the text parses strictly as an object at its root (an array, a
      number, ``null`` or blank text does not);
    * wrapped in brackets it is a one-element array, and wrapped as the
      value of an outer object it still parses.  Text after the closing
      brace cannot end both wrappers early, so together they reject any
      trailing content, such as a second value or stray characters.
    """
    as_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    as_field = _parses_strictly(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.coalesce(_parses_strictly(text) & as_array & as_field, F.lit(False))


def parse_event_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Readable lines as storage events: the line's other columns, then the event."""
    others = [c for c in lines.columns if c != value]
    parsed = F.from_json(F.col(value), EVENT_JSON_SCHEMA, {"mode": "PERMISSIVE"})
    return (
        lines.where(is_json_object(F.col(value)))
        .select(*others, parsed.alias("event"))
        .select(*others, "event.*")
    )


def event_log_rejects(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines that cannot be read as a storage event at all, unchanged."""
    return lines.where(~is_json_object(F.col(value)))


def read_event_text(spark: SparkSession, path: str) -> DataFrame:
    """A folder of JSON-lines files as readable storage events (batch)."""
    return parse_event_lines(spark.read.text(path))


def stream_event_text(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of JSON-lines files as a stream of readable storage events.

    Lines are read as text and parsed here rather than by Spark's JSON
    reader, which would turn a top-level array into several events and keep
    the fields of a truncated line.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return parse_event_lines(reader.load(path))
