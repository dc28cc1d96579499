"""Calendar-date validation for dates kept as text.

Flight dates stay strings so that a bad one never fails a run.  Reports use
this check to list the bad ones: exactly ``YYYY-MM-DD`` in ASCII digits,
naming a real Gregorian date (leap years included, year 1 or later).  The
shape is a regular expression; the calendar check is Spark's own
string-to-date conversion through ``try_cast``, which gives NULL instead of
failing for a date such as 2025-02-30.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_iso_calendar_date(text: Column) -> Column:
    """True for a valid ``YYYY-MM-DD`` date, false otherwise (NULL stays NULL)."""
    real_date = text.try_cast("date").isNotNull() & ~text.startswith("0000")
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.when(text.rlike(ISO_DATE_SHAPE), real_date).otherwise(F.lit(False))
    )
