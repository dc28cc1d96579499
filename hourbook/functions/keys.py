"""Key spelling helpers.

The roll-up matches keys exactly.  To explain why a flight found no
aircraft, reports compare keys in a normalised form: surrounding white space
(space, tab, CR, LF) removed and letters upper-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_PADDING = " \t\r\n"


def normalize_key(key: Column) -> Column:
    return F.upper(F.trim(key, F.lit(KEY_PADDING)))
