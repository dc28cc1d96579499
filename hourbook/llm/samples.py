"""Bounded, evenly spread samples of labelled texts, and the split into learning and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold(doc_id: str = "doc_id") -> Column:
    """The fold (0 to 4) of a document; fold 0 is held out from learning."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS


def spread_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label outside the held-out fold, chosen by a hash of ``doc_id``.

    Rows without a label are left out.  Labels are classes to tell apart, so their counts fit on the driver.
    """
    known = rows.where(F.col(label).isNotNull() & (fold() != 0))
    counts = known.groupBy(label).count().collect()
    if not counts:
        return known
    shares = F.create_map(*[F.lit(x) for value, count in counts for x in (value, min(1.0, per_label / count))])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    return known.where(place < shares[F.col(label)])
