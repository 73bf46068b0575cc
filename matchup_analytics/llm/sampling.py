"""Bounded training samples and held-out folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = 1_000_000


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text; null for a null id."""
    return F.crc32(doc_id.cast("string")) % folds


def label_sample(labels: DataFrame, label: str, size: int) -> DataFrame:
    """About ``size`` rows for each value of ``label``, or all if there are fewer.

    ``labels`` has doc_id and the label.  Rows are chosen by a hash of the id, so
    every run takes the same ones, and the sample is spread over the whole table.
    """
    counts = labels.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    chosen = F.lit(False)
    place = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(_PARTS))
    for row in counts:
        share = int(_PARTS * min(1.0, size / row["count"]))
        chosen = F.when(F.col(label) == row[label], place < share).otherwise(chosen)
    return labels.where(chosen)
