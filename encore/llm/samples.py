"""Bounded samples of labelled rows for fitting classifiers, and the split that holds rows out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of all documents, which no classifier learns from; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def label_sample(labelled: DataFrame, label_col: str, bound: int, id_col: str = "doc_id") -> DataFrame:
    """About ``bound`` rows of each label, or all where there are fewer, picked by a hash of their id.

    Only the count per label reaches the driver, so labels must be classes, not free values.
    """
    counts = labelled.filter(F.col(label_col).isNotNull()).groupBy(label_col).count().collect()
    if not counts:
        return labelled.limit(0)
    place = F.pmod(F.xxhash64(F.col(id_col), F.lit(11)), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*(F.lit(x) for r in counts for x in (r[0], min(1.0, bound / r[1]))))
    return labelled.filter(F.col(label_col).isNotNull() & (place < share[F.col(label_col)]))
