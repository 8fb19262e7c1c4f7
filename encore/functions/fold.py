"""Unicode accent folding as a vectorised column function.

Spark has no NFKD normaliser, so the fold runs in a pandas UDF.  Only values
holding a non-ASCII character are shipped to Python: ASCII values reach the UDF
as nulls (a null costs one bit in the Arrow batch) and are lower-cased on the
JVM instead.  Inside a batch every distinct value is folded once.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql import types as T

# Executors run the UDFs below without this package installed: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NON_ASCII = r"[^\x00-\x7F]"


def fold_text(value: str) -> str:
    """NFKD-decompose, drop combining characters and lower-case one string."""
    decomposed = unicodedata.normalize("NFKD", value)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


@F.pandas_udf(T.StringType())
def _fold_batch(values: pd.Series) -> pd.Series:
    distinct = values.dropna().unique()
    if len(distinct) == 0:
        return values
    folded = {v: fold_text(v) for v in distinct}
    return values.map(folded)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _fold_array_batch(values: pd.Series) -> pd.Series:
    folded: dict[str, str] = {}

    def fold_all(items):
        if items is None:
            return None
        out = []
        for item in items:
            if item is None:
                out.append(None)
                continue
            if item not in folded:
                folded[item] = fold_text(item)
            out.append(folded[item])
        return out

    return values.map(fold_all)


def fold_lower(col: Column) -> Column:
    """Accent-folded, lower-cased text; null stays null."""
    return F.coalesce(_fold_batch(F.when(col.rlike(_NON_ASCII), col)), F.lower(col))


def fold_lower_array(items: Column, source_text: Column) -> Column:
    """Element-wise ``fold_lower`` of an array of strings.

    ``source_text`` is the text the array was split from; only arrays whose
    source holds a non-ASCII character go to Python.
    """
    return F.coalesce(
        _fold_array_batch(F.when(source_text.rlike(_NON_ASCII), items)),
        F.transform(items, lambda x: F.lower(x)),
    )
