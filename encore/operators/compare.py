"""Comparison of two deliveries of one table, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def compare_deliveries(before: DataFrame, after: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """How the values of every column but ``keys`` changed between two tables with one row per key.

    Rows pair up on equal keys, nulls included.  One row per column of ``before``: compared pairs; ``changed`` ones, where
    a null differs from every value; ``became_null`` and ``became_filled``; the greatest difference between two numbers;
    and, the same for all, rows without a partner.  Values are compared as they are.
    """
    columns = [f for f in before.schema.fields if f.name not in keys]

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.struct(*keys).alias(f"{name}_key"), F.struct(*(f.name for f in columns)).alias(name))

    pairs = side(before, "old").join(side(after, "new"), F.col("old_key").eqNullSafe(F.col("new_key")), "full")
    both = F.col("old_key").isNotNull() & F.col("new_key").isNotNull()
    measures = []
    for field in columns:
        old, new = F.col("old")[field.name], F.col("new")[field.name]
        gap = F.lit(None)
        if isinstance(field.dataType, T.NumericType):
            gap = F.max(F.abs(new.cast("double") - old.cast("double")))
        measures.append(F.struct(
            F.lit(field.name).alias("column_name"),
            F.count_if(both).alias("compared"),
            F.count_if(both & ~old.eqNullSafe(new)).alias("changed"),
            F.count_if(both & old.isNotNull() & new.isNull()).alias("became_null"),
            F.count_if(both & old.isNull() & new.isNotNull()).alias("became_filled"),
            gap.cast("double").alias("max_difference"),
            F.count_if(F.col("new_key").isNull()).alias("only_before"),
            F.count_if(F.col("old_key").isNull()).alias("only_after"),
        ))
    return pairs.agg(F.array(*measures).alias("m")).select(F.inline("m"))
