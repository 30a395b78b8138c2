"""Multiset comparison of two DataFrames with the same columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_difference(a: DataFrame, b: DataFrame, columns: Sequence[str], a_label: str, b_label: str) -> DataFrame:
    """Rows found more often in one input than the other, one output row per surplus copy.

    Rows are compared on ``columns`` with NULL equal to NULL (a grouping).  Each
    distinct row is counted on both sides in one aggregation, and only the
    surplus is expanded back into copies.
    """
    cols = list(columns)
    tagged = a.select(*cols, F.lit(1).alias("__a"), F.lit(0).alias("__b")).unionByName(
        b.select(*cols, F.lit(0).alias("__a"), F.lit(1).alias("__b"))
    )
    counts = tagged.groupBy(*cols).agg(F.sum("__a").alias("__na"), F.sum("__b").alias("__nb"))
    surplus = counts.where(F.col("__na") != F.col("__nb")).select(
        F.when(F.col("__na") > F.col("__nb"), F.lit(a_label)).otherwise(F.lit(b_label)).alias("side"),
        *cols,
        F.abs(F.col("__na") - F.col("__nb")).cast("int").alias("__n"),
    )
    return surplus.select("side", *cols, F.explode(F.array_repeat(F.lit(1), F.col("__n"))).alias("__copy")).drop("__copy")
