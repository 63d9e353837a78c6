"""Null-safe comparison of two multisets of records, taking duplicates into account."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def diff_multisets(
    df: DataFrame,
    is_new: Column,
    group_cols: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Count the ``unchanged``, ``added`` and ``removed`` records per group.

    ``df`` contains both multisets, distinguished by ``is_new``. Identical records are counted
    rather than joined, so duplicates do not cause a row explosion.
    """
    counts = df.groupBy(*group_cols, *compare_cols).agg(
        F.count_if(is_new).alias("new"), F.count_if(~is_new).alias("old")
    )
    unchanged_count = F.least("new", "old")
    return counts.groupBy(*group_cols).agg(
        F.sum(unchanged_count).alias("unchanged"),
        F.sum(F.col("new") - unchanged_count).alias("added"),
        F.sum(F.col("old") - unchanged_count).alias("removed"),
    )
