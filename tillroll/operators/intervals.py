"""Time interval operators that keep window partitions small even for hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import floor_timestamp


def merge_intervals(
    intervals: DataFrame, group_cols: Sequence[str], gap: Column, slot: Column
) -> DataFrame:
    """Merge intervals within each group that overlap or are at most ``gap`` apart.

    Rows have ``start``, ``end`` and a ``weight``, which is summed. Start times in the same
    ``slot`` must be at most ``gap`` apart. Rows are pre-aggregated by slot, so the size of a
    window partition is bounded by the group's time range, regardless of its row count.
    """
    agg_exprs = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("weight").alias("weight"),
    ]
    window = Window.partitionBy(*group_cols).orderBy("start")
    max_prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        intervals.groupBy(*group_cols, slot.alias("slot"))
        .agg(*agg_exprs)
        .withColumn("after_gap", F.col("start") > max_prev_end + gap)
        .withColumn("stretch", F.count_if("after_gap").over(window))
        .groupBy(*group_cols, "stretch")
        .agg(*agg_exprs)
        .drop("stretch")
    )


def with_rolling_min(
    df: DataFrame,
    group_cols: Sequence[str],
    timestamp_col: str,
    value_col: str,
    minutes: int,
) -> DataFrame:
    """Add ``min_nearby``: the group's minimum ``value_col`` within +/- ``minutes`` of each row.

    A sliding frame would hold the whole group in one task and rescan it for every row.
    Instead, each row is also shifted into the previous and next time slots, where two running
    minimums cover exactly the rows that are in range. ``minutes`` must divide a day evenly.
    """
    if 24 * 60 % minutes:
        raise ValueError("minutes must divide a day")
    shift = F.col("_shift")
    shifted_df = df.withColumn("_shift", F.explode(F.lit([-1, 0, 1]))).withColumn(
        "_at", F.col(timestamp_col) + F.make_dt_interval(mins=shift * minutes)
    )
    window = Window.partitionBy(*group_cols, "_slot")
    following_min = F.min(F.when(shift <= 0, F.col(value_col))).over(
        window.orderBy("_at")
    )
    preceding_min = F.min(F.when(shift >= 0, F.col(value_col))).over(
        window.orderBy(F.desc("_at"))
    )
    return (
        shifted_df.withColumn("_slot", floor_timestamp(F.col("_at"), minutes))
        .withColumn("min_nearby", F.least(following_min, preceding_min))
        .filter(shift == 0)
        .drop("_shift", "_at", "_slot")
    )
