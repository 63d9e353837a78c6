"""Ranking operators with deterministic tie-breaking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.scratch import materialize


def build_ranking_order(measure_col: str, tiebreak_col: str) -> list[Column]:
    """Return the sort order: ``measure_col`` descending, ``tiebreak_col`` ascending, nulls last."""
    return [F.desc_nulls_last(measure_col), F.asc_nulls_last(tiebreak_col)]


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows. Each task keeps only ``k`` rows, avoiding a global sort."""
    return df.orderBy(*order_by).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    For ``k`` up to 1000 Spark also applies the limit in every map task, so a skewed group
    shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version_cols``, deduplicating map-side first."""
    latest_first = [F.desc(name) for name in version_cols]
    return top_k_per_group(df, key_cols, latest_first, 1, "_age").drop("_age")


def with_row_index(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add ``position``, the zero-based row index within each group, for groups of any size.

    Rows are range-partitioned and sorted. Each partition's local indices are then offset by
    the group's row count in the preceding partitions.
    """
    sort_cols = [*map(F.col, group_cols), *order_by]
    partitioned_df = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    cumulative_size = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_part")
    )
    offsets = (
        partitioned_df.groupBy(*group_cols, "_part")
        .agg(F.count("*").alias("_size"), F.min("_row").alias("_first"))
        .select(
            *group_cols,
            "_part",
            (cumulative_size - F.col("_size") - F.col("_first")).alias("_shift")
        )
    )
    return partitioned_df.join(offsets, [*group_cols, "_part"]).select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias("position")
    )


def with_lag(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``input_col`` as ``output_col``, like ``lag`` for any group size."""
    indexed_df = with_row_index(df, group_cols, order_by)
    next_position = (F.col("position") + 1).alias("position")
    lagged_df = indexed_df.select(
        *group_cols, next_position, F.col(input_col).alias(output_col)
    )
    return indexed_df.join(lagged_df, [*group_cols, "position"], "left").drop(
        "position"
    )
