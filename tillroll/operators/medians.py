"""Compute exact medians without collecting a group's values into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import sum_by

# Splits the 32-bit integer range into 2**16 buckets of 2**16 values each.
_BUCKET_WIDTH = 1 << 16


def histogram_median(histogram: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's ``median`` from rows with an integer ``value`` and its ``weight``.

    For an even total weight, this is the mean of the two middle values. One window finds the
    bucket containing the median and another searches that bucket, so both have bounded
    partitions even if a group has billions of distinct values.
    """
    bucketed_df = sum_by(histogram, [*group_cols, "value"], ["weight"]).withColumn(
        "bucket", F.floor(F.col("value") / _BUCKET_WIDTH)
    )
    group_window = Window.partitionBy(*group_cols)
    bucket_cumsum = F.sum("weight").over(group_window.orderBy("bucket"))
    value_cumsum = F.sum("weight").over(
        Window.partitionBy(*group_cols, "bucket").orderBy("value")
    )
    contains_median = "2 * below <= total AND total <= 2 * (below + weight)"
    median_buckets = (
        sum_by(bucketed_df, [*group_cols, "bucket"], ["weight"])
        .withColumn("total", F.sum("weight").over(group_window))
        .withColumn("below", bucket_cumsum - F.col("weight"))
        .filter(contains_median)
        .drop("weight")
    )
    return (
        bucketed_df.join(median_buckets, [*group_cols, "bucket"])
        .withColumn("below", F.col("below") + value_cumsum - F.col("weight"))
        .filter(contains_median)
        .groupBy(*group_cols)
        .agg(F.avg("value").alias("median"))
    )
