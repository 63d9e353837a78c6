"""Market basket analysis: find products frequently bought together using parallel FP-growth."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.scratch import materialize
from tillroll.session import get_shuffle_partitions


def find_frequent_itemsets(
    archive: DataFrame, min_support: float = 0.005, min_baskets: int = 5
) -> DataFrame:
    """Find itemsets of two or more products that meet both ``min_support`` and ``min_baskets``.

    A basket holds the distinct products that one client bought from one feed on one day.
    Its size is therefore bounded by the number of products, regardless of purchase volume.
    """
    baskets = materialize(
        archive.filter("client IS NOT NULL AND product IS NOT NULL")
        .groupBy("feed_id", "request_date", "client")
        .agg(F.collect_set("product").alias("items"))
        .select("items")
    )
    basket_count = baskets.count()
    min_count = max(ceil(Fraction(str(min_support)) * basket_count), min_baskets, 1)
    # Subtract 0.5 so that floating-point error cannot raise the count threshold by one.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(basket_count, min_count),
        numPartitions=get_shuffle_partitions(archive.sparkSession),
    )
    itemsets = fp_growth.fit(
        baskets if basket_count >= min_count else baskets.limit(0)
    ).freqItemsets
    return itemsets.filter(F.size("items") > 1).select(
        F.array_join(F.sort_array("items"), " | ").alias("products"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("baskets"),
        F.try_divide("freq", F.lit(basket_count)).alias("support"),
    )
