"""Reports on the purchase archive.

Every window here runs over rows that were first reduced to one per day or week, so the
calendar bounds its size, even for a feed or client with a large share of the purchases.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start, strict_date, week_start
from tillroll.operators.joins import salted_join
from tillroll.operators.medians import histogram_median
from tillroll.operators.ranking import build_ranking_order, top_k_per_group
from tillroll.scratch import materialize


def late_purchase_lag(archive: DataFrame) -> DataFrame:
    """How many days before their filing day each feed's purchases were made."""
    lag = F.datediff("request_date", strict_date(F.col("purchase_date")))
    feed_total = F.sum("purchases").over(Window.partitionBy("feed_id"))
    return (
        archive.groupBy("feed_id", lag.alias("lag_days"))
        .agg(F.count("*").alias("purchases"))
        .withColumn("share", F.col("purchases") / feed_total)
    )


def top_clients_per_feed(archive: DataFrame, k: int = 10) -> DataFrame:
    """Each feed's ``k`` clients with the highest spend, and their share of its revenue."""
    clients = (
        archive.filter("client IS NOT NULL AND price IS NOT NULL")
        .groupBy("feed_id", "client")
        .agg(
            F.sum("price").alias("spend"),
            F.count("*").alias("purchases"),
            F.max("request_date").alias("last_day"),
        )
    )
    feeds = (
        archive.filter(F.isnotnull("client"))
        .groupBy("feed_id")
        .agg(F.sum("price").alias("total"))
    )
    return (
        top_k_per_group(clients, ["feed_id"], build_ranking_order("spend", "client"), k)
        .join(feeds, "feed_id")
        .withColumn("share", F.try_divide("spend", "total"))
        .select("feed_id", "place", "client", "spend", "purchases", "last_day", "share")
    )


def top_products_per_month(archive: DataFrame, k: int = 3) -> DataFrame:
    """Each feed's ``k`` best-earning products per month of purchase, not of filing."""
    month = month_start(strict_date(F.col("purchase_date")))
    products = (
        archive.filter("product IS NOT NULL AND price IS NOT NULL")
        .groupBy("feed_id", month.alias("month_start"), "product")
        .agg(F.sum("price").alias("revenue"), F.count("*").alias("purchases"))
        .filter(F.isnotnull("month_start"))
    )
    return top_k_per_group(
        products,
        ["feed_id", "month_start"],
        build_ranking_order("revenue", "product"),
        k,
    ).select("feed_id", "month_start", "place", "product", "revenue", "purchases")


def feed_revenue_trend(archive: DataFrame) -> DataFrame:
    """Each feed's revenue on every calendar day, with seven-day mean and running total."""
    day = F.col("request_date")
    revenue = F.col("revenue")
    by_day = Window.partitionBy("feed_id").orderBy(day)
    until_next_sale = F.sequence(day, F.coalesce(F.lead(day).over(by_day) - 1, day))
    every_day = (
        archive.groupBy("feed_id", day)
        .agg(F.coalesce(F.sum("price"), F.lit(0)).alias("revenue"))
        .withColumn("days", until_next_sale)
        .select(
            "feed_id",
            F.posexplode("days").alias("days_since_sale", "request_date"),
            revenue,
        )
        .withColumn(
            "revenue", F.when(F.col("days_since_sale") == 0, revenue).otherwise(0)
        )
    )
    return every_day.select(
        "feed_id",
        day,
        revenue,
        F.avg(revenue).over(by_day.rowsBetween(-6, 0)).alias("mean_7d"),
        F.sum(revenue).over(by_day).alias("running_revenue"),
        (revenue - F.lag(revenue, 7).over(by_day)).alias("week_change"),
    )


def client_cohort_retention(archive: DataFrame) -> DataFrame:
    """How many clients of each weekly cohort buy again in each later week."""
    cohort_size = F.max("active_clients").over(Window.partitionBy("cohort_week"))
    return (
        archive.filter(F.isnotnull("client"))
        .select("client", week_start(F.col("request_date")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("client")))
        .withColumn("weeks_since", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "weeks_since")
        .agg(F.count("*").alias("active_clients"))
        .withColumn("retention", F.col("active_clients") / cohort_size)
    )


def price_outliers(archive: DataFrame, factor: float = 10) -> DataFrame:
    """The purchases further from their product's median price than ``factor`` spreads.

    The spread is the median distance from the median. Both medians are exact.
    """
    priced = archive.filter("product IS NOT NULL AND price IS NOT NULL")
    prices = materialize(
        priced.groupBy("product", F.col("price").alias("value")).agg(
            F.count("*").alias("weight")
        )
    )
    medians = histogram_median(prices, ["product"]).toDF("product", "median_price")
    # A median is a multiple of one half, so doubled distances are whole numbers.
    doubled_distance = (2 * F.abs(F.col("value") - F.col("median_price"))).cast(
        "bigint"
    )
    distances = salted_join(
        prices, medians, ["product"], spread_by=["value"]
    ).withColumn("value", doubled_distance)
    limits = histogram_median(distances, ["product", "median_price"]).select(
        "product", "median_price", (factor * F.col("median") / 2).alias("max_distance")
    )
    # Once stored, the limits have a known size. If it is small the archive is not shuffled.
    return (
        priced.join(materialize(limits), "product")
        .filter("abs(price - median_price) > max_distance")
        .select("feed_id", "request_date", "client", "product", "price", "median_price")
    )


def price_quantiles(archive: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each product's median, 90th and 99th percentile price per month."""
    estimates = F.percentile_approx("price", [0.5, 0.9, 0.99], int(1 / rank_error))
    return (
        archive.filter("product IS NOT NULL AND price IS NOT NULL")
        .groupBy("product", month_start(F.col("request_date")).alias("month_start"))
        .agg(
            F.count("*").alias("purchases"),
            estimates[0].alias("p50"),
            estimates[1].alias("p90"),
            estimates[2].alias("p99"),
        )
    )
