"""Parse sales API responses into records and compute sales metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.json_text import element_keys
from tillroll.functions.purchases import price_total
from tillroll.operators.elements import parse_typed_records, parse_valid_records
from tillroll.operators.paging import (
    RUN,
    accepted_pages,
    classify_replies,
    compute_run_totals,
)


def page_records(replies: DataFrame) -> DataFrame:
    """Explode accepted pages into one row per element. Values of the wrong type become null."""
    return parse_typed_records(accepted_pages(replies))


def run_sales_totals(replies: DataFrame) -> DataFrame:
    """Return the page count, record count and total price of each run with an accepted page.

    Prices are summed per body during the scan, so page files are read once and never shuffled.
    """
    page_total = price_total(F.col("body"))
    return (
        compute_run_totals(
            classify_replies(replies).withColumn("price", page_total),
            ["records", "price"],
        )
        .filter("accepted_pages > 0")
        .selectExpr(
            *RUN,
            "int(accepted_pages) AS page_count",
            "accepted_records AS record_count",
            "accepted_price AS price_total",
        )
    )


def record_key_union(replies: DataFrame) -> DataFrame:
    """Return each run's JSON keys in first-seen order, with present and missing record counts."""
    # Prepend a null sentinel to each object's keys, so the null count equals the object count.
    sentinel = F.array(F.lit(None).cast("string"))
    keys_per_object = F.array_compact(element_keys(F.col("body")))
    keys = F.flatten(
        F.transform(keys_per_object, lambda names: F.concat(sentinel, names))
    )
    sort_key = F.shiftleft(F.col("page").cast("bigint"), 32) + F.col("position")
    run_window = Window.partitionBy(*RUN)
    object_count = F.max(F.when(F.isnull("field_name"), F.col("present_count"))).over(
        run_window
    )
    return (
        accepted_pages(replies)
        .select(*RUN, "page", F.posexplode(keys).alias("position", "field_name"))
        .groupBy(*RUN, "field_name")
        .agg(F.count("*").alias("present_count"), F.min(sort_key).alias("first_seen"))
        .select(
            *RUN,
            "field_name",
            (F.row_number().over(run_window.orderBy("first_seen")) - 1).alias(
                "ordinal"
            ),
            "present_count",
            (object_count - F.col("present_count")).alias("missing_count"),
        )
        .filter(F.isnotnull("field_name"))
    )


def daily_product_revenue(replies: DataFrame) -> DataFrame:
    """Aggregate purchases, revenue and distinct clients per day and product across all feeds."""
    return (
        parse_valid_records(accepted_pages(replies))
        .groupBy("request_date", "product")
        .agg(
            F.count("*").alias("purchases"),
            F.sum("price").alias("revenue"),
            F.count_distinct("client").alias("client_count"),
        )
    )


def new_clients(replies: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the clients in the incoming pages that are not in the archive for any feed."""
    return (
        parse_valid_records(accepted_pages(replies))
        .groupBy("client")
        .agg(
            F.min("request_date").alias("first_day"),
            F.count("*").alias("purchases"),
            F.sum("price").alias("spend"),
        )
        .join(archive.select("client").distinct(), "client", "left_anti")
    )
