"""Rental revenue by location and by category, computed from deduplicated payments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import sum_by
from tillroll.plans.rental.rollups import deduplicate_payments, revenue_per_film

_SAMPLE_HASH_RANGE = 1 << 32


def revenue_by_place(payment: DataFrame, renter: DataFrame) -> DataFrame:
    """Roll up revenue by customer country and city, always including a grand total row."""
    per_customer = (
        deduplicate_payments(
            payment.filter(F.isnotnull("amount")), "customer_id", "amount"
        )
        .groupBy("customer_id")
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("revenue"))
    )
    zero_row = payment.sparkSession.sql("SELECT 0 AS payments, 0 AS revenue")
    grain = (
        F.when(F.grouping("country") == 1, "all")
        .when(F.grouping("city") == 1, "country")
        .otherwise("city")
    )
    return (
        per_customer.join(renter, "customer_id", "left")
        .unionByName(zero_row, allowMissingColumns=True)
        .rollup("country", "city")
        .agg(
            grain.alias("grain"),
            F.sum("payments").alias("payments"),
            F.count("customer_id").alias("payers"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
        .filter("payments > 0 OR grain = 'all'")
        .select("grain", "country", "city", "payments", "payers", "revenue")
    )


def revenue_per_label(
    payments: DataFrame,
    rental: DataFrame,
    inventory: DataFrame,
    labels: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``payments`` count and decimal ``revenue`` per film label.

    ``payments`` must already be deduplicated. ``labels`` has ``film_id`` and the columns to
    group by; a payment counts in full for each distinct label of its film.
    """
    measures = ["payments", "revenue"]
    payment_measures = payments.filter(F.isnotnull("amount")).withColumns(
        {"payments": F.lit(1), "revenue": F.col("amount")}
    )
    per_film = revenue_per_film(payment_measures, rental, inventory, by, measures)
    group_cols = [*by, *(name for name in labels.columns if name != "film_id")]
    return sum_by(per_film.join(labels.distinct(), "film_id"), group_cols, measures)


def sampled_category_revenue(
    payment: DataFrame,
    rental: DataFrame,
    inventory: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Estimate each category's revenue, with a standard error, from a sample of payments.

    Sampling hashes the payment id, so duplicates are included or excluded together and the
    sample is deterministic regardless of partitioning or task retries.
    """
    sample_hash = F.pmod(
        F.xxhash64("payment_id", F.lit(seed)), F.lit(_SAMPLE_HASH_RANGE)
    )
    sample = payment.filter(
        F.isnotnull("amount") & (sample_hash * one_in < _SAMPLE_HASH_RANGE)
    )
    sample_measures = deduplicate_payments(sample, "rental_id", "amount").withColumns(
        {"sampled": F.lit(1), "square": F.col("amount") * F.col("amount")}
    )
    measures = ["sampled", "amount", "square"]
    per_film = revenue_per_film(sample_measures, rental, inventory, measures=measures)
    links = film_category.select("film_id", "category_id").distinct()
    per_category = sum_by(per_film.join(links, "film_id"), ["category_id"], measures)
    return (
        category.join(per_category, "category_id", "left")
        .fillna(0, measures)
        .select(
            "category_id",
            "sampled",
            (F.col("amount") * one_in).cast("double").alias("revenue_estimate"),
            F.sqrt(F.col("square") * (one_in * (one_in - 1))).alias("standard_error"),
        )
    )
