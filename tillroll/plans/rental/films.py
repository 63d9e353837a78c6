"""Film performance metrics and film similarity based on shared renters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import salted_join
from tillroll.operators.overlap import Overlaps, grouped_overlaps
from tillroll.operators.ranking import build_ranking_order, top_k_per_group
from tillroll.plans.rental.rollups import (
    deduplicate_payments,
    rentals_per_film,
    revenue_per_film,
)
from tillroll.scratch import materialize


def film_performance(
    film: DataFrame, inventory: DataFrame, rental: DataFrame, payment: DataFrame
) -> DataFrame:
    """Return copies, rentals, distinct renters and revenue for every film, stocked or not."""
    copy_counts = inventory.groupBy("film_id").agg(F.count("*").alias("copies"))
    rental_stats = (
        rentals_per_film(rental, inventory, by=["customer_id"])
        .groupBy("film_id")
        .agg(F.sum("rentals").alias("rentals"), F.count("customer_id").alias("renters"))
    )
    revenue = revenue_per_film(
        deduplicate_payments(payment, "rental_id", "amount"), rental, inventory
    )
    return (
        film.select("film_id", "title")
        .join(copy_counts, "film_id", "left")
        .join(rental_stats, "film_id", "left")
        .join(revenue, "film_id", "left")
        .withColumn("revenue", F.col("amount").cast("double"))
        .drop("amount")
        .fillna(0, ["copies", "rentals", "renters", "revenue"])
        .withColumn("rentals_per_copy", F.try_divide("rentals", "copies"))
    )


def similar_films(
    rental: DataFrame, inventory: DataFrame, k: int = 5, min_shared: int = 3
) -> DataFrame:
    """Return each film's top ``k`` matches by shared renters, requiring at least ``min_shared``.

    ``overlap`` is the Jaccard similarity of the two sets of renters. All customers are
    included, even a guest account that has rented nearly every film.
    """
    film_renters = materialize(
        rentals_per_film(
            rental.filter(F.isnotnull("customer_id")), inventory, by=["customer_id"]
        )
        .select("film_id", "customer_id")
        .toDF("set_id", "element")
    )
    overlaps = grouped_overlaps(film_renters, min_shared)
    symmetric_pairs_expr = (
        "stack(2, set_a, set_b, set_b, set_a) AS (film_id, other_film_id)"
    )
    pairs = (
        overlaps.pairs.selectExpr(symmetric_pairs_expr, "shared")
        .union(_get_heavy_renter_candidates(overlaps, k))
        .groupBy("film_id", "other_film_id")
        .agg(F.max("shared").alias("shared_renters"))
    )
    top_pairs = top_k_per_group(
        pairs, ["film_id"], build_ranking_order("shared_renters", "other_film_id"), k
    )
    renter_counts = film_renters.groupBy("set_id").count()
    pairs_with_counts = salted_join(
        top_pairs.join(renter_counts.toDF("film_id", "size"), "film_id"),
        renter_counts.toDF("other_film_id", "other_size"),
        ["other_film_id"],
        spread_by=["film_id"],
    )
    return pairs_with_counts.selectExpr(
        "film_id",
        "place",
        "other_film_id",
        "shared_renters",
        "shared_renters / (size + other_size - shared_renters) AS overlap",
    )


def frequent_films(
    rental: DataFrame, inventory: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return films with at least ``min_share`` of all rentals, along with the overall total.

    The exact total already requires the full join. After that, counting per film is cheaper
    than building a sketch, so the per-film counts are exact too.
    """
    per_film = rentals_per_film(rental, inventory)
    return per_film.withColumn(
        "total_rentals", per_film.agg(F.sum("rentals")).scalar()
    ).filter(F.col("rentals") >= min_share * F.col("total_rentals"))


def _get_heavy_renter_candidates(overlaps: Overlaps, k: int) -> DataFrame:
    """Return each film's top matches, counting only heavy renters (those with very many films).

    Films of the same ``kind`` share candidates; keeping ``k + 1`` leaves ``k`` after removing
    self-matches. Any other film can outrank these only through a customer with few films.
    """
    representatives = top_k_per_group(
        overlaps.kinds, ["kind"], [F.col("set_id")], k + 1
    ).selectExpr("kind AS other_kind", "set_id AS other_id")
    candidates = overlaps.between_kinds.join(representatives, "other_kind")
    top_candidates = top_k_per_group(
        candidates, ["kind"], build_ranking_order("shared", "other_id"), k + 1
    )
    return (
        salted_join(overlaps.kinds, top_candidates, ["kind"], spread_by=["set_id"])
        .filter("set_id != other_id")
        .select("set_id", "other_id", "shared")
    )
