"""Reports keyed by ``actor_id``, so that actors who share a name are not merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import salted_join
from tillroll.operators.ranking import build_ranking_order, top_k_per_group
from tillroll.plans.rental.rollups import (
    get_actor_names,
    sum_by_actor,
    deduplicate_payments,
    get_valid_film_actors,
    rentals_per_film,
    revenue_per_film,
)


def top_actors_per_category(
    film: DataFrame,
    film_actor: DataFrame,
    actor: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
    k: int = 3,
) -> DataFrame:
    """Return the ``k`` actors with the most distinct films in each category."""
    category_links = film_category.select("film_id", "category_id").distinct()
    valid_links = category_links.join(film, "film_id", "left_semi")
    film_counts = (
        salted_join(
            get_valid_film_actors(film_actor, actor),
            valid_links,
            ["film_id"],
            ["actor_id"],
        )
        .groupBy("category_id", "actor_id")
        .agg(F.count("*").alias("film_count"))
    )
    return (
        top_k_per_group(
            film_counts,
            ["category_id"],
            build_ranking_order("film_count", "actor_id"),
            k,
        )
        .join(category.withColumnRenamed("name", "category_name"), "category_id")
        .join(get_actor_names(actor), "actor_id")
        .select(
            "category_id",
            "place",
            "category_name",
            "actor_id",
            "actor_name",
            "film_count",
        )
    )


def actor_revenue_share(
    payment: DataFrame,
    rental: DataFrame,
    inventory: DataFrame,
    film_actor: DataFrame,
    actor: DataFrame,
) -> DataFrame:
    """Allocate each film's revenue equally among its actors to avoid double counting."""
    film_actors = get_valid_film_actors(film_actor, actor)
    revenue = revenue_per_film(
        deduplicate_payments(payment, "rental_id", "amount"), rental, inventory
    )
    shares = (
        film_actors.groupBy("film_id")
        .count()
        .join(revenue, "film_id")
        .select(
            "film_id", (F.col("amount").cast("double") / F.col("count")).alias("share")
        )
    )
    per_actor = (
        salted_join(film_actors, shares, ["film_id"], ["actor_id"], "left")
        .groupBy("actor_id")
        .agg(F.count("*").alias("film_count"), F.sum("share").alias("credited"))
    )
    return (
        get_actor_names(actor)
        .join(per_actor, "actor_id", "left")
        .fillna(0, ["film_count", "credited"])
    )


def namesake_actors(
    actor: DataFrame, film_actor: DataFrame, inventory: DataFrame, rental: DataFrame
) -> DataFrame:
    """Return actors who share a name, with rental counts per actor and per name."""
    rentals = sum_by_actor(rentals_per_film(rental, inventory), film_actor, "rentals")
    actors = (
        get_actor_names(actor)
        .join(rentals, "actor_id", "left")
        .withColumn("own_rentals", F.coalesce("rentals", F.lit(0)))
    )
    shared_names = (
        actors.groupBy("actor_name")
        .agg(
            F.count("*").alias("namesakes"), F.sum("own_rentals").alias("name_rentals")
        )
        .filter("namesakes > 1")
    )
    return salted_join(
        actors, shared_names, ["actor_name"], spread_by=["actor_id"]
    ).select("actor_id", "actor_name", "namesakes", "own_rentals", "name_rentals")


def estimate_actor_audience(
    rental: DataFrame,
    inventory: DataFrame,
    film_actor: DataFrame,
    actor: DataFrame,
    sketch_bits: int = 13,
) -> DataFrame:
    """Estimate the number of distinct customers who rented each actor's films.

    One HyperLogLog sketch per film is merged per actor, which avoids fanning out rentals to
    every actor in a film. With 13 bits the standard error is about 1.2%.
    """
    sketches = (
        rental.filter(F.isnotnull("customer_id"))
        .join(inventory, "inventory_id")
        .groupBy("film_id")
        .agg(F.hll_sketch_agg("customer_id", sketch_bits).alias("sketch"))
    )
    return (
        salted_join(
            get_valid_film_actors(film_actor, actor),
            sketches,
            ["film_id"],
            spread_by=["actor_id"],
        )
        .groupBy("actor_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("audience"))
    )
