"""Standard film catalogue queries, implemented with the DataFrame API.

Each has a SQL equivalent that returns the same rows; see :mod:`tillroll.plans.rental.sql_text`.
Joined rows are not deduplicated, so duplicate links and payments count each time. Categories
or actors that share a name are grouped together.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import build_ranking_order, top_k
from tillroll.plans.rental.rollups import (
    sum_by_actor_name,
    rentals_per_film,
    revenue_per_film,
)


def films_per_category(
    film: DataFrame, film_category: DataFrame, category: DataFrame
) -> DataFrame:
    """Count films per category name, in descending order of count."""
    return (
        film_category.join(film.select("film_id"), "film_id")
        .groupBy("category_id")
        .count()
        .join(category, "category_id")
        .groupBy(F.col("name").alias("category_name"))
        .agg(F.sum("count").alias("films_count"))
        .orderBy(*build_ranking_order("films_count", "category_name"))
    )


def top_rented_actors(
    rental: DataFrame,
    inventory: DataFrame,
    film_actor: DataFrame,
    actor: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` actor names by rentals of their films, in descending order."""
    per_film = rentals_per_film(rental, inventory).withColumnRenamed(
        "rentals", "rental_count"
    )
    per_name = sum_by_actor_name(per_film, film_actor, actor, "rental_count")
    return top_k(per_name, build_ranking_order("rental_count", "actor_name"), k)


def top_revenue_category(
    payment: DataFrame,
    rental: DataFrame,
    inventory: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
    k: int = 1,
) -> DataFrame:
    """Return the top ``k`` category names by revenue. Payments count in full per category link."""
    link_counts = film_category.groupBy("film_id", "category_id").count()
    per_name = (
        revenue_per_film(payment, rental, inventory)
        .join(link_counts, "film_id")
        .groupBy("category_id")
        .agg(F.sum(F.col("amount") * F.col("count")).alias("paid"))
        .join(category, "category_id")
        .groupBy(F.col("name").alias("top_category"))
        .agg(F.sum("paid").alias("paid"))
    )
    top_categories = top_k(per_name, build_ranking_order("paid", "top_category"), k)
    return top_categories.withColumn("paid", F.col("paid").cast("double"))


def films_not_in_inventory(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the distinct titles of films that are not in inventory."""
    stocked_film_ids = inventory.select("film_id").distinct()
    return (
        film.join(stocked_film_ids, "film_id", "left_anti").select("title").distinct()
    )


def films_in_inventory(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the title of every film in inventory. Shared titles produce duplicate rows."""
    stocked_film_ids = inventory.select("film_id").distinct()
    return film.join(stocked_film_ids, "film_id", "left_semi").select("title")


def top_actors_in_category(
    film: DataFrame,
    film_actor: DataFrame,
    actor: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
    category_name: str = "Children",
    k: int = 3,
) -> DataFrame:
    """Return the top ``k`` actor names by appearances in a category, in descending order."""
    per_film = (
        film_category.join(
            category.filter(F.col("name") == category_name), "category_id"
        )
        .groupBy("film_id")
        .agg(F.count("*").alias("cnt_category"))
        .join(film.select("film_id"), "film_id")
    )
    per_name = sum_by_actor_name(per_film, film_actor, actor, "cnt_category")
    top_actors = top_k(per_name, build_ranking_order("cnt_category", "actor_name"), k)
    return top_actors.withColumnRenamed("actor_name", "actors")
