"""Entry points that run the rental reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import rental_tables
from tillroll.plans.rental import (
    actors,
    audits,
    co_stars,
    films,
    questions,
    revenue,
    stock,
)
from tillroll.scratch import new_scratch_path
from tillroll.sources.tables import read_table, read_tables

REPORT_TIME = "2022-09-01 00:00"

_RENTALS_TO_ACTORS = ("rental", "inventory", "film_actor", "actor")
_PAYMENTS_TO_CATEGORIES = (
    "payment",
    "rental",
    "inventory",
    "film_category",
    "category",
)
_CATALOGUE = ("film", "film_actor", "actor", "film_category", "category")


def films_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films per category name, sorted by count descending."""
    tables = read_tables(spark, data_dir, "film", "film_category", "category")
    return questions.films_per_category(*tables)


def top_rented_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten actor names by rental count."""
    return questions.top_rented_actors(
        *read_tables(spark, data_dir, *_RENTALS_TO_ACTORS)
    )


def top_revenue_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category name with the highest revenue."""
    return questions.top_revenue_category(
        *read_tables(spark, data_dir, *_PAYMENTS_TO_CATEGORIES)
    )


def films_not_in_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct titles of films that are not in inventory."""
    return questions.films_not_in_inventory(
        *read_tables(spark, data_dir, "film", "inventory")
    )


def films_in_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title of each film in inventory."""
    return questions.films_in_inventory(
        *read_tables(spark, data_dir, "film", "inventory")
    )


def top_children_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three actor names by appearances in children's films, with counts."""
    return questions.top_actors_in_category(*read_tables(spark, data_dir, *_CATALOGUE))


def top_children_actor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the names of the top three actors in children's films, in rank order."""
    return top_children_actors(spark, data_dir).selectExpr("actors AS actor_name")


def top_actors_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top three actors by film count, keeping same-name actors separate."""
    return actors.top_actors_per_category(*read_tables(spark, data_dir, *_CATALOGUE))


def actor_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per actor, splitting each film's revenue equally among its cast."""
    return actors.actor_revenue_share(
        *read_tables(spark, data_dir, "payment", *_RENTALS_TO_ACTORS)
    )


def namesake_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actors who share a name, with each one's contribution to that name's totals."""
    tables = read_tables(spark, data_dir, "actor", "film_actor", "inventory", "rental")
    return actors.namesake_actors(*tables)


def approx_actor_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers who rented each actor's films."""
    return actors.estimate_actor_audience(
        *read_tables(spark, data_dir, *_RENTALS_TO_ACTORS)
    )


def co_star_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actor pairs who share at least two films, with rental counts for those films."""
    tables = read_tables(spark, data_dir, "film_actor", "actor", "inventory", "rental")
    return co_stars.co_star_pairs(*tables)


def actor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-star graph."""
    return co_stars.actor_groups(*read_tables(spark, data_dir, "actor", "film_actor"))


def actor_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's degrees of separation from the actor with the most films."""
    return co_stars.actor_separation(
        *read_tables(spark, data_dir, "actor", "film_actor")
    )


def actor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's PageRank in the co-star graph."""
    return co_stars.actor_influence(
        *read_tables(spark, data_dir, "actor", "film_actor")
    )


def film_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the copy count, rental count, renter count and revenue for each film."""
    tables = read_tables(spark, data_dir, "film", "inventory", "rental", "payment")
    return films.film_performance(*tables)


def similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar films for each film, ranked by shared renters."""
    return films.similar_films(*read_tables(spark, data_dir, "rental", "inventory"))


def approx_frequent_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films that account for at least 0.15% of all rentals."""
    return films.frequent_films(*read_tables(spark, data_dir, "rental", "inventory"))


def revenue_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by customer city, with country subtotals and a grand total."""
    return revenue.revenue_by_place(*read_tables(spark, data_dir, "payment", "renter"))


def approx_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue per category, with standard errors, from a 10% sample of payments."""
    return revenue.sampled_category_revenue(
        *read_tables(spark, data_dir, *_PAYMENTS_TO_CATEGORIES)
    )


def idle_copies(
    spark: SparkSession, data_dir: str, as_of: str = REPORT_TIME
) -> DataFrame:
    """Return copies with no rentals in the 90 days before ``as_of``."""
    return stock.idle_copies(
        *read_tables(spark, data_dir, "inventory", "rental", "film"), as_of
    )


def overdue_rentals(
    spark: SparkSession, data_dir: str, as_of: str = REPORT_TIME
) -> DataFrame:
    """Return overdue rentals with customer details for reminders."""
    tables = read_tables(spark, data_dir, "rental", "inventory", "film", "renter")
    return stock.overdue_rentals(*tables, as_of)


def copies_out_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each store's inventory rented out per day."""
    return stock.copies_out_per_day(
        *read_tables(spark, data_dir, "rental", "inventory")
    )


def rental_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each foreign key for null and orphaned values."""
    tables = {name: read_table(spark, data_dir, name) for name in audits.AUDITED_TABLES}
    return audits.audit_referential_integrity(tables)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unpaid rentals, payments with no matching rental, and duplicate charges."""
    return audits.reconcile_payments(*read_tables(spark, data_dir, "rental", "payment"))


def rental_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a date-partitioned fact table with one denormalized row per rental."""
    table_names = (
        "rental",
        "inventory",
        "film",
        "film_category",
        "category",
        "payment",
    )
    out_dir = new_scratch_path(spark, "rental-facts")
    rental_tables.publish_rental_facts(
        *read_tables(spark, data_dir, *table_names), out_dir
    )
    table = rental_tables.fact_table(spark, out_dir)
    return table.read().drop(*table.partition_by)


def category_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly category revenue table incrementally, one arrival month at a time."""
    tables = read_tables(spark, data_dir, *_PAYMENTS_TO_CATEGORIES)
    return rental_tables.refresh_category_revenue(
        *tables, new_scratch_path(spark, "category-revenue")
    )
