"""Shared transformations for the rental reports.

Measures are rolled up from payments to rentals, inventory items and films, and are
pre-aggregated before every join. A hot key therefore reaches each join as a single row, and
the many-to-many bridge tables fan out one row per film instead of one per rental.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.names import full_name
from tillroll.operators.joins import salted_join, sum_by


def deduplicate_payments(payment: DataFrame, *columns: str) -> DataFrame:
    """Select distinct ``payment_id`` and ``columns``. Assumes rows sharing an id are identical."""
    return payment.select("payment_id", *columns).distinct()


def rentals_per_film(
    rental: DataFrame, inventory: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``rentals`` per non-null ``film_id`` and the rental's ``by`` columns."""
    return _sum_by_film(
        rental.withColumn("rentals", F.lit(1)), inventory, by, ["rentals"]
    )


def revenue_per_film(
    payments: DataFrame,
    rental: DataFrame,
    inventory: DataFrame,
    by: Sequence[str] = (),
    measures: Sequence[str] = ("amount",),
) -> DataFrame:
    """Sum payment ``measures`` per non-null ``film_id`` and the payment's ``by`` columns."""
    per_rental = sum_by(payments, ["rental_id", *by], measures)
    with_inventory_id = per_rental.join(
        rental.select("rental_id", "inventory_id"), "rental_id"
    )
    return _sum_by_film(with_inventory_id, inventory, by, measures)


def sum_by_actor(per_film: DataFrame, film_actor: DataFrame, measure: str) -> DataFrame:
    """Sum a film measure per ``actor_id``, counting it in full for every ``film_actor`` row."""
    links = film_actor.select("film_id", "actor_id")
    joined = salted_join(links, per_film, ["film_id"], spread_by=["actor_id"])
    return sum_by(joined, ["actor_id"], [measure])


def sum_by_actor_name(
    per_film: DataFrame, film_actor: DataFrame, actor: DataFrame, measure: str
) -> DataFrame:
    """Like :func:`sum_by_actor`, but per ``actor_name``, combining actors with the same name."""
    per_actor = sum_by_actor(per_film, film_actor, measure)
    return sum_by(
        per_actor.join(get_actor_names(actor), "actor_id"), ["actor_name"], [measure]
    )


def get_actor_names(actor: DataFrame) -> DataFrame:
    """Return each ``actor_id`` with its full name as ``actor_name``."""
    return actor.select("actor_id", full_name().alias("actor_name"))


def get_valid_film_actors(film_actor: DataFrame, actor: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``actor_id`` and ``film_id`` whose actor exists."""
    return (
        film_actor.select("actor_id", "film_id")
        .distinct()
        .join(actor, "actor_id", "left_semi")
    )


def get_valid_film_categories(
    film_category: DataFrame, category: DataFrame
) -> DataFrame:
    """Return the distinct film-category pairs whose category exists, with ``category_name``."""
    names = category.select("category_id", F.col("name").alias("category_name"))
    return (
        film_category.select("film_id", "category_id")
        .distinct()
        .join(names, "category_id")
    )


def with_due_time(
    rental: DataFrame, inventory: DataFrame, film: DataFrame
) -> DataFrame:
    """Join rentals to inventory and film and add ``due_at``, dropping rows with no due time."""
    inventory_films = inventory.drop("last_update").join(
        film.drop("last_update"), "film_id"
    )
    return (
        rental.join(inventory_films, "inventory_id")
        .filter("rental_date IS NOT NULL AND rental_duration IS NOT NULL")
        .withColumn(
            "due_at", F.col("rental_date") + F.make_dt_interval("rental_duration")
        )
    )


def _sum_by_film(
    df: DataFrame, inventory: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    per_item = sum_by(df, ["inventory_id", *by], measures)
    film_lookup = inventory.select("inventory_id", "film_id").filter(
        F.isnotnull("film_id")
    )
    return sum_by(
        per_item.join(film_lookup, "inventory_id"), ["film_id", *by], measures
    )
