"""Jobs that publish the rental fact table and the monthly category revenue table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.arguments import require_directory
from tillroll.functions.dates import (
    DATE_PARTITION_COLUMNS,
    date_to_partition_values,
    month_start,
)
from tillroll.functions.digests import rows_digest
from tillroll.operators.joins import sum_by
from tillroll.plans.rental.revenue import revenue_per_label
from tillroll.plans.rental.rollups import (
    deduplicate_payments,
    get_valid_film_categories,
)
from tillroll.scratch import materialize
from tillroll.sinks.keyed import KeyedTable
from tillroll.sinks.partitioned import PartitionedTable

_FACTS_SCHEMA = (
    "rental_id bigint, rental_day date, customer_id bigint, store_id bigint, film_id bigint, "
    "title string, categories string, payment_count bigint, paid double, "
    "year string, month string, day string"
)
_REVENUE_SCHEMA = "step_month date, month_start date, category_id bigint, payments bigint, revenue decimal(28,2)"
_ID_BUCKET_BITS = 16


def fact_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of one row per rental, partitioned by day (null for undated rentals)."""
    return PartitionedTable(spark, path, _FACTS_SCHEMA, DATE_PARTITION_COLUMNS)


def publish_rental_facts(
    rental: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
    payment: DataFrame,
    out_dir: str | None,
) -> None:
    """Overwrite all partitions with one row per rental, with film, category and payment data."""
    table = fact_table(rental.sparkSession, require_directory("out_dir", out_dir))
    categories = (
        get_valid_film_categories(film_category, category.filter(F.isnotnull("name")))
        .groupBy("film_id")
        .agg(
            F.array_join(F.sort_array(F.collect_set("category_name")), ", ").alias(
                "categories"
            )
        )
    )
    payment_totals = (
        deduplicate_payments(payment, "rental_id", "amount")
        .groupBy("rental_id")
        .agg(
            F.count("*").alias("payment_count"),
            F.sum("amount").cast("double").alias("paid"),
        )
    )
    # Use a full outer join: a film may have categories without being in the film table.
    films = film.select("film_id", "title").join(categories, "film_id", "full")
    inventory_films = inventory.drop("last_update").join(films, "film_id", "left")
    facts = (
        rental.join(payment_totals, "rental_id", "left")
        .join(inventory_films, "inventory_id", "left")
        .fillna(0, ["payment_count", "paid"])
        .withColumn("rental_day", F.col("rental_date").cast("date"))
        .withColumns(date_to_partition_values(F.col("rental_day")))
    )
    table.replace(facts.select(*table.columns), table.partitions())


def category_revenue_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of revenue by update month (``step_month``), payment month and category."""
    key_columns = ["step_month", "month_start", "category_id"]
    return KeyedTable(spark, path, _REVENUE_SCHEMA, key_columns, snapshot_every=1)


def refresh_category_revenue(
    payment: DataFrame,
    rental: DataFrame,
    inventory: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
    table_dir: str | None,
) -> DataFrame:
    """Incrementally refresh the table from ``payment`` and return revenue by month and category.

    There is one step per calendar month of ``last_update``; a late-arriving payment updates the
    month in which it was made. A step is recomputed whenever its payments have changed since
    the last load, regardless of their timestamps, or when their rentals, the inventory or the
    category links have. ``payment`` must therefore contain complete months; months absent from
    it are left unchanged. The joins run once for all pending steps.
    """
    table = category_revenue_table(
        payment.sparkSession, require_directory("table_dir", table_dir)
    )
    dated_payments = payment.filter(F.isnotnull("payment_date")).withColumns(
        {
            "step_month": month_start(F.col("last_update")),
            "month_start": month_start(F.col("payment_date")),
        }
    )
    month_columns = ["step_month", "month_start"]
    loaded_digests = table.latest_digests()
    category_links = get_valid_film_categories(film_category, category).drop(
        "category_name"
    )
    digests = _compute_monthly_digests(
        dated_payments, rental, inventory, category_links
    )
    pending_months = [
        month for month in digests if loaded_digests.get(str(month)) != digests[month]
    ]
    dated_payments = dated_payments.filter(F.col("step_month").isin(pending_months))
    payments = deduplicate_payments(
        dated_payments, "rental_id", "amount", *month_columns
    )
    totals = materialize(
        revenue_per_label(payments, rental, inventory, category_links, by=month_columns)
    )
    for month in pending_months:
        step_filter = F.col("step_month") == month
        table.replace(
            f"{month}@{digests[month]}",
            table.read(step_filter),
            totals.filter(step_filter),
        )
    return (
        sum_by(table.read(), ["month_start", "category_id"], ["payments", "revenue"])
        .join(category, "category_id", "left")
        .selectExpr(
            "month_start",
            "category_id",
            "name AS category_name",
            "payments",
            "double(revenue)",
        )
    )


def _compute_monthly_digests(
    payments: DataFrame,
    rental: DataFrame,
    inventory: DataFrame,
    category_links: DataFrame,
) -> dict[date, str]:
    """Return a digest of all inputs to each ``step_month``'s totals, sorted by month.

    Payments and rentals are reduced to one digest per ``rental_id`` range before joining. This
    avoids a large join, and new rentals only invalidate months with payments in the same range.
    """
    id_range = F.shiftright("rental_id", _ID_BUCKET_BITS).alias("id_range")
    payment_digests = payments.groupBy("step_month", id_range).agg(
        rows_digest("payment_id", "rental_id", "amount", "month_start").alias("paid")
    )
    rental_digests = rental.groupBy(id_range).agg(
        rows_digest("rental_id", "inventory_id").alias("rented")
    )
    inventory_digest = inventory.agg(rows_digest("inventory_id", "film_id")).first()[0]
    links_digest = category_links.agg(rows_digest("film_id", "category_id")).first()[0]
    digests = (
        payment_digests.join(rental_digests, "id_range", "left")
        .withColumn("stock", F.lit(inventory_digest + links_digest))
        .groupBy("step_month")
        .agg(rows_digest("paid", "rented", "stock"))
    )
    return dict(sorted(digests.collect()))
