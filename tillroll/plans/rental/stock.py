"""Inventory reports: idle copies, overdue rentals and daily utilisation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import next_midnight, timestamp_ntz_literal
from tillroll.operators.intervals import merge_intervals
from tillroll.plans.rental.rollups import with_due_time


def idle_copies(
    inventory: DataFrame,
    rental: DataFrame,
    film: DataFrame,
    as_of: str,
    idle_days: int = 90,
) -> DataFrame:
    """Return the copies not rented in the ``idle_days`` before the ``as_of`` timestamp."""
    as_of_ts = timestamp_ntz_literal(as_of)
    last_rentals = (
        rental.filter(F.col("rental_date") < as_of_ts)
        .groupBy("inventory_id")
        .agg(F.max("rental_date").alias("last_rented"))
    )
    is_before_cutoff = F.col("last_rented") < as_of_ts - F.make_dt_interval(
        F.lit(idle_days)
    )
    return (
        inventory.join(last_rentals, "inventory_id", "left")
        .filter(F.isnull("last_rented") | is_before_cutoff)
        .join(film, "film_id", "left")
        .select("inventory_id", "store_id", "film_id", "title", "last_rented")
    )


def overdue_rentals(
    rental: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    renter: DataFrame,
    as_of: str,
) -> DataFrame:
    """Return the rentals that were overdue at ``as_of``, with the customer's email address."""
    as_of_ts = timestamp_ntz_literal(as_of)
    open_rentals = rental.filter(
        F.isnull("return_date") | (F.col("return_date") > as_of_ts)
    )
    seconds_late = (as_of_ts - F.col("due_at")).cast("decimal(20,6)")
    return (
        with_due_time(open_rentals, inventory, film)
        .filter(F.col("due_at") < as_of_ts)
        .join(renter, "customer_id", "left")
        .withColumn("days_overdue", F.ceil(seconds_late / (24 * 3600)).cast("int"))
        .select("rental_id", "customer_id", "email", "title", "due_at", "days_overdue")
    )


def copies_out_per_day(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute the share of each store's copies that were rented out at 00:00 on each day.

    A copy's rentals are merged into disjoint intervals. Each interval contributes +1 to a
    running sum on its first day and -1 on the day after its last, so an open-ended rental
    produces two rows instead of one per day.
    """
    rental_day = F.col("rental_date").cast("date")
    calendar = rental.agg(F.sequence(F.min(rental_day), F.max(rental_day))).scalar()
    store_days = (
        inventory.filter(F.isnotnull("store_id"))
        .groupBy("store_id")
        .agg(F.count("*").alias("copies"))
        .withColumn("calendar", calendar)
        .select("store_id", F.explode("calendar").alias("report_day"), "copies")
    )
    daily_deltas = (
        _merge_rental_intervals(rental)
        .join(inventory, "inventory_id")
        .selectExpr("store_id", "stack(2, start, 1, end, -1) AS (report_day, change)")
        .groupBy("store_id", "report_day")
        .agg(F.sum("change").alias("change"))
    )
    running_window = Window.partitionBy("store_id").orderBy("report_day")
    return (
        store_days.join(daily_deltas, ["store_id", "report_day"], "left")
        .withColumn(
            "copies_out", F.coalesce(F.sum("change").over(running_window), F.lit(0))
        )
        .withColumn("utilisation", F.col("copies_out") / F.col("copies"))
        .drop("change")
    )


def _merge_rental_intervals(rental: DataFrame) -> DataFrame:
    """Merge each copy's rentals into half-open date intervals ``[start, end)``."""
    max_date = F.lit("9999-12-31").cast("date")
    intervals = rental.select(
        "inventory_id",
        next_midnight(F.col("rental_date")).alias("start"),
        F.coalesce(next_midnight(F.col("return_date")), max_date).alias("end"),
        F.lit(1).alias("weight"),
    ).filter("start < end")
    return merge_intervals(
        intervals, ["inventory_id"], gap=F.lit(0), slot=F.col("start")
    )
