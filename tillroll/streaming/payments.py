"""Streaming payment jobs. Each payment is counted once, however late its duplicates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import floor_timestamp
from tillroll.plans.rental.rollups import get_valid_film_categories
from tillroll.sinks.keyed import TOMBSTONE_COLUMN, KeyedTable
from tillroll.streaming.lookups import RangeLookup
from tillroll.streaming.repeats import deduplicate_stream, drop_local_duplicates
from tillroll.streaming.runner import for_each_batch

_REVENUE_SCHEMA = "category_name string, payments bigint, revenue decimal(28,2)"
_TAKINGS_SCHEMA = (
    "hour_start timestamp_ntz, staff_id bigint, payments bigint, takings double, "
    "late_payments bigint"
)
_MATCHES_SCHEMA = (
    "rental_id bigint, payment_id bigint, amount double, delay_seconds bigint"
)


def live_revenue_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of payment counts and revenue per category name."""
    return KeyedTable(spark, path, _REVENUE_SCHEMA, ["category_name"], snapshot_every=1)


def takings_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of hourly payment counts and takings per staff member."""
    return KeyedTable(spark, path, _TAKINGS_SCHEMA, ["hour_start", "staff_id"])


def match_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of rental-payment matches. Unmatched rentals have a null ``payment_id``."""
    return KeyedTable(spark, path, _MATCHES_SCHEMA, ["rental_id", "payment_id"])


def track_category_revenue(
    payments: DataFrame,
    rental: DataFrame,
    inventory: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
    table_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains :func:`live_revenue_table`. Only ``payments`` is a stream.

    The static tables are joined once at startup. Each micro-batch then needs a single join and
    reads only the ``rental_id`` ranges that cover its payments.
    """
    table = live_revenue_table(payments.sparkSession, table_dir)
    film_categories = (
        get_valid_film_categories(film_category, category)
        .drop("category_id")
        .distinct()
    )
    inventory_categories = inventory.join(film_categories, "film_id")
    category_lookup = RangeLookup(
        rental.join(inventory_categories, "inventory_id").select(
            "rental_id", "category_name"
        ),
        "rental_id",
    )

    def add_batch_revenue(batch_df: DataFrame, batch_id: int) -> None:
        rental_totals = batch_df.groupBy("rental_id").agg(
            F.count("*").alias("payments"), F.sum("amount").alias("revenue")
        )
        table.add(
            batch_id, rental_totals.join(category_lookup.around(batch_df), "rental_id")
        )

    unique_payments = _deduplicate_payment_stream(
        payments.filter(F.isnotnull("amount")), "rental_id", "amount"
    )
    return for_each_batch(
        unique_payments, add_batch_revenue, table_dir, trigger_interval
    )


def track_hourly_takings(
    payments: DataFrame, table_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains :func:`takings_table`, bucketing late payments by event time."""
    table = takings_table(payments.sparkSession, table_dir)
    valid_payments = payments.filter("payment_date IS NOT NULL AND amount IS NOT NULL")
    hourly_takings = (
        _deduplicate_payment_stream(
            valid_payments, "staff_id", "amount", "payment_date", "last_update"
        )
        .groupBy(
            floor_timestamp(F.col("payment_date"), 60).alias("hour_start"), "staff_id"
        )
        .agg(
            F.count("*").alias("payments"),
            F.sum("amount").alias("takings"),
            F.expr("count_if(last_update > payment_date + INTERVAL 1 HOUR)").alias(
                "late_payments"
            ),
        )
    )

    def upsert_takings(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, batch_df)

    return for_each_batch(
        hourly_takings, upsert_takings, table_dir, trigger_interval, "update"
    )


def match_rental_payments(
    rentals: DataFrame,
    payments: DataFrame,
    table_dir: str,
    trigger_interval: str | None = None,
    num_salts: int = 8,
) -> StreamingQuery:
    """Start a query that maintains :func:`match_table`: payments within an hour after a rental.

    Either side may arrive first. A rental is recorded as unpaid on arrival, and that row is
    deleted on its first match. A duplicate payment only upserts the same row again.

    To reduce skew in the join state, the join key includes the payment day and one of
    ``num_salts`` salt values, and each rental is replicated for every combination.
    ``num_salts`` must not change once the job has started.
    """
    table = match_table(rentals.sparkSession, table_dir)
    valid_rentals = rentals.filter(F.isnotnull("rental_date")).select(
        "rental_id", "rental_date"
    )
    window_days = F.expr(
        "sequence(date(rental_date), date(rental_date + INTERVAL 1 HOUR))"
    )
    salted_payments = payments.selectExpr(
        "rental_id", "payment_id", "amount", "payment_date", "date(payment_date) AS day"
    ).withColumn("salt", F.pmod(F.hash("payment_id"), F.lit(num_salts)))
    matches = (
        valid_rentals.withColumn("day", F.explode(window_days))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))))
        .join(
            drop_local_duplicates(salted_payments, "payment_id"),
            ["rental_id", "day", "salt"],
        )
        .filter("payment_date BETWEEN rental_date AND rental_date + INTERVAL 1 HOUR")
        .withColumn("delay_seconds", F.expr("bigint(payment_date - rental_date)"))
        .select("rental_id", "payment_id", "amount", "delay_seconds")
    )
    events = matches.unionByName(
        valid_rentals.select("rental_id"), allowMissingColumns=True
    )

    def upsert_matches(batch_df: DataFrame, batch_id: int) -> None:
        # A rental matched in the micro-batch it arrives in is never recorded as unpaid.
        unpaid_changes = (
            batch_df.groupBy("rental_id")
            .agg(
                F.bool_or(F.isnotnull("payment_id")).alias(TOMBSTONE_COLUMN),
                F.bool_or(F.isnull("payment_id")).alias("is_new"),
            )
            .filter(F.col(TOMBSTONE_COLUMN) != F.col("is_new"))
        )
        paid_rows = (
            batch_df.filter(F.isnotnull("payment_id"))
            .distinct()
            .withColumn(TOMBSTONE_COLUMN, F.lit(False))
        )
        table.upsert(
            batch_id, paid_rows.unionByName(unpaid_changes, allowMissingColumns=True)
        )

    return for_each_batch(events, upsert_matches, table_dir, trigger_interval)


def _deduplicate_payment_stream(payments: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_stream(payments.select("payment_id", *columns), "payment_id")
