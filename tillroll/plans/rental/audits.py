"""Data quality checks for rental data that the reports would silently drop or double count."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.intervals import with_rolling_min
from tillroll.operators.joins import salted_join, sum_by
from tillroll.plans.rental.rollups import deduplicate_payments

# Maps each primary key column to its table.
KEY_TABLES = {
    "film_id": "film",
    "actor_id": "actor",
    "category_id": "category",
    "inventory_id": "inventory",
    "rental_id": "rental",
    "customer_id": "renter",
}
# Maps each table to its foreign key columns.
FOREIGN_KEYS = {
    "film_actor": ["film_id", "actor_id"],
    "film_category": ["film_id", "category_id"],
    "inventory": ["film_id"],
    "rental": ["inventory_id", "customer_id"],
    "payment": ["rental_id", "customer_id"],
}
AUDITED_TABLES = sorted({*KEY_TABLES.values(), *FOREIGN_KEYS})


def audit_referential_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the null and dangling values of every foreign key.

    All keys share one aggregation and one join. Pre-aggregation reduces each foreign key
    value to a single row, regardless of how often it occurs.
    """
    references = reduce(
        DataFrame.union,
        (
            _unpivot_foreign_keys(name, tables[name], keys)
            for name, keys in FOREIGN_KEYS.items()
        ),
    )
    primary_keys = reduce(
        DataFrame.union,
        (
            tables[name]
            .select(F.lit(key), key, F.lit(True))
            .toDF("key", "id", "exists")
            for key, name in KEY_TABLES.items()
        ),
    )
    row_count = F.col("rows")
    is_dangling = F.isnotnull("id") & F.isnull("exists")
    return (
        sum_by(references, ["table", "key", "id"], ["rows"])
        .join(primary_keys, ["id", "key"], "left")
        .groupBy(F.concat_ws(".", "table", "key").alias("reference"))
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(F.isnull("id"), row_count).otherwise(0)).alias("null_rows"),
            F.sum(F.when(is_dangling, row_count).otherwise(0)).alias("dangling_rows"),
            F.count_if(is_dangling).alias("dangling_ids"),
        )
    )


def _unpivot_foreign_keys(table_name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """Unpivot foreign keys into rows. A zero-count placeholder keeps empty tables in the audit."""
    placeholder = df.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(0).alias("rows")
    )
    return (
        df.select(*keys, F.lit(1).alias("rows"))
        .unionByName(placeholder, allowMissingColumns=True)
        .unpivot("rows", keys, "key", "id")
        .withColumn("table", F.lit(table_name))
    )


def reconcile_payments(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """List ``unpaid`` rentals, ``unmatched`` payments and ``double`` charges.

    A payment is a double charge if the rental has another with the same positive amount and a
    smaller id within one minute. Timestamps are compared only for amounts charged more than once.
    """
    charge_key = ["rental_id", "amount"]
    event_key = ["rental_id", "amount", "payment_date"]
    id_bounds = [
        F.min("payment_id").alias("first_id"),
        F.max("payment_id").alias("last_id"),
    ]
    charges = payment.filter(F.col("amount") > 0).dropna(subset=event_key)
    repeated_charges = (
        charges.groupBy(*charge_key).agg(*id_bounds).filter("first_id < last_id")
    )
    candidates = deduplicate_payments(
        salted_join(charges, repeated_charges, charge_key, ["payment_id"], "left_semi"),
        *event_key
    )
    duplicate_events = (
        with_rolling_min(
            candidates.groupBy(*event_key).agg(*id_bounds),
            charge_key,
            "payment_date",
            "first_id",
            1,
        )
        .filter("min_nearby < last_id")
        .join(rental.select("rental_id"), "rental_id")
    )
    paid_rental_ids = payment.select("rental_id").distinct()
    findings = {
        "double": candidates.join(duplicate_events, event_key).filter(
            "min_nearby < payment_id"
        ),
        "unmatched": payment.join(rental, "rental_id", "left_anti").dropDuplicates(
            ["payment_id"]
        ),
        "unpaid": rental.select("rental_id").join(
            paid_rental_ids, "rental_id", "left_anti"
        ),
    }
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (df.withColumn("issue", F.lit(issue)) for issue, df in findings.items()),
    ).select("issue", "rental_id", "payment_id", F.col("amount").cast("double"))
