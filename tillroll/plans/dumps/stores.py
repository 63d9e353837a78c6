"""Revenue per store, with staff and stores read directly from their CSV dumps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.csv_text import strict_integer
from tillroll.functions.dates import month_start
from tillroll.functions.names import full_name
from tillroll.operators.joins import sum_by
from tillroll.plans.dumps.lines import get_latest_line_per_id, parse_complete_lines
from tillroll.plans.rental.rollups import deduplicate_payments

_STAFF_FIELDS = [
    "staff_id",
    "first_name",
    "last_name",
    "address_id",
    "email",
    "store_id",
]
_STORE_FIELDS = ["store_id", "manager_id"]


def sales_by_store(payment: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Return the payment count and revenue per store and month, with the store manager's name.

    A payment is attributed to the store of the staff member who processed it, or to a null
    store if that is unknown. Payments without an amount or a date are excluded.
    """
    staff = get_latest_line_per_id(
        parse_complete_lines(csv_lines, "staff", _STAFF_FIELDS), "staff_id"
    )
    stores = get_latest_line_per_id(
        parse_complete_lines(csv_lines, "store", _STORE_FIELDS), "store_id"
    )
    staff_stores = staff.select(
        "staff_id", strict_integer(F.col("store_id")).alias("store_id")
    )
    staff_names = staff.select("staff_id", full_name().alias("manager_name"))
    managers = stores.select(
        "store_id", strict_integer(F.col("manager_id")).alias("staff_id")
    )
    valid_payments = payment.dropna(subset=["amount", "payment_date"]).withColumn(
        "month_start", month_start(F.col("payment_date"))
    )
    monthly_staff_sales = (
        deduplicate_payments(valid_payments, "staff_id", "month_start", "amount")
        .groupBy("staff_id", "month_start")
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("revenue"))
        .join(staff_stores, "staff_id", "left")
    )
    return (
        sum_by(
            monthly_staff_sales, ["store_id", "month_start"], ["payments", "revenue"]
        )
        .join(managers.join(staff_names, "staff_id"), "store_id", "left")
        .selectExpr(
            "store_id", "month_start", "manager_name", "payments", "double(revenue)"
        )
    )
