"""Jobs for the CSV store: backfill, catch-up after downtime, and monthly compaction."""

from calendar import monthrange
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.arguments import Dates, normalize_dates, require_directory
from tillroll.functions.csv_text import strict_integer
from tillroll.functions.dates import DATE_PARTITION_COLUMNS
from tillroll.jobs.run_reports import RunReport, unreadable_response_error
from tillroll.operators.elements import parse_raw_records
from tillroll.operators.paging import (
    RUN,
    accepted_pages,
    classify_replies,
    filter_by_request_dates,
    collect_request_dates,
    compute_run_totals,
    get_run_stops_for_dates,
)
from tillroll.schemas import PURCHASE_SCHEMA
from tillroll.sinks.daily_csv import DailyCsvStore
from tillroll.sinks.partitioned import PartitionedTable
from tillroll.storage import Folder

_MONTHLY_SCHEMA = (
    f"feed_id bigint, year string, month string, day string, {PURCHASE_SCHEMA}, "
    "price_text string, extra_fields map<string, string>"
)


def backfill(
    replies: DataFrame,
    dates: Dates | None,
    out_dir: str | None,
    days_per_step: int = 31,
    stops: DataFrame | None = None,
) -> RunReport:
    """Overwrite each feed's rows for ``dates`` with the JSON objects from its accepted pages.

    A run with no records clears its feed's rows for that date. A run that stopped at an
    unreadable response is reported and skipped. Days outside ``dates`` are left unchanged.
    Pass ``stops`` if they have already been computed for ``replies``.
    """
    days = normalize_dates(dates)
    out_dir = require_directory("out_dir", out_dir)
    return _load_runs(
        replies, get_run_stops_for_dates(replies, days, stops), out_dir, days_per_step
    )


def load_pending_runs(
    replies: DataFrame, out_dir: str | None, days_per_step: int = 31
) -> RunReport:
    """Load every run that has no rows in the store yet; failed runs remain pending.

    Pending runs are determined from the store itself, so a restart first completes any
    interrupted writes and then skips the days already loaded. A run with no records has
    nothing to load and is not considered pending.
    """
    out_dir = require_directory("out_dir", out_dir)
    store = DailyCsvStore(replies.sparkSession, out_dir)
    store.recover()
    pending_runs = (
        compute_run_totals(classify_replies(replies))
        .filter(
            (F.col("accepted_records") > 0) | unreadable_response_error().isNotNull()
        )
        .join(store.stored_runs(collect_request_dates(replies)), RUN, "left_anti")
    )
    return _load_runs(replies, pending_runs, out_dir, days_per_step)


def monthly_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the typed Parquet table written by :func:`compact`, partitioned by year and month."""
    return PartitionedTable(spark, path, _MONTHLY_SCHEMA, ["year", "month"])


def compact(
    spark: SparkSession,
    store_dir: str | None,
    out_dir: str | None,
    month: str | None = None,
) -> None:
    """Compact the CSV store into a typed table, optionally for only one ``month`` (YYYY-MM).

    A price that is not a 32-bit integer becomes null, with its raw value in ``price_text``.
    Any additional fields go into the ``extra_fields`` map.
    """
    store = DailyCsvStore(spark, require_directory("store_dir", store_dir))
    table = monthly_table(spark, require_directory("out_dir", out_dir))
    if not Folder(spark, store_dir).exists():
        raise FileNotFoundError(f"there is no CSV store at {store_dir}")
    if store.is_half_written():
        raise RuntimeError(
            f"a load of {store_dir} is unfinished; let it end or run it again"
        )
    if month is None:
        days, partitions = None, table.partitions()
    else:
        days = _days_in_month(month)
        partitions = [table.partition(*month.split("-"))]
    raw_df = store.read(days, extra=True)
    price = strict_integer(F.col("price"), "int")
    typed_df = raw_df.withColumns(
        {"price": price, "price_text": F.when(price.isNull(), F.col("price"))}
    )
    table.replace(typed_df, partitions)


def daily_totals(purchases: DataFrame) -> DataFrame:
    """Aggregate the monthly table to record count, distinct clients and total price per day."""
    return purchases.groupBy(*DATE_PARTITION_COLUMNS).agg(
        F.count("*").alias("record_count"),
        F.count_distinct("client").alias("client_count"),
        F.coalesce(F.sum("price"), F.lit(0)).alias("price_total"),
    )


def count_field_values(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count the records in the CSV store by request date, column and value."""
    exploded_fields = F.posexplode("fields").alias(
        "position", "field_name", "field_value"
    )
    return (
        DailyCsvStore(spark, store_dir)
        .read_fields()
        .select("request_date", exploded_fields)
        .groupBy(
            "request_date",
            "field_name",
            "field_value",
            F.expr("position + 1 AS ordinal"),
        )
        .agg(F.count("*").alias("records"))
    )


def _load_runs(
    replies: DataFrame, stops: DataFrame, out_dir: str, days_per_step: int
) -> RunReport:
    store = DailyCsvStore(replies.sparkSession, out_dir)
    report = RunReport.of(stops.withColumn("error_text", unreadable_response_error()))
    for days in batched(report.good_days, days_per_step):
        runs = filter_by_request_dates(report.good_runs, days)
        store.replace_runs(
            parse_raw_records(
                accepted_pages(filter_by_request_dates(replies, days), runs)
            ),
            runs,
            days,
        )
    return report.publish(out_dir)


def _days_in_month(month: str) -> list[date]:
    first_day = date.fromisoformat(f"{month}-01")
    _, num_days = monthrange(first_day.year, first_day.month)
    return [first_day.replace(day=day) for day in range(1, num_days + 1)]
