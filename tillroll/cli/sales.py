"""Commands that fetch and load the sales feeds."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.cli.output import save_or_show
from tillroll.jobs import (
    client_counts,
    daily_csv,
    daily_sales,
    fetching,
    purchases,
    raw_pages,
)
from tillroll.jobs.run_reports import RunReport
from tillroll.operators.paging import filter_by_request_dates
from tillroll.plans.sales.records import run_sales_totals
from tillroll.schemas import TABLE_SCHEMAS
from tillroll.scratch import materialize
from tillroll.sources.landing import read_landing
from tillroll.sources.paged_api import FAILED, ApiService, build_http_service
from tillroll.sources.tables import read_table


def fetch(spark: SparkSession, args: Namespace) -> int:
    """Fetch all pages from the sales API for every feed and date."""
    service = _build_service(spark, args)
    outcomes_df = fetching.fetch_runs(
        service, args.credential, args.out, args.retries, args.delay
    )
    return _report_failures(outcomes_df.filter(F.col("outcome") == FAILED))


def fetch_and_load(spark: SparkSession, args: Namespace) -> int:
    """Fetch the pages once and store them as raw JSON, Avro and CSV."""
    reports = daily_sales.fetch_and_load(
        _build_service(spark, args), args.credential, args.out, args.retries, args.delay
    )
    return max(map(_report_load_status, reports.values()))


def load_raw(spark: SparkSession, args: Namespace) -> int:
    """Store each accepted page as a JSON file."""
    return _report_load_status(
        raw_pages.load_raw_pages(_read_responses(spark, args), args.date, args.out)
    )


def load_avro(spark: SparkSession, args: Namespace) -> int:
    """Write each run that passes validation as Avro."""
    return _report_load_status(
        purchases.load_avro(_read_responses(spark, args), args.date, args.out)
    )


def load_purchases(spark: SparkSession, args: Namespace) -> int:
    """Load valid records into a typed table and quarantine invalid ones."""
    purchases.load_with_quarantine(
        _read_responses(spark, args), args.date, args.out, args.quarantine
    )
    return 0


def merge_runs(spark: SparkSession, args: Namespace) -> int:
    """Merge complete runs into the typed purchase table, replacing their existing daily data."""
    responses_df = _read_responses(spark, args)
    return _report_load_status(
        purchases.merge_complete_runs(responses_df, args.out, args.quarantine)
    )


def backfill(spark: SparkSession, args: Namespace) -> int:
    """Overwrite the given dates in the CSV store."""
    return _report_load_status(
        daily_csv.backfill(_read_responses(spark, args), args.date, args.out)
    )


def catch_up(spark: SparkSession, args: Namespace) -> int:
    """Load every run that is missing from the CSV store."""
    return _report_load_status(
        daily_csv.load_pending_runs(_read_responses(spark, args), args.out)
    )


def compact(spark: SparkSession, args: Namespace) -> int:
    """Compact the CSV store into a typed table partitioned by month."""
    daily_csv.compact(spark, args.csv, args.out, args.month)
    return 0


def repair(spark: SparkSession, args: Namespace) -> int:
    """Convert pages saved as Python literals to JSON files."""
    raw_pages.repair_legacy_pages(_read_responses(spark, args), args.out)
    return 0


def landing_totals(spark: SparkSession, args: Namespace) -> int:
    """Compute page, record and price totals per run from a folder of page files."""
    return save_or_show(
        run_sales_totals(read_landing(spark, args.landing, args.only)), args
    )


def raw_files(spark: SparkSession, args: Namespace) -> int:
    """List the files in a raw folder, distinguishing current pages from those of earlier loads."""
    return save_or_show(raw_pages.summarize_raw_files(spark, args.landing), args)


def csv_values(spark: SparkSession, args: Namespace) -> int:
    """Count the values per column and day in the CSV store."""
    return save_or_show(daily_csv.count_field_values(spark, args.csv), args)


def daily_totals(spark: SparkSession, args: Namespace) -> int:
    """Compute record, client and price totals per day from the monthly table."""
    return save_or_show(
        daily_csv.daily_totals(daily_csv.monthly_table(spark, args.table).read()), args
    )


def count_clients(spark: SparkSession, args: Namespace) -> int:
    """Store a cardinality sketch per day, and estimate daily and weekly distinct clients."""
    archive_df = read_table(spark, args.data, "purchase_archive")
    selected_df = (
        filter_by_request_dates(archive_df, args.only) if args.only else archive_df
    )
    client_counts.store_client_sketches(selected_df, args.out)
    sketches_df = client_counts.client_sketch_table(spark, args.out).read()
    return save_or_show(client_counts.estimate_rolling_clients(sketches_df), args)


COMMANDS = {
    fetch: "--feeds --date --out --credential-env --connections --retries --delay",
    fetch_and_load: "--feeds --date --out --credential-env --connections --retries --delay",
    load_raw: "--replies --page-files --date --out",
    load_avro: "--replies --page-files --date --out",
    load_purchases: "--replies --page-files --date --out --quarantine",
    merge_runs: "--replies --page-files --out --quarantine",
    backfill: "--replies --page-files --date --out",
    catch_up: "--replies --page-files --out",
    compact: "--csv --out --month",
    repair: "--replies --page-files --out",
    landing_totals: "--landing --only --save --show",
    raw_files: "--landing --save --show",
    csv_values: "--csv --save --show",
    daily_totals: "--table --save --show",
    count_clients: "--data --only --out --save --show",
}


def _build_service(spark: SparkSession, args: Namespace) -> ApiService:
    feeds_df = spark.read.csv(
        args.feeds, "feed_id bigint, url string", header=True, mode="FAILFAST"
    )
    runs_df = feeds_df.withColumn("request_date", F.explode(F.lit(args.date)))
    return build_http_service(runs_df, args.connections)


def _read_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.page_files:
        # A load scans the responses several times; materialize them to open each small file once.
        return materialize(
            read_landing(spark, args.replies, getattr(args, "date", None))
        )
    return spark.read.schema(TABLE_SCHEMAS["api_replies"]).parquet(args.replies)


def _report_load_status(outcome: RunReport) -> int:
    print(f"report: {outcome.path}")
    return _report_failures(
        outcome.failed_runs.select("feed_id", "request_date", "error_text")
    )


def _report_failures(failures_df: DataFrame) -> int:
    if failures_df.isEmpty():
        return 0
    failures_df.show(truncate=False)
    return 1
