"""Entry points that load API responses for every request date in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs import daily_csv, daily_sales, fetching, purchases, raw_pages
from tillroll.operators.elements import parse_typed_records
from tillroll.operators.paging import PAGE, collect_request_dates
from tillroll.scratch import new_scratch_path
from tillroll.sources.landing import read_page_files
from tillroll.sources.paged_api import RecordedService
from tillroll.sources.tables import read_table


def paged_fetch_with_retries(
    spark: SparkSession, data_dir: str, retries: int = 3
) -> DataFrame:
    """Replay recorded responses as a paginated API and return a summary of each run."""
    service = RecordedService(read_table(spark, data_dir, "api_replies"))
    out_dir = new_scratch_path(spark, "fetched-pages")
    return fetching.fetch_runs(service, None, out_dir, retries, delay_seconds=0)


def daily_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch recorded responses once, load all three stores and count records per run and store."""
    service = RecordedService(read_table(spark, data_dir, "api_replies"))
    out_dir = new_scratch_path(spark, "sales")
    daily_sales.fetch_and_load(service, None, out_dir, delay_seconds=0)
    return daily_sales.stored_record_counts(spark, out_dir)


def raw_page_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each accepted page to a JSON file and return the record count per file."""
    responses = read_table(spark, data_dir, "api_replies")
    raw_dir = new_scratch_path(spark, "raw-pages")
    raw_pages.load_raw_pages(responses, collect_request_dates(responses), raw_dir)
    return read_page_files(spark, raw_dir).select(
        *PAGE, F.json_array_length("body").alias("record_count")
    )


def legacy_page_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert legacy pages from Python literals to JSON and return their parsed records."""
    out_dir = new_scratch_path(spark, "repaired-pages")
    raw_pages.repair_legacy_pages(read_table(spark, data_dir, "api_replies"), out_dir)
    return parse_typed_records(
        read_page_files(spark, out_dir).select("fetch_id", "body")
    )


def purchase_avro_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each error-free run as Avro and return the stored records."""
    responses = read_table(spark, data_dir, "api_replies")
    out_dir = new_scratch_path(spark, "avro")
    purchases.load_avro(responses, collect_request_dates(responses), out_dir)
    return purchases.avro_table(spark, out_dir).read()


def purchase_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid purchases from accepted pages, then return the quarantined invalid records."""
    responses = read_table(spark, data_dir, "api_replies")
    table_dir = new_scratch_path(spark, "purchases")
    quarantine_dir = new_scratch_path(spark, "quarantine")
    purchases.load_with_quarantine(
        responses, collect_request_dates(responses), table_dir, quarantine_dir
    )
    return purchases.quarantine_table(spark, quarantine_dir).read()


def daily_csv_own_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each day to CSV with its own header and count the stored values per column."""
    responses = read_table(spark, data_dir, "api_replies")
    store_dir = new_scratch_path(spark, "daily-csv")
    daily_csv.backfill(responses, collect_request_dates(responses), store_dir)
    return daily_csv.count_field_values(spark, store_dir)
