"""Entry points that run the sales reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import client_counts
from tillroll.plans.sales import archive, changes, client_names, records, runs
from tillroll.scratch import new_scratch_path
from tillroll.sources.tables import read_table, read_tables


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse accepted pages into one typed row per record."""
    return records.page_records(read_table(spark, data_dir, "api_replies"))


def record_key_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's record keys in first-seen order to detect schema drift."""
    return records.record_key_union(read_table(spark, data_dir, "api_replies"))


def daily_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales per product directly from the API pages."""
    return records.daily_product_revenue(read_table(spark, data_dir, "api_replies"))


def new_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients that appear in newly fetched pages but not in the archive."""
    return records.new_clients(
        *read_tables(spark, data_dir, "api_replies", "purchase_archive")
    )


def raw_load_manifest(
    spark: SparkSession, data_dir: str, raw_dir: str = "raw"
) -> DataFrame:
    """Return the raw load status and file list for each run."""
    return runs.raw_load_manifest(read_table(spark, data_dir, "api_replies"), raw_dir)


def page_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why each run's pagination stopped, and any pages after that point."""
    return runs.page_run_audit(read_table(spark, data_dir, "api_replies"))


def api_reply_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches by feed, day and response type."""
    return runs.reply_health(read_table(spark, data_dir, "api_replies"))


def missing_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges that still need a backfill for each feed."""
    return runs.missing_load_days(
        *read_tables(spark, data_dir, "purchase_archive", "api_replies")
    )


def page_refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages whose records changed between fetches."""
    return changes.page_refetch_changes(read_table(spark, data_dir, "api_replies"))


def page_overlap_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records duplicated across pages of the same run."""
    return changes.page_overlap_repeats(read_table(spark, data_dir, "api_replies"))


def reload_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each run against the archive to show what a reload would change."""
    tables = read_tables(spark, data_dir, "api_replies", "purchase_archive")
    return changes.reload_difference(*tables)


def late_purchase_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between purchase date and request date for each feed."""
    return archive.late_purchase_lag(read_table(spark, data_dir, "purchase_archive"))


def top_clients_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten clients per feed, with their share of the feed's revenue."""
    return archive.top_clients_per_feed(read_table(spark, data_dir, "purchase_archive"))


def top_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue for each feed and month."""
    return archive.top_products_per_month(
        read_table(spark, data_dir, "purchase_archive")
    )


def feed_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per feed, with a seven-day moving average and a running total."""
    return archive.feed_revenue_trend(read_table(spark, data_dir, "purchase_archive"))


def client_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clients in each weekly cohort who buy again in later weeks."""
    return archive.client_cohort_retention(
        read_table(spark, data_dir, "purchase_archive")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases whose price is an outlier relative to the product's median."""
    return archive.price_outliers(read_table(spark, data_dir, "purchase_archive"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper price quantiles per product and month."""
    return archive.price_quantiles(read_table(spark, data_dir, "purchase_archive"))


def client_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group name variants that refer to the same client within a feed."""
    return client_names.client_name_groups(
        read_table(spark, data_dir, "purchase_archive")
    )


def approx_weekly_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day distinct client counts from stored daily sketches."""
    table_dir = new_scratch_path(spark, "client-sketches")
    client_counts.store_client_sketches(
        read_table(spark, data_dir, "purchase_archive"), table_dir
    )
    sketches = client_counts.client_sketch_table(spark, table_dir).read()
    return client_counts.estimate_rolling_clients(sketches)
