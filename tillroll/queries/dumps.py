"""Entry points for the reports and jobs on raw CSV dumps in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import addresses as address_jobs
from tillroll.plans.dumps import addresses, inference, stores
from tillroll.scratch import new_scratch_path
from tillroll.sources.tables import read_table, read_tables


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of every dumped table."""
    return inference.infer_schemas(read_table(spark, data_dir, "csv_lines"))


def addresses_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current addresses and their cities per country."""
    return addresses.addresses_per_country(read_table(spark, data_dir, "csv_lines"))


def address_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the address CSV lines and return both the valid and the quarantined rows."""
    table_dir = new_scratch_path(spark, "address-lines")
    quarantine_dir = new_scratch_path(spark, "quarantine")
    csv_lines = read_table(spark, data_dir, "csv_lines")
    address_jobs.load_address_lines(csv_lines, table_dir, quarantine_dir)
    valid_rows = address_jobs.address_lines_table(spark, table_dir).read()
    quarantined_rows = address_jobs.address_quarantine_table(
        spark, quarantine_dir
    ).read()
    return valid_rows.unionByName(quarantined_rows, allowMissingColumns=True).select(
        *addresses.LINE_KEY, "fault", *addresses.ADDRESS_FIELDS
    )


def address_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the address dumps sequentially and return the current addresses."""
    table_dir = new_scratch_path(spark, "addresses")
    address_jobs.merge_address_dumps(
        read_table(spark, data_dir, "csv_lines"), table_dir
    )
    return (
        address_jobs.address_table(spark, table_dir)
        .read()
        .select(*addresses.ADDRESS_FIELDS)
    )


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the address dumps sequentially and return every version with its validity period."""
    table_dir = new_scratch_path(spark, "address-history")
    address_jobs.merge_address_history(
        read_table(spark, data_dir, "csv_lines"), table_dir
    )
    return address_jobs.history_table(spark, table_dir).read()


def sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's monthly payments and revenue, with its manager."""
    return stores.sales_by_store(*read_tables(spark, data_dir, "payment", "csv_lines"))
