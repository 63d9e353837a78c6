"""Commands that run queries and maintain the rental tables."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tillroll.cli.output import save_or_show
from tillroll.jobs import addresses, csv_report, rental_tables
from tillroll.plans.rental.sql_text import RENTAL_TABLES, run_script
from tillroll.queries.catalogue import QUERIES
from tillroll.sources.csv_folder import read_csv_folder
from tillroll.sources.dump_files import read_dump_lines
from tillroll.sources.tables import read_table, read_tables


def query(spark: SparkSession, args: Namespace) -> int:
    """Run a named query on a folder of tables."""
    return save_or_show(QUERIES[args.name](spark, args.data, **dict(args.set)), args)


def sql(spark: SparkSession, args: Namespace) -> int:
    """Run each statement of a SQL script over the rental tables."""
    if args.csv_files:
        tables = read_csv_folder(spark, args.data)
    else:
        tables = {name: read_table(spark, args.data, name) for name in RENTAL_TABLES}
    script = args.script.read_text(encoding="utf-8")
    for statement_no, result_df in enumerate(
        run_script(spark, script, tables), start=1
    ):
        if result_df.columns:
            save_or_show(result_df, args, f"statement_{statement_no}")
    return 0


def report(spark: SparkSession, args: Namespace) -> int:
    """Run the five standard rental report queries on a folder of CSV exports."""
    return save_or_show(csv_report.build_rental_report(spark, args.csv), args)


def publish_facts(spark: SparkSession, args: Namespace) -> int:
    """Write one denormalized fact row per rental, partitioned by day."""
    table_names = (
        "rental",
        "inventory",
        "film",
        "film_category",
        "category",
        "payment",
    )
    rental_tables.publish_rental_facts(
        *read_tables(spark, args.data, *table_names), args.out
    )
    return 0


def refresh_revenue(spark: SparkSession, args: Namespace) -> int:
    """Incrementally refresh the table of monthly revenue per category."""
    table_names = ("payment", "rental", "inventory", "film_category", "category")
    tables = read_tables(spark, args.data, *table_names)
    return save_or_show(rental_tables.refresh_category_revenue(*tables, args.out), args)


def load_addresses(spark: SparkSession, args: Namespace) -> int:
    """Load the address dumps, quarantining malformed lines."""
    lines_df = read_dump_lines(spark, f"{args.csv}/address")
    addresses.load_address_lines(lines_df, args.out, args.quarantine)
    return 0


def merge_addresses(spark: SparkSession, args: Namespace) -> int:
    """Merge new address dumps into the table of current addresses."""
    addresses.merge_address_dumps(
        read_dump_lines(spark, f"{args.csv}/address"), args.out
    )
    return 0


def merge_address_history(spark: SparkSession, args: Namespace) -> int:
    """Merge new address dumps into the address history table (SCD Type 2)."""
    addresses.merge_address_history(
        read_dump_lines(spark, f"{args.csv}/address"), args.out
    )
    return 0


COMMANDS = {
    query: "name --data --set --save --show",
    sql: "script --data --csv-files --save --show",
    report: "--csv --save --show",
    publish_facts: "--data --out",
    refresh_revenue: "--data --out --save --show",
    load_addresses: "--csv --out --quarantine",
    merge_addresses: "--csv --out",
    merge_address_history: "--csv --out",
}
