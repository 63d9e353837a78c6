"""Commands that start a streaming job, or resume the one that last wrote to the same folder."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.tables import read_tables, stream_table
from tillroll.streaming import pages, payments, rentals


def stream_pages(spark: SparkSession, args: Namespace) -> int:
    """Append the records of each arriving page exactly once."""
    responses_df = _read_input_stream(spark, args, "api_replies")
    return _await_termination(
        pages.ingest_pages(responses_df, args.out, args.quarantine, args.interval)
    )


def stream_run_status(spark: SparkSession, args: Namespace) -> int:
    """Track which runs are complete, waiting or failed."""
    responses_df = _read_input_stream(spark, args, "api_replies")
    return _await_termination(
        pages.track_run_status(responses_df, args.out, args.interval)
    )


def stream_daily_csv(spark: SparkSession, args: Namespace) -> int:
    """Update a CSV store as pages arrive."""
    responses_df = _read_input_stream(spark, args, "api_replies")
    return _await_termination(
        pages.maintain_daily_csv(responses_df, args.out, args.interval)
    )


def stream_revenue(spark: SparkSession, args: Namespace) -> int:
    """Maintain revenue totals per category name."""
    payment_df = _read_input_stream(spark, args, "payment")
    static_tables = read_tables(
        spark, args.data, "rental", "inventory", "film_category", "category"
    )
    return _await_termination(
        payments.track_category_revenue(
            payment_df, *static_tables, args.out, args.interval
        )
    )


def stream_takings(spark: SparkSession, args: Namespace) -> int:
    """Maintain hourly revenue totals per staff member."""
    payment_df = _read_input_stream(spark, args, "payment")
    return _await_termination(
        payments.track_hourly_takings(payment_df, args.out, args.interval)
    )


def stream_matches(spark: SparkSession, args: Namespace) -> int:
    """Join rentals to the payments made within an hour."""
    streams = [_read_input_stream(spark, args, name) for name in ("rental", "payment")]
    return _await_termination(
        payments.match_rental_payments(*streams, args.out, args.interval)
    )


def stream_top_actors(spark: SparkSession, args: Namespace) -> int:
    """Maintain the weekly top ten actors by rental count."""
    rental_df = _read_input_stream(spark, args, "rental")
    static_tables = read_tables(spark, args.data, "inventory", "film_actor", "actor")
    return _await_termination(
        rentals.track_top_actors(rental_df, *static_tables, args.out, args.interval)
    )


def stream_visits(spark: SparkSession, args: Namespace) -> int:
    """Sessionize each customer's rentals into visits."""
    return _await_termination(
        rentals.track_visits(
            _read_input_stream(spark, args, "rental"), args.out, args.interval
        )
    )


COMMANDS = {
    stream_pages: "--arrivals --out --quarantine --interval",
    stream_run_status: "--arrivals --out --interval",
    stream_daily_csv: "--arrivals --out --interval",
    stream_revenue: "--arrivals --data --out --interval",
    stream_takings: "--arrivals --out --interval",
    stream_matches: "--arrivals --out --interval",
    stream_top_actors: "--arrivals --data --out --interval",
    stream_visits: "--arrivals --out --interval",
}


def _read_input_stream(spark: SparkSession, args: Namespace, table: str) -> DataFrame:
    return stream_table(spark, f"{args.arrivals}/{table}", table)


def _await_termination(query: StreamingQuery) -> int:
    query.awaitTermination()
    return 0
