"""Streaming jobs for API responses, which may be duplicated, late or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.json_text import END, RECORDS, UNREADABLE
from tillroll.operators.elements import parse_raw_records, parse_typed_records
from tillroll.operators.joins import salted_join
from tillroll.operators.paging import (
    MISSING,
    PAGE,
    RUN,
    accepted_pages,
    classify_replies,
    collect_request_dates,
    find_run_stops,
    compute_run_totals,
)
from tillroll.operators.ranking import latest_per_key
from tillroll.schemas import PURCHASE_SCHEMA, TABLE_SCHEMAS
from tillroll.scratch import materialize
from tillroll.sinks.daily_csv import DailyCsvStore
from tillroll.sinks.keyed import KeyedTable
from tillroll.sinks.partitioned import PartitionedTable
from tillroll.streaming.repeats import deduplicate_stream
from tillroll.streaming.runner import for_each_batch

_PAGE_SCHEMA = "feed_id bigint, request_date date, page int"
_STATUS_SCHEMA = (
    "feed_id bigint, request_date date, status string, accepted_pages int, record_count bigint, "
    "last_fetched_at timestamp_ntz"
)


def record_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of records from every fetched array, with typed Purchase fields."""
    schema = f"fetch_id bigint, record_no int, {_PAGE_SCHEMA}, {PURCHASE_SCHEMA}, batch bigint"
    return PartitionedTable(spark, path, schema, ["request_date", "batch"])


def quarantine_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of responses that were neither a JSON array nor a JSON object."""
    schema = f"{TABLE_SCHEMAS['api_replies']}, batch bigint"
    return PartitionedTable(spark, path, schema, ["batch"])


def status_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of run statuses: ``waiting`` for a page, ``complete`` or ``failed``."""
    return KeyedTable(spark, path, _STATUS_SCHEMA, RUN)


def ingest_pages(
    responses: DataFrame,
    table_dir: str,
    quarantine_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest each fetch exactly once, appending its records or quarantining its unreadable body.

    Each micro-batch writes its own partitions in both tables and overwrites them on replay.
    """
    records = record_table(responses.sparkSession, table_dir)
    quarantine = quarantine_table(responses.sparkSession, quarantine_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        fetches = batch.withColumn("batch", F.lit(batch_id))
        kind = F.col("kind")
        quarantine.replace(
            fetches.filter(kind == UNREADABLE).select(*quarantine.columns)
        )
        records.replace(
            parse_typed_records(fetches.filter(kind == RECORDS)).select(
                *records.columns
            )
        )

    new_fetches = classify_replies(deduplicate_stream(responses, "fetch_id")).drop(
        "records"
    )
    return for_each_batch(new_fetches, process_batch, table_dir, interval)


def track_run_status(
    responses: DataFrame, table_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the :func:`status_table`, recomputing only the runs affected by each micro-batch."""
    table = status_table(responses.sparkSession, table_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        history = _update_fetch_history(
            batch, table_dir, "fetched_at timestamp_ntz, records int"
        )
        history.append(batch)
        partitions = [history.partition(day) for day in collect_request_dates(batch)]
        affected_runs = batch.select(*RUN).distinct()
        fetches = salted_join(
            history.read(partitions), affected_runs, RUN, ["page"], "left_semi"
        )
        table.upsert(batch_id, compute_run_status(fetches))

    return for_each_batch(
        classify_replies(responses).drop("body"), process_batch, table_dir, interval
    )


def compute_run_status(fetches: DataFrame) -> DataFrame:
    """Compute :func:`status_table` rows from each run's full history of classified fetches."""
    kind = F.col("stop_kind")
    status = (
        F.when(kind == MISSING, "waiting")
        .when(kind == END, "complete")
        .otherwise("failed")
    )
    last_fetches = fetches.groupBy(*RUN).agg(
        F.max("fetched_at").alias("last_fetched_at")
    )
    return (
        compute_run_totals(fetches)
        .join(last_fetches, RUN)
        .select(
            *RUN,
            status.alias("status"),
            "accepted_pages",
            F.col("accepted_records").alias("record_count"),
            "last_fetched_at",
        )
    )


def maintain_daily_csv(
    responses: DataFrame,
    store_dir: str,
    interval: str | None = None,
    compact_every: int = 20,
) -> StreamingQuery:
    """Keep a CSV store in sync with the JSON objects in the pages accepted so far.

    Each micro-batch rebuilds the affected runs from their full fetch history and parses no other
    pages. A late page therefore unblocks the pages after it, and a newer fetch can remove records.
    Every ``compact_every`` batches, the affected days' history is compacted to drop superseded
    fetches.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        history = _update_fetch_history(batch, store_dir, "body string")
        history.recover()
        history.append(batch)
        days = collect_request_dates(batch)
        affected_runs = materialize(batch.select(*RUN).distinct())
        partitions = [history.partition(day) for day in days]
        if (batch_id + 1) % compact_every == 0:
            latest_fetches = latest_per_key(
                history.read(partitions), PAGE, ["fetch_id"]
            )
            history.rewrite(latest_fetches, partitions)
        fetches = salted_join(
            history.read(partitions), affected_runs, RUN, ["page"], "left_semi"
        )
        records = parse_raw_records(accepted_pages(fetches, find_run_stops(fetches)))
        DailyCsvStore(batch.sparkSession, store_dir).replace_runs(
            records, affected_runs, days
        )

    fetches = classify_replies(responses).drop("fetched_at", "records")
    return for_each_batch(fetches, process_batch, store_dir, interval)


def _update_fetch_history(
    batch: DataFrame, table_dir: str, extra_schema: str
) -> PartitionedTable:
    """Return the history table of classified fetches. Replayed batches add harmless duplicates."""
    schema = f"fetch_id bigint, {_PAGE_SCHEMA}, kind string, {extra_schema}"
    return PartitionedTable(
        batch.sparkSession, f"{table_dir}/_history/fetches", schema, ["request_date"]
    )
