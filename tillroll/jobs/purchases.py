"""Jobs that load pages into typed tables of Purchase records, partitioned by request date.

They differ in how they handle an invalid record: either its whole run fails, or it is
quarantined while the valid records are loaded.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.arguments import Dates, normalize_dates, require_directory
from tillroll.functions.json_text import END
from tillroll.jobs.run_reports import RunReport, unreadable_response_error
from tillroll.operators.elements import (
    validate_pages,
    checked_purchases,
    invalid_elements,
)
from tillroll.operators.paging import (
    RUN,
    accepted_pages,
    classify_replies,
    filter_by_request_dates,
    page_block,
    find_run_stops,
    get_run_stops_for_dates,
)
from tillroll.plans.sales.runs import describe_stop_cause
from tillroll.schemas import PURCHASE_SCHEMA
from tillroll.scratch import cached, materialize
from tillroll.session import get_shuffle_partitions
from tillroll.sinks.avro import get_purchase_format
from tillroll.sinks.partitioned import PartitionedTable

_RUN_SCHEMA = "feed_id bigint, request_date date"
_PURCHASES_SCHEMA = f"{_RUN_SCHEMA}, {PURCHASE_SCHEMA}"
_QUARANTINE_SCHEMA = f"{_RUN_SCHEMA}, page int, record_no int, field_name string, reason string, raw_record string"


def avro_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table written by :func:`load_avro`.

    It is partitioned by date and feed, so the data files contain only Purchase fields.
    """
    partition_cols = ["request_date", "feed_id"]
    return PartitionedTable(
        spark,
        path,
        _PURCHASES_SCHEMA,
        partition_cols,
        *get_purchase_format(spark),
        layout=lambda df: df,
    )


def purchase_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a Parquet table with the purchase archive schema."""
    return PartitionedTable(spark, path, _PURCHASES_SCHEMA, ["request_date"])


def quarantine_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of invalid elements with their position, first error and raw JSON."""
    return PartitionedTable(spark, path, _QUARANTINE_SCHEMA, ["request_date"])


def load_avro(
    replies: DataFrame,
    dates: Dates | None,
    out_dir: str | None,
    stops: DataFrame | None = None,
) -> RunReport:
    """Write the runs for ``dates`` as Avro, all-or-nothing per run.

    A run fails if it stopped at an unreadable response or contains an invalid element, and
    its existing data is left unchanged. Every other run overwrites its previous output.
    Pass ``stops`` if they have already been computed for ``replies``.
    """
    days = normalize_dates(dates)
    out_dir = require_directory("out_dir", out_dir)
    table = avro_table(replies.sparkSession, out_dir)
    replies = filter_by_request_dates(replies, days)
    with (
        cached(get_run_stops_for_dates(replies, days, stops)) as stops,
        cached(validate_pages(accepted_pages(replies, stops))) as pages,
    ):
        run_results = stops.join(_first_error_per_run(pages), RUN, "left").select(
            *RUN,
            "stop_page",
            F.coalesce(unreadable_response_error(), "fault").alias("error_text"),
        )
        report = RunReport.of(run_results)
        _clear_emptied_runs(table, report, pages)
        table.replace(checked_purchases(_repartition_by_run(pages, report.good_runs)))
    return report.publish(out_dir)


def load_with_quarantine(
    replies: DataFrame,
    dates: Dates | None,
    table_dir: str | None,
    quarantine_dir: str | None,
) -> None:
    """Overwrite the runs for ``dates`` in the purchase and quarantine tables.

    Each accepted element is written to exactly one table. Rows of other feeds are preserved.
    """
    days = normalize_dates(dates)
    spark = replies.sparkSession
    table = purchase_table(spark, require_directory("table_dir", table_dir))
    quarantine = quarantine_table(
        spark, require_directory("quarantine_dir", quarantine_dir)
    )
    replies = filter_by_request_dates(replies, days)
    runs = materialize(find_run_stops(classify_replies(replies)))
    _replace_runs(table, quarantine, replies, runs, days)


def merge_complete_runs(
    replies: DataFrame, table_dir: str | None, quarantine_dir: str | None
) -> RunReport:
    """Overwrite the purchase table's rows for each feed and date whose run is complete.

    A run is complete if it stops at the end marker and no later page was fetched.
    Its invalid elements are quarantined. Days with no complete run are not rewritten.
    """
    spark = replies.sparkSession
    table = purchase_table(spark, require_directory("table_dir", table_dir))
    quarantine = quarantine_table(
        spark, require_directory("quarantine_dir", quarantine_dir)
    )
    last_pages = replies.groupBy(*RUN).agg(F.max("page").alias("last_page"))
    incomplete_reason = F.when(F.col("stop_kind") != END, describe_stop_cause()).when(
        F.col("last_page") > F.col("stop_page"),
        F.format_string("page %d was fetched beyond the end marker", "last_page"),
    )
    runs = find_run_stops(classify_replies(replies)).join(last_pages, RUN)
    report = RunReport.of(runs.withColumn("error_text", incomplete_reason))
    _replace_runs(table, quarantine, replies, report.good_runs, report.good_days)
    return report.publish(table.path)


def _replace_runs(
    table: PartitionedTable,
    quarantine: PartitionedTable,
    replies: DataFrame,
    runs: DataFrame,
    days: Sequence[date],
) -> None:
    """Replace all rows for ``runs`` in both tables with those runs' accepted elements."""
    partitions = _day_partitions(days)
    with cached(
        validate_pages(accepted_pages(filter_by_request_dates(replies, days), runs))
    ) as pages:
        for target, extract_rows in (
            (quarantine, invalid_elements),
            (table, checked_purchases),
        ):
            target.recover()
            retained_rows = target.read(partitions).join(runs, RUN, "left_anti")
            target.rewrite(retained_rows.unionByName(extract_rows(pages)), partitions)


def _first_error_per_run(pages: DataFrame) -> DataFrame:
    error_message = F.format_string(
        "record %d of page %d: %s",
        "record_no",
        "page",
        F.concat_ws(" ", "field_name", "reason"),
    )
    first_error = F.min_by(error_message, F.struct("page", "record_no"))
    return invalid_elements(pages).groupBy(*RUN).agg(first_error.alias("fault"))


def _repartition_by_run(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the pages of ``runs``, repartitioned so each block of a run is written as one file.

    The partition count is fixed because many small files cost more than their size suggests.
    """
    num_partitions = get_shuffle_partitions(pages.sparkSession)
    join_keys = [*RUN, "block"]
    blocks = runs.withColumn(
        "block", F.explode(F.sequence(F.lit(0), page_block("stop_page")))
    )
    return (
        pages.withColumn("block", page_block())
        .repartition(num_partitions, *join_keys)
        .join(blocks, join_keys)
    )


def _clear_emptied_runs(
    table: PartitionedTable, report: RunReport, pages: DataFrame
) -> None:
    """Clear the partitions of successful runs that previously had records and are now empty."""
    if existing_partitions := table.partitions(_day_partitions(report.good_days)):
        non_empty_runs = pages.filter(F.size("purchases") > 0).select(*RUN).distinct()
        existing_runs = table.read(existing_partitions).select(*RUN).distinct()
        table.clear(
            materialize(
                report.good_runs.join(existing_runs, RUN).join(
                    non_empty_runs, RUN, "left_anti"
                )
            )
        )


def _day_partitions(days: Sequence[date]) -> list[str]:
    return [f"request_date={day}" for day in days]
