"""Raw ingestion jobs that store each page unmodified as one JSON file."""

import time
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.arguments import Dates, normalize_dates, require_directory
from tillroll.functions.evaluation import evaluate_once
from tillroll.functions.json_text import is_strict_json
from tillroll.functions.purchases import price_total
from tillroll.functions.python_literals import literal_page_as_json
from tillroll.jobs.run_reports import RunReport
from tillroll.operators.paging import (
    PAGE,
    RUN,
    accepted_pages,
    filter_by_request_dates,
    get_run_stops_for_dates,
)
from tillroll.plans.sales.runs import with_raw_load_outcomes, with_file_list
from tillroll.scratch import materialize
from tillroll.sinks.page_files import (
    FileWriter,
    plain_storage,
    write_files,
    write_series,
)
from tillroll.sources.landing import (
    BEGUN_LOADS,
    UNWRITTEN,
    feed_folder,
    read_latest_raw_loads,
    page_file_name,
    read_page_files,
    with_surplus_flag,
)


def load_raw_pages(
    replies: DataFrame,
    dates: Dates | None,
    raw_dir: str | None,
    storage: FileWriter = plain_storage,
    stops: DataFrame | None = None,
) -> RunReport:
    """Write each accepted page for ``dates`` to ``raw_dir/feed_id=N/DATE_PAGE.json``.

    ``storage`` receives each page with all columns of its response. If it rejects a write, that
    run stops at its ``refused_page`` and other runs continue. A run that fails partway keeps the
    pages written before the failure, and no other page file is modified.

    The report is published last and serves as the manifest of run outcomes and written files.
    Until then, the runs are marked as in progress so that downstream jobs do not load them.
    Pass ``stops`` if they have already been computed for ``replies``.
    """
    request_dates = normalize_dates(dates)
    raw_dir = require_directory("raw_dir", raw_dir)
    replies, load_id = filter_by_request_dates(replies, request_dates), time.time_ns()
    stops = materialize(
        get_run_stops_for_dates(replies, request_dates, stops).withColumn(
            "load_id", F.lit(load_id)
        )
    )
    started_runs = stops.withColumns(
        {"file_count": F.lit(0), "stop_kind": F.lit(UNWRITTEN)}
    )
    started_runs.write.parquet(f"{raw_dir}/{BEGUN_LOADS}/{load_id}")

    detail_columns = [name for name in replies.columns if name not in PAGE]
    pages = accepted_pages(replies, stops, detail_columns).withColumns(
        {"name": _page_file_path(), "content": F.col("body").cast("binary")}
    )
    write_failures = write_series(pages.drop("body"), raw_dir, RUN, "page", storage)

    final_stops = stops.join(
        write_failures.withColumnRenamed("page", "refused_page"), RUN, "left"
    ).withColumns(
        {
            "stop_page": F.coalesce("refused_page", "stop_page"),
            "stop_kind": F.when(F.isnull("refused_page"), F.col("stop_kind")).otherwise(
                UNWRITTEN
            ),
        }
    )
    error_text = F.when(
        F.isnotnull("error_text"), F.concat_ws(": ", "error_text", "failure")
    )
    outcomes = (
        with_raw_load_outcomes(final_stops)
        .withColumn("error_text", error_text)
        .drop("stop_page", "failure")
    )
    report = RunReport.of(outcomes).publish(raw_dir)
    feed_dir = F.concat_ws("/", F.lit(raw_dir), feed_folder())
    return replace(report, runs=with_file_list(report.runs, feed_dir))


def summarize_raw_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the record count, price total, surplus flag and run outcome for each page file."""
    file_stats = read_page_files(spark, raw_dir).select(
        *PAGE,
        F.json_array_length("body").alias("record_count"),
        price_total(F.col("body")).alias("price_total"),
    )
    flagged_files = with_surplus_flag(file_stats, read_latest_raw_loads(spark, raw_dir))
    return flagged_files.select(*file_stats.columns, "surplus", "outcome")


def repair_legacy_pages(replies: DataFrame, out_dir: str | None) -> None:
    """Convert each response that was saved as a Python literal to a strict JSON file.

    The files are named ``feed_id=N/DATE_PAGE_FETCH.json`` and preserve all keys of all records.
    """
    out_dir = require_directory("out_dir", out_dir)
    body = F.col("body")
    candidates = replies.filter(body.rlike(r"\A\s*\[") & ~is_strict_json(body))
    repaired = (
        candidates.select(*PAGE, "fetch_id", "body")
        .distinct()
        .withColumn("body", evaluate_once(literal_page_as_json(body)))
        .filter(body.isNotNull())
    )
    write_files(repaired, out_dir, _page_file_path(F.col("fetch_id")), body)


def _page_file_path(fetch_id: Column | None = None) -> Column:
    file_name = page_file_name(F.col("request_date"), F.col("page"), fetch_id)
    return F.concat_ws("/", feed_folder(), file_name)
