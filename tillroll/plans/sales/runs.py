"""Ingestion monitoring reports: run stop reasons, API response health and missing load dates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.json_text import END, ERROR, UNREADABLE
from tillroll.operators.joins import sum_by
from tillroll.operators.paging import (
    MISSING,
    PAGE,
    RUN,
    classify_replies,
    find_run_stops,
    compute_run_totals,
)
from tillroll.sources.landing import UNWRITTEN, page_file_name

_STOP_CAUSES = {
    MISSING: "was never fetched",
    END: "is already the end marker",
    ERROR: "is an error reply",
    UNREADABLE: "is neither a JSON array nor a JSON object",
    UNWRITTEN: "could not be written",
}


def describe_stop_cause() -> Column:
    """Build a message explaining why a run stopped from its ``stop_page`` and ``stop_kind``."""
    causes = F.map_from_arrays(
        F.lit(list(_STOP_CAUSES)), F.lit(list(_STOP_CAUSES.values()))
    )
    return F.format_string("page %d %s", "stop_page", causes[F.col("stop_kind")])


def with_raw_load_outcomes(run_stops: DataFrame) -> DataFrame:
    """Add each run's ``outcome``, ``file_count`` and ``error_text`` in a raw load.

    A run is an ``error`` if it has no accepted page or stopped at an unreadable response or
    a failed write.
    """
    file_count = F.col("stop_page") - 1
    failed = (file_count == 0) | F.col("stop_kind").isin(UNREADABLE, UNWRITTEN)
    return run_stops.select(
        "*",
        F.when(failed, "error").otherwise("success").alias("outcome"),
        file_count.alias("file_count"),
        F.when(failed, describe_stop_cause()).alias("error_text"),
    )


def with_file_list(outcomes: DataFrame, raw_dir: Column) -> DataFrame:
    """Add ``files``, each run's comma-separated paths for pages 1 to ``file_count``."""
    file_count = F.col("file_count")
    paths = F.transform(
        F.sequence(F.lit(1), file_count),
        lambda page: F.concat_ws(
            "/", raw_dir, page_file_name(F.col("request_date"), page)
        ),
    )
    files = F.when(file_count > 0, F.array_join(paths, ", ")).otherwise("")
    return outcomes.withColumn("files", files)


def raw_load_manifest(replies: DataFrame, raw_dir: str) -> DataFrame:
    """Return the outcome and files of every run, including runs that failed partway through.

    The paths are relative to each feed's own storage.
    """
    runs = with_file_list(
        with_raw_load_outcomes(find_run_stops(classify_replies(replies))),
        F.lit(raw_dir),
    )
    return runs.select(*RUN, "outcome", "file_count", "files", "error_text")


def page_run_audit(replies: DataFrame) -> DataFrame:
    """Report each run's stop page and reason, and count the pages and records fetched past it."""
    return compute_run_totals(classify_replies(replies)).selectExpr(
        *RUN,
        "stop_page",
        "stop_kind AS stop_reason",
        "accepted_records",
        "int(stranded_pages)",
        "stranded_records",
    )


def reply_health(replies: DataFrame) -> DataFrame:
    """Count fetches and refetches per feed, day and response kind."""
    group_cols = ["feed_id", "fetch_day", "kind"]
    fetches = (
        classify_replies(replies)
        .select(
            *PAGE,
            "fetch_id",
            F.col("fetched_at").cast("date").alias("fetch_day"),
            "kind",
        )
        .distinct()
    )
    first_fetches = fetches.groupBy(*PAGE).agg(
        F.min_by("fetch_day", "fetch_id").alias("fetch_day"),
        F.min_by("kind", "fetch_id").alias("kind"),
    )
    # Count every fetch as a refetch, then subtract one for each page's first fetch.
    counts = fetches.select(
        *group_cols, F.lit(1).alias("fetches"), F.lit(1).alias("refetches")
    )
    adjustments = first_fetches.select(*group_cols, F.lit(0), F.lit(-1))
    return sum_by(counts.union(adjustments), group_cols, ["fetches", "refetches"])


def missing_load_days(archive: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the date ranges for which a feed has neither archived rows nor a usable page 1."""
    run_stops = find_run_stops(classify_replies(replies.filter("page = 1")))
    usable_runs = run_stops.filter(
        (F.col("stop_page") > 1) | (F.col("stop_kind") == END)
    )
    archived_runs = archive.select(*RUN).distinct()
    known_runs = archived_runs.union(replies.select(*RUN))
    day = F.col("request_date")
    # Treat the days just outside the date range as covered to detect leading and trailing gaps.
    sentinel_dates = known_runs.agg(F.array(F.min(day) - 1, F.max(day) + 1)).scalar()
    sentinel_rows = (
        known_runs.select("feed_id")
        .distinct()
        .withColumn("outside", sentinel_dates)
        .select("feed_id", F.explode("outside"))
    )
    next_covered = F.lead(day).over(Window.partitionBy("feed_id").orderBy(day))
    return (
        archived_runs.union(usable_runs.select(*RUN))
        .union(sentinel_rows)
        .select(
            "feed_id",
            (day + 1).alias("first_day"),
            (next_covered - 1).alias("last_day"),
        )
        .withColumn("day_count", F.datediff("last_day", "first_day") + 1)
        .filter("day_count > 0")
    )
