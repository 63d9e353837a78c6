"""Apply the pagination rule to all feeds and dates at once.

A *run* is one feed's listing for one request date. Fetches of the same page are deduplicated
by keeping the latest (highest ``fetch_id``). Pages are *accepted* from page 1 until the *stop*
page, the first one that was never fetched or is not a JSON array.

The stop page is found by aggregating narrow rows, without a window over the run. Bodies are
shuffled once, by page, so a very long run does not cause skew.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.json_text import ARRAY_PAGE_KINDS, PAGE_KINDS, reply_kind
from tillroll.operators.joins import salted_join

RUN = ["feed_id", "request_date"]
PAGE = [*RUN, "page"]

# The ``kind`` value for a page that was never fetched.
MISSING = "missing"

_PAGES_PER_BLOCK = 1 << 14


def collect_request_dates(rows: DataFrame) -> list[date]:
    """Collect the distinct ``request_date`` values in ascending order."""
    return sorted(
        row.request_date for row in rows.select("request_date").distinct().collect()
    )


def filter_by_request_dates(rows: DataFrame, days: Sequence[date]) -> DataFrame:
    """Keep rows whose ``request_date`` is in ``days``. The filter is pushed down to the scan."""
    return rows.filter(F.col("request_date").isin(list(days)))


def classify_replies(replies: DataFrame) -> DataFrame:
    """Add each response's ``kind`` and ``records`` count (meaningful only for arrays)."""
    body = F.col("body")
    return replies.withColumns(
        {"kind": reply_kind(body), "records": F.json_array_length(body)}
    )


def is_array() -> Column:
    """Check whether a classified response or page is a JSON array, possibly an empty one."""
    return F.col("kind").isin(ARRAY_PAGE_KINDS)


def page_block(page: str = "page") -> Column:
    """Assign a run's pages to contiguous blocks, each small enough for one task."""
    return F.floor(F.col(page) / _PAGES_PER_BLOCK)


def find_run_stops(fetches: DataFrame) -> DataFrame:
    """Return the ``stop_page`` and ``stop_kind`` of each run in the classified ``fetches``."""
    return (
        _get_page_states(fetches)
        .filter(~is_array())
        .groupBy(*RUN)
        .agg(
            F.min("page").cast("int").alias("stop_page"),
            F.min_by("kind", "page").alias("stop_kind"),
        )
    )


def get_run_stops_for_dates(
    replies: DataFrame, days: Sequence[date], known_stops: DataFrame | None = None
) -> DataFrame:
    """Return :func:`find_run_stops` rows for ``days``. Pass ``known_stops`` to skip parsing."""
    return (
        find_run_stops(classify_replies(filter_by_request_dates(replies, days)))
        if known_stops is None
        else filter_by_request_dates(known_stops, days)
    )


def compute_run_totals(
    fetches: DataFrame, measures: Sequence[str] = ("records",)
) -> DataFrame:
    """Return the rows of :func:`find_run_stops` with totals before and after the stop page.

    ``pages`` and each column in ``measures`` are summed over array pages into ``accepted_NAME``
    (before the stop) and ``stranded_NAME`` (after it). ``fetches`` is read once. Each block of
    pages is summed up to its local stop page, and the first block that has one ends the run.
    """
    measure_cols = ["pages", *measures]
    page = F.col("page")
    stop_page = F.col("stop_page")

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)).otherwise(0))

    block_stop_page = F.min(F.when(~is_array(), page)).over(
        Window.partitionBy(*RUN, "block")
    )
    block_totals = (
        _get_page_states(fetches, measures)
        .withColumns({"block": page_block(), "pages": F.lit(1)})
        .withColumn("stop_page", block_stop_page)
        .groupBy(*RUN, "block", "stop_page")
        .agg(
            F.min(page).alias("first_page"),
            F.max(F.when(page == stop_page, F.col("kind"))).alias("stop_kind"),
            *(sum_if(name, is_array()).alias(name) for name in measure_cols),
            *(
                sum_if(name, stop_page.isNull() | (page < stop_page)).alias(
                    f"early_{name}"
                )
                for name in measure_cols
            ),
        )
    )
    is_reached = F.col("first_page") <= F.min(stop_page).over(Window.partitionBy(*RUN))
    accepted_totals = {
        name: sum_if(f"early_{name}", F.col("reached")) for name in measure_cols
    }
    return (
        block_totals.withColumn("reached", is_reached)
        .groupBy(*RUN)
        .agg(
            F.min(stop_page).cast("int").alias("stop_page"),
            F.min_by("stop_kind", stop_page).alias("stop_kind"),
            *(accepted_totals[name].alias(f"accepted_{name}") for name in measure_cols),
            *(
                (F.sum(name) - accepted_totals[name]).alias(f"stranded_{name}")
                for name in measure_cols
            ),
        )
    )


def accepted_pages(
    replies: DataFrame,
    stops: DataFrame | None = None,
    columns: Sequence[str] = ("body",),
) -> DataFrame:
    """Return each accepted page's feed, date and number, with ``columns`` from its latest fetch.

    Pass ``stops`` to reuse precomputed stop pages or to select a subset of the runs.
    """
    if stops is None:
        stops = find_run_stops(classify_replies(replies))
    accepted_keys = salted_join(
        replies.select(*PAGE), stops.select(*RUN, "stop_page"), RUN, spread_by=["page"]
    ).filter("page < stop_page")
    latest_fetches = replies.groupBy(*PAGE).agg(
        *(F.max_by(c, "fetch_id").alias(c) for c in columns)
    )
    return latest_fetches.join(
        accepted_keys.select(*PAGE).distinct(), PAGE, "left_semi"
    )


def _get_page_states(fetches: DataFrame, measures: Sequence[str] = ()) -> DataFrame:
    """Return each page's latest ``kind`` and ``measures``, plus a row for each gap's first page.

    Every fetch also emits placeholder rows for page 1 and the next page. If those pages were
    never fetched, they are marked as missing. ``kind`` is encoded as an integer during the
    aggregation, because a string would force a sort aggregate instead of a hash aggregate.
    """
    page = F.col("page").cast("bigint")
    kinds = F.lit(PAGE_KINDS)
    encoded_df = fetches.withColumn(
        "kind", F.array_position(kinds, F.col("kind")).cast("int")
    )
    exploded_df = encoded_df.withColumn(
        "named_page", F.explode(F.array(page, page + 1, F.lit(1)))
    )
    matching_fetch_id = F.when(F.col("named_page") == F.col("page"), F.col("fetch_id"))
    return (
        exploded_df.groupBy(*RUN, "named_page")
        .agg(
            *(
                F.max_by(name, matching_fetch_id).alias(name)
                for name in ["kind", *measures]
            )
        )
        .withColumnRenamed("named_page", "page")
        .withColumn("kind", F.coalesce(F.get(kinds, F.col("kind") - 1), F.lit(MISSING)))
    )
