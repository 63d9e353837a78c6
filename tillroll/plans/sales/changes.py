"""Detect records that changed between fetches, moved between pages, or differ from the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.evaluation import evaluate_once
from tillroll.functions.json_text import reply_kind
from tillroll.operators.bags import diff_multisets
from tillroll.operators.elements import parse_typed_records, parse_valid_records
from tillroll.operators.joins import salted_join
from tillroll.operators.paging import (
    PAGE,
    RUN,
    accepted_pages,
    is_array,
    filter_by_request_dates,
    collect_request_dates,
)
from tillroll.schemas import PURCHASE_FIELDS


def page_refetch_changes(replies: DataFrame) -> DataFrame:
    """Return the pages whose records differ between their first and last readable fetch.

    Refetched pages are identified from fetch ids alone, so only their bodies are parsed.
    """
    id_bounds = [
        F.min("fetch_id").alias("first_fetch_id"),
        F.max("fetch_id").alias("last_fetch_id"),
    ]
    refetched = (
        replies.groupBy(*PAGE).agg(*id_bounds).filter("first_fetch_id < last_fetch_id")
    )
    both_fetches = (
        salted_join(replies, refetched, PAGE, ["fetch_id"], "left_semi")
        .withColumn("kind", evaluate_once(reply_kind(F.col("body"))))
        .filter(is_array())
        .groupBy(*PAGE)
        .agg(
            *id_bounds,
            F.min_by("body", "fetch_id").alias("first_body"),
            F.max_by("body", "fetch_id").alias("last_body"),
        )
        .filter("first_body != last_body")
        .unpivot(refetched.columns, ["first_body", "last_body"], "side", "body")
    )
    is_last = F.col("side") == "last_body"
    return (
        diff_multisets(
            parse_typed_records(both_fetches),
            is_last,
            refetched.columns,
            PURCHASE_FIELDS,
        )
        .filter("added > 0 OR removed > 0")
        .select(
            *refetched.columns, F.col("added").cast("int"), F.col("removed").cast("int")
        )
    )


def page_overlap_repeats(replies: DataFrame) -> DataFrame:
    """Return the records duplicated across pages of a run, e.g. due to pagination drift."""
    return (
        parse_valid_records(accepted_pages(replies))
        .groupBy(*RUN, *PURCHASE_FIELDS)
        .agg(
            F.count("*").alias("copies"),
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
        )
        .filter("first_page < last_page")
    )


def reload_difference(replies: DataFrame, archive: DataFrame) -> DataFrame:
    """Count the archive records that a reload would keep, add and remove for each run."""
    runs = replies.select(*RUN).distinct()
    record_cols = [*RUN, *PURCHASE_FIELDS]
    incoming = parse_typed_records(accepted_pages(replies)).select(
        *record_cols, F.lit(True).alias("fresh")
    )
    existing = filter_by_request_dates(archive, collect_request_dates(replies))
    combined = incoming.union(existing.select(*record_cols, F.lit(False)))
    differences = diff_multisets(combined, F.col("fresh"), RUN, PURCHASE_FIELDS)
    return runs.join(differences, RUN, "left").fillna(
        0, ["unchanged", "added", "removed"]
    )
