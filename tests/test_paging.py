"""Tests for pagination and record parsing. The malformed responses are synthetic."""

import json

import pytest

from tests.support import (
    END_MARKER_BODY,
    assert_same_rows,
    make_purchase,
    replies,
    collect_rows,
    make_response_rows,
)
from tillroll.operators.elements import (
    validate_pages,
    invalid_elements,
    parse_typed_records,
)
from tillroll.operators.paging import accepted_pages
from tillroll.plans.sales.runs import page_run_audit, raw_load_manifest

PAGE = [make_purchase()]


def test_audit_reports_stop_page_and_reason(spark):
    responses_df = replies(
        spark,
        make_response_rows(1, PAGE, [], PAGE, END_MARKER_BODY),
        make_response_rows(2, PAGE, END_MARKER_BODY, PAGE * 2),
        make_response_rows(3, PAGE, ..., PAGE, END_MARKER_BODY),
        make_response_rows(4, ..., PAGE),
        make_response_rows(5, END_MARKER_BODY),
        make_response_rows(6, PAGE, '{"error": "busy"}'),
        make_response_rows(7, PAGE, None, []),
        make_response_rows(8, PAGE, PAGE) * 2,
    )
    assert_same_rows(
        page_run_audit(responses_df).drop("request_date"),
        [
            (1, 4, "end", 2, 0, 0),
            (2, 2, "end", 1, 1, 2),
            (3, 2, "missing", 1, 1, 1),
            (4, 1, "missing", 0, 1, 1),
            (5, 1, "end", 0, 0, 0),
            (6, 2, "error", 1, 0, 0),
            (7, 2, "unreadable", 1, 1, 0),
            (8, 3, "missing", 2, 0, 0),
        ],
    )


@pytest.mark.parametrize("stop", [1, 16_383, 16_384, 16_385, 40_001])
def test_large_run_is_aggregated_across_page_blocks(spark, stop):
    last_page = 40_000
    pages_df = spark.range(1, last_page + 1).selectExpr(
        "id AS fetch_id",
        "explode(array(1, 2)) AS feed_id",
        "DATE '2022-08-09' AS request_date",
        "int(id) AS page",
        f"if(id = {stop}, '{END_MARKER_BODY}', '[1, 2]') AS body",
    )
    pages_after_stop = max(last_page - stop, 0)
    totals = (2 * (stop - 1), pages_after_stop, 2 * pages_after_stop)
    assert_same_rows(
        page_run_audit(pages_df.filter(f"feed_id = 1 OR page != {stop}")).drop(
            "request_date"
        ),
        [
            (1, stop, "end" if stop <= last_page else "missing", *totals),
            (2, stop, "missing", *totals),
        ],
    )


def test_max_page_number_does_not_overflow(spark):
    (row,) = make_response_rows(1, PAGE)
    audit_df = page_run_audit(replies(spark, [(*row[:3], 2**31 - 1, *row[4:])]))
    assert collect_rows(audit_df, "stop_page", "stranded_pages") == [(1, 1)]


def test_latest_fetch_takes_precedence_even_if_unreadable(spark):
    responses_df = replies(
        spark,
        make_response_rows(1, [1], [2], [3]),
        make_response_rows(1, [4], None, first_id=500),
        make_response_rows(2, "<html>", [5]),
        make_response_rows(2, [6], first_id=500),
    )
    assert_same_rows(
        accepted_pages(responses_df).drop("request_date"),
        [(1, 1, "[4]"), (2, 1, "[6]"), (2, 2, "[5]")],
    )


def test_manifest_lists_files_in_numeric_order_even_for_failed_runs(spark):
    responses_df = replies(
        spark,
        make_response_rows(1, *[[]] * 11, "<html>"),
        make_response_rows(2, END_MARKER_BODY),
    )
    expected_files = ", ".join(f"raw/2022-08-09_{page}.json" for page in range(1, 12))
    assert_same_rows(
        raw_load_manifest(responses_df, "raw").select(
            "feed_id", "outcome", "file_count", "files"
        ),
        [(1, "error", 11, expected_files), (2, "error", 0, "")],
    )


def test_price_must_be_32_bit_integer_literal(spark):
    price_cases = {
        "-0": (0, None),
        "2147483647": (2**31 - 1, None),
        "2147483648": (None, "out_of_range"),
        "-" + "9" * 30: (None, "out_of_range"),
        "9" * 60: (None, "out_of_range"),
        "12.0": (None, "wrong_type"),
        "1e2": (None, "wrong_type"),
        '"12"': (None, "wrong_type"),
        "true": (None, "wrong_type"),
        "[12]": (None, "wrong_type"),
        "null": (None, "null"),
    }
    bodies = [
        json.dumps([make_purchase(price="?")]).replace('"?"', literal)
        for literal in price_cases
    ]
    pages_df = accepted_pages(replies(spark, make_response_rows(1, *bodies)))
    parsed_prices = dict(collect_rows(parse_typed_records(pages_df), "page", "price"))
    reasons = dict(
        collect_rows(invalid_elements(validate_pages(pages_df)), "page", "reason")
    )
    assert [
        (parsed_prices[page], reasons.get(page)) for page in sorted(parsed_prices)
    ] == list(price_cases.values())


def test_validation_reports_first_invalid_field(spark):
    page = [
        make_purchase("", note=1),
        None,
        "text",
        {},
        make_purchase(70412, None),
        {"Client": "Ann"},
    ]
    invalid_df = invalid_elements(
        validate_pages(accepted_pages(replies(spark, make_response_rows(1, page))))
    )
    assert_same_rows(
        invalid_df.select("record_no", "field_name", "reason"),
        [
            (2, None, "not_object"),
            (3, None, "not_object"),
            (4, "client", "missing"),
            (5, "client", "wrong_type"),
            (6, "client", "missing"),
        ],
    )
