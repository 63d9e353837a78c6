"""Tests for loading API responses. The malformed responses are synthetic."""

import csv
import json
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import (
    DAY,
    END_MARKER_BODY,
    NEXT_DAY,
    assert_same_rows,
    counting_jobs,
    get_file_mtimes,
    make_df,
    make_purchase,
    replies,
    collect_rows,
    make_response_rows,
    stopping_at,
    write_tables,
)
from tillroll.jobs import daily_csv, daily_sales, purchases, raw_pages
from tillroll.operators import paging
from tillroll.queries.loads import legacy_page_repair, raw_page_load
from tillroll.sinks import avro
from tillroll.sinks.daily_csv import DailyCsvStore
from tillroll.sinks.partitioned import PartitionedTable
from tillroll.sources.paged_api import RecordedService

JULY_DAY = date(2022, 7, 31)


def make_archive(spark, *runs):
    return make_df(
        spark, "purchase_archive", [(*run, "Old", None, "Lamp", 1) for run in runs]
    )


def read_csv_records(directory):
    records = []
    for path in get_file_mtimes(directory):
        with path.open(newline="") as csv_file:
            records += [
                {k: v for k, v in row.items() if v} for row in csv.DictReader(csv_file)
            ]
    return sorted(records, key=lambda record: record["feed_id"])


@pytest.mark.parametrize(
    "load", [raw_pages.load_raw_pages, purchases.load_avro, daily_csv.backfill]
)
@pytest.mark.parametrize(
    ("dates", "folder"),
    [(None, "out"), ("", "out"), ("9 August", "out"), (DAY, None), (DAY, " ")],
)
def test_invalid_arguments_fail_fast(load, dates, folder):
    with pytest.raises(ValueError):
        load(None, dates, folder)


def test_raw_load_writes_one_file_per_page_and_reports_each_run(spark, tmp_path):
    page = [make_purchase("Zoë", None, note=[1]), None]
    raw_dir = tmp_path / "raw pages"
    responses_df = replies(
        spark,
        make_response_rows(1, page, [], END_MARKER_BODY, [9]),
        make_response_rows(2, [2], "<html>"),
        make_response_rows(3, END_MARKER_BODY),
        make_response_rows(1, [3], day=NEXT_DAY),
    )
    report = raw_pages.load_raw_pages(responses_df, str(DAY), str(raw_dir))
    files = {
        str(path.relative_to(raw_dir)): path.read_text()
        for path in get_file_mtimes(raw_dir)
    }
    assert {name: json.loads(text) for name, text in files.items()} == {
        "feed_id=1/2022-08-09_1.json": page,
        "feed_id=1/2022-08-09_2.json": [],
        "feed_id=2/2022-08-09_1.json": [2],
    }
    assert_same_rows(
        report.failed_runs.select("feed_id", "files"),
        [(2, f"{raw_dir}/feed_id=2/2022-08-09_1.json"), (3, "")],
    )


def test_raw_load_overwrites_only_requested_dates(spark, tmp_path):
    runs = [make_response_rows(1, [1], [2]), make_response_rows(1, [3], day=NEXT_DAY)]
    raw_pages.load_raw_pages(replies(spark, *runs), [DAY, NEXT_DAY], str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    refetched_df = replies(spark, *runs, make_response_rows(1, [7], first_id=500))
    raw_pages.load_raw_pages(refetched_df, DAY, str(tmp_path))
    other_date_path = tmp_path / "feed_id=1/2022-08-10_1.json"
    assert get_file_mtimes(tmp_path).keys() == mtimes_before.keys()
    assert get_file_mtimes(tmp_path)[other_date_path] == mtimes_before[other_date_path]
    assert (tmp_path / "feed_id=1/2022-08-09_1.json").read_text() == "[7]"


def test_legacy_page_repair_converts_to_json_and_preserves_keys(spark, tmp_path):
    page = [make_purchase('O\'Neil "None" \\ \x07', True, note="True"), None]
    rows = (
        make_response_rows(
            1, repr(page), page, repr(page)[:-1], None, "{'message': 'end'}"
        )
        * 2
    )
    raw_pages.repair_legacy_pages(replies(spark, rows), str(tmp_path / "out"))
    assert [
        json.loads(path.read_text()) for path in get_file_mtimes(tmp_path / "out")
    ] == [page]
    assert_same_rows(
        legacy_page_repair(spark, write_tables(tmp_path, {"api_replies": rows})),
        [
            (rows[0][0], 1, page[0]["client"], str(DAY), "Lamp", None),
            (rows[0][0], 2, *[None] * 4),
        ],
    )


def test_raw_pages_are_read_without_listing_files_on_driver(spark, tmp_path):
    tables = {
        "api_replies": make_response_rows(
            1, [make_purchase(), make_purchase()], [], END_MARKER_BODY
        )
    }
    counts_df = raw_page_load(spark, write_tables(tmp_path, tables))
    assert not [path for path in counts_df.inputFiles() if path.endswith(".json")]
    assert_same_rows(counts_df, [(1, DAY, 1, 2), (1, DAY, 2, 0)])


def test_avro_load_is_all_or_nothing_per_run(spark, tmp_path):
    initial_runs = [
        make_response_rows(feed_id, [make_purchase("Old")], END_MARKER_BODY)
        for feed_id in (1, 2, 3, 4)
    ]
    purchases.load_avro(replies(spark, *initial_runs), DAY, str(tmp_path))
    reload_df = replies(
        spark,
        make_response_rows(1, [make_purchase("", note=1)] * 2, END_MARKER_BODY),
        make_response_rows(
            2,
            [make_purchase()],
            [make_purchase(), make_purchase(price="10")],
            END_MARKER_BODY,
        ),
        make_response_rows(3, [make_purchase()], "<html>"),
        make_response_rows(4, [], END_MARKER_BODY),
    )
    report = purchases.load_avro(reload_df, DAY, str(tmp_path))
    stored_df = purchases.avro_table(spark, str(tmp_path)).read()
    assert_same_rows(
        stored_df.select("feed_id", "client"),
        [(1, ""), (1, ""), (2, "Old"), (3, "Old")],
    )
    assert dict(collect_rows(report.failed_runs, "feed_id", "error_text")) == {
        2: "record 2 of page 2: price wrong_type",
        3: "page 2 is neither a JSON array nor a JSON object",
    }


def test_job_count_does_not_scale_with_number_of_cleared_runs(spark, tmp_path):
    def count_jobs_to_clear(num_feeds: int) -> int:
        output_dir = tmp_path / str(num_feeds)
        for body in ([make_purchase()], END_MARKER_BODY):
            responses_df = replies(
                spark,
                *(make_response_rows(feed_id, body) for feed_id in range(num_feeds)),
            )
            with counting_jobs(spark) as jobs:
                purchases.load_avro(responses_df, DAY, str(output_dir))
            assert len(get_file_mtimes(output_dir)) == (
                0 if body == END_MARKER_BODY else num_feeds
            )
        return len(jobs)

    assert count_jobs_to_clear(200) <= count_jobs_to_clear(40) + 2


@pytest.mark.parametrize("load", [purchases.load_avro, daily_csv.backfill])
def test_report_is_not_published_when_write_fails(spark, tmp_path, load):
    with stopping_at(PartitionedTable, "_overwrite"):
        load(
            replies(spark, make_response_rows(1, [make_purchase()])), DAY, str(tmp_path)
        )
    assert not (tmp_path / "_reports").exists()


def test_large_run_is_written_by_multiple_tasks(spark, tmp_path):
    single_page_df = replies(spark, make_response_rows(1, [make_purchase()]))
    pages_df = single_page_df.withColumn(
        "page", F.explode(F.sequence(F.lit(1), F.lit(50_000)))
    )
    purchases.load_avro(
        pages_df.withColumn("fetch_id", F.col("page")), DAY, str(tmp_path)
    )
    assert purchases.avro_table(spark, str(tmp_path)).read().count() == 50_000
    assert len(get_file_mtimes(tmp_path)) > 1


def test_avro_files_embed_purchase_schema(spark, tmp_path):
    purchases.load_avro(
        replies(spark, make_response_rows(1, [make_purchase(note=1)])),
        DAY,
        str(tmp_path),
    )
    (content,) = [
        path.read_bytes().decode("latin-1") for path in get_file_mtimes(tmp_path)
    ]
    schema, _ = json.JSONDecoder().raw_decode(
        content, content.index('{"type":"record"')
    )
    assert content.startswith("Obj\x01") and schema["name"] == "Purchase"
    assert [field["type"] for field in schema["fields"]] == [
        "string",
        "string",
        "string",
        "int",
    ]


def test_daily_load_computes_stop_pages_once_and_writes_one_avro_file_per_run(
    spark, tmp_path
):
    service = RecordedService(
        replies(
            spark,
            make_response_rows(
                1, [make_purchase()], [make_purchase()], END_MARKER_BODY
            ),
        )
    )
    with patch.object(paging, "reply_kind", wraps=paging.reply_kind) as reply_kind_spy:
        service.fetch(None, 3, 0)
        fetch_call_count = reply_kind_spy.call_count
        reply_kind_spy.reset_mock()
        daily_sales.fetch_and_load(service, None, str(tmp_path), delay_seconds=0)
    assert reply_kind_spy.call_count == fetch_call_count + 1
    assert len(list(tmp_path.glob("avro/*/feed_id=1/*"))) == 1
    counts_df = daily_sales.stored_record_counts(spark, str(tmp_path))
    assert_same_rows(counts_df, [(1, DAY, "done", 2, 2, 2)])


def test_falls_back_to_parquet_when_avro_is_unavailable(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(avro, "_AVRO_SOURCES", ["no.such.Format"])
    purchases.load_avro(
        replies(spark, make_response_rows(1, [make_purchase()])), DAY, str(tmp_path)
    )
    (path,) = get_file_mtimes(tmp_path)
    assert collect_rows(spark.read.parquet(str(path))) == [
        tuple(make_purchase().values())
    ]


def test_corrected_record_moves_from_quarantine_to_table(spark, tmp_path):
    table = purchases.purchase_table(spark, str(tmp_path / "table"))
    quarantine = purchases.quarantine_table(spark, str(tmp_path / "quarantine"))
    counts = []
    for feed_id, price in ((1, "10"), (1, 10), (2, None)):
        responses_df = replies(
            spark,
            make_response_rows(feed_id, [make_purchase(), make_purchase(price=price)]),
        )
        purchases.load_with_quarantine(responses_df, DAY, table.path, quarantine.path)
        counts.append((table.read().count(), quarantine.read().count()))
    assert counts == [(1, 1), (2, 0), (3, 1)]


def test_merge_loads_only_complete_runs_and_recovers_from_interruption(spark, tmp_path):
    table = purchases.purchase_table(spark, str(tmp_path / "table"))
    quarantine = purchases.quarantine_table(spark, str(tmp_path / "quarantine"))
    table.append(
        make_archive(spark, (1, DAY), (2, DAY), (3, DAY), (4, DAY), (1, NEXT_DAY))
    )
    next_day_mtimes = get_file_mtimes(tmp_path / f"table/request_date={NEXT_DAY}")
    responses_df = replies(
        spark,
        make_response_rows(1, [make_purchase(), None], END_MARKER_BODY),
        make_response_rows(2, END_MARKER_BODY),
        make_response_rows(3, [make_purchase()], END_MARKER_BODY, []),
        make_response_rows(1, [make_purchase()], '{"error": 1}', day=NEXT_DAY),
    )
    with stopping_at(PartitionedTable, "_overwrite", call=2):
        purchases.merge_complete_runs(responses_df, table.path, quarantine.path)
    purchases.merge_complete_runs(responses_df, table.path, quarantine.path)
    assert_same_rows(
        table.read().select("feed_id", "request_date", "client"),
        [(1, DAY, "Ann"), (3, DAY, "Old"), (4, DAY, "Old"), (1, NEXT_DAY, "Old")],
    )
    assert collect_rows(quarantine.read(), "feed_id", "record_no") == [(1, 2)]
    assert (
        get_file_mtimes(tmp_path / f"table/request_date={NEXT_DAY}") == next_day_mtimes
    )


def test_backfill_replaces_clears_or_preserves_rows_per_feed_and_day(spark, tmp_path):
    store = DailyCsvStore(spark, str(tmp_path))
    stored_runs = [(1, DAY), (2, DAY), (3, DAY), (4, DAY), (1, NEXT_DAY), (1, JULY_DAY)]
    store.import_purchases(make_archive(spark, *stored_runs))
    july_mtimes = get_file_mtimes(tmp_path / "year=2022/month=07")
    responses_df = replies(
        spark,
        make_response_rows(1, [make_purchase(), 5, make_purchase()], END_MARKER_BODY),
        make_response_rows(2, END_MARKER_BODY),
        make_response_rows(3, [make_purchase()], "<html>"),
        make_response_rows(1, [], day=NEXT_DAY),
        make_response_rows(1, [make_purchase()], day=JULY_DAY),
    )
    for _ in range(2):
        report = daily_csv.backfill(responses_df, [DAY, NEXT_DAY], str(tmp_path))
        assert_same_rows(
            store.read().select("feed_id", "day", "client"),
            [
                *[(1, "09", "Ann")] * 2,
                (3, "09", "Old"),
                (4, "09", "Old"),
                (1, "31", "Old"),
            ],
        )
        assert collect_rows(report.failed_runs, "feed_id") == [(3,)]
    assert get_file_mtimes(tmp_path / "year=2022/month=07") == july_mtimes


def test_extra_keys_become_columns_and_survive_backfill_of_other_feed(spark, tmp_path):
    extras = [
        {"note": 'a, "b"\nc', "a.b `c`": 1.5, "x,\ny": True},
        {"Price": 2, "": 3, "day": 4},
    ]
    for feed_id, extra_fields in enumerate(extras):
        responses_df = replies(
            spark, make_response_rows(feed_id, [{"price": 7} | extra_fields])
        )
        daily_csv.backfill(responses_df, DAY, str(tmp_path))
    assert read_csv_records(tmp_path / "year=2022/month=08/day=09") == [
        {
            "feed_id": "0",
            "price": "7",
            "note": 'a, "b"\nc',
            "a.b `c`": "1.5",
            "x,\ny": "true",
        },
        {"feed_id": "1", "price": "7", "Price": "2", "_": "3", "_day": "4"},
    ]


def test_csv_header_lists_only_keys_for_that_day_in_first_seen_order(spark, tmp_path):
    def read_headers():
        return [
            path.read_text().split("\n")[0]
            for path in sorted(get_file_mtimes(tmp_path))
        ]

    runs = [
        make_response_rows(2, [{"c": 1, "a": 1}]),
        make_response_rows(1, [{}], [{"b": None, "a": 1}]),
    ]
    runs.append(make_response_rows(1, [{"price": 1}], day=NEXT_DAY))
    daily_csv.backfill(replies(spark, *runs), [DAY, NEXT_DAY], str(tmp_path))
    assert read_headers() == ["feed_id,b,a,c", "feed_id,price"]
    daily_csv.backfill(
        replies(spark, make_response_rows(2, [{"d": 1}])), DAY, str(tmp_path)
    )
    assert read_headers() == ["feed_id,a,d", "feed_id,price"]


def test_large_daily_partition_is_split_into_files_with_headers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillroll.sinks.daily_csv._ROWS_PER_FILE", 5)
    page = [{"price": price} for price in range(100)]
    daily_csv.backfill(replies(spark, make_response_rows(1, page)), DAY, str(tmp_path))
    assert [path.suffix for path in get_file_mtimes(tmp_path)] == [".csv"] * 8
    assert sorted(
        int(record["price"]) for record in read_csv_records(tmp_path)
    ) == list(range(100))


def test_feed_with_wide_schema_does_not_block_other_feeds(spark, tmp_path):
    wide_record = {f"key {i}": "x" for i in range(21_000)}
    responses_df = replies(
        spark,
        make_response_rows(1, [make_purchase()]),
        make_response_rows(2, [wide_record]),
    )
    daily_csv.backfill(responses_df, DAY, str(tmp_path))
    assert read_csv_records(tmp_path)[1] == {"feed_id": "2"} | wide_record
    stored_df = DailyCsvStore(spark, str(tmp_path)).read()
    assert_same_rows(stored_df.select("feed_id", "client"), [(1, "Ann"), (2, None)])


def test_incremental_load_skips_completed_days_and_retries_failed_runs(spark, tmp_path):
    store = DailyCsvStore(spark, str(tmp_path))
    store.import_purchases(make_archive(spark, (1, DAY)))
    days = (JULY_DAY, DAY, NEXT_DAY)
    runs = [
        make_response_rows(feed_id, [make_purchase()] * 2, END_MARKER_BODY, day=day)
        for feed_id in (1, 2)
        for day in days
    ]
    runs.append(make_response_rows(3, [make_purchase()], "<html>"))
    with stopping_at(PartitionedTable, "_overwrite", call=2):
        daily_csv.load_pending_runs(
            replies(spark, *runs), str(tmp_path), days_per_step=1
        )
    july_mtimes = get_file_mtimes(tmp_path / "year=2022/month=07")
    report = daily_csv.load_pending_runs(replies(spark, *runs), str(tmp_path))
    assert (report.good_days, report.failed_count) == ([NEXT_DAY], 1)
    daily_csv.load_pending_runs(
        replies(
            spark, *runs, make_response_rows(3, ..., END_MARKER_BODY, first_id=500)
        ),
        str(tmp_path),
    )
    expected_counts = {(feed_id, day): 2 for feed_id in (1, 2) for day in days} | {
        (1, DAY): 1,
        (3, DAY): 1,
    }
    assert_same_rows(
        store.stored_runs(), [(*run, count) for run, count in expected_counts.items()]
    )
    assert (
        july_mtimes and get_file_mtimes(tmp_path / "year=2022/month=07") == july_mtimes
    )


def test_incremental_load_does_not_rewrite_partition_for_empty_runs(spark, tmp_path):
    DailyCsvStore(spark, str(tmp_path)).import_purchases(make_archive(spark, (1, DAY)))
    mtimes_before = get_file_mtimes(tmp_path)
    daily_csv.load_pending_runs(
        replies(
            spark,
            make_response_rows(2, END_MARKER_BODY),
            make_response_rows(3, [], END_MARKER_BODY),
        ),
        str(tmp_path),
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_compaction_rejects_missing_or_partially_written_store(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    with pytest.raises(FileNotFoundError):
        daily_csv.compact(spark, store_dir, str(tmp_path / "monthly"))
    DailyCsvStore(spark, store_dir).import_purchases(make_archive(spark, (2, DAY)))
    with stopping_at(PartitionedTable, "_overwrite"):
        daily_csv.backfill(
            replies(spark, make_response_rows(1, [make_purchase()])), DAY, store_dir
        )
    with pytest.raises(RuntimeError, match="unfinished"):
        daily_csv.compact(spark, store_dir, str(tmp_path / "monthly"))


def test_compacts_only_requested_month_and_keeps_invalid_prices_as_text(
    spark, tmp_path
):
    store_dir = str(tmp_path / "store")
    output_dir = str(tmp_path / "monthly")
    DailyCsvStore(spark, store_dir).import_purchases(
        make_archive(spark, (1, DAY), (1, JULY_DAY))
    )
    daily_csv.compact(spark, store_dir, output_dir)
    july_mtimes = get_file_mtimes(tmp_path / "monthly/year=2022/month=07")
    responses_df = replies(
        spark,
        make_response_rows(1, [make_purchase(note=[1.0]), make_purchase("", "n/a")]),
    )
    daily_csv.backfill(responses_df, DAY, store_dir)
    daily_csv.compact(spark, store_dir, output_dir, month="2022-08")
    monthly_df = daily_csv.monthly_table(spark, output_dir).read()
    assert_same_rows(
        monthly_df.select("price", "price_text", "extra_fields"),
        [(1, None, {}), (10, None, {"note": "[1.0]"}), (None, "n/a", {})],
    )
    assert_same_rows(
        daily_csv.daily_totals(monthly_df),
        [("2022", "07", "31", 1, 1, 1), ("2022", "08", "09", 2, 1, 10)],
    )
    assert get_file_mtimes(tmp_path / "monthly/year=2022/month=07") == july_mtimes
