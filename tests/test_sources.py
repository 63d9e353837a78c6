"""Tests for the file and API readers. Credentials and malformed responses are synthetic."""

import io
import json
from random import Random
from urllib.error import HTTPError, URLError

import pytest
from pyspark.sql import functions as F

from tests.support import (
    DAY,
    END_MARKER_BODY,
    NEXT_DAY,
    assert_same_rows,
    make_df,
    replies,
    collect_rows,
    make_response_rows,
)
from tillroll.jobs.csv_report import build_rental_report
from tillroll.jobs.fetching import fetch_runs, fetched_pages_table
from tillroll.operators.paging import accepted_pages
from tillroll.plans.sales.records import run_sales_totals
from tillroll.session import overridden
from tillroll.sources import paged_api
from tillroll.sources.csv_folder import EXPORTED_TABLES, read_csv_folder, read_csv_table
from tillroll.sources.dump_files import read_dump_lines
from tillroll.sources.landing import read_landing, read_page_files


def write_files(folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
    return str(folder)


def test_read_landing_parses_run_and_page_from_file_paths(spark, tmp_path):
    files = {
        f"feed_id=7/{DAY}_{page}.json": '[\n{"price": 2},\nnull\n]'
        for page in range(1, 12)
    }
    files |= {
        f"feed_id=7/{DAY}_12.json": "",
        f"feed_id=7/{DAY}_13.json": '[{"price": 100}]',
        f"8/{NEXT_DAY}_1.json": '[{"price": "3"}]',
        f"{NEXT_DAY}_1.json": "[]",
        "feed_id=7/notes_1.json": "[1]",
    }
    folder = write_files(tmp_path / "landing zone", files)
    next_day_totals = [(8, NEXT_DAY, 1, 1, 0), (0, NEXT_DAY, 1, 0, 0)]
    assert_same_rows(
        run_sales_totals(read_landing(spark, folder)),
        [(7, DAY, 11, 22, 22), *next_day_totals],
    )
    assert_same_rows(
        run_sales_totals(read_landing(spark, folder, [NEXT_DAY])), next_day_totals
    )


def test_many_page_files_avoid_driver_listing_and_use_one_partition_per_core(
    spark, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    pages = range(1, 100 * cores)
    folder = write_files(
        tmp_path, {f"7/{DAY}_{page}.json": f"[{page}]" for page in pages}
    )
    assert not [
        path for path in read_landing(spark, folder).inputFiles() if folder in path
    ]
    files_df = read_page_files(spark, folder)
    assert files_df.select(F.spark_partition_id()).distinct().count() == cores
    assert_same_rows(
        files_df.select("page", "body"), [(page, f"[{page}]") for page in pages]
    )


def test_read_page_files_snapshots_visible_non_empty_files(spark, tmp_path):
    folders = ["old/7", "_saved/8", "old/.trash/9"]
    files = {f"{name}/{DAY}_1_-5.json": '["é"]' for name in folders} | {
        f"7/{DAY}_2.json": ""
    }
    pages_df = read_page_files(spark, write_files(tmp_path / "_landing", files))
    write_files(tmp_path / "_landing", {f"7/{DAY}_3.json": "[]"})
    assert_same_rows(pages_df.drop("fetched_at"), [(-5, 7, DAY, 1, '["é"]')])
    with pytest.raises(FileNotFoundError):
        read_page_files(spark, str(tmp_path / "nowhere"))


def test_read_csv_table_infers_schema_and_preserves_whitespace(spark, tmp_path):
    text = (
        "id,label,fee,active,last_update,picture\n"
        '1,"Isles, ""Free""",1.50,true,2022-02-15 09:34:33.000000 +00:00,0x1F\n'
        "2,Padded   ,2,false,2022-02-15 09:34:33.000000 -05:00,\n"
    )
    df = read_csv_table(spark, write_files(tmp_path, {"table.csv": text}))
    assert (
        " ".join(dict(df.dtypes).values())
        == "int string double boolean timestamp string"
    )
    assert collect_rows(df, "label", "picture") == [
        ('Isles, "Free"', "0x1F"),
        ("Padded   ", None),
    ]


def test_report_answers_all_questions_from_csv_files(spark, tmp_path):
    tables = dict.fromkeys(EXPORTED_TABLES, "id\n1\n") | {
        "film": "film_id,title\n1,007\n2,1.10\n3,3\n",
        "actor": 'actor_id,first_name,last_name\n1,"Ann\nMay",Lee\n2,,Roe\n',
        "category": "category_id,name\n1,Children\n2,Drama\n",
        "film_actor": "actor_id,film_id\n1,1\n2,1\n2,2\n",
        "film_category": "film_id,category_id\n1,1\n1,2\n2,2\n",
        "inventory": "inventory_id,film_id\r\n1,1\r\n2,2\r\n",
        "rental": "rental_id,inventory_id\n1,1\n2,2\n",
        "payment": "rental_id,amount\n1,0.10\n2,0.20\n",
    }
    folder = write_files(
        tmp_path, {f"{name}.csv": text for name, text in tables.items()}
    )
    report = collect_rows(build_rental_report(spark, folder))
    assert [row for row in report if row[0] != 4] == [
        (1, "Drama", 2),
        (1, "Children", 1),
        (2, " Roe", 2),
        (2, "Ann\nMay Lee", 1),
        (3, "Drama", 0.3),
        (5, " Roe", None),
        (5, "Ann\nMay Lee", None),
    ]
    assert sorted(row[1] for row in report if row[0] == 4) == ["007", "1.10"]


def test_large_export_without_free_text_is_split_across_partitions(spark, tmp_path):
    text = "id\n" + "1\n" * 2000
    folder = write_files(tmp_path, {f"{name}.csv": text for name in EXPORTED_TABLES})
    tables = read_csv_folder(spark, folder)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        partition_ids = collect_rows(
            tables["rental"].selectExpr("spark_partition_id()")
        )
    assert len(partition_ids) == 2000 and len(set(partition_ids)) > 1


def test_missing_csv_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="actor.csv"):
        read_csv_folder(spark, str(tmp_path))


def test_dump_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines = ["id,text", "", *(f"{number},some text" for number in range(500))]
    names = ["address/2022-08-01_00000.csv", "city/2022-08-01_00000.csv"]
    folder = write_files(tmp_path, dict.fromkeys(names, "\n".join(lines)))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        numbered_df = read_dump_lines(spark, folder)
    assert_same_rows(
        numbered_df,
        [
            (name, name.split("/")[0], *line)
            for name in names
            for line in enumerate(lines, start=1)
        ],
    )


def test_paginate_waits_between_retries_and_fails_when_exhausted(monkeypatch):
    delays = []
    responses = iter([None, "[NaN]", "[]", "7", "<html>", ""])
    monkeypatch.setattr(paged_api.time, "sleep", delays.append)
    pages = list(
        paged_api.paginate(lambda page: next(responses), retries=2, delay_seconds=5)
    )
    assert [(page["requests"], page["outcome"]) for page in pages] == [
        (3, "kept"),
        (3, "failed"),
    ]
    assert delays == [5] * 4


def test_fetched_pages_are_stored_and_superseded_by_later_fetch(spark, tmp_path):
    recorded_df = replies(
        spark,
        make_response_rows(1, [1], None, END_MARKER_BODY),
        make_response_rows(1, [9], [2, 3], first_id=500),
    )
    service = paged_api.RecordedService(recorded_df)
    outcomes = [
        collect_rows(fetch_runs(service, None, str(tmp_path), retries, delay_seconds=0))
        for retries in (0, 1)
    ]
    assert outcomes == [[(1, DAY, "failed", 2, 1, 1)], [(1, DAY, "done", 4, 2, 3)]]
    pages_df = accepted_pages(fetched_pages_table(spark, str(tmp_path)).read())
    assert_same_rows(pages_df, [(1, DAY, 1, "[1]"), (1, DAY, 2, "[2, 3]")])


@pytest.mark.parametrize("retries", [0, 2])
def test_recorded_service_matches_sequential_pagination(spark, retries):
    rng = Random(retries)
    recorded_rows = []
    expected = []
    for feed_id in range(60):
        bodies = ["[1]", "[]", "[2]", "[3]", None, "<html>", END_MARKER_BODY]
        attempts_by_page = [
            rng.choices(bodies, k=rng.choice([0, 1, 2, 3, 4, 5])) for _ in range(4)
        ]
        for attempt in range(5):
            responses = (
                attempts[attempt] if attempt < len(attempts) else ...
                for attempts in attempts_by_page
            )
            recorded_rows += (
                make_response_rows(feed_id, *responses, first_id=100 * attempt) * 2
            )

        def request_page(page, response_queues=(*attempts_by_page, [])):
            remaining = response_queues[page - 1] or [None]
            return remaining.pop(0) if len(remaining) > 1 else remaining[0]

        pages = paged_api.paginate(request_page, retries, 0)
        expected += [(feed_id, DAY, *page.values()) for page in pages]
    service = paged_api.RecordedService(replies(spark, recorded_rows))
    assert_same_rows(paged_api.fetch_pages(service, None, retries), expected)


def test_long_recorded_run_is_split_across_partitions(spark):
    run_exprs = ["1L AS feed_id", f"DATE'{DAY}' AS request_date", "'[1]' AS body"]
    recorded_df = spark.range(1, 50_001).selectExpr(
        "id AS fetch_id", "int(id) AS page", *run_exprs
    )
    service = paged_api.RecordedService(recorded_df)
    large_input_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, large_input_conf):
        pages_df = paged_api.fetch_pages(service, None)
        partition_sizes = collect_rows(
            pages_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(count for (count,) in partition_sizes) == 50_001 and max(
        partition_sizes
    ) < (15_000,)


def test_custom_connection_receives_credential(spark, tmp_path):
    def connect(run, credential):
        return lambda page: json.dumps([credential]) if page == 1 else "{}"

    runs_df = make_df(spark, "feed_id bigint, request_date date", [(1, DAY)])
    fetch_runs(paged_api.LiveService(runs_df, connect), "made-up-token", str(tmp_path))
    pages_df = accepted_pages(fetched_pages_table(spark, str(tmp_path)).read())
    assert collect_rows(pages_df, "body") == [('["made-up-token"]',)]


def test_http_requests_include_date_page_and_credential(spark, monkeypatch):
    def make_http_error(status):
        return HTTPError("", status, "", {}, io.BytesIO(END_MARKER_BODY.encode()))

    sent_requests = []
    responses = iter(
        [
            io.BytesIO(b"[]"),
            make_http_error(404),
            make_http_error(401),
            URLError("down"),
        ]
    )

    def fake_urlopen(request, timeout):
        sent_requests.append((request.full_url, request.get_header("Authorization")))
        response = next(responses)
        if isinstance(response, Exception):
            raise response
        return response

    monkeypatch.setattr(paged_api, "urlopen", fake_urlopen)
    runs_df = make_df(spark, "feed_id bigint, request_date date, url string", [])
    run = {"request_date": DAY, "url": "https://shop.example/sales"}
    request_page = paged_api.build_http_service(runs_df, connections=1).connect(
        run, "made-up-token"
    )
    assert [request_page(page) for page in (1, 2, 3, 4)] == [
        "[]",
        END_MARKER_BODY,
        None,
        None,
    ]
    assert sent_requests[1] == (
        "https://shop.example/sales?date=2022-08-09&page=2",
        "made-up-token",
    )
