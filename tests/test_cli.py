"""Tests for the CLI commands, run in the shared test SparkSession."""

import json
import shutil

import pytest

from tests.support import (
    DAY,
    END_MARKER_BODY,
    get_file_mtimes,
    make_purchase,
    collect_rows,
    make_response_rows,
    write_table,
)
from tillroll.cli import parse_arguments
from tillroll.jobs.addresses import address_lines_table, address_table, history_table
from tillroll.jobs.daily_csv import monthly_table
from tillroll.sinks.daily_csv import DailyCsvStore
from tillroll.sources.csv_folder import EXPORTED_TABLES
from tillroll.streaming import pages, payments, rentals


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command_line):
        args = parse_arguments(command_line.replace("@", f"{tmp_path}/").split())
        return args.command(spark, args)

    return run_command


def test_pipeline_loads_responses_to_raw_avro_csv_and_parquet(spark, run, tmp_path):
    rows = make_response_rows(
        1, [make_purchase()], END_MARKER_BODY
    ) + make_response_rows(2, END_MARKER_BODY)
    write_table(tmp_path / "replies.parquet", "api_replies", rows)
    assert run(f"load-raw --replies @replies.parquet --date {DAY} --out @raw") == 1
    assert run(f"load-avro --replies @raw --page-files --date {DAY} --out @avro") == 0
    assert run(f"backfill --replies @raw --page-files --date {DAY} --out @csv") == 0
    assert run("catch-up --replies @replies.parquet --out @csv") == 0
    assert run("compact --csv @csv --out @monthly --month 2022-08") == 0
    assert (
        run("merge-runs --replies @replies.parquet --out @typed --quarantine @invalid")
        == 0
    )
    load_args = f"--date {DAY} --out @typed --quarantine @invalid"
    assert run(f"load-purchases --replies @replies.parquet {load_args}") == 0
    assert [path.suffix for path in get_file_mtimes(tmp_path / "avro")] == [".avro"]
    monthly_df = monthly_table(spark, str(tmp_path / "monthly")).read()
    assert collect_rows(monthly_df, "feed_id", "client", "price") == [(1, "Ann", 10)]
    assert run(f"landing-totals --landing @raw --only {DAY} --save @runs") == 0
    assert run("daily-totals --table @monthly --save @days") == 0
    assert run("raw-files --landing @raw --save @files") == 0
    assert run("csv-values --csv @csv --save @values") == 0
    assert spark.read.parquet(str(tmp_path / "values")).count() == 4
    for output_dir in ("runs", "days", "files"):
        assert collect_rows(
            spark.read.parquet(str(tmp_path / output_dir)), "price_total"
        ) == [(10,)]


def test_repair_converts_legacy_page_files_to_json(run, tmp_path):
    (tmp_path / "old").mkdir()
    (tmp_path / f"old/{DAY}_1.json").write_text(repr([make_purchase(price=None)]))
    assert run("repair --replies @old --page-files --out @new") == 0
    (path,) = get_file_mtimes(tmp_path / "new")
    assert json.loads(path.read_text()) == [make_purchase(price=None)]


def test_fetch_requests_each_feed_url(spark, run, tmp_path):
    # Stub the API with local files so the test needs no network access.
    for page, body in enumerate(
        [json.dumps([make_purchase()]), END_MARKER_BODY], start=1
    ):
        (tmp_path / f"shop?date={DAY}&page={page}").write_text(body)
    (tmp_path / "feeds.csv").write_text(
        f"feed_id,url\n1,{(tmp_path / 'shop').as_uri()}\n"
    )
    command = "fetch --feeds @feeds.csv --out @fetched --delay 0 --date"
    assert run(f"{command} {DAY}") == 0
    assert run(f"{command} 2022-01-01") == 1
    assert run(f"load-raw --replies @fetched --date {DAY} --out @raw") == 0
    assert [path.name for path in get_file_mtimes(tmp_path / "raw")] == [
        f"{DAY}_1.json"
    ]
    assert run(f"fetch-and-load --feeds @feeds.csv --out @sales --date {DAY}") == 0
    suffixes = sorted(path.suffix for path in get_file_mtimes(tmp_path / "sales"))
    assert [suffix for suffix in suffixes if suffix != ".parquet"] == [
        ".avro",
        ".csv",
        ".json",
    ]


def test_address_dump_files_are_merged(spark, run, tmp_path):
    (tmp_path / "dumps/address").mkdir(parents=True)
    csv_content = "header\n1,Quay,,,007,,2022-01-20 07:00:00.000000 +00:00\n"
    (tmp_path / "dumps/address/2022-08-01_00000.csv").write_text(csv_content)
    assert run("merge-addresses --csv @dumps --out @table") == 0
    assert run("load-addresses --csv @dumps --out @lines --quarantine @faulty") == 0
    assert run("merge-address-history --csv @dumps --out @history") == 0
    tables = {
        "table": address_table,
        "lines": address_lines_table,
        "history": history_table,
    }
    for output_dir, table in tables.items():
        assert collect_rows(
            table(spark, str(tmp_path / output_dir)).read(), "postal_code"
        ) == [("007",)]


def test_query_and_script_results_are_printed_or_saved(
    spark, run, odd_dir, tmp_path, capsys
):
    assert run(f"query films_per_category --data {odd_dir}") == 0
    assert "Children" in capsys.readouterr().out
    (tmp_path / "script.sql").write_text(
        "SELECT 1 AS one; SELECT count(*) AS films FROM film;"
    )
    assert run(f"sql @script.sql --data {odd_dir} --save @results") == 0
    assert collect_rows(spark.read.parquet(str(tmp_path / "results/statement_2"))) == [
        (24,)
    ]


def test_query_accepts_parameters(spark, run, odd_dir, tmp_path):
    assert (
        run(f"query idle_copies --data {odd_dir} --set as_of=2030-01-01 --save @idle")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "idle")).count() == 49
    args = parse_arguments(
        "query film_category_suggestion --data x --set before_year=2019".split()
    )
    assert args.set == [("before_year", 2019)]


def test_count_clients_filters_by_date(spark, run, odd_dir, tmp_path):
    assert (
        run(
            f"count-clients --data {odd_dir} --only {DAY} --out @sketches --save @counts"
        )
        == 0
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "counts")), "request_date"
    ) == [(DAY,)]


def test_sql_script_runs_on_csv_exports(run, tmp_path, capsys):
    for name in EXPORTED_TABLES:
        (tmp_path / f"{name}.csv").write_text("id\n40\n2\n")
    (tmp_path / "script.sql").write_text(
        "SELECT sum(id) AS total FROM city JOIN store USING (id)"
    )
    assert run("sql @script.sql --data @ --csv-files") == 0
    assert "|42 " in capsys.readouterr().out


def test_rental_tables_are_published(spark, run, odd_dir, tmp_path):
    assert run(f"publish-facts --data {odd_dir} --out @facts") == 0
    assert spark.read.parquet(str(tmp_path / "facts")).count() == 199
    assert run(f"refresh-revenue --data {odd_dir} --out @revenue --save @copy") == 0
    assert "category_name" in spark.read.parquet(str(tmp_path / "copy")).columns


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("stream-pages --quarantine @unreadable", pages.record_table),
        ("stream-run-status", pages.status_table),
        ("stream-daily-csv", DailyCsvStore),
        ("stream-revenue --data {}", payments.live_revenue_table),
        ("stream-takings", payments.takings_table),
        ("stream-matches", payments.match_table),
        ("stream-top-actors --data {}", rentals.ranking_table),
        ("stream-visits", rentals.visit_table),
    ],
)
def test_stream_processes_available_input(
    spark, run, odd_dir, tmp_path, command, table
):
    for name in ("api_replies", "payment", "rental"):
        (tmp_path / "arrivals" / name).mkdir(parents=True)
        shutil.copy(f"{odd_dir}/{name}.parquet", tmp_path / "arrivals" / name)
    assert run(f"{command.format(odd_dir)} --arrivals @arrivals --out @table") == 0
    assert not table(spark, str(tmp_path / "table")).read().isEmpty()


@pytest.mark.parametrize(
    "line",
    [
        "load-raw --replies replies --out raw",
        f"fetch --feeds feeds.csv --out raw --date {DAY} --credential-env NO_SUCH_VARIABLE",
        "query idle_copies --data tables --set as_of",
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(line):
    with pytest.raises(SystemExit):
        parse_arguments(line.split())
