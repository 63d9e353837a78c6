"""Tests for raw load failures, reruns and downstream loads. The pages are synthetic."""

import json

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import (
    DAY,
    END_MARKER_BODY,
    assert_same_rows,
    get_file_mtimes,
    make_purchase,
    replies,
    collect_rows,
    make_response_rows,
    stopping_at,
)
from tillroll.jobs import daily_csv, purchases, raw_pages
from tillroll.jobs.run_reports import RunReport
from tillroll.scratch import materialize
from tillroll.session import overridden
from tillroll.sinks.daily_csv import DailyCsvStore
from tillroll.sinks.page_files import plain_storage
from tillroll.sources.landing import read_landing

OLD = [make_purchase("Old")]
NEW = [make_purchase("New")]


@pytest.fixture
def raw_dir(tmp_path) -> str:
    return str(tmp_path / "raw")


def test_write_error_fails_only_affected_run_and_leaves_no_orphan_files(
    spark, tmp_path
):
    def write_with_disk_error(files, path, page):
        plain_storage(files, path, page)
        if page["feed_id"] == 1 and page["page"] in (3, 30):
            raise OSError("the disk is full")

    responses_df = replies(
        spark,
        make_response_rows(1, *[NEW] * 40),
        make_response_rows(2, NEW, END_MARKER_BODY),
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        report = raw_pages.load_raw_pages(
            responses_df, DAY, str(tmp_path), write_with_disk_error
        )
    assert_same_rows(
        report.runs.select(
            "feed_id", "outcome", "refused_page", "file_count", "error_text"
        ),
        [
            (1, "error", 3, 2, "page 3 could not be written: the disk is full"),
            (2, "success", None, 1, None),
        ],
    )
    reported_files = collect_rows(report.runs.select(F.explode(F.split("files", ", "))))
    assert_same_rows(
        reported_files, [(str(path),) for path in tmp_path.glob("feed_id=*/*")]
    )


def test_task_retry_leaves_no_temp_files(spark, tmp_path):
    def write_with_task_failure(files, path, page):
        plain_storage(files, path, page)
        if page["page"] == 5 and not TaskContext.get().attemptNumber():
            raise RuntimeError("the task is lost")

    responses_df = replies(spark, make_response_rows(1, *[NEW] * 9, END_MARKER_BODY))
    report = raw_pages.load_raw_pages(
        responses_df, DAY, str(tmp_path), write_with_task_failure
    )
    assert_same_rows(report.runs.select("outcome", "file_count"), [("success", 9)])
    file_names = sorted(path.name for path in tmp_path.glob("feed_id=1/*"))
    assert file_names == [f"{DAY}_{page}.json" for page in range(1, 10)]


def test_filesystem_errors_are_reported_with_actual_file_counts(spark, tmp_path):
    (tmp_path / "feed_id=1").write_text("a file in the place of the folder")
    (tmp_path / f"feed_id=2/{DAY}_2.json/in the way").mkdir(parents=True)
    responses_df = replies(
        spark,
        *(
            make_response_rows(feed_id, NEW, NEW, END_MARKER_BODY)
            for feed_id in (1, 2, 3)
        ),
    )
    report = raw_pages.load_raw_pages(responses_df, DAY, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(report.path).select("feed_id", "outcome", "file_count"),
        [(1, "error", 0), (2, "error", 1), (3, "success", 2)],
    )
    assert (
        len([path for path in get_file_mtimes(tmp_path) if path.suffix == ".json"]) == 3
    )


def test_downstream_loads_ignore_stale_pages_and_skip_failed_runs(
    spark, raw_dir, tmp_path
):
    avro_dir = str(tmp_path / "avro")
    csv_dir = str(tmp_path / "csv")

    def run_pipeline(*runs):
        raw_pages.load_raw_pages(replies(spark, *runs), DAY, raw_dir)
        landing_df = materialize(read_landing(spark, raw_dir, [DAY]))
        return purchases.load_avro(landing_df, DAY, avro_dir), daily_csv.backfill(
            landing_df, DAY, csv_dir
        )

    (tmp_path / "raw/9").mkdir(parents=True)
    for page in (1, 2, 3):
        (tmp_path / f"raw/9/{DAY}_{page}.json").write_text(json.dumps(OLD))
    run_pipeline(
        *(
            make_response_rows(feed_id, OLD, OLD, OLD, END_MARKER_BODY)
            for feed_id in (1, 2, 3)
        )
    )
    (tmp_path / f"raw/9/{DAY}_2.json").write_text("")
    reports = run_pipeline(
        make_response_rows(1, NEW, END_MARKER_BODY),
        make_response_rows(2, NEW, "<html>"),
        make_response_rows(3, END_MARKER_BODY),
    )

    stores = purchases.avro_table(spark, avro_dir), DailyCsvStore(spark, csv_dir)
    for report, store in zip(reports, stores, strict=True):
        assert_same_rows(report.failed_runs.select("feed_id"), [(2,), (9,)])
        expected = [(1, "New"), *[(2, "Old"), (9, "Old")] * 3]
        assert_same_rows(store.read().select("feed_id", "client"), expected)
    summary_df = raw_pages.summarize_raw_files(spark, raw_dir).filter(
        "NOT surplus AND feed_id < 9"
    )
    assert_same_rows(
        summary_df.select("page", "outcome"), [(1, "success"), (1, "error")]
    )


def test_reloaded_directory_is_summarized_without_listing_files_on_driver(
    spark, raw_dir
):
    for pages in ([OLD, OLD], [NEW]):
        raw_pages.load_raw_pages(
            replies(spark, make_response_rows(1, *pages, END_MARKER_BODY)), DAY, raw_dir
        )
    summary_df = raw_pages.summarize_raw_files(spark, raw_dir)
    assert not [path for path in summary_df.inputFiles() if path.endswith(".json")]
    assert_same_rows(summary_df.select("page", "surplus"), [(1, False), (2, True)])


def test_interrupted_run_is_not_loaded_downstream_until_raw_load_completes(
    spark, raw_dir, tmp_path
):
    def load_and_count_failures() -> int:
        landing_df = materialize(read_landing(spark, raw_dir))
        return purchases.load_avro(landing_df, DAY, str(tmp_path / "avro")).failed_count

    responses_df = replies(spark, make_response_rows(1, NEW, NEW, END_MARKER_BODY))
    with stopping_at(RunReport, "publish"):
        raw_pages.load_raw_pages(responses_df, DAY, raw_dir)
    assert load_and_count_failures() == 1
    raw_pages.load_raw_pages(responses_df, DAY, raw_dir)
    assert load_and_count_failures() == 0
