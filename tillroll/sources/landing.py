"""Read the landing zone, which holds one file per raw page: ``feed_id=7/2022-08-09_12.json``.

The raw load also records there which runs it has started writing, and the outcome of each.

Pages are listed and read on the executors. Spark's file sources would keep an entry for every
file on the driver, launch a task for every few files, and skip empty files.
"""

from collections.abc import Iterator, Sequence
from datetime import date
from math import ceil

from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.arguments import normalize_dates
from tillroll.functions.json_text import END, ERROR
from tillroll.operators.joins import salted_join
from tillroll.operators.paging import MISSING, RUN, filter_by_request_dates
from tillroll.operators.ranking import latest_per_key
from tillroll.scratch import materialize
from tillroll.session import use_batched_file_listing, get_shuffle_partitions
from tillroll.storage import Folder, for_each_row

BEGUN_LOADS, REPORTS = "_begun", "_reports"
# Stop kind for a page that was accepted but not written to the landing zone.
UNWRITTEN = "unwritten"

_LOAD_SCHEMA = (
    "feed_id bigint, request_date date, outcome string, file_count int, stop_kind string, "
    "load_id bigint"
)
_FILE_NAME_PATTERN = r"/(\d{4}-\d{2}-\d{2})_(\d+)(?:_(-?\d+))?\.json\z"
_FEED_FOLDER_PATTERN = r"/(?:feed_id=)?(-?\d+)/[^/]+\z"
_BYTES_PER_TASK = 32 << 20
_OPEN_COST_IN_BYTES = 8 << 10


def feed_folder() -> Column:
    """Return the name of the folder that holds the pages for a row's ``feed_id``."""
    return F.concat(F.lit("feed_id="), F.col("feed_id").cast("string"))


def page_file_name(
    request_date: Column, page: Column, fetch_id: Column | None = None
) -> Column:
    """Return ``DATE_PAGE.json``, or ``DATE_PAGE_FETCH.json`` to keep multiple fetches of a page."""
    parts = [request_date, page] if fetch_id is None else [request_date, page, fetch_id]
    return F.concat(F.concat_ws("_", *parts), F.lit(".json"))


def read_landing(
    spark: SparkSession, folder: str, dates: Sequence[date | str] | None = None
) -> DataFrame:
    """Read the current pages for ``dates`` (default: all) as API responses usable by any load.

    A run written by the raw load ends at the same page and in the same way as its latest load.
    Files beyond that page are ignored, and an interrupted or in-progress run ends in an
    unreadable response. Empty files are also treated as unreadable responses.
    """
    loads = read_latest_raw_loads(spark, folder, dates)
    stop_kind = F.col("stop_kind")
    pages = _read_page_bodies(_list_page_files(spark, folder, dates), folder)
    current_pages = (
        with_surplus_flag(pages, loads).filter("NOT surplus").select(*pages.columns)
    )
    terminal_responses = loads.filter(stop_kind != MISSING).select(
        F.lit(0).alias("fetch_id"),
        *RUN,
        (F.col("file_count") + 1).alias("page"),
        F.when(stop_kind == END, '{"message": "end"}')
        .when(stop_kind == ERROR, "{}")
        .alias("body"),
    )
    return current_pages.unionByName(terminal_responses, allowMissingColumns=True)


def read_page_files(
    spark: SparkSession, folder: str, dates: Sequence[date | str] | None = None
) -> DataFrame:
    """Return one response per non-empty page file, including stale files.

    Feed, date and page are parsed from the path, and files for other dates are not opened. Feed
    folders are named ``feed_id=7`` or ``7``; files outside such a folder belong to feed 0.
    """
    return _read_page_bodies(
        _list_page_files(spark, folder, dates).filter("size > 0"), folder
    )


def read_latest_raw_loads(
    spark: SparkSession, folder: str, dates: Sequence[date | str] | None = None
) -> DataFrame:
    """Return each run's latest ``outcome`` (null if unfinished), ``file_count`` and ``stop_kind``."""
    log_dirs = [
        f"{folder}/{n}"
        for n in (BEGUN_LOADS, REPORTS)
        if Folder(spark, folder).exists(n)
    ]
    with use_batched_file_listing(spark):
        loads = spark.read.schema(_LOAD_SCHEMA).parquet(
            *(f"{path}/*" for path in log_dirs)
        )
    loads = (
        loads
        if dates is None
        else filter_by_request_dates(loads, normalize_dates(dates))
    )
    return latest_per_key(loads, RUN, ["load_id", "outcome"]).drop("load_id")


def with_surplus_flag(pages: DataFrame, loads: DataFrame) -> DataFrame:
    """Join each page file to its latest load and flag leftovers of earlier loads as ``surplus``."""
    is_surplus = F.coalesce(F.col("page") > F.col("file_count"), F.lit(False))
    return salted_join(pages, loads, RUN, ["page"], "left").withColumn(
        "surplus", is_surplus
    )


def _list_page_files(
    spark: SparkSession, folder: str, dates: Sequence[date | str] | None
) -> DataFrame:
    """Snapshot the page file listing: response metadata, ``path`` and ``size``, without bodies."""

    def extract_name_part(index: int) -> Column:
        return F.regexp_extract("path", _FILE_NAME_PATTERN, index)

    days = None if dates is None else normalize_dates(dates)
    feed_id = F.regexp_extract("path", _FEED_FOLDER_PATTERN, 1)
    fetched_at = F.when(
        F.col("size") > 0, F.timestamp_millis(F.expr("mtime_ns div 1000000"))
    )
    pages = _list_files(spark, folder).select(
        F.coalesce(extract_name_part(3).try_cast("bigint"), F.lit(0)).alias("fetch_id"),
        F.coalesce(feed_id.try_cast("bigint"), F.lit(0)).alias("feed_id"),
        extract_name_part(1).try_cast("date").alias("request_date"),
        extract_name_part(2).try_cast("int").alias("page"),
        fetched_at.cast("timestamp_ntz").alias("fetched_at"),
        "path",
        "size",
    )
    pages = pages.filter("request_date IS NOT NULL AND page >= 1")
    return materialize(pages if days is None else filter_by_request_dates(pages, days))


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path``, ``size`` and ``mtime_ns`` of all non-hidden files under ``folder``."""

    def list_folders(files: FileSystem, root: str, _: dict) -> Iterator[dict]:
        yield {"path": root}
        for entry in files.get_file_info(FileSelector(root)):
            if entry.type == FileType.Directory and not _is_hidden(entry.base_name):
                yield {"path": entry.path}

    def scan_folder(files: FileSystem, root: str, row: dict) -> Iterator[dict]:
        for entry in files.get_file_info(
            FileSelector(row["path"], recursive=row["path"] != root)
        ):
            if entry.is_file and not any(
                map(_is_hidden, entry.path[len(root) :].split("/"))
            ):
                yield {
                    "path": entry.path,
                    "size": entry.size,
                    "mtime_ns": entry.mtime_ns,
                }

    if not Folder(spark, folder).exists():
        raise FileNotFoundError(f"there is no folder of pages at {folder}")
    folders = for_each_row(
        spark.range(1, numPartitions=1), folder, list_folders, "path string"
    )
    repartitioned = folders.repartition(get_shuffle_partitions(spark), "path")
    return for_each_row(
        repartitioned, folder, scan_folder, "path string, size bigint, mtime_ns bigint"
    )


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def _read_page_bodies(pages: DataFrame, folder: str) -> DataFrame:
    """Read the listed ``pages``, repartitioning by file path to avoid skew from large feeds."""

    def read_page(files: FileSystem, _: str, page: dict) -> Iterator[dict]:
        with files.open_input_file(page["path"]) as file:
            yield page | {"content": file.read()}

    cost = pages.agg(F.sum(F.col("size") + _OPEN_COST_IN_BYTES)).first()[0] or 0
    num_tasks = max(
        pages.sparkSession.sparkContext.defaultParallelism, ceil(cost / _BYTES_PER_TASK)
    )
    schema = pages.drop("path", "size").withColumn("content", F.lit(b"")).schema
    content_df = for_each_row(
        pages.repartition(num_tasks, "path"), folder, read_page, schema
    )
    return content_df.withColumn("body", F.col("content").cast("string")).drop(
        "content"
    )
