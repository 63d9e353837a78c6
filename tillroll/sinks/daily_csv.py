"""CSV store for purchases, partitioned by request date as ``year=YYYY/month=MM/day=DD``.

All feeds share each day's files, since also partitioning by feed would create too many small
files. Every file starts with that day's header: ``feed_id``, followed by the day's record keys
in first-seen order. Values are stored as unvalidated strings.

Column names match the record keys. Keys that are empty or could collide with a reserved column
name are escaped with an extra leading underscore, which is stripped on read.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import date
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.csv_text import format_csv_line
from tillroll.functions.dates import (
    DATE_PARTITION_COLUMNS,
    date_to_partition_values,
    date_from_partition_values,
)
from tillroll.functions.json_text import string_array_literal
from tillroll.operators.paging import RUN
from tillroll.schemas import PURCHASE_FIELDS
from tillroll.scratch import cached, materialize
from tillroll.session import get_shuffle_partitions
from tillroll.sinks.partitioned import PartitionedTable
from tillroll.sources.csv_folder import CSV_DIALECT
from tillroll.storage import Folder

# Set the line separator explicitly so a carriage return in a value is not read as a line ending.
_CSV_OPTIONS = CSV_DIALECT | {"lineSep": "\n"}
_PARTITION_SCHEMA = ", ".join(f"{name} string" for name in DATE_PARTITION_COLUMNS)
_RESERVED_COLUMN_PATTERN = f"_*(?:feed_id|{'|'.join(DATE_PARTITION_COLUMNS)}|)"
_ROWS_PER_FILE = 2_000_000


class DailyCsvStore:
    """Reader and writer for the CSV store at ``path``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._columns = PartitionedTable(
            spark, path, _PARTITION_SCHEMA, DATE_PARTITION_COLUMNS, "csv", _CSV_OPTIONS
        )
        # The schema varies by day, so writing several days in one job needs preformatted lines.
        self._lines = replace(
            self._columns,
            format="text",
            options={"maxRecordsPerFile": "0"},
            layout=_to_csv_lines,
            extension="csv",
        )

    def read(
        self, days: Iterable[date] | None = None, extra: bool = False
    ) -> DataFrame:
        """Read ``feed_id``, the zero-padded partition values and the Purchase fields as strings.

        If ``extra`` is true, add an ``extra_fields`` map with the non-null values of all other keys.
        """

        def build_purchase_columns(keys: Sequence[str]) -> list[Column]:
            column_by_key = {key: f"c{index}" for index, key in enumerate(keys)}
            columns = [
                F.expr(column_by_key.get(name, "string(NULL)")).alias(name)
                for name in PURCHASE_FIELDS
            ]
            if extra:
                extra_columns = {
                    key: column
                    for key, column in column_by_key.items()
                    if key not in PURCHASE_FIELDS
                }
                columns.append(
                    _drop_null_values(_as_map(extra_columns)).alias("extra_fields")
                )
            return columns

        return self._scan(days, build_purchase_columns, whole_rows=extra)

    def read_fields(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the feed, request date and a ``fields`` map of all the day's keys in header order."""

        def build_fields_map(keys: Sequence[str]) -> list[Column]:
            return [
                _as_map({key: f"c{index}" for index, key in enumerate(keys)}).alias(
                    "fields"
                )
            ]

        df = self._scan(days, build_fields_map, whole_rows=True)
        return df.select(
            "feed_id", date_from_partition_values().alias("request_date"), "fields"
        )

    def stored_runs(self, days: Iterable[date] | None = None) -> DataFrame:
        """Return the feed, request date and ``record_count`` of each run with stored records."""
        run_counts = self.read(days).groupBy("feed_id", *DATE_PARTITION_COLUMNS).count()
        return run_counts.select("feed_id", date_from_partition_values(), "count").toDF(
            *RUN, "record_count"
        )

    def import_purchases(self, purchases: DataFrame) -> None:
        """Import rows with the purchase archive schema, overwriting their date partitions."""
        self._lines.recover()
        self._columns.replace(
            _with_date_partitions(purchases.select(*RUN, *PURCHASE_FIELDS))
        )

    def replace_runs(
        self, records: DataFrame, runs: DataFrame, days: Sequence[date]
    ) -> None:
        """Overwrite ``runs`` with ``records``, in the format returned by ``parse_raw_records``.

        Other feeds' rows for ``days`` are preserved, along with every column they populate.
        """
        self.recover()
        retained_records = (
            self.read_fields(days)
            .withColumns(
                {"page": F.lit(0), "record_no": F.monotonically_increasing_id() % 2**31}
            )
            .join(runs, RUN, "left_anti")
            .withColumn("fields", _drop_null_values(F.col("fields")))
        )
        with cached(records):
            self._lines.rewrite(
                records.unionByName(retained_records), self._partitions(days)
            )

    def is_half_written(self) -> bool:
        """Return whether a :meth:`replace_runs` commit is in progress or was interrupted."""
        return bool(self._lines.unfinished_rewrites())

    def recover(self) -> None:
        """Complete the partition rewrites left by an interrupted :meth:`replace_runs`."""
        self._lines.recover()

    def _scan(
        self,
        days: Iterable[date] | None,
        projection: Callable[[Sequence[str]], list[Column]],
        whole_rows: bool,
    ) -> DataFrame:
        """Read ``days`` as positional columns ``c0``, ``c1``, ... and select ``projection(keys)``.

        Unless ``whole_rows`` is true, columns after the last Purchase field are pruned. Days
        with the same remaining header share a scan.
        """
        spark = self._columns.spark
        root = self._columns.path
        headers = self._headers(days)
        max_key_count = max(map(len, headers.values()), default=0)
        options = {**_CSV_OPTIONS, "basePath": root, "maxColumns": max_key_count + 2}
        paths_by_keys = defaultdict(list)
        for path, keys in headers.items():
            end_indices = (
                keys.index(name) + 1 for name in PURCHASE_FIELDS if name in keys
            )
            paths_by_keys[
                keys if whole_rows else keys[: max(end_indices, default=0)]
            ].append(path)

        def read_partitions(keys: Sequence[str], paths: list[str]) -> DataFrame:
            column_defs = [f"c{index} string" for index in range(len(keys))]
            reader = spark.read.schema(
                ", ".join(["feed_id bigint", *column_defs, _PARTITION_SCHEMA])
            )
            df = reader.options(**options).csv(paths) if paths else reader.parquet()
            return df.select("feed_id", *DATE_PARTITION_COLUMNS, *projection(keys))

        return reduce(
            DataFrame.union,
            starmap(read_partitions, (paths_by_keys or {(): []}).items()),
        )

    def _headers(self, days: Iterable[date] | None) -> dict[str, tuple[str, ...]]:
        """Map partition paths to header keys. Reads one line per day and triggers no Spark job."""
        store = Folder(self._columns.spark, self._columns.path)
        headers = {}
        for partition in self._columns.partitions(
            None if days is None else self._partitions(days)
        ):
            if file := self._columns.any_file(partition):
                with store.lines(file) as lines:
                    header = next(csv.reader(lines), [])
                keys = (
                    name[1:] if re.fullmatch(_RESERVED_COLUMN_PATTERN, name) else name
                    for name in header[1:]
                )
                headers[f"{store.path}/{partition}"] = tuple(keys)
        return headers

    def _partitions(self, days: Iterable[date]) -> list[str]:
        return [self._columns.partition(*day.isoformat().split("-")) for day in days]


def _as_map(column_by_key: dict[str, str]) -> Column:
    values = F.expr(f"array({', '.join(column_by_key.values())})").cast("array<string>")
    return F.map_from_arrays(string_array_literal(column_by_key), values)


def _drop_null_values(fields: Column) -> Column:
    return F.map_filter(fields, lambda _, value: value.isNotNull())


def _with_date_partitions(df: DataFrame) -> DataFrame:
    return df.withColumns(date_to_partition_values(F.col("request_date"))).drop(
        "request_date"
    )


def _to_csv_lines(records: DataFrame) -> DataFrame:
    """Format records as CSV lines. Each of a day's files goes to a separate task, header first."""
    num_partitions = get_shuffle_partitions(records.sparkSession)
    sort_columns = ["feed_id", "page", "record_no"]
    daily_layouts = materialize(_compute_daily_layouts(records, num_partitions))
    escaped_keys = F.transform(
        "keys",
        lambda key: F.regexp_replace(key, rf"\A(?={_RESERVED_COLUMN_PATTERN}\z)", "_"),
    )
    aligned_fields = F.map_zip_with(
        F.map_from_arrays("keys", "keys"), "fields", lambda k, _, value: value
    )
    is_aligned = F.map_keys("fields") == F.col("keys")
    values = F.map_values(F.when(is_aligned, F.col("fields")).otherwise(aligned_fields))
    headers = daily_layouts.select(
        "request_date",
        F.explode(F.sequence(F.lit(0), F.col("files") - 1)).alias("file"),
        format_csv_line(F.array_prepend(escaped_keys, "feed_id")).alias("line"),
    )
    lines = records.join(daily_layouts, "request_date").select(
        *("request_date", *sort_columns),
        F.pmod(F.hash(*sort_columns), "files").alias("file"),
        format_csv_line(F.array_prepend(values, F.col("feed_id").cast("string"))).alias(
            "line"
        ),
    )
    partition_id = (F.unix_date("request_date") + F.col("file")).cast("int")
    partitioned_lines = lines.unionByName(
        headers, allowMissingColumns=True
    ).repartitionById(num_partitions, partition_id)
    sorted_lines = _with_date_partitions(partitioned_lines).sortWithinPartitions(
        *DATE_PARTITION_COLUMNS, *sort_columns
    )
    return sorted_lines.select("line", *DATE_PARTITION_COLUMNS)


def _compute_daily_layouts(records: DataFrame, max_files: int) -> DataFrame:
    """Compute each day's header ``keys`` in first-seen order and its number of output ``files``."""
    record_order = F.shiftleft(F.col("page").cast("bigint"), 32) + F.col("record_no")
    sortable_key = F.when(F.isnotnull("key"), F.struct("first_seen", "key"))
    file_count = F.least(F.ceil(F.sum("rows") / _ROWS_PER_FILE), F.lit(max_files))
    return (
        records.groupBy(*RUN, F.map_keys("fields").alias("keys"))
        .agg(F.min(record_order).alias("place"), F.count("*").alias("rows"))
        .select(
            *RUN, "place", "rows", F.posexplode_outer("keys").alias("position", "key")
        )
        .groupBy("request_date", "key")
        .agg(
            F.min(F.struct("feed_id", "place", "position")).alias("first_seen"),
            F.expr("sum(if(position > 0, 0, rows))").alias("rows"),
        )
        .groupBy("request_date")
        .agg(
            F.sort_array(F.collect_list(sortable_key))["key"].alias("keys"),
            file_count.alias("files"),
        )
    )
