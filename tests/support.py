"""Helpers for building test tables and comparing results."""

import json
import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import TABLE_SCHEMAS

DAY = date(2022, 8, 9)
NEXT_DAY = date(2022, 8, 10)
END_MARKER_BODY = '{"message": "no more pages"}'

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(7,2)": pa.decimal128(7, 2),
}


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows, filling missing trailing columns with nulls."""
    types = {
        name: _ARROW_TYPES[dtype]
        for name, dtype in map(str.split, re.split(r",\s", schema))
    }
    records = [dict(zip(types, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(types))


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_table(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(TABLE_SCHEMAS[name], rows), path)


def write_tables(directory: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(directory / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)


def make_purchase(
    client: object = "Ann", price: object = 10, **overrides: object
) -> dict:
    record = {
        "client": client,
        "purchase_date": str(DAY),
        "product": "Lamp",
        "price": price,
    }
    return record | overrides


def make_response_rows(
    feed_id: int, *bodies: object, day: date = DAY, first_id: int = 0
) -> list[tuple]:
    """Build API response rows from page 1. Lists are serialized as JSON; ``...`` skips a page."""
    first_id += (day.day * 100 + feed_id) * 1000
    return [
        (
            first_id + page,
            feed_id,
            day,
            page,
            datetime(2022, 8, 20) + timedelta(seconds=first_id + page),
            json.dumps(body) if isinstance(body, list) else body,
        )
        for page, body in enumerate(bodies, start=1)
        if body is not ...
    ]


def replies(spark: SparkSession, *runs: list[tuple]) -> DataFrame:
    return make_df(spark, "api_replies", [row for run in runs for row in run])


class CollectedRows(list):
    """A DataFrame collected as a list of tuples, with its column names in ``columns``."""

    def __init__(self, rows: DataFrame):
        super().__init__(collect_rows(rows))
        self.columns = rows.columns


def collect_rows(rows: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in rows.select(*(columns or "*")).collect()]


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every non-hidden file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in directory.rglob("*")
        if path.is_file()
        and not any(part[0] in "._" for part in path.relative_to(directory).parts)
    }


@contextmanager
def stopping_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Inject a failure on the ``call``-th call to ``owner.name`` and assert the block raises it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of Spark jobs started in the block."""
    sc = spark.sparkContext
    group_id = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(
    actual: DataFrame | CollectedRows, data_dir: str, sql: str
) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual.columns == list(expected.columns)
        assert_same_rows(actual, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match as multisets, within a small floating-point tolerance."""
    actual = _sort_rows(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        rows_match = len(got) == len(wanted) and all(map(_values_match, got, wanted))
        assert rows_match, f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            f"{value + 0:.6g}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)
