"""Parsing and deduplication of the data lines in a CSV table dump."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.csv_text import csv_fields, strict_integer
from tillroll.functions.evaluation import evaluate_once
from tillroll.operators.ranking import latest_per_key

LINE_KEY = ["file_name", "line_no"]


def parse_data_lines(
    csv_lines: DataFrame, table: str, columns: Sequence[str]
) -> DataFrame:
    """Parse the leading fields of a table's lines into string columns, skipping headers."""
    return (
        csv_lines.filter((F.col("table_name") == table) & (F.col("line_no") > 1))
        .withColumn("fields", evaluate_once(csv_fields(F.col("line_text"))))
        .select(
            *LINE_KEY,
            "line_text",
            F.size("fields").alias("field_count"),
            *(F.get("fields", index).alias(name) for index, name in enumerate(columns)),
        )
    )


def parse_complete_lines(
    csv_lines: DataFrame, table: str, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of :func:`parse_data_lines` whose field count matches the table's header."""
    headers = csv_lines.filter((F.col("table_name") == table) & (F.col("line_no") == 1))
    expected_count = headers.agg(F.max(F.size(csv_fields(F.col("line_text"))))).scalar()
    return parse_data_lines(csv_lines, table, columns).filter(
        F.col("field_count") == expected_count
    )


def get_latest_line_per_id(lines: DataFrame, key: str) -> DataFrame:
    """Return the fields of the last :func:`parse_data_lines` row for each integer ``key``."""
    keyed = lines.withColumn(key, strict_integer(F.col(key))).filter(F.isnotnull(key))
    return latest_per_key(keyed.drop("line_text", "field_count"), [key], LINE_KEY).drop(
        *LINE_KEY
    )
