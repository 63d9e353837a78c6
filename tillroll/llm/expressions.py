"""Small column expressions shared by the operators."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    """Replace null ``text`` with an empty string."""
    return F.coalesce(text, F.lit(""))


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame that executors can evaluate without a Python worker."""
    parsed = F.from_json(F.lit(json.dumps(list(records))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
