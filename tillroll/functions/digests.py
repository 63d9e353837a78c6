"""Checksums for detecting batches of rows that have already been processed."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rows_digest(*columns: str) -> Column:
    """Aggregate all rows into an order-independent, 32-character hex digest."""
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20,0)")
    return F.md5(F.concat_ws(" ", F.count("*"), F.sum(row_hash)))
