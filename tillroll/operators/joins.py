"""Joins that handle skewed keys."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.scratch import cached
from tillroll.session import get_shuffle_partitions

NUM_SALTS = 4


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to a ``lookup`` with few rows per key.

    Adaptive query execution (AQE) splits a hot key only if both sides are shuffled for the
    join itself. Use this when the lookup was just aggregated by the join key, which prevents
    that. The salt, a hash of the ``spread_by`` columns, splits each key into a few buckets and
    forces a shuffle on both sides, so AQE can further split any that are still large.
    """
    salt = F.pmod(F.hash(*spread_by), F.lit(NUM_SALTS))
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    return (
        rows.withColumn("_salt", salt)
        .join(lookup.withColumn("_salt", all_salts), [*on, "_salt"], how)
        .drop("_salt")
    )


@contextmanager
def repeated_join(
    rows: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    min_hot_rows: int = 100_000,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins a lookup to the materialized ``rows``, for use in a loop.

    ``rows`` is repartitioned, sorted and cached once, so each call shuffles only its lookup.
    Keys whose row count exceeds both the average partition size and ``min_hot_rows`` are
    salted across all partitions. There are fewer such keys than partitions, and only their
    lookup rows are replicated.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    key_hash = F.xxhash64(*on)
    skew_threshold = max(rows.count() / num_partitions, min_hot_rows)
    hot_keys = dict(
        rows.groupBy(key_hash).count().filter(F.col("count") > skew_threshold).collect()
    )
    num_salts = F.when(key_hash.isin(list(hot_keys)), num_partitions).otherwise(1)
    salt = {"_salt": F.pmod(F.hash(*spread_by), num_salts)} if hot_keys else {}
    all_salts = (
        {"_salt": F.explode(F.sequence(F.lit(0), num_salts - 1))} if hot_keys else {}
    )
    join_keys = [*on, *salt]
    partitioned_df = (
        rows.withColumns(salt)
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
    )
    with cached(partitioned_df):
        yield lambda lookup: partitioned_df.join(
            lookup.withColumns(all_salts).hint("merge"), join_keys
        ).drop("_salt")


def sum_by(
    rows: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum each column in ``measures`` per group, preserving the column names."""
    return rows.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
