"""Approximate daily and weekly distinct client counts from daily HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.arguments import require_directory
from tillroll.sinks.keyed import KeyedTable


def client_sketch_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that holds one HyperLogLog sketch of clients per request date."""
    return KeyedTable(spark, path, "request_date date, sketch binary", ["request_date"])


def store_client_sketches(
    archive: DataFrame, table_dir: str | None, sketch_bits: int = 14
) -> None:
    """Upsert a sketch for each request date in ``archive``, leaving other dates unchanged.

    With 14 bits a sketch takes at most 16 KiB and has a standard error of about 0.8%.
    """
    table = client_sketch_table(
        archive.sparkSession, require_directory("table_dir", table_dir)
    )
    # Sketches ignore empty strings, so add a prefix to count an empty client name too.
    prefixed_client = F.concat(F.lit("="), "client")
    sketches = archive.groupBy("request_date").agg(
        F.hll_sketch_agg(prefixed_client, sketch_bits).alias("sketch")
    )
    table.upsert(len(table.steps()), sketches)


def estimate_rolling_clients(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct clients for each stored date and the ``window_days`` days ending on it."""
    current_day_sketch = F.when(F.col("age") == 0, F.col("sketch"))
    return (
        sketches.withColumn("age", F.explode(F.lit(list(range(window_days)))))
        .groupBy(F.date_add("request_date", "age").alias("request_date"))
        .agg(
            F.max(F.hll_sketch_estimate(current_day_sketch)).alias("day_clients"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_clients"),
        )
        .filter(F.isnotnull("day_clients"))
    )
