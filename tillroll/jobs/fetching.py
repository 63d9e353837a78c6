"""Fetch runs from the sales API into a table of pages for downstream load jobs."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.arguments import require_directory
from tillroll.operators.paging import RUN
from tillroll.sinks.partitioned import PartitionedTable
from tillroll.sources.paged_api import FETCHED_SCHEMA, KEPT, ApiService, fetch_pages


def fetched_pages_table(spark: SparkSession, out_dir: str) -> PartitionedTable:
    """Return the table of each page's final response. Later jobs have a higher ``fetch_id``."""
    return PartitionedTable(
        spark, out_dir, f"fetch_id bigint, {FETCHED_SCHEMA}", ["fetch_id"]
    )


def fetch_and_store_pages(
    service: ApiService,
    credential: str | None,
    out_dir: str | None,
    retries: int = 3,
    delay_seconds: float = 30,
) -> DataFrame:
    """Fetch the pages of every run of ``service``, append them to ``out_dir`` and return them.

    Pages accepted before a run failed are also stored.
    """
    out_dir = require_directory("out_dir", out_dir)
    pages = fetch_pages(service, credential, retries, delay_seconds)
    table = fetched_pages_table(pages.sparkSession, out_dir)
    partition = table.partition(time.time_ns())
    pages.write.parquet(f"{table.path}/{partition}")
    return table.read([partition])


def fetch_runs(
    service: ApiService,
    credential: str | None,
    out_dir: str | None,
    retries: int = 3,
    delay_seconds: float = 30,
) -> DataFrame:
    """Call :func:`fetch_and_store_pages` and return one summary row per run."""
    is_kept = F.col("outcome") == KEPT
    return (
        fetch_and_store_pages(service, credential, out_dir, retries, delay_seconds)
        .groupBy(*RUN)
        .agg(
            F.max_by("outcome", "page").alias("outcome"),
            F.sum("requests").cast("int").alias("requests"),
            F.count_if(is_kept).cast("int").alias("pages_kept"),
            F.sum(F.when(is_kept, F.json_array_length("body")).otherwise(0)).alias(
                "record_count"
            ),
        )
    )
