"""Daily pipeline: fetch from the sales API once and load the raw, Avro and CSV stores."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.arguments import require_directory
from tillroll.jobs.daily_csv import backfill
from tillroll.jobs.fetching import fetched_pages_table, fetch_and_store_pages
from tillroll.jobs.purchases import avro_table, load_avro
from tillroll.jobs.raw_pages import load_raw_pages
from tillroll.jobs.run_reports import RunReport
from tillroll.operators.joins import sum_by
from tillroll.operators.paging import (
    PAGE,
    RUN,
    collect_request_dates,
    get_run_stops_for_dates,
)
from tillroll.scratch import materialize
from tillroll.sinks.daily_csv import DailyCsvStore
from tillroll.sources.landing import (
    read_latest_raw_loads,
    read_page_files,
    with_surplus_flag,
)
from tillroll.sources.paged_api import ApiService

# Maps each store's subdirectory to its loader.
_LOADERS = {"raw": load_raw_pages, "avro": load_avro, "csv": backfill}


def fetch_and_load(
    service: ApiService,
    credential: str | None,
    out_dir: str | None,
    retries: int = 3,
    delay_seconds: float = 30,
) -> dict[str, RunReport]:
    """Fetch the runs of ``service`` into ``out_dir/fetched`` and load them into each store.

    All stores load the same responses, even if the source data changes in the meantime.
    Returns one report per store, keyed by its subdirectory: ``raw``, ``avro`` and ``csv``.
    """
    out_dir = require_directory("out_dir", out_dir)
    replies = fetch_and_store_pages(
        service, credential, f"{out_dir}/fetched", retries, delay_seconds
    )
    days = collect_request_dates(replies)
    stops = materialize(get_run_stops_for_dates(replies, days))
    return {
        store: loader(replies, days, f"{out_dir}/{store}", stops=stops)
        for store, loader in _LOADERS.items()
    }


def stored_record_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return each fetched run's latest ``outcome`` and its record count in each store.

    The raw store holds every element, the CSV store every object, and the Avro store only
    complete runs with no validation errors.
    """
    raw_dir = f"{out_dir}/raw"
    fetched_pages = fetched_pages_table(spark, f"{out_dir}/fetched").read()
    latest_outcome = F.max_by("outcome", F.struct("fetch_id", "page")).alias("outcome")
    raw_counts = read_page_files(spark, raw_dir).select(
        *PAGE, F.json_array_length("body").alias("raw_records")
    )
    counts = [
        with_surplus_flag(raw_counts, read_latest_raw_loads(spark, raw_dir)).filter(
            "NOT surplus"
        ),
        avro_table(spark, f"{out_dir}/avro")
        .read()
        .select(*RUN, F.lit(1).alias("avro_records")),
        DailyCsvStore(spark, f"{out_dir}/csv").stored_runs().toDF(*RUN, "csv_records"),
    ]
    count_cols = [f"{store}_records" for store in _LOADERS]
    all_counts = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), counts
    )
    runs = fetched_pages.groupBy(*RUN).agg(latest_outcome)
    return runs.join(sum_by(all_counts, RUN, count_cols), RUN, "left").fillna(
        0, count_cols
    )
