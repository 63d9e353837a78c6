"""Streaming rental jobs. Late rentals are counted by event time (``rental_date``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import floor_timestamp, timestamp_ntz_literal, week_start
from tillroll.operators.intervals import merge_intervals
from tillroll.operators.ranking import build_ranking_order, top_k_per_group
from tillroll.plans.rental.rollups import get_actor_names, rentals_per_film
from tillroll.scratch import materialize
from tillroll.sinks.keyed import TOMBSTONE_COLUMN, KeyedTable
from tillroll.streaming.runner import for_each_batch

_COUNTS_SCHEMA = "week_start date, actor_name string, rental_count bigint"
_RANKING_SCHEMA = "week_start date, place int, actor_name string, rental_count bigint"
_VISITS_SCHEMA = "customer_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, rentals bigint"


def ranking_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each week's top actor names by rental count."""
    return KeyedTable(
        spark, path, _RANKING_SCHEMA, ["week_start", "place"], snapshot_every=1
    )


def visit_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of customer visits, with their first and last rental timestamps."""
    return KeyedTable(spark, path, _VISITS_SCHEMA, ["customer_id", "visit_start"])


def track_top_actors(
    rentals: DataFrame,
    inventory: DataFrame,
    film_actor: DataFrame,
    actor: DataFrame,
    table_dir: str,
    trigger_interval: str | None = None,
    k: int = 10,
) -> StreamingQuery:
    """Start a query that maintains :func:`ranking_table`. Only ``rentals`` is a stream.

    Counts are stored for all actor names. Each micro-batch increments them and re-ranks the
    affected weeks.
    """
    spark = rentals.sparkSession
    top_actors_table = ranking_table(spark, table_dir)
    counts_table = KeyedTable(
        spark, f"{table_dir}/_counts", _COUNTS_SCHEMA, ["week_start", "actor_name"]
    )
    film_actor_names = materialize(
        film_actor.join(get_actor_names(actor), "actor_id").select(
            "film_id", "actor_name"
        )
    )

    def update_rankings(batch_df: DataFrame, batch_id: int) -> None:
        affected_weeks = [
            row.week_start for row in batch_df.select("week_start").distinct().collect()
        ]
        week_filter = F.col("week_start").isin(affected_weeks)
        film_rentals = rentals_per_film(batch_df, inventory, by=["week_start"])
        actor_rentals = film_rentals.join(
            film_actor_names, "film_id"
        ).withColumnRenamed("rentals", "rental_count")
        counts_table.add(batch_id, actor_rentals, week_filter)
        sort_order = build_ranking_order("rental_count", "actor_name")
        top_actors_table.upsert(
            batch_id,
            top_k_per_group(
                counts_table.read(week_filter), ["week_start"], sort_order, k
            ),
        )

    valid_rentals = rentals.filter(F.isnotnull("rental_date")).select(
        "inventory_id", week_start(F.col("rental_date")).alias("week_start")
    )
    return for_each_batch(valid_rentals, update_rankings, table_dir, trigger_interval)


def track_visits(
    rentals: DataFrame,
    table_dir: str,
    trigger_interval: str | None = None,
    gap_minutes: int = 30,
) -> StreamingQuery:
    """Start a query that sessionizes rentals into :func:`visit_table`.

    A gap of more than ``gap_minutes`` ends a visit. Each micro-batch is merged with its
    customers' stored visits near its time range, so a late rental can extend a visit or merge two.
    """
    table = visit_table(rentals.sparkSession, table_dir)
    session_gap = F.make_dt_interval(mins=F.lit(gap_minutes))

    def upsert_visits(batch_df: DataFrame, batch_id: int) -> None:
        min_start, max_start = batch_df.agg(F.min("start"), F.max("start")).first()
        if min_start is None:
            return
        time_filter = (
            F.col("visit_end") >= timestamp_ntz_literal(str(min_start)) - session_gap
        ) & (
            F.col("visit_start") <= timestamp_ntz_literal(str(max_start)) + session_gap
        )
        customer_ids = batch_df.select("customer_id").distinct()
        stored_visits = table.read(time_filter).join(
            customer_ids, "customer_id", "left_semi"
        )
        time_bucket = floor_timestamp(F.col("start"), gap_minutes)
        merged_visits = merge_intervals(
            batch_df.union(stored_visits), ["customer_id"], session_gap, time_bucket
        )
        table.upsert(
            batch_id,
            _diff_visits(stored_visits, merged_visits.toDF(*stored_visits.columns)),
        )

    rental_intervals = rentals.filter(
        "customer_id IS NOT NULL AND rental_date IS NOT NULL"
    ).selectExpr(
        "customer_id", "rental_date AS start", "rental_date AS end", "1 AS weight"
    )
    return for_each_batch(rental_intervals, upsert_visits, table_dir, trigger_interval)


def _diff_visits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return new and updated visits, plus tombstones for visits merged into another."""
    rental_count = F.col("rentals")
    return (
        after.withColumn("growth", rental_count)
        .union(before.withColumn("growth", -rental_count))
        .groupBy("customer_id", "visit_start")
        .agg(
            F.max("visit_end").alias("visit_end"),
            F.max(rental_count).alias("rentals"),
            F.sum("growth").alias("growth"),
        )
        .filter("growth != 0")
        .withColumn(TOMBSTONE_COLUMN, F.col("growth") < 0)
    )
