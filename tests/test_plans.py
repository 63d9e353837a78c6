"""Tests for physical plans at cluster scale, where no table is small enough to broadcast."""

import io
import re
from contextlib import redirect_stdout

import pytest

from tillroll.plans.sales.records import run_sales_totals
from tillroll.queries import dumps, rental, rental_sql, sales
from tillroll.queries.catalogue import discover_queries
from tillroll.session import overridden
from tillroll.sources.landing import read_landing

# Reports that build a single lazy plan. Iterative queries and loads are tested by component.
REPORTS = [
    *discover_queries(rental_sql).values(),
    rental.films_per_category,
    rental.top_rented_actors,
    rental.top_revenue_category,
    rental.films_not_in_inventory,
    rental.films_in_inventory,
    rental.top_children_actors,
    rental.top_actors_per_category,
    rental.actor_revenue_share,
    rental.namesake_actors,
    rental.approx_actor_audience,
    rental.film_performance,
    rental.approx_frequent_films,
    rental.revenue_by_place,
    rental.approx_category_revenue,
    rental.idle_copies,
    rental.overdue_rentals,
    rental.copies_out_per_day,
    rental.rental_integrity_audit,
    rental.payment_reconciliation,
    sales.page_records,
    sales.record_key_union,
    sales.daily_product_revenue,
    sales.new_clients,
    sales.raw_load_manifest,
    sales.page_run_audit,
    sales.api_reply_health,
    sales.missing_load_days,
    sales.page_refetch_changes,
    sales.page_overlap_repeats,
    sales.reload_difference,
    sales.late_purchase_lag,
    sales.top_clients_per_feed,
    sales.top_products_per_month,
    sales.feed_revenue_trend,
    sales.client_cohort_retention,
    sales.approx_price_quantiles,
    dumps.csv_schema_inference,
    dumps.addresses_per_country,
]


def get_query_plan(df) -> str:
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with overridden(df.sparkSession, settings), redirect_stdout(
        io.StringIO()
    ) as stdout:
        df.explain()
    return stdout.getvalue()


def get_scanned_columns(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+):", scan)
        for scan in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize("report", REPORTS)
def test_report_avoids_python_udfs_cross_joins_and_single_partition_bottlenecks(
    spark, odd_dir, report
):
    plan = get_query_plan(report(spark, odd_dir))
    assert not re.search("CartesianProduct|Broadcast|EvalPython|MapInArrow", plan)
    single_partition_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert all(
        "keys=[], functions=[partial_" in node for node in single_partition_inputs
    )
    assert all("description" not in columns for columns in get_scanned_columns(plan))


@pytest.mark.parametrize(
    "report", [rental.top_children_actors, rental_sql.top_children_actors_sql]
)
def test_report_pushes_down_category_filter_and_avoids_global_sort(
    spark, odd_dir, report
):
    plan = get_query_plan(report(spark, odd_dir))
    assert "EqualTo(name,Children)" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_actor_ranking_prunes_rental_scan_to_one_column(spark, odd_dir):
    assert ["inventory_id"] in get_scanned_columns(
        get_query_plan(rental.top_rented_actors(spark, odd_dir))
    )


@pytest.mark.parametrize(
    "report",
    [
        sales.top_clients_per_feed,
        rental.top_actors_per_category,
        dumps.addresses_per_country,
    ],
)
def test_window_group_limit_applies_before_shuffle(spark, odd_dir, report):
    assert re.search(
        "WindowGroupLimit.*Partial", get_query_plan(report(spark, odd_dir))
    )


def test_page_files_are_scanned_once(spark, tmp_path):
    totals_df = run_sales_totals(read_landing(spark, str(tmp_path)))
    assert get_scanned_columns(get_query_plan(totals_df)).count(["content"]) == 0
    assert len(re.findall(r"MapInArrow.*content#", get_query_plan(totals_df))) == 1


def test_valid_record_filter_does_not_reparse_fields(spark, odd_dir):
    assert (
        get_query_plan(sales.page_overlap_repeats(spark, odd_dir)).count(
            "schemaOfVariant"
        )
        == 4
    )
