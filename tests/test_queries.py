"""End-to-end query tests against reference SQL, using sample and small edge-case tables."""

import json
from functools import partial

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    query_duckdb,
    write_tables,
)
from tillroll.jobs import expected_sql as jobs_sql
from tillroll.operators import networks
from tillroll.operators.overlap import grouped_overlaps
from tillroll.plans.dumps import expected_sql as dumps_sql
from tillroll.plans.rental import expected_sql as rentals_sql
from tillroll.plans.rental import films
from tillroll.plans.sales import expected_sql as sales_sql
from tillroll.queries import dumps, loads, rental, rental_sql, sales
from tillroll.queries.catalogue import QUERIES

RANKING_QUERIES = {
    rental.films_per_category: rentals_sql.FILMS_PER_CATEGORY,
    rental_sql.films_per_category_sql: rentals_sql.FILMS_PER_CATEGORY,
    rental.top_rented_actors: rentals_sql.TOP_RENTED_ACTORS,
    rental_sql.top_rented_actors_sql: rentals_sql.TOP_RENTED_ACTORS,
    rental.top_children_actors: rentals_sql.TOP_CHILDREN_ACTORS,
    rental_sql.top_children_actors_sql: rentals_sql.TOP_CHILDREN_ACTORS,
    rental.top_children_actor_names: rentals_sql.TOP_CHILDREN_ACTOR_NAMES,
}
UNORDERED_QUERIES = {
    rental.top_revenue_category: rentals_sql.TOP_REVENUE_CATEGORY,
    rental_sql.top_revenue_category_sql: rentals_sql.TOP_REVENUE_CATEGORY,
    rental.films_not_in_inventory: rentals_sql.FILMS_NOT_IN_INVENTORY,
    rental_sql.films_not_in_inventory_sql: rentals_sql.FILMS_NOT_IN_INVENTORY,
    rental.films_in_inventory: rentals_sql.FILMS_IN_INVENTORY,
    rental_sql.films_in_inventory_sql: rentals_sql.FILMS_IN_INVENTORY,
    rental.top_actors_per_category: rentals_sql.TOP_ACTORS_PER_CATEGORY,
    rental.actor_revenue_share: rentals_sql.ACTOR_REVENUE_SHARE,
    rental.namesake_actors: rentals_sql.NAMESAKE_ACTORS,
    rental.co_star_pairs: rentals_sql.CO_STAR_PAIRS,
    rental.actor_groups: rentals_sql.ACTOR_GROUPS,
    rental.actor_separation: rentals_sql.ACTOR_SEPARATION,
    rental.actor_influence: rentals_sql.ACTOR_INFLUENCE,
    rental.film_performance: rentals_sql.FILM_PERFORMANCE,
    rental.similar_films: rentals_sql.SIMILAR_FILMS,
    rental.approx_frequent_films: rentals_sql.FREQUENT_FILMS,
    rental.revenue_by_place: rentals_sql.REVENUE_BY_PLACE,
    rental.idle_copies: rentals_sql.IDLE_COPIES,
    rental.overdue_rentals: rentals_sql.OVERDUE_RENTALS,
    rental.copies_out_per_day: rentals_sql.COPIES_OUT_PER_DAY,
    rental.rental_integrity_audit: rentals_sql.INTEGRITY_AUDIT,
    rental.payment_reconciliation: rentals_sql.PAYMENT_RECONCILIATION,
    rental.rental_fact_table: jobs_sql.RENTAL_FACTS,
    rental.category_revenue_refresh: jobs_sql.MONTHLY_CATEGORY_REVENUE,
    loads.paged_fetch_with_retries: jobs_sql.FETCHED_RUNS,
    loads.daily_sales_load: jobs_sql.STORED_RECORD_COUNTS,
    loads.raw_page_load: jobs_sql.RAW_PAGE_FILES,
    loads.purchase_avro_load: jobs_sql.AVRO_PURCHASES,
    sales.page_records: sales_sql.PAGE_RECORDS,
    sales.record_key_union: sales_sql.RECORD_KEY_UNION,
    sales.daily_product_revenue: sales_sql.DAILY_PRODUCT_REVENUE,
    sales.new_clients: sales_sql.NEW_CLIENTS,
    sales.raw_load_manifest: sales_sql.RAW_LOAD_MANIFEST,
    sales.page_run_audit: sales_sql.PAGE_RUN_AUDIT,
    sales.api_reply_health: sales_sql.REPLY_HEALTH,
    sales.missing_load_days: sales_sql.MISSING_LOAD_DAYS,
    sales.page_refetch_changes: sales_sql.PAGE_REFETCH_CHANGES,
    sales.page_overlap_repeats: sales_sql.PAGE_OVERLAP_REPEATS,
    sales.reload_difference: sales_sql.RELOAD_DIFFERENCE,
    sales.late_purchase_lag: sales_sql.LATE_PURCHASE_LAG,
    sales.top_clients_per_feed: sales_sql.TOP_CLIENTS_PER_FEED,
    sales.top_products_per_month: sales_sql.TOP_PRODUCTS_PER_MONTH,
    sales.feed_revenue_trend: sales_sql.FEED_REVENUE_TREND,
    sales.client_cohort_retention: sales_sql.CLIENT_COHORT_RETENTION,
    sales.price_outliers: sales_sql.PRICE_OUTLIERS,
    dumps.csv_schema_inference: dumps_sql.INFERRED_SCHEMAS,
    dumps.addresses_per_country: dumps_sql.ADDRESSES_PER_COUNTRY,
    dumps.address_csv_load: jobs_sql.ADDRESS_LINES,
    dumps.address_upsert: jobs_sql.CURRENT_ADDRESSES,
    dumps.address_history: jobs_sql.ADDRESS_VERSIONS,
    dumps.sales_by_store: dumps_sql.SALES_BY_STORE,
}


@pytest.mark.parametrize("query", RANKING_QUERIES)
def test_ranking_returns_expected_rows_in_order(query, data_dir, result):
    assert result == query_duckdb(data_dir, RANKING_QUERIES[query])


@pytest.mark.parametrize("query", UNORDERED_QUERIES)
def test_query_returns_expected_rows(query, data_dir, result):
    assert_matches_sql(result, data_dir, UNORDERED_QUERIES[query])


@pytest.mark.parametrize("query", [loads.purchase_quarantine])
def test_quarantine_contains_invalid_elements_ignoring_json_formatting(
    data_dir, result
):
    def normalize_json(rows):
        return [(*row[:-1], repr(json.loads(row[-1]))) for row in rows]

    assert_same_rows(
        normalize_json(result),
        normalize_json(query_duckdb(data_dir, jobs_sql.QUARANTINED_ELEMENTS)),
    )


@pytest.mark.parametrize("query", [loads.daily_csv_own_columns])
def test_stored_columns_have_expected_values(data_dir, result):
    def minify_json(value):
        """Minify nested JSON values, since DuckDB does not preserve their whitespace."""
        is_nested = value and value[0] in "[{"
        return json.dumps(json.loads(value), separators=",:") if is_nested else value

    rows = [
        (day, name, minify_json(value), *rest) for day, name, value, *rest in result
    ]
    assert_same_rows(rows, query_duckdb(data_dir, jobs_sql.CSV_FIELD_VALUES))


@pytest.mark.parametrize("data_dir", ["empty_dir"], indirect=True)
@pytest.mark.parametrize("query", QUERIES.values())
def test_query_runs_on_empty_tables(query, result):
    if query is rental.rental_integrity_audit:
        assert [row[1:] for row in result] == [(0, 0, 0, 0)] * 9
    elif query is rental.revenue_by_place:
        assert result == [("all", None, None, 0, 0, 0)]
    else:
        assert result == []


def test_actor_separation_starts_from_lowest_actor_id_when_no_films_exist(
    spark, tmp_path
):
    input_dir = write_tables(tmp_path, {"actor": [(2,), (1,)]})
    assert_same_rows(
        rental.actor_separation(spark, input_dir), [(1, 0, None), (2, None, None)]
    )


@pytest.mark.parametrize(
    ("report", "module"),
    [(rental.similar_films, films), (rental.actor_influence, networks)],
)
def test_grouping_by_frequent_elements_preserves_results(
    spark, odd_dir, monkeypatch, report, module
):
    monkeypatch.setattr(
        module, "grouped_overlaps", partial(grouped_overlaps, max_rare=4)
    )
    assert_matches_sql(report(spark, odd_dir), odd_dir, UNORDERED_QUERIES[report])
