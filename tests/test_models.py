"""Evaluate models on held-out data and check mining results against brute-force references."""

import json
import re
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import DAY, assert_same_rows, make_df, collect_rows, query_duckdb
from tillroll.models.categories import suggest_categories
from tillroll.models.churn import predict_churn_risk
from tillroll.models.demand import forecast_product_demand
from tillroll.models.late_returns import predict_late_return_risk
from tillroll.models.recommendations import recommend_films, get_dominant_factors
from tillroll.models.segments import segment_renters
from tillroll.plans.sales.client_names import client_name_groups
from tillroll.queries import models, sales
from tillroll.sources.tables import read_table, read_tables

AUGUST = "2022-08-01"
LATE_RETURNS_SQL = f"""
SELECT rental_id, return_date IS NULL OR return_date > due, due < '2022-09-01'
FROM (
    SELECT *, rental_date + to_days(rental_duration) AS due
    FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
)
WHERE rental_date >= '{AUGUST}' AND due IS NOT NULL
"""


def test_frequent_itemsets_match_brute_force(spark, data_dir):
    purchases = query_duckdb(
        data_dir,
        """SELECT feed_id, request_date, client, product FROM purchase_archive
        WHERE client IS NOT NULL AND product IS NOT NULL""",
    )
    baskets = list(
        brute_force.group_by_key((row[:3], row[3]) for row in purchases).values()
    )
    itemsets = brute_force.frequent_itemsets(
        baskets, needed=max(5, ceil(len(baskets) / 200))
    )
    assert itemsets
    assert_same_rows(
        models.frequent_product_sets(spark, data_dir),
        [
            (" | ".join(items), len(items), n, n / len(baskets))
            for items, n in itemsets.items()
        ],
    )


def test_client_name_groups_match_brute_force(spark, data_dir):
    def normalize(name):
        return re.sub(
            " +", " ", re.sub("[A-Z]", lambda m: m[0].lower(), name).strip(" ")
        )

    def is_fuzzy_match(a, b):
        return a == b or (
            min(len(a), len(b)) >= 8 and brute_force.is_one_edit_apart(a, b)
        )

    name_counts = Counter(
        query_duckdb(
            data_dir,
            "SELECT feed_id, client FROM purchase_archive WHERE client IS NOT NULL",
        )
    )
    normalized = {name: normalize(name[1]) for name in name_counts}
    edges = [
        (a, b)
        for a, b in combinations(name_counts, 2)
        if a[0] == b[0] and is_fuzzy_match(normalized[a], normalized[b])
    ]
    expected = [
        (
            *name,
            min(group, key=lambda variant: (-name_counts[variant], variant))[1],
            len(group),
        )
        for group in brute_force.components(name_counts, edges)
        for name in group
    ]
    assert_same_rows(sales.client_name_groups(spark, data_dir), expected)


def test_long_names_are_fuzzy_matched_transitively_within_a_feed(spark):
    names = [
        "Annabell",
        " ANNABELL ",
        "Annabelle",
        "Annabelle",
        "Annabella🛒",
        "Annabella",
    ]
    unmatched_rows = [(1, DAY, "Annabel"), (2, DAY, "Annabell")]
    archive = make_df(
        spark, "purchase_archive", [(1, DAY, name) for name in names] + unmatched_rows
    )
    groups = (
        client_name_groups(archive)
        .select("feed_id", "main_name", "spellings")
        .distinct()
    )
    assert_same_rows(
        groups, [(1, "Annabelle", 5), (1, "Annabel", 1), (2, "Annabell", 1)]
    )


def test_recommendations_are_complete_unseen_and_beat_popularity_baseline(
    spark, data_dir
):
    rentals = query_duckdb(
        data_dir,
        f"""SELECT customer_id, film_id, rental_date < '{AUGUST}'
        FROM rental JOIN inventory USING (inventory_id)
        WHERE customer_id + film_id IS NOT NULL AND rental_date IS NOT NULL""",
    )
    train_films = brute_force.group_by_key(row[:2] for row in rentals if row[2])
    all_films = brute_force.group_by_key(row[:2] for row in rentals)
    holdout = {
        customer: new_films
        for customer in train_films
        if (new_films := all_films[customer] - train_films[customer])
    }
    renter_counts = Counter(film for films in train_films.values() for film in films)
    popular_films = sorted(renter_counts, key=lambda film: (-renter_counts[film], film))

    result = recommend_films(
        *read_tables(spark, data_dir, "rental", "inventory"), AUGUST
    )
    recommendations = brute_force.group_by_key(
        (row[0], row[1:]) for row in collect_rows(result.rows)
    )
    assert recommendations.keys() <= train_films.keys()
    hits = baseline_hits = 0
    for customer, seen in train_films.items():
        unseen, ranked = [film for film in popular_films if film not in seen], sorted(
            recommendations[customer]
        )
        films, scores = {row[1] for row in ranked}, [row[2] for row in ranked]
        assert [row[0] for row in ranked] == list(range(1, len(unseen[:10]) + 1))
        assert len(films) == len(ranked) and films <= set(unseen)
        assert scores == sorted(scores, reverse=True)
        hits += not films.isdisjoint(holdout.get(customer, ()))
        baseline_hits += not set(unseen[:10]).isdisjoint(holdout.get(customer, ()))
    assert result.quality["hit_rate"] == pytest.approx(hits / len(holdout))
    assert result.quality["popularity_hit_rate"] == pytest.approx(
        baseline_hits / len(holdout)
    )
    assert len(holdout) < 200 or hits > 1.2 * baseline_hits


def test_recommendations_treat_sharded_customers_and_films_as_single_entities(
    spark, monkeypatch
):
    monkeypatch.setattr("tillroll.models.recommendations._PAIRS_PER_FACTOR", 4)
    pairs = [(0, film) for film in range(12)] + [
        (customer, 12) for customer in range(1, 11)
    ]
    rental = make_df(
        spark,
        "rental",
        [(0, datetime(2022, 7, 1), film, customer) for customer, film in pairs],
    )
    inventory = make_df(spark, "inventory", [(film, film) for film in range(13)])
    result = recommend_films(rental, inventory, AUGUST).rows
    recommendations = brute_force.group_by_key(
        collect_rows(result, "customer_id", "film_id")
    )
    assert recommendations.pop(0) == {12}
    assert [len(films - {12}) for films in recommendations.values()] == [10] * 10


def test_dominant_factor_uses_all_customer_shards(spark):
    shards = [(1, [0.5, 0.4]), (1, [0.0, 0.2]), (2, [0.3, 0.3])]
    factors = spark.createDataFrame(shards, "customer_id bigint, features array<float>")
    assert_same_rows(get_dominant_factors(factors), [(1, 1), (2, 0)])


def test_late_return_risk_meets_auc_and_calibration_targets_without_leakage(
    spark, sample_dir, tmp_path
):
    rental, *dimensions = read_tables(spark, sample_dir, "rental", "inventory", "film")
    result = predict_late_return_risk(rental, *dimensions, AUGUST, as_of="2022-09-01")
    result.report(str(tmp_path))
    metrics = json.loads((tmp_path / "quality.json").read_text())
    outcomes = query_duckdb(sample_dir, LATE_RETURNS_SQL)
    assert_same_rows(
        result.rows.select("rental_id", "is_late"), [row[:2] for row in outcomes]
    )
    risks = dict(collect_rows(result.rows, "rental_id", "risk"))
    labeled_scores = [
        (is_late, risks[rental_id]) for rental_id, is_late, is_due in outcomes if is_due
    ]
    auc = brute_force.area_under_roc(labeled_scores)
    assert auc >= 0.77 and metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert abs(np.mean([risk - is_late for is_late, risk in labeled_scores])) <= 0.06
    masked_rental = rental.withColumn(
        "return_date", F.when(F.col("rental_date") < AUGUST, F.col("return_date"))
    )
    masked_result = predict_late_return_risk(
        masked_rental, *dimensions, AUGUST, as_of="2022-09-01"
    )
    assert dict(collect_rows(masked_result.rows, "rental_id", "risk")) == pytest.approx(
        risks, abs=1e-9
    )


def test_churn_risk_meets_auc_target_without_leakage(spark, sample_dir):
    archive = read_table(spark, sample_dir, "purchase_archive")
    cutoff = date(2022, 7, 11)
    result = predict_churn_risk(archive, cutoff)
    outcomes = query_duckdb(
        sample_dir,
        """SELECT client, NOT bool_or(request_date BETWEEN '2022-07-11' AND '2022-08-07')
        FROM purchase_archive WHERE client IS NOT NULL
        GROUP BY client HAVING min(request_date) < '2022-07-11'""",
    )
    assert_same_rows(result.rows.drop("risk"), outcomes)
    auc = brute_force.area_under_roc(collect_rows(result.rows, "churned", "risk"))
    assert auc >= 0.8 and result.quality["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )
    pre_cutoff_result = predict_churn_risk(
        archive.filter(F.col("request_date") < cutoff), cutoff
    )
    risks = dict(collect_rows(result.rows, "client", "risk"))
    assert dict(
        collect_rows(pre_cutoff_result.rows, "client", "risk")
    ) == pytest.approx(risks, abs=1e-9)


def test_category_suggestions_meet_accuracy_target(spark, sample_dir):
    films = query_duckdb(
        sample_dir,
        """SELECT film_id, list(category_id) FILTER (category_id IS NOT NULL) AS labels
        FROM film LEFT JOIN (film_category JOIN category USING (category_id)) USING (film_id)
        WHERE description IS NOT NULL GROUP BY film_id, release_year
        HAVING labels IS NULL OR release_year IS NULL OR release_year >= 2020""",
    )
    tables = read_tables(spark, sample_dir, "film", "film_category", "category")
    result = suggest_categories(*tables, before_year=2020)
    scored_films = result.rows.select("film_id", "has_category")
    assert_same_rows(scored_films, [(film, bool(labels)) for film, labels in films])
    predictions = dict(collect_rows(result.rows, "film_id", "category_id"))
    accuracy = np.mean(
        [predictions[film] in labels for film, labels in films if labels]
    )
    assert accuracy >= 0.6 and result.quality["accuracy"] == pytest.approx(accuracy)


def test_segments_are_compact_and_profiles_are_written(spark, sample_dir, tmp_path):
    tables = read_tables(
        spark, sample_dir, "rental", "inventory", "film_category", "category"
    )
    customers = collect_rows(segment_renters(*tables).report(str(tmp_path)))
    rentals = query_duckdb(
        sample_dir,
        """SELECT DISTINCT customer_id, category_id, rental_id
        FROM rental JOIN inventory USING (inventory_id) JOIN film_category USING (film_id)
        JOIN category USING (category_id) WHERE customer_id IS NOT NULL""",
    )
    counts = Counter(row[:2] for row in rentals)
    category_ids = sorted({row[1] for row in rentals})
    assert sorted(row[0] for row in customers) == sorted({row[0] for row in rentals})
    profiles = np.array(
        [[counts[row[0], category] for category in category_ids] for row in customers]
    )
    assert [row[1] for row in customers] == [
        category_ids[index] for index in profiles.argmax(axis=1)
    ]

    profiles = profiles / profiles.sum(axis=1, keepdims=True)
    assignments = np.array([row[2] for row in customers])
    assert set(assignments) == set(range(8))
    centroids = np.array(
        [profiles[assignments == segment_id].mean(axis=0) for segment_id in range(8)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == assignments) >= 0.95
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert (
        (profiles - centroids[assignments]) ** 2
    ).sum() <= 0.7 * total_sum_of_squares
    for segment_id, size, category, share in spark.read.parquet(
        str(tmp_path / "profiles")
    ).collect():
        assert size == sum(assignments == segment_id)
        assert share == pytest.approx(
            centroids[segment_id, category_ids.index(category)]
        )


def test_demand_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    archive = read_table(spark, sample_dir, "purchase_archive")
    result = forecast_product_demand(archive, date(2022, 7, 25))
    demand = Counter(
        query_duckdb(sample_dir, "SELECT product, request_date FROM purchase_archive")
    )
    train_products = {product for product, day in demand if day < date(2022, 7, 25)} - {
        None
    }
    rows = collect_rows(result.rows)
    assert Counter(row[0] for row in rows) == dict.fromkeys(train_products, 14)
    assert all(actual == demand[product, day] for product, day, actual, _ in rows)
    model_error = sum(abs(actual - forecast) for *_, actual, forecast in rows)
    assert model_error == pytest.approx(result.quality["model_error"])
    last_week_start = date(2022, 7, 18)
    baseline_error = sum(
        abs(actual - demand[product, last_week_start + timedelta(day.weekday())])
        for product, day, actual, _ in rows
    )
    assert model_error < baseline_error == result.quality["last_week_error"]


def test_demand_forecast_uses_full_history(spark):
    def get_mean_forecast(oldest_day_count: int) -> float:
        days = [
            DAY - timedelta(age) for age in [*range(1, 200), *[200] * oldest_day_count]
        ]
        archive = make_df(
            spark, "purchase_archive", [(1, day, "Ann", None, "Lamp") for day in days]
        )
        return (
            forecast_product_demand(archive, DAY).rows.agg(F.avg("forecast")).first()[0]
        )

    assert get_mean_forecast(1) == pytest.approx(1)
    assert get_mean_forecast(50) != pytest.approx(1, abs=0.01)


def test_category_vocabulary_includes_rare_words(spark):
    filler = " ".join(f"w{i}" for i in range(270_000))
    films = [
        (1, "", filler, 2000),
        (2, "", f"{filler} Rare", 2000),
        (3, "", "RARE", 2021),
    ]
    result = suggest_categories(
        make_df(spark, "film", films),
        make_df(spark, "film_category", [(1, 1), (2, 2)]),
        make_df(spark, "category", [(1,), (2,)]),
        before_year=2020,
    )
    assert collect_rows(result.rows) == [
        (3, False, 2, pytest.approx(1.3 / 1.6, abs=1e-4))
    ]


def test_segmentation_handles_high_cardinality_categories(spark):
    ids = spark.range(12_000)
    result = segment_renters(
        ids.selectExpr("id AS inventory_id", "id % 4 AS customer_id"),
        ids.selectExpr("id AS inventory_id", "id AS film_id"),
        ids.selectExpr("id AS film_id", "id AS category_id"),
        ids.selectExpr("id AS category_id", "'' AS name"),
    )
    assert_same_rows(result.customers.drop("segment"), [(n, n) for n in range(4)])
    assert len(set(collect_rows(result.customers, "segment"))) == 4


@pytest.mark.parametrize(
    ("query", "column", "highest"),
    [
        (models.late_return_risk, "risk", 1),
        (models.client_churn_risk, "risk", 1),
        (models.film_category_suggestion, "confidence", 1),
        (models.renter_segments, "segment", 7),
        (models.product_demand_forecast, "forecast", 1000),
    ],
)
def test_predictions_stay_in_range_on_edge_case_data(
    spark, odd_dir, query, column, highest
):
    values = collect_rows(query(spark, odd_dir), column)
    assert values and all(0 <= value <= highest for (value,) in values)
