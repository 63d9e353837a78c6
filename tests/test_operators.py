"""Test the distributed operators against brute-force reference implementations."""

import statistics
from datetime import datetime, timedelta
from itertools import combinations, pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, make_df, collect_rows
from tillroll.operators import networks
from tillroll.operators.bags import diff_multisets
from tillroll.operators.components import connected_components
from tillroll.operators.intervals import merge_intervals, with_rolling_min
from tillroll.operators.joins import repeated_join, salted_join
from tillroll.operators.medians import histogram_median
from tillroll.operators.overlap import grouped_overlaps, find_overlapping_sets
from tillroll.operators.ranking import (
    build_ranking_order,
    latest_per_key,
    with_row_index,
    top_k_per_group,
)
from tillroll.operators.spelling import find_one_edit_edges
from tillroll.plans.rental.films import similar_films
from tillroll.scratch import materialize
from tillroll.session import overridden

MEMBERS_SCHEMA = "node bigint, team bigint"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = make_df(
        spark, "key int, id int", [(1, n % 40) for n in range(60)] + [(2,), (None, 1)]
    )
    lookup = make_df(
        spark, "key int, label string", [(1, "a"), (1, "b"), (3, "c"), (None, "d")]
    )
    expected = collect_rows(df.join(lookup, "key", how))
    assert_same_rows(salted_join(df, lookup, ["key"], ["id"], how), expected)


@pytest.mark.parametrize("min_hot_rows", [10, 10_000])
def test_repeated_join_salts_only_hot_keys(spark, min_hot_rows):
    df = spark.range(900).selectExpr(
        "if(id < 300, -1, nullif(id % 50, 0)) AS key", "id"
    )
    lookup = spark.range(-1, 40).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS label"
    )
    with repeated_join(df, ["key"], ["id"], min_hot_rows) as join:
        assert_same_rows(join(lookup), collect_rows(df.join(lookup, "key")))
        partitions = brute_force.group_by_key(
            collect_rows(join(lookup).select("key", F.spark_partition_id()))
        )
    assert {key for key in partitions if len(partitions[key]) > 1} == (
        {-1} if min_hot_rows < 300 else set()
    )


def test_top_k_breaks_ties_by_code_point_with_nulls_last(spark):
    rows = [(1, "🛒", 5), (1, "￮", 5), (1, None, 5), (1, "a", None), (None, "b", 1)]
    df = make_df(spark, "shop int, name string, sales int", rows)
    assert_same_rows(
        top_k_per_group(df, ["shop"], build_ranking_order("sales", "name"), 3).drop(
            "sales"
        ),
        [(1, "￮", 1), (1, "🛒", 2), (1, None, 3), (None, "b", 1)],
    )


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    versions = [(1, "a", 1), (1, None, 2), (1, "b", 0)]
    df = make_df(spark, "key int, text string, version int", versions)
    assert collect_rows(latest_per_key(df, ["key"], ["version"])) == [(1, None, 2)]


def test_row_index_is_contiguous_across_partitions_of_a_group(spark):
    df = spark.range(500).selectExpr("id", "id < 450 AS large")
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = with_row_index(df, ["large"], [F.desc("id")])
    assert_same_rows(
        result, [(n, n < 450, (449 if n < 450 else 499) - n) for n in range(500)]
    )


def test_multiset_diff_counts_duplicates_and_is_null_safe(spark):
    records = [
        (1, None, False),
        (1, None, True),
        (1, None, True),
        (1, "a", False),
        (2, "a", True),
    ]
    df = make_df(
        spark,
        "day int, name string, is_new int",
        [(*r[:2], int(r[2])) for r in records],
    )
    result = diff_multisets(df, F.col("is_new") == 1, ["day"], ["name"])
    assert_same_rows(result, [(1, 1, 1, 1), (2, 0, 1, 0)])


def test_intervals_merge_when_nested_or_within_gap(spark):
    intervals = [(0, 50), (10, 12), (30, 31), (55, 55), (61, 62), (61, 61)]
    df = make_df(
        spark,
        "key int, start int, end int, weight int",
        [(1, *bounds, 1) for bounds in intervals],
    )
    merged = merge_intervals(
        df, ["key"], gap=F.lit(5), slot=F.floor(F.col("start") / 5)
    )
    assert_same_rows(merged, [(1, 0, 55, 4), (1, 61, 62, 2)])


def test_rolling_min_window_bounds_are_inclusive(spark):
    rng, midnight = Random(0), datetime(2022, 8, 9)
    offsets = [
        timedelta(0, 20 * rng.randint(-40, 40), rng.randint(0, 1)) for _ in range(150)
    ]
    rows = [
        (value % 2, midnight + offset, value) for value, offset in enumerate(offsets)
    ]
    window_radius = timedelta(minutes=1)
    expected = [
        (
            key,
            ts,
            value,
            min(v for k, t, v in rows if k == key and abs(t - ts) <= window_radius),
        )
        for key, ts, value in rows
    ]
    events = make_df(spark, "key int, at timestamp_ntz, value int", rows)
    assert_same_rows(
        with_rolling_min(events, ["key"], "at", "value", minutes=1), expected
    )


def test_medians_are_exact_within_and_across_buckets(spark):
    rng = Random(0)
    values = [-(2**31), -65537, -1, 0, 1, 2, 65535, 65536, 2**31 - 1]
    rows = [
        (rng.randrange(80), rng.choice(values), rng.randint(1, 3)) for _ in range(250)
    ]
    expected = [
        (
            key,
            float(
                statistics.median(v for k, v, n in rows if k == key for _ in range(n))
            ),
        )
        for key in {row[0] for row in rows}
    ]
    histogram = make_df(spark, "key int, value int, weight bigint", rows)
    assert_same_rows(histogram_median(histogram, ["key"]), expected)


@pytest.mark.parametrize("min_shared", [2, 3, 4])
def test_overlapping_sets_match_brute_force(spark, min_shared):
    rng = Random(min_shared)
    sets = {
        key: {e for e in range(30) if rng.random() < 1.5 / (e + 1)} for key in range(60)
    }
    rows = [
        (key, element, element % 4)
        for key, elements in sets.items()
        for element in elements
    ]
    expected = [
        (a, b, len(common), sum(element % 4 for element in common))
        for a, b in combinations(sets, 2)
        if len(common := sets[a] & sets[b]) >= min_shared
    ]
    members = make_df(spark, "set_id bigint, element bigint, weight bigint", rows)
    assert_same_rows(find_overlapping_sets(members, min_shared, block_size=4), expected)


def test_element_shared_by_all_sets_generates_no_candidate_pairs(spark):
    members = spark.range(200_000).selectExpr(
        "id AS set_id", "explode(array(-1, id DIV 2)) AS element", "1 AS weight"
    )
    assert find_overlapping_sets(members, min_shared=2).count() == 100_000


def test_expanded_grouped_overlaps_match_brute_force(spark):
    rng = Random(1)
    sets = {
        key: {e for e in range(40) if rng.random() < 2 / (e + 1)} for key in range(80)
    }
    rows = [(key, element) for key, elements in sets.items() for element in elements]
    overlaps = grouped_overlaps(
        make_df(spark, "set_id bigint, element bigint", rows), 3, max_rare=20
    )
    sets_by_group = brute_force.group_by_key(
        collect_rows(overlaps.kinds, "kind", "set_id")
    )
    expanded_pairs = {
        (a, b): shared
        for group_a, group_b, shared in overlaps.between_kinds.collect()
        for a, b in product(sets_by_group[group_a], sets_by_group[group_b])
        if a < b
    }
    explicit_pairs = {(a, b): shared for a, b, shared, _ in overlaps.pairs.collect()}
    expected = {
        (a, b): n
        for a, b in combinations(sets, 2)
        if (n := len(sets[a] & sets[b])) >= 3
    }
    assert expanded_pairs | explicit_pairs == expected
    assert 0 < len(explicit_pairs) < len(expected)


def test_similar_films_avoids_pair_explosion_under_customer_skew(spark):
    size = 100_000
    inventory = spark.range(size).selectExpr("id AS inventory_id", "id AS film_id")
    skewed_rentals = inventory.selectExpr(
        "inventory_id", "explode(array(1, 2, 3)) AS customer_id"
    )
    regular_rentals = make_df(
        spark, "inventory_id bigint, customer_id int", [(50, 4), (70, 4)]
    )
    result = materialize(
        similar_films(skewed_rentals.union(regular_rentals), inventory)
    )
    assert result.count() == 5 * size
    for film, neighbors in {2: [0, 1, 3, 4, 5], 50: [70, 0, 1, 2, 3]}.items():
        top_matches = result.filter(F.col("film_id") == film).orderBy("place")
        expected = [(neighbor, 4 if neighbor == 70 else 3) for neighbor in neighbors]
        assert collect_rows(top_matches, "other_film_id", "shared_renters") == expected


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = Random(0)
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (7, 7),
    ]
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(90)]
    result = connected_components(make_df(spark, "a bigint, b bigint", edges))
    components = brute_force.group_by_key(collect_rows(result, "component", "node"))
    nodes = {node for edge in edges for node in edge}
    assert set(map(frozenset, components.values())) == brute_force.components(
        nodes, edges
    )
    assert all(component_id in members for component_id, members in components.items())


def test_shortest_paths_break_ties_by_smallest_predecessor(spark):
    cliques = [
        (5, 9, 7),
        (9, 1),
        (7, 1),
        (1, 0),
        (9, 0),
        *pairwise([0, *range(20, 30)]),
        (50, 51),
    ]
    members = make_df(
        spark,
        MEMBERS_SCHEMA,
        [(node, n) for n, clique in enumerate(cliques) for node in clique],
    )
    expected = [(5, 0, None), (7, 1, 5), (9, 1, 5), (1, 2, 7), (0, 2, 9), (20, 3, 0)]
    expected += [(node, node - 17, node - 1) for node in range(21, 30)]
    result = networks.compute_shortest_paths(
        members, make_df(spark, "node bigint", [(5,)])
    )
    assert_same_rows(result.select("node", "distance", "via"), expected)


def test_page_rank_handles_large_cliques_without_materializing_edges(spark):
    size = 120_000
    nodes = spark.range(size).toDF("node")
    members = nodes.selectExpr("node", "explode(array(0L, 1L)) AS team")
    ranks = networks.page_rank(nodes, members, 2, 0.85)
    summary = ranks.agg(
        F.min("degree"), F.max("degree"), F.min("score"), F.max("score")
    )
    assert_same_rows(summary, [(size - 1, size - 1, 1 / size, 1 / size)])


def test_shortest_paths_handle_large_clique_and_high_degree_node(spark):
    size = 120_000
    members = spark.range(1, size + 1).selectExpr(
        "stack(3, id, 0L, 1L, id, -id, id) AS (node, team)"
    )
    result = networks.compute_shortest_paths(
        members, make_df(spark, "node bigint", [(7,)])
    )
    assert_same_rows(
        result.groupBy("distance", "via").count(),
        [(0, None, 1), (1, 7, size - 1), (2, 1, size)],
    )


def test_one_edit_edges_yield_same_components_as_brute_force(spark):
    rng = Random(0)
    words = ["".join(w) for length in (5, 6, 7) for w in product("ab🛒", repeat=length)]
    long_text = "".join(rng.choices("abc", k=20_000))
    texts = [(scope, text) for scope in (1, 2) for text in rng.sample(words, 150)]
    texts += [
        (3, long_text),
        (3, long_text[:999] + long_text[1000:]),
        (3, long_text + "xy"),
    ]
    texts += [(4, ""), (4, "a"), (4, "bc")]
    rows = [(*text, node) for node, text in enumerate(texts)]
    edges = collect_rows(
        find_one_edit_edges(make_df(spark, "scope int, text string, node int", rows))
    )
    reference_edges = [
        (a[2], b[2])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and brute_force.is_one_edit_apart(a[1], b[1])
    ]
    nodes = range(len(rows))
    assert brute_force.components(nodes, edges) == brute_force.components(
        nodes, reference_edges
    )
