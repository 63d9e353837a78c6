"""Exact set similarity join: find pairs of sets with several elements in common.

Pairing all sets that contain an element is quadratic in that element's frequency, and useless
for elements that appear in nearly every set, such as a guest account. This module uses the
prefix filter of Chaudhuri, Ganti and Kaushik (2006): with elements ordered from rare to
frequent, two sets that share ``t`` elements also share one outside their ``t - 1`` most
frequent. Only these prefix elements generate candidate pairs; the remaining suffix elements
are looked up afterwards.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import salted_join
from tillroll.operators.ranking import top_k_per_group
from tillroll.scratch import materialize
from tillroll.session import get_shuffle_partitions


def find_overlapping_sets(
    members: DataFrame, min_shared: int, block_size: int = 256
) -> DataFrame:
    """Return all pairs of sets that share at least ``min_shared`` elements (must be 2 or more).

    ``members`` has one row per ``set_id`` and ``element``, with the element's ``weight``.
    It is read several times, so materialize it first. The result has ``set_a`` and ``set_b``
    (``set_a < set_b``), the number of ``shared`` elements and their total ``weight``.
    """
    if min_shared < 2:
        raise ValueError("min_shared must be at least 2")
    suffix_cols = [f"tail_{rank}" for rank in range(1, min_shared)]
    pairs = _candidates(
        materialize(_get_prefix_members(members, suffix_cols)), suffix_cols, block_size
    )
    for name in suffix_cols:
        lookup = members.select(
            F.col("set_id").alias("other_id"),
            F.col("element").alias(name),
            F.col("weight").alias("found_weight"),
        )
        pairs = (
            pairs.join(lookup, ["other_id", name], "left")
            .withColumn(
                "shared", F.col("shared") + F.isnotnull("found_weight").cast("int")
            )
            .withColumn(
                "weight", F.col("weight") + F.coalesce("found_weight", F.lit(0))
            )
            .drop("found_weight")
        )
    return pairs.filter(F.col("shared") >= min_shared).select(
        F.least("set_id", "other_id").alias("set_a"),
        F.greatest("set_id", "other_id").alias("set_b"),
        "shared",
        "weight",
    )


@dataclass(frozen=True)
class Overlaps:
    """A compact form of the :func:`find_overlapping_sets` result that leaves most pairs implicit.

    Sets with the same frequent elements form an equivalence class, identified by ``kind``.
    ``kinds`` maps each such ``set_id`` to its ``kind`` and its number of ``frequent`` elements.
    ``between_kinds`` has the number of frequent elements ``shared`` by ``kind`` and
    ``other_kind``, including self-pairs, where that number meets the threshold. ``pairs`` lists
    only sets that also share a rare element: ``set_a``, ``set_b``, the total number of
    ``shared`` elements and how many of those are ``frequent``.
    """

    kinds: DataFrame
    between_kinds: DataFrame
    pairs: DataFrame


def grouped_overlaps(
    members: DataFrame, min_shared: int, max_rare: int = 256
) -> Overlaps:
    """Find overlaps of at least ``min_shared`` elements, grouping sets by their frequent elements.

    ``members`` is a materialized DataFrame of ``set_id`` and ``element``. An element is frequent
    if it appears in more than ``max_rare`` sets, which caps the self-join fan-out per row.
    """
    frequencies = members.groupBy("element").count()
    frequent_elements = materialize(
        frequencies.filter(F.col("count") > max_rare).select("element")
    )
    frequent_members = members.select("set_id", "element").join(
        frequent_elements, "element"
    )
    classes = materialize(_assign_equivalence_classes(frequent_members))
    representatives = classes.filter("set_id = kind")
    class_elements = materialize(
        frequent_members.join(representatives, "set_id", "semi").withColumn(
            "weight", F.lit(1)
        )
    )
    class_overlaps = (
        find_overlapping_sets(class_elements, min_shared)
        .selectExpr(
            "stack(2, set_a, set_b, set_b, set_a) AS (kind, other_kind)", "shared"
        )
        .union(
            representatives.filter(F.col("frequent") >= min_shared).select(
                "kind", "kind", "frequent"
            )
        )
    )
    rare_members = members.select("set_id", "element").join(
        frequent_elements, "element", "anti"
    )
    return Overlaps(
        classes,
        class_overlaps,
        _find_rare_element_pairs(rare_members, classes, class_elements, min_shared),
    )


def _assign_equivalence_classes(frequent_members: DataFrame) -> DataFrame:
    """Label each set with the smallest ``set_id`` sharing its digest (two element hash sums)."""
    hashes = (
        F.xxhash64("element", F.lit(seed)).cast("decimal(20,0)") for seed in (1, 2)
    )
    digests = frequent_members.groupBy("set_id").agg(
        F.count("*").alias("frequent"), F.struct(*map(F.sum, hashes)).alias("digest")
    )
    class_ids = digests.groupBy("digest").agg(F.min("set_id").alias("kind"))
    labelled_sets = salted_join(digests, class_ids, ["digest"], spread_by=["set_id"])
    return labelled_sets.select("set_id", "kind", "frequent")


def _find_rare_element_pairs(
    rare_members: DataFrame,
    classes: DataFrame,
    class_elements: DataFrame,
    min_shared: int,
) -> DataFrame:
    # Use a fixed partition count because the join's output is much larger than its input.
    rare_members = rare_members.repartition(
        get_shuffle_partitions(rare_members.sparkSession), "element"
    )
    # Use the class with fewer elements to probe the other.
    class_pair = F.expr(
        "if(frequent_a < frequent_b, array(kind_a, kind_b), array(kind_b, kind_a))"
    )
    candidates = materialize(
        rare_members.withColumnRenamed("set_id", "set_a")
        .join(rare_members.withColumnRenamed("set_id", "set_b"), "element")
        .filter("set_a < set_b")
        .groupBy("set_a", "set_b")
        .agg(F.count("*").alias("rare"))
        .join(classes.toDF("set_a", "kind_a", "frequent_a"), "set_a", "left")
        .join(classes.toDF("set_b", "kind_b", "frequent_b"), "set_b", "left")
        .fillna(0, ["frequent_a", "frequent_b"])
        .filter(F.col("rare") + F.least("frequent_a", "frequent_b") >= min_shared)
        .select(
            "set_a",
            "set_b",
            "rare",
            class_pair[0].alias("small"),
            class_pair[1].alias("large"),
        )
    )
    class_overlaps = materialize(
        candidates.select("small", "large")
        .distinct()
        .join(class_elements.withColumnRenamed("set_id", "small"), "small")
        .join(
            class_elements.withColumnRenamed("set_id", "large"),
            ["large", "element"],
            "semi",
        )
        .groupBy("small", "large")
        .agg(F.count("*").alias("frequent"))
    )
    return (
        candidates.join(class_overlaps, ["small", "large"], "left")
        .fillna(0, ["frequent"])
        .selectExpr("set_a", "set_b", "rare + frequent AS shared", "frequent")
        .filter(F.col("shared") >= min_shared)
    )


def _get_prefix_members(members: DataFrame, suffix_cols: list[str]) -> DataFrame:
    """Return each set's prefix members, with its suffix elements and ``prefix_end`` as columns."""
    frequencies = members.groupBy("element").agg(F.count("*").alias("frequency"))
    shared_members = salted_join(
        members, frequencies.filter("frequency > 1"), ["element"], spread_by=["set_id"]
    )
    sort_key = F.struct("frequency", "element")
    rank = F.col("place")
    most_frequent = top_k_per_group(
        shared_members,
        ["set_id"],
        [F.desc("frequency"), F.desc("element")],
        len(suffix_cols) + 1,
    )
    suffixes = most_frequent.groupBy("set_id").agg(
        *(
            F.max(F.when(rank == i, F.col("element"))).alias(name)
            for i, name in enumerate(suffix_cols, start=1)
        ),
        F.max(F.when(rank > len(suffix_cols), sort_key)).alias("prefix_end"),
    )
    return salted_join(
        shared_members, suffixes, ["set_id"], spread_by=["element"]
    ).filter(sort_key <= F.col("prefix_end"))


def _candidates(
    prefixes: DataFrame, suffix_cols: list[str], block_size: int
) -> DataFrame:
    """Return pairs with overlapping prefixes, where ``set_id`` is the set whose prefix ends first.

    Any other shared elements are in that set's suffix. The sets containing an element are
    split into blocks, so a prefix element that is still frequent is spread across tasks.
    """
    num_blocks = F.ceil(F.col("frequency") / block_size)
    sort_key = F.struct("prefix_end", "set_id")
    left_df = prefixes.withColumn("block", F.pmod(F.xxhash64("set_id"), num_blocks))
    right_df = prefixes.select(
        "element",
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
        F.col("set_id").alias("other_id"),
        sort_key.alias("other_turn"),
    )
    # Use a fixed partition count because the join's output is much larger than its input.
    return (
        left_df.repartition(
            get_shuffle_partitions(prefixes.sparkSession), "element", "block"
        )
        .join(right_df, ["element", "block"])
        .filter(sort_key < F.col("other_turn"))
        .groupBy("set_id", "other_id", *suffix_cols)
        .agg(F.count("*").alias("shared"), F.sum("weight").alias("weight"))
    )
