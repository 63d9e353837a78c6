"""Recommend unseen films based on their popularity among customers with similar preferences.

A ``taste`` is a latent factor from a non-negative factorisation of the customer-film matrix.
Scoring every film for every customer would require a cross join. Instead, films are ranked
once per factor: for a customer who has seen n films, the top k unseen are in the top n + k.
"""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import timestamp_ntz_literal
from tillroll.models.evaluation import Predictions
from tillroll.operators.joins import salted_join
from tillroll.operators.ranking import (
    build_ranking_order,
    with_row_index,
    top_k_per_group,
)
from tillroll.plans.rental.rollups import rentals_per_film
from tillroll.scratch import materialize
from tillroll.session import estimate_partition_count

_USER_ITEM_KEY = ["customer_id", "film_id"]
# The global popularity ranking pads short recommendation lists and is the evaluation baseline.
_GLOBAL_RANKING_ID = -1
_CHUNK_SIZE = 8
# Every customer joins to the first chunks of a ranking, so broadcast this many per factor.
_HEAD_CHUNKS = 128
_PAIRS_PER_FACTOR = 100_000


def recommend_films(
    rental: DataFrame,
    inventory: DataFrame,
    cutoff: str,
    k: int = 10,
    tastes: int = 20,
    seed: int = 0,
) -> Predictions:
    """Recommend ``k`` films to each customer who rented before ``cutoff``.

    Only rentals before ``cutoff`` are used for training. The evaluation metric is hit rate:
    of the customers who later rent an unseen film, the fraction who were recommended at least
    one of those films. It is also reported for the popularity baseline.
    """
    dated_rentals = rental.filter(
        "customer_id IS NOT NULL AND rental_date IS NOT NULL"
    ).withColumn("is_past", F.col("rental_date") < timestamp_ntz_literal(cutoff))
    interactions = materialize(
        rentals_per_film(dated_rentals, inventory, by=["customer_id", "is_past"])
        .groupBy(*_USER_ITEM_KEY)
        .agg(F.bool_or("is_past").alias("seen"))
    )
    train_df = interactions.filter("seen").select(*_USER_ITEM_KEY)
    test_df = interactions.filter("NOT seen").select(*_USER_ITEM_KEY)
    customers = materialize(_fit_customer_factors(train_df, tastes, seed))
    candidates = materialize(
        _get_unseen_candidates(
            customers, _rank_films_per_factor(train_df, customers), train_df, k
        )
    )
    order_by = build_ranking_order("score", "film_id")
    best_scores = candidates.groupBy(*_USER_ITEM_KEY).agg(F.max("score").alias("score"))
    recommendations = materialize(
        top_k_per_group(best_scores, ["customer_id"], order_by, k)
    )
    baseline = top_k_per_group(
        candidates.filter(F.col("taste") == _GLOBAL_RANKING_ID),
        ["customer_id"],
        order_by,
        k,
    )
    metrics = _compute_hit_rates(
        test_df, customers, hit_rate=recommendations, popularity_hit_rate=baseline
    )
    return Predictions(
        recommendations.select("customer_id", "place", "film_id", "score"), metrics
    )


def get_dominant_factors(factors: DataFrame) -> DataFrame:
    """Sum ``features`` per ``customer_id`` and return the largest factor's index as ``taste``."""
    return (
        factors.select(
            "customer_id", F.posexplode("features").alias("taste", "strength")
        )
        .groupBy("customer_id", "taste")
        .agg(F.sum("strength").alias("strength"))
        .groupBy("customer_id")
        .agg(F.min_by("taste", F.struct(-F.col("strength"), "taste")).alias("taste"))
    )


def _fit_customer_factors(
    train_df: DataFrame, num_factors: int, seed: int
) -> DataFrame:
    """Fit ALS and return each customer's ``seen_films`` count and dominant factor, ``taste``."""
    customers = train_df.groupBy("customer_id").agg(F.count("*").alias("seen_films"))
    if train_df.isEmpty():
        return customers.withColumn("taste", F.lit(0))
    ratings = _with_als_id(train_df, "user", "customer_id", split_by="film_id")
    ratings = materialize(
        _with_als_id(materialize(ratings), "item", "film_id", split_by="customer_id")
    )
    num_blocks = estimate_partition_count(train_df)
    als = ALS(
        rank=num_factors,
        maxIter=6,
        regParam=0.1,
        alpha=10,
        implicitPrefs=True,
        nonnegative=True,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=seed,
    )
    model = als.fit(ratings.withColumn("rating", F.lit(1.0)))
    id_mapping = ratings.select("customer_id", F.col("user").alias("id")).distinct()
    return customers.join(
        get_dominant_factors(id_mapping.join(model.userFactors, "id")), "customer_id"
    )


def _with_als_id(
    df: DataFrame, output_col: str, key_col: str, split_by: str
) -> DataFrame:
    """Add an ALS ID for ``key_col``. IDs are consecutive because ALS limits them to 32 bits.

    ALS processes all interactions for an ID in one task. Hot keys, such as a guest account or
    a blockbuster, are therefore salted into several IDs without dropping any interactions.
    """
    num_salts = F.ceil(F.count("*") / _PAIRS_PER_FACTOR).cast("int")
    hot_keys = materialize(
        df.groupBy(key_col).agg(num_salts.alias("parts")).filter("parts > 1")
    )
    salt = F.coalesce(F.pmod(F.hash(split_by), "parts"), F.lit(0))
    salted_df = df.join(hot_keys, key_col, "left").withColumn("part", salt)
    ids = with_row_index(
        salted_df.select(key_col, "part").distinct(),
        [],
        [F.col(key_col), F.col("part")],
    )
    return salted_df.join(ids, [key_col, "part"]).select(
        *df.columns, F.col("position").cast("int").alias(output_col)
    )


def _rank_films_per_factor(train_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank films per factor by ``score``: renter count plus a fractional popularity tiebreaker."""
    global_scores = (
        train_df.groupBy("film_id")
        .count()
        .select("film_id", (F.col("count") / (F.col("count") + 1)).alias("score"))
    )
    factor_scores = (
        salted_join(train_df, customers, ["customer_id"], spread_by=["film_id"])
        .groupBy("film_id", "taste")
        .count()
        .join(global_scores, "film_id")
        .select("film_id", F.col("count") + F.col("score"), "taste")
    )
    scores = global_scores.withColumn("taste", F.lit(_GLOBAL_RANKING_ID)).union(
        factor_scores
    )
    return with_row_index(scores, ["taste"], build_ranking_order("score", "film_id"))


def _get_unseen_candidates(
    customers: DataFrame, rankings: DataFrame, train_df: DataFrame, k: int
) -> DataFrame:
    """Return unseen films from the top of each customer's factor ranking and the global one."""
    depth = F.col("seen_films") + k
    customer_rankings = customers.withColumn(
        "taste", F.explode(F.array("taste", F.lit(_GLOBAL_RANKING_ID)))
    )
    last_chunk = F.floor((depth - 1) / _CHUNK_SIZE)
    required_chunks = customer_rankings.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), last_chunk))
    )
    chunks = rankings.withColumn("chunk", F.floor(F.col("position") / _CHUNK_SIZE))
    join_keys = ["taste", "chunk"]
    is_head = F.col("chunk") < _HEAD_CHUNKS
    return (
        required_chunks.filter(is_head)
        .join(F.broadcast(chunks.filter(is_head)), join_keys)
        .unionByName(
            salted_join(
                required_chunks.filter(~is_head),
                chunks,
                join_keys,
                spread_by=["customer_id"],
            )
        )
        .filter(F.col("position") < depth)
        .join(train_df, _USER_ITEM_KEY, "left_anti")
        .select(*_USER_ITEM_KEY, "taste", "score")
    )


def _compute_hit_rates(
    test_df: DataFrame, customers: DataFrame, **recommendations: DataFrame
) -> dict:
    for name, recs_df in recommendations.items():
        test_df = test_df.join(
            recs_df.select(*_USER_ITEM_KEY, F.lit(1).alias(name)),
            _USER_ITEM_KEY,
            "left",
        )
    return (
        test_df.groupBy("customer_id")
        .agg(*(F.sign(F.count(name)).alias(name) for name in recommendations))
        .join(customers, "customer_id", "left_semi")
        .agg(
            F.count("*").alias("customers"),
            *(F.avg(name).alias(name) for name in recommendations),
        )
        .first()
        .asDict()
    )
