"""Reports on the co-star graph, in which an edge connects actors who appear in the same film."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import networks
from tillroll.operators.joins import salted_join
from tillroll.operators.overlap import find_overlapping_sets
from tillroll.operators.ranking import build_ranking_order, top_k
from tillroll.plans.rental.rollups import get_valid_film_actors, rentals_per_film
from tillroll.scratch import materialize


def co_star_pairs(
    film_actor: DataFrame,
    actor: DataFrame,
    inventory: DataFrame,
    rental: DataFrame,
    min_films: int = 2,
) -> DataFrame:
    """Return actor pairs sharing at least ``min_films`` films, with those films' total rentals."""
    actor_film_rentals = salted_join(
        get_valid_film_actors(film_actor, actor),
        rentals_per_film(rental, inventory),
        ["film_id"],
        spread_by=["actor_id"],
        how="left",
    )
    memberships = actor_film_rentals.select(
        "actor_id", "film_id", F.coalesce("rentals", F.lit(0))
    )
    pairs = find_overlapping_sets(
        materialize(memberships.toDF("set_id", "element", "weight")), min_films
    )
    return pairs.toDF("actor_a", "actor_b", "shared_films", "shared_rentals")


def actor_groups(actor: DataFrame, film_actor: DataFrame) -> DataFrame:
    """Return the id (smallest ``actor_id``) and size of each actor's connected component."""
    return networks.assign_components(
        *_build_actor_graph(actor, film_actor)
    ).withColumnRenamed("node", "actor_id")


def actor_separation(actor: DataFrame, film_actor: DataFrame) -> DataFrame:
    """Compute each actor's degrees of separation from the actor with the most films.

    ``via_actor_id`` is the next hop on a shortest path to that actor. Both values are null
    for unreachable actors.
    """
    nodes, memberships = _build_actor_graph(actor, film_actor)
    film_counts = nodes.join(memberships.groupBy("node").count(), "node", "left")
    source = top_k(film_counts, build_ranking_order("count", "node"), 1)
    return nodes.join(
        networks.compute_shortest_paths(memberships, source), "node", "left"
    ).selectExpr("node AS actor_id", "distance AS degrees", "via AS via_actor_id")


def actor_influence(
    actor: DataFrame, film_actor: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each actor's co-star count and PageRank score. The scores sum to 1."""
    ranks = networks.page_rank(
        *_build_actor_graph(actor, film_actor), iterations, damping
    )
    return ranks.selectExpr("node AS actor_id", "degree AS co_stars", "score")


def _build_actor_graph(
    actor: DataFrame, film_actor: DataFrame
) -> tuple[DataFrame, DataFrame]:
    memberships = materialize(
        get_valid_film_actors(film_actor, actor).toDF("node", "team")
    )
    return actor.select(F.col("actor_id").alias("node")), memberships
