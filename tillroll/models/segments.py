"""Cluster customers by the categories they rent, with k-means."""

import logging
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillroll.operators.joins import sum_by
from tillroll.operators.ranking import with_row_index
from tillroll.plans.rental.rollups import get_valid_film_categories, rentals_per_film
from tillroll.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Segments:
    """Customer segment assignments and segment profiles (size and mean share per category)."""

    customers: DataFrame
    profiles: DataFrame

    def report(self, out_dir: str) -> DataFrame:
        """Write the profiles to ``out_dir/profiles`` and return the customer assignments."""
        self.profiles.write.parquet(f"{out_dir}/profiles")
        log.info("the segments' sizes and profiles are in %s/profiles", out_dir)
        return self.customers


def segment_renters(
    rental: DataFrame,
    inventory: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
    segments: int = 8,
    seed: int = 0,
) -> Segments:
    """Cluster customers by each category's share of their rentals."""
    shares = materialize(
        _compute_category_shares(rental, inventory, film_category, category)
    )
    profiles = materialize(_build_customer_profiles(shares))
    # K-means needs at least as many distinct feature vectors as clusters.
    segments = (
        profiles.select(F.xxhash64("features")).distinct().limit(segments).count()
    )
    if segments < 2:
        assignments = profiles.withColumn("segment", F.lit(0))
    else:
        kmeans = KMeans(k=segments, seed=seed, maxIter=50, predictionCol="segment")
        assignments = kmeans.fit(profiles).transform(profiles)
    segment_sizes = assignments.groupBy("segment").agg(F.count("*").alias("customers"))
    mean_shares = (
        shares.join(assignments, "customer_id")
        .groupBy("segment", "category_id")
        .agg(F.sum("share").alias("total"))
        .join(segment_sizes, "segment")
        .selectExpr(
            "segment", "customers", "category_id", "total / customers AS mean_share"
        )
    )
    return Segments(
        assignments.select("customer_id", "top_category_id", "segment"), mean_shares
    )


def _compute_category_shares(
    rental: DataFrame,
    inventory: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
) -> DataFrame:
    film_rentals = rentals_per_film(
        rental.dropna(subset="customer_id"), inventory, ["customer_id"]
    )
    category_rentals = film_rentals.join(
        get_valid_film_categories(film_category, category), "film_id"
    )
    share = F.col("rentals") / F.sum("rentals").over(Window.partitionBy("customer_id"))
    counts = sum_by(category_rentals, ["customer_id", "category_id"], ["rentals"])
    return counts.withColumn("share", share)


def _build_customer_profiles(shares: DataFrame) -> DataFrame:
    """Return each customer's top category and sparse share vector over all rented categories."""
    rented_categories = shares.select("category_id").distinct()
    category_index = materialize(
        with_row_index(rented_categories, [], [F.col("category_id")])
    )
    entry = F.struct("position", "share")
    # Spark has no built-in function to construct a sparse vector, but can parse one from JSON.
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(category_index.count()).alias("size"),
        F.col("entries.position").alias("indices"),
        F.col("entries.share").alias("values"),
    )
    parsed_vectors = F.from_json(
        F.to_json(F.array(vector_struct)), ArrayType(VectorUDT())
    )
    top_category = F.min_by("category_id", F.struct(-F.col("rentals"), "category_id"))
    return (
        shares.join(category_index, "category_id")
        .groupBy("customer_id")
        .agg(
            top_category.alias("top_category_id"),
            F.sort_array(F.collect_list(entry)).alias("entries"),
        )
        .select("customer_id", "top_category_id", parsed_vectors[0].alias("features"))
    )
