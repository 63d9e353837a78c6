"""Entry points that run the models on a data directory, saving reports and returning results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import (
    baskets,
    categories,
    churn,
    demand,
    late_returns,
    recommendations,
    segments,
)
from tillroll.scratch import new_scratch_path
from tillroll.sources.tables import read_table, read_tables


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of products that clients frequently buy together."""
    return baskets.find_frequent_itemsets(
        read_table(spark, data_dir, "purchase_archive")
    )


def film_recommendations(
    spark: SparkSession, data_dir: str, cutoff: str = "2022-08-01"
) -> DataFrame:
    """Recommend ten unseen films for each customer."""
    tables = read_tables(spark, data_dir, "rental", "inventory")
    predictions = recommendations.recommend_films(*tables, cutoff)
    return predictions.report(new_scratch_path(spark, "recommendations"))


def late_return_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2022-08-01",
    as_of: str = "2022-09-01",
) -> DataFrame:
    """Predict the risk of a late return for each new rental."""
    tables = read_tables(spark, data_dir, "rental", "inventory", "film")
    predictions = late_returns.predict_late_return_risk(*tables, cutoff, as_of)
    return predictions.report(new_scratch_path(spark, "late-returns"))


def film_category_suggestion(
    spark: SparkSession, data_dir: str, before_year: int = 2020
) -> DataFrame:
    """Predict a category for each new or uncategorised film from its description."""
    tables = read_tables(spark, data_dir, "film", "film_category", "category")
    predictions = categories.suggest_categories(*tables, before_year)
    return predictions.report(new_scratch_path(spark, "category-suggestions"))


def renter_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into eight segments by the categories they rent."""
    tables = read_tables(
        spark, data_dir, "rental", "inventory", "film_category", "category"
    )
    return segments.segment_renters(*tables).report(new_scratch_path(spark, "segments"))


def product_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = "2022-07-25"
) -> DataFrame:
    """Forecast daily purchases per product over a two-week horizon."""
    archive = read_table(spark, data_dir, "purchase_archive")
    predictions = demand.forecast_product_demand(archive, date.fromisoformat(cutoff))
    return predictions.report(new_scratch_path(spark, "demand-forecast"))


def client_churn_risk(
    spark: SparkSession, data_dir: str, cutoff: str = "2022-07-11"
) -> DataFrame:
    """Predict each client's risk of churn, defined as no purchases in the next four weeks."""
    archive = read_table(spark, data_dir, "purchase_archive")
    predictions = churn.predict_churn_risk(archive, date.fromisoformat(cutoff))
    return predictions.report(new_scratch_path(spark, "churn"))
