"""Predict client churn, defined as making no purchases in the coming weeks."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.models.evaluation import Predictions, fit_risk_model, evaluate_risk_scores
from tillroll.scratch import materialize


def predict_churn_risk(
    archive: DataFrame, cutoff: date, horizon_days: int = 28
) -> Predictions:
    """Predict the ``risk`` of no purchase in the horizon for each client seen before ``cutoff``.

    The model is trained on a cutoff one horizon earlier, where labels are known. Rows on or
    after ``cutoff`` are used only to derive the ``churned`` label for evaluation.
    """
    train_cutoff = cutoff - timedelta(days=horizon_days)
    clients = materialize(
        _build_client_features(archive, [train_cutoff, cutoff], horizon_days)
    )
    recency = F.col("days_silent")
    tenure = F.col("days_known")
    avg_purchase_interval = (tenure - recency + horizon_days / 4) / F.col("buying_days")
    features = [
        F.log(recency),
        F.log(tenure),
        F.log("buying_days"),
        F.log1p("recent_buying_days"),
        F.log1p(recency / avg_purchase_interval),
    ]
    risk = fit_risk_model(
        clients.filter(F.col("cutoff") == train_cutoff), features, "churned"
    )
    test_df = clients.filter(F.col("cutoff") == cutoff)
    scored = test_df.select("client", "churned", risk.alias("risk"))
    return Predictions(scored, evaluate_risk_scores(scored, "churned"))


def _build_client_features(
    archive: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Build purchase history features and a churn label per cutoff and client seen before it."""
    age_days = F.datediff("cutoff", "request_date")
    return (
        archive.filter(F.isnotnull("client"))
        .select("client", "request_date")
        .distinct()
        .withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .groupBy("cutoff", "client")
        .agg(
            F.min(F.when(age_days > 0, age_days)).alias("days_silent"),
            F.max(age_days).alias("days_known"),
            F.count_if(age_days > 0).alias("buying_days"),
            F.count_if(age_days.between(1, horizon_days)).alias("recent_buying_days"),
            (~F.bool_or(age_days.between(1 - horizon_days, 0))).alias("churned"),
        )
        .filter("buying_days > 0")
    )
