"""Predict at checkout whether a rental will be returned late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import timestamp_ntz_literal
from tillroll.models.evaluation import Predictions, fit_risk_model, evaluate_risk_scores
from tillroll.operators.joins import salted_join
from tillroll.plans.rental.rollups import with_due_time
from tillroll.scratch import materialize

# Prior weight, in rentals, for shrinking a customer's late rate towards the overall rate.
_PRIOR_RENTALS = 4


def predict_late_return_risk(
    rental: DataFrame, inventory: DataFrame, film: DataFrame, cutoff: str, as_of: str
) -> Predictions:
    """Train on rentals due before ``cutoff`` and predict ``risk`` for those made on or after it.

    The features are the allowed rental duration and the customer's late rate before the cutoff.
    Evaluation uses only rentals due before ``as_of``, whose labels are known.
    """
    is_new = F.col("rental_date") >= timestamp_ntz_literal(cutoff)
    is_past = (F.col("due_at") < timestamp_ntz_literal(cutoff)) & ~is_new
    rentals = (
        with_due_time(rental, inventory, film)
        .filter(is_new | is_past)
        .select(
            "rental_id",
            "customer_id",
            "rental_duration",
            is_past.alias("is_past"),
            (F.col("due_at") < timestamp_ntz_literal(as_of)).alias("is_decided"),
            (F.isnull("return_date") | (F.col("return_date") > F.col("due_at"))).alias(
                "is_late"
            ),
        )
    )
    rental_features = materialize(_with_customer_late_rate(materialize(rentals)))
    features = [
        F.col("rental_duration"),
        F.log(F.col("late_rate") / (1 - F.col("late_rate"))),
    ]
    risk = fit_risk_model(rental_features.filter("is_past"), features, "is_late")
    scored = rental_features.filter("NOT is_past").withColumn("risk", risk)
    metrics = evaluate_risk_scores(scored.filter("is_decided"), "is_late")
    return Predictions(scored.select("rental_id", "is_late", "risk"), metrics)


def _with_customer_late_rate(rentals: DataFrame) -> DataFrame:
    """Add a smoothed, leave-one-out ``late_rate`` computed from the customer's past rentals."""
    past_rentals = rentals.filter("is_past")
    overall_rate = past_rentals.agg(
        (F.count_if("is_late") + 1) / (F.count("*") + 2)
    ).scalar()
    customer_stats = past_rentals.groupBy("customer_id").agg(
        F.count("*").alias("rentals"), F.count_if("is_late").alias("late")
    )
    other_count = F.col("rentals") - F.col("is_past").cast("int")
    other_late_count = F.col("late") - (F.col("is_past") & F.col("is_late")).cast("int")
    smoothed_rate = (other_late_count + _PRIOR_RENTALS * F.col("usual_rate")) / (
        other_count + _PRIOR_RENTALS
    )
    return (
        salted_join(rentals, customer_stats, ["customer_id"], ["rental_id"], "left")
        .withColumn("usual_rate", overall_rate)
        .withColumn("late_rate", F.coalesce(smoothed_rate, "usual_rate"))
        .select(*rentals.columns, "late_rate")
    )
