"""The model result type, plus training and evaluation helpers shared by the two risk models."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.storage import Folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Predictions:
    """A model's predictions and held-out metrics. A metric is None if it cannot be computed."""

    rows: DataFrame
    quality: Mapping[str, float | None]

    def report(self, out_dir: str) -> DataFrame:
        """Log the quality, save it as ``out_dir/quality.json`` and return the rows."""
        metrics_json = json.dumps(self.quality)
        log.info("held-out quality, saved in %s: %s", out_dir, metrics_json)
        Folder(self.rows.sparkSession, out_dir).create("quality.json", metrics_json)
        return self.rows


def fit_risk_model(
    train_df: DataFrame, features: list[Column], label_col: str
) -> Column:
    """Fit a logistic regression and return its probability as an expression of ``features``.

    Falls back to the smoothed positive rate if the training data does not contain both classes.
    """
    total, positives = train_df.agg(F.count("*"), F.count_if(label_col)).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))
    assembled = train_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(assembled)
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    log_odds = sum(
        (feature * weight for feature, weight in terms), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-log_odds))


def evaluate_risk_scores(scored: DataFrame, label_col: str) -> dict[str, float | None]:
    """Evaluate ``risk`` against ``label_col`` by ROC AUC and by mean risk versus positive rate."""
    labelled = scored.select("risk", F.col(label_col).cast("double").alias("label"))
    row_count, positive_rate, mean_risk = labelled.agg(
        F.count("*"), F.avg("label"), F.avg("risk")
    ).first()
    has_both_classes = positive_rate not in (None, 0, 1)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    return {
        "rows": row_count,
        "rate": positive_rate,
        "mean_risk": mean_risk,
        "area_under_roc": evaluator.evaluate(labelled) if has_both_classes else None,
    }
