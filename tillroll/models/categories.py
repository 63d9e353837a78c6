"""Suggest a category for a film from its description using a naive Bayes classifier."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.models.evaluation import Predictions
from tillroll.plans.rental.rollups import get_valid_film_categories
from tillroll.scratch import materialize

_SMOOTHING = 0.3


def suggest_categories(
    film: DataFrame, film_category: DataFrame, category: DataFrame, before_year: int
) -> Predictions:
    """Train on categorised films released before ``before_year`` and predict for all others.

    Films without a description are excluded. A prediction is correct if it matches any of
    the film's categories. Predictions are null if there is no training data.
    """
    labels = (
        get_valid_film_categories(film_category, category)
        .groupBy("film_id")
        .agg(F.collect_list("category_id").alias("labels"))
    )
    words = F.regexp_extract_all(
        F.lower(F.upper("description")), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    has_category = F.isnotnull("labels")
    films = materialize(
        film.filter(F.isnotnull("description"))
        .join(labels, "film_id", "left")
        .select(
            "film_id",
            "labels",
            # Add an empty-string sentinel token so that every film joins to every category.
            F.array_union(words, F.lit([""])).alias("words"),
            (has_category & (F.col("release_year") < before_year))
            .eqNullSafe(True)
            .alias("learn"),
        )
    )
    train_df = films.filter("learn").select(
        "words", F.explode("labels").alias("category_id")
    )
    predictions = materialize(_predict_categories(train_df, films.filter("NOT learn")))
    is_correct = F.array_contains("labels", F.col("category_id")).eqNullSafe(True)
    metrics = predictions.filter(has_category).agg(
        F.count("*").alias("films"), F.avg(is_correct.cast("int")).alias("accuracy")
    )
    result = predictions.select(
        "film_id", has_category.alias("has_category"), "category_id", "confidence"
    )
    return Predictions(result, metrics.first().asDict())


def _predict_categories(train_df: DataFrame, films: DataFrame) -> DataFrame:
    """Predict categories by joining to a word count table, which scales to any vocabulary size."""
    if train_df.isEmpty():
        return films.selectExpr(
            "film_id", "labels", "bigint(NULL) category_id", "0D confidence"
        )
    word_counts = materialize(
        train_df.select("category_id", F.explode("words").alias("word"))
        .groupBy("word", "category_id")
        .count()
    )
    gain = F.log1p(F.col("count") / _SMOOTHING).alias("gain")
    vocabulary = materialize(
        word_counts.groupBy("word").agg(
            F.collect_list(F.struct("category_id", gain)).alias("gains")
        )
    )
    # An in-vocabulary word's log-likelihood is gain - word_cost; gain is 0 if the category lacks it.
    word_cost = F.log(F.sum(F.size("words")) / _SMOOTHING + vocabulary.count())
    category_stats = materialize(
        train_df.groupBy("category_id").agg(
            F.log(F.count("*") + _SMOOTHING).alias("prior"),
            word_cost.alias("word_cost"),
        )
    )
    film_window = Window.partitionBy("film_id")
    score = F.col("score")
    in_vocab_count = F.sum("first_met").over(film_window)
    predictions = (
        films.select("film_id", F.explode("words").alias("word"))
        .join(vocabulary, "word")
        .select("film_id", F.posexplode("gains"))
        .groupBy("film_id", "col.category_id")
        .agg(
            F.sum("col.gain").alias("gain"),
            F.count_if(F.col("pos") == 0).alias("first_met"),
        )
        .join(category_stats, "category_id")
        .withColumn(
            "score",
            F.round(F.expr("prior + gain") - in_vocab_count * F.col("word_cost"), 9),
        )
        .withColumn("odds", F.exp(score - F.max(score).over(film_window)))
        .groupBy("film_id")
        .agg(
            F.min_by("category_id", F.struct(-score, "category_id")).alias(
                "category_id"
            ),
            (1 / F.sum("odds")).alias("confidence"),
        )
    )
    return films.select("film_id", "labels").join(predictions, "film_id")
