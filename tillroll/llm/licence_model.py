"""Logistic regression that predicts a paragraph's licence family from unigrams and bigrams."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.evaluation import let
from tillroll.llm.expressions import create_literal_df
from tillroll.llm.licence_notices import HARD_NEGATIVES
from tillroll.scratch import materialize

UNKNOWN = "unknown"
WORD_PATTERN = r"[\p{L}\p{N}]+"
_VARIANTS_PER_NOTICE = 40
_WORD_DROPOUT_PERCENT = 10
_TEMPERATURES = [0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 2.8]
_UNKNOWN_SHIFTS = [-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0]


@dataclass(frozen=True)
class LicenceModel:
    """Calibrated ``intercepts`` and n-gram ``weights`` for ``classes``, with unknown at index 0.

    The vocabulary comes only from the notices, so model size is independent of the corpus.
    """

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]

    def predict(self, paragraphs_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return ``key_cols``, the most likely ``family`` and its ``probability`` per paragraph.

        A ``paragraph`` with no n-gram in the vocabulary is treated as unknown and omitted.
        """
        # Integer thousandths make the sums order-independent and reduce shuffle size.
        records = (
            {"gram": gram, "weights": [round(1000 * weight) for weight in weights]}
            for gram, weights in self.weights.items()
        )
        weights_df = create_literal_df(
            paragraphs_df.sparkSession, records, "gram string, weights array<int>"
        )
        logits = [
            F.sum(F.get("weights", i)) / 1000 + bias
            for i, bias in enumerate(self.intercepts)
        ]
        max_logit = F.array_max("logits")
        family = F.element_at(
            F.lit(self.classes), F.array_position("logits", max_logit).cast("int")
        )
        probability = F.exp(max_logit - _log_sum_exp(F.col("logits")))
        return (
            paragraphs_df.select(
                *key_cols, F.explode(ngrams(tokenize_words("paragraph"))).alias("gram")
            )
            .join(F.broadcast(weights_df), "gram")
            .groupBy(*key_cols)
            .agg(F.array(*logits).alias("logits"))
            .select(*key_cols, family.alias("family"), probability.alias("probability"))
        )


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def word_pairs(words: Column) -> Column:
    """Return the bigrams of ``words`` as space-separated strings."""
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(next_words, lambda word, i: F.concat(words[i], F.lit(" "), word))


def ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams of ``words``."""
    return let(words, lambda tokens: F.array_union(tokens, word_pairs(tokens)))


def create_notices_df(
    spark: SparkSession, notices: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per ``notice`` with its ``family`` and tokenized ``words``."""
    records = (
        {"family": family, "notice": text}
        for family in notices
        for text in notices[family]
    )
    notices_df = create_literal_df(spark, records, "family string, notice string")
    return notices_df.withColumn("words", tokenize_words("notice"))


def train_licence_model(
    notices: Mapping[str, Sequence[str]], background_df: DataFrame
) -> LicenceModel:
    """Train a classifier on ``notices`` and a bounded sample of background ``paragraph`` rows.

    Each notice is augmented with word dropout and background text. The background paragraphs
    and hard negatives form the unknown class. A quarter of the examples are held out to
    calibrate the temperature and the unknown class's logit shift by minimizing log loss.
    """
    classes = [UNKNOWN, *notices]
    notices_df = create_notices_df(
        background_df.sparkSession, {UNKNOWN: HARD_NEGATIVES, **notices}
    )
    ngrams_df = notices_df.select(F.explode(ngrams(F.col("words"))))
    vocabulary = sorted({gram for (gram,) in ngrams_df.collect()})
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    label = (F.array_position(F.lit(classes), F.col("family")) - 1).cast("int")
    examples_df = _build_training_examples(
        notices_df, background_df, vocabulary
    ).withColumn("label", label)
    # The dataset is small, so use a single sorted partition to make training deterministic.
    sorted_df = examples_df.repartition(1).sortWithinPartitions("draw")
    examples_df = vectorizer.transform(materialize(sorted_df))
    is_holdout = F.pmod("draw", F.lit(4)) == 0
    lr_model = LogisticRegression(
        family="multinomial", regParam=1e-3, standardization=False, maxIter=30, tol=1e-4
    ).fit(examples_df.filter(~is_holdout))
    temperature, shift = _fit_calibration(
        lr_model.transform(examples_df.filter(is_holdout))
    )
    intercepts = lr_model.interceptVector.toArray() / temperature
    intercepts[0] += shift
    weights = (lr_model.coefficientMatrix.toArray().T / temperature).tolist()
    return LicenceModel(
        classes, intercepts.tolist(), dict(zip(vocabulary, weights, strict=True))
    )


def _build_training_examples(
    notices_df: DataFrame, background_df: DataFrame, vocabulary: list[str]
) -> DataFrame:
    """Return training examples with ``family``, ``grams`` and a pseudorandom hash ``draw``."""
    vocabulary_array = F.split(F.lit(",".join(vocabulary)), ",")
    negatives_df = materialize(
        background_df.select(
            F.array_intersect(
                ngrams(tokenize_words("paragraph")), vocabulary_array
            ).alias("grams"),
            F.xxhash64("paragraph").alias("draw"),
        ).withColumn("number", F.row_number().over(Window.orderBy("draw")) - 1)
    )
    variant_hash = F.col("draw")
    retained_words = F.filter(
        "words",
        lambda _, i: F.pmod(F.xxhash64(variant_hash, i), F.lit(100))
        >= _WORD_DROPOUT_PERCENT,
    )
    # About half of the indices match no paragraph, so those variants get no background text.
    background_index = F.pmod(
        F.xxhash64(variant_hash), F.lit(2 * negatives_df.count() + 1)
    )
    variants_df = (
        notices_df.withColumn(
            "variant", F.explode(F.sequence(F.lit(1), F.lit(_VARIANTS_PER_NOTICE)))
        )
        .withColumn("draw", F.xxhash64("notice", "variant"))
        .select(
            "family",
            "draw",
            ngrams(retained_words).alias("own"),
            background_index.alias("number"),
        )
        .join(negatives_df.drop("draw"), "number", "left")
        .select(
            "family",
            F.array_union("own", F.coalesce("grams", "own")).alias("grams"),
            "draw",
        )
    )
    return variants_df.unionByName(
        negatives_df.select(F.lit(UNKNOWN).alias("family"), "grams", "draw")
    )


def _fit_calibration(predictions_df: DataFrame) -> tuple[float, float]:
    calibrated_logits = F.transform(
        "raw",
        lambda logit, i: logit / F.col("temperature")
        + F.when(i == 0, F.col("shift")).otherwise(0),
    )
    log_loss = _log_sum_exp(F.col("logits")) - F.col("logits")[F.col("label")]
    best_params = (
        predictions_df.select(
            "label", vector_to_array(F.col("rawPrediction")).alias("raw")
        )
        .withColumn("temperature", F.explode(F.lit(_TEMPERATURES)))
        .withColumn("shift", F.explode(F.lit(_UNKNOWN_SHIFTS)))
        .withColumn("logits", calibrated_logits)
        .groupBy("temperature", "shift")
        .agg(F.avg(log_loss).alias("loss"))
        .orderBy("loss", "temperature", "shift")
        .first()
    )
    return best_params["temperature"], best_params["shift"]


def _log_sum_exp(logits: Column) -> Column:
    def compute_with_shift(max_logit: Column) -> Column:
        return max_logit + F.log(
            F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - max_logit))
        )

    return let(F.array_max(logits), compute_with_shift)
