"""Document quality classification by perplexity under a model trained on trusted text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.documents import filter_by_ids
from tillroll.llm.perplexity import (
    ModelSettings,
    held_out_perplexity,
    with_language_quantiles,
)
from tillroll.scratch import materialize


def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    trusted_share: float = 0.99,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return ``lang``, ``perplexity``, ``bucket``, ``threshold`` and ``kept`` for each ``doc_id``.

    An interpolated modified Kneser-Ney model per language is trained on all documents whose
    ``doc_id`` is in ``trusted``, and every document's n-grams are joined to its shards.

    ``threshold`` is the ``trusted_share`` quantile of the held-out perplexity of the language's
    trusted documents, so that fraction of good text is kept regardless of overall corpus quality.
    ``bucket`` is the perplexity tercile among all documents in the language: head, middle or
    tail. Upper bounds are inclusive for both the threshold and the buckets.

    A null or empty text is scored on its end marker only. Documents in a language without a model
    are kept, with a null perplexity and bucket. Other edge cases follow the package's conventions.
    """
    scores = materialize(held_out_perplexity(docs, trusted, settings))
    df = with_language_quantiles(scores, scores, {"head": 1 / 3, "middle": 2 / 3})
    df = with_language_quantiles(
        df, filter_by_ids(scores, trusted), {"threshold": trusted_share}
    )
    perplexity = F.col("perplexity")
    bucket = (
        F.when(perplexity <= F.col("head"), "head")
        .when(perplexity <= F.col("middle"), "middle")
        .when(perplexity.isNotNull(), "tail")
    )
    passes_threshold = F.coalesce(perplexity <= F.col("threshold"), F.lit(True))
    return df.select(
        "doc_id",
        "lang",
        "perplexity",
        bucket.alias("bucket"),
        "threshold",
        passes_threshold.alias("kept"),
    )
