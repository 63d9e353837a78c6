"""Detect paragraphs that contain a licence notice and classify their licence family."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.evaluation import let
from tillroll.llm.documents import (
    broadcast_if_small,
    deduplicate_documents,
    filter_by_ids,
)
from tillroll.llm.expressions import null_to_empty
from tillroll.llm.licence_model import (
    UNKNOWN,
    WORD_PATTERN,
    create_notices_df,
    tokenize_words,
    train_licence_model,
    word_pairs,
)
from tillroll.llm.licence_notices import NOTICES
from tillroll.scratch import materialize

# Paragraphs matching these keywords are not safe to use as negative examples.
_LEGAL_KEYWORDS_PATTERN = (
    r"(?i)licen[cs]|copyright|rights|permi|public domain|prohibited"
)


def find_licences(
    docs: DataFrame,
    *,
    separator: str = r"\n",
    min_probability: float = 0.5,
    min_overlap: float = 0.6,
    background_documents: int = 2000,
    notices: Mapping[str, Sequence[str]] = NOTICES,
) -> DataFrame:
    """Return one row per paragraph classified as containing a licence notice.

    The columns are ``doc_id``, ``paragraph_no`` (zero-based), ``family``, its calibrated
    ``probability``, the family's best-matching ``notice``, ``overlap`` (the fraction of that
    notice's bigrams found in the paragraph) and ``confirmed`` (``overlap >= min_overlap``).
    Paragraphs scoring below ``min_probability`` are treated as unknown and omitted.

    Text is split on the ``separator`` regex and every paragraph is classified. A notice can
    span paragraphs, so a paragraph is joined with its continuation for classification when the
    break splits a notice bigram. Notices that overlap a paragraph are also matched against the
    surrounding words, up to the length of the longest notice. The model is trained on ``notices``
    and one background paragraph from each of at most ``background_documents`` documents, sampled
    by a hash of their ids.

    Null or empty text produces no rows. Ties between families go to the first one listed.
    Other edge cases follow the package's conventions.
    """
    paragraphs = F.split(null_to_empty("text"), separator).alias("paragraphs")
    texts_df = deduplicate_documents(docs).select("doc_id", paragraphs)
    model = train_licence_model(
        notices, _sample_background_paragraphs(texts_df, background_documents)
    )
    key_cols = ["doc_id", "paragraph_no"]
    notices_df = create_notices_df(docs.sparkSession, notices)
    tokenized_notices = [row.words for row in notices_df.collect()]
    context_size = max(map(len, tokenized_notices))
    unwrapped = _with_continuations(tokenized_notices, context_size)
    paragraph_cols = [
        "doc_id",
        F.posexplode(unwrapped).alias("paragraph_no", "paragraph"),
    ]
    predictions_df = materialize(
        model.predict(texts_df.select(*paragraph_cols), key_cols).filter(
            (F.col("family") != UNKNOWN) & (F.col("probability") >= min_probability)
        )
    )
    bigrams = F.array_distinct(word_pairs(F.col("words"))).alias("pairs")
    templates_df = notices_df.agg(
        F.collect_list(F.struct("family", "notice", bigrams)).alias("templates")
    )
    best_match = let(
        tokenize_words("paragraph"),
        lambda words: _best_template_match(words, context_size),
    )
    return (
        filter_by_ids(texts_df, predictions_df)
        .join(broadcast_if_small(predictions_df), "doc_id")
        .select(
            *key_cols,
            "family",
            "probability",
            F.inline(F.array(_with_neighbours(context_size))),
        )
        .crossJoin(F.broadcast(templates_df))
        .select(*key_cols, "family", "probability", F.inline(F.array(best_match)))
        .withColumn("confirmed", F.col("overlap") >= min_overlap)
    )


def _sample_background_paragraphs(texts_df: DataFrame, max_documents: int) -> DataFrame:
    sampled_ids_df = (
        texts_df.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(max_documents)
    )
    sample_index = F.pmod(F.hash("doc_id"), F.size("paragraphs"))
    paragraphs_df = filter_by_ids(texts_df, sampled_ids_df).select(
        F.get("paragraphs", sample_index).alias("paragraph")
    )
    return materialize(paragraphs_df).filter(
        ~F.col("paragraph").rlike(_LEGAL_KEYWORDS_PATTERN)
    )


def _with_continuations(
    tokenized_notices: Sequence[Sequence[str]], context_size: int
) -> Column:
    """Join each paragraph with the following ones while each break splits a notice bigram."""
    paragraphs = F.col("paragraphs")
    notice_bigrams = sorted(
        {" ".join(pair) for words in tokenized_notices for pair in pairwise(words)}
    )

    def has_no_continuation(paragraph: Column, index: Column) -> Column:
        last_word = F.reverse(F.regexp_extract(F.reverse(paragraph), WORD_PATTERN, 0))
        next_word = F.regexp_extract(
            null_to_empty(F.get(paragraphs, index + 1)), WORD_PATTERN, 0
        )
        return ~F.lower(F.concat_ws(" ", last_word, next_word)).isin(notice_bigrams)

    def join_continuations(end_flags: Column, index: Column) -> Column:
        length = F.array_position(
            F.array_append(F.slice(end_flags, index + 1, context_size), True), True
        )
        return F.array_join(F.slice(paragraphs, index + 1, length.cast("int")), " ")

    return let(
        F.transform(paragraphs, has_no_continuation),
        lambda end_flags: F.transform(
            end_flags, lambda _, index: join_continuations(end_flags, index)
        ),
    )


def _with_neighbours(context_size: int) -> Column:
    """Return the ``paragraph`` with up to ``context_size`` paragraphs ``before`` and ``after``."""
    index = F.col("paragraph_no")
    num_preceding = F.least(index, F.lit(context_size))
    return F.struct(
        F.array_join(
            F.slice("paragraphs", index - num_preceding + 1, num_preceding), " "
        ).alias("before"),
        F.get("paragraphs", index).alias("paragraph"),
        F.array_join(F.slice("paragraphs", index + 2, context_size), " ").alias(
            "after"
        ),
    )


def _best_template_match(words: Column, context_size: int) -> Column:
    """Return the family's best ``overlap`` and ``notice`` in the paragraph or its context."""
    preceding_words = F.reverse(
        F.slice(F.reverse(tokenize_words("before")), 1, context_size)
    )
    context_words = F.concat(
        preceding_words, words, F.slice(tokenize_words("after"), 1, context_size)
    )

    def select_best_in_family(matches: Column) -> Column:
        family_matches = F.filter(
            matches, lambda match: match["family"] == F.col("family")
        )
        return F.array_max(
            F.transform(family_matches, lambda m: m.dropFields("family", "shared"))
        )

    def find_best_match(pairs: Column) -> Column:
        context_matches = let(
            let(let(context_words, word_pairs), _match_templates),
            _drop_dominated_matches,
        )
        overlapping_matches = F.filter(
            context_matches, lambda match: F.arrays_overlap(match["shared"], pairs)
        )
        return select_best_in_family(
            F.concat(_match_templates(pairs), overlapping_matches)
        )

    return let(word_pairs(words), find_best_match)


def _match_templates(pairs: Column) -> Column:
    def score_template(template: Column) -> Column:
        return let(
            F.array_intersect(pairs, template["pairs"]),
            lambda shared: F.struct(
                (
                    F.size(shared) / F.greatest(F.size(template["pairs"]), F.lit(1))
                ).alias("overlap"),
                template["notice"].alias("notice"),
                template["family"].alias("family"),
                shared.alias("shared"),
            ),
        )

    return F.transform("templates", score_template)


def _drop_dominated_matches(matches: Column) -> Column:
    """Drop a match if most of its bigrams belong to a higher-scoring notice of another family.

    Related notices, such as GPL and LGPL, differ by a word that may fall on another line.
    """

    def dominates(other: Column, match: Column) -> Column:
        num_shared = F.size(F.array_intersect(other["shared"], match["shared"]))
        is_better_match = (other["overlap"] > match["overlap"]) & (
            other["family"] != match["family"]
        )
        return is_better_match & (2 * num_shared > F.size(match["shared"]))

    return F.filter(
        matches, lambda match: ~F.exists(matches, lambda other: dominates(other, match))
    )
