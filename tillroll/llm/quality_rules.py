"""Quality rules that reject short, repetitive, garbled or overly predictable documents."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.documents import deduplicate_documents, filter_by_ids
from tillroll.llm.perplexity import (
    ModelSettings,
    held_out_perplexity,
    with_language_quantiles,
)
from tillroll.llm.words import (
    is_whitespace,
    splitmix64,
    get_text_buffers,
    slice_text_batches,
    hash_ngrams,
    hash_words,
)
from tillroll.llm.workspace import use_small_arrow_batches
from tillroll.scratch import materialize

_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
_SYMBOLS = b"#*$%&|<>"
_REPEAT_NGRAM_SIZE = 3
_MAX_TRUSTED_SYMBOLS_PER_WORD = 0.1


def apply_quality_rules(
    docs: DataFrame,
    trusted: DataFrame | None = None,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    upper_fence: float = 4.0,
    trusted_share: float = 0.99,
    lower_fence: float = 1.5,
    lowest_share: float = 0.005,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return each document's :func:`text_measures`, ``base_failed``, ``kept`` and perplexity bounds.

    ``base_failed`` means fewer than ``min_words`` words, or more than ``max_repeat_percent``
    of them in repeated trigrams. Any other document is ``kept`` if its ``perplexity`` is at most
    ``upper_band`` and its ``unigram_perplexity`` at least ``lower_band``. The modified Kneser-Ney
    model is trained on all documents whose ``doc_id`` is in ``trusted`` and stored in sorted hash
    arrays. ``trusted`` defaults to documents that pass the base rules and have few symbols per word.

    The bounds depend only on the language's trusted documents that pass the base rules, so other
    text cannot skew them. The upper bound, ``upper_fence`` times their ``trusted_share`` quantile,
    rejects garbled text. The lower bound, their ``lowest_share`` quantile divided by
    ``lower_fence``, rejects strings of common words. It uses unigram perplexity because good text
    with many near duplicates has the lowest perplexity under the full model.

    A null text has no words and fails. Only the base rules apply to languages without a model.
    Other edge cases follow the package's conventions.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    with use_small_arrow_batches(docs.sparkSession):
        metrics = materialize(
            text_measures(docs).withColumn("base_failed", base_failed)
        )
    if trusted is None:
        has_few_symbols = F.col("n_symbols") <= _MAX_TRUSTED_SYMBOLS_PER_WORD * n_words
        trusted = metrics.where(~F.col("base_failed") & has_few_symbols)
    df = materialize(
        metrics.join(held_out_perplexity(docs, trusted, settings), "doc_id")
    )
    reference_scores = filter_by_ids(df.where("NOT base_failed"), trusted)
    df = with_language_quantiles(df, reference_scores, {"highest": trusted_share})
    df = with_language_quantiles(
        df, reference_scores, {"lowest": lowest_share}, "unigram_perplexity"
    )
    lower_bound = F.col("lowest") / lower_fence
    upper_bound = F.col("highest") * upper_fence
    within_bounds = (F.col("unigram_perplexity") >= lower_bound) & (
        F.col("perplexity") <= upper_bound
    )
    passes_rules = ~F.col("base_failed") & F.coalesce(within_bounds, F.lit(True))
    return df.select(
        "doc_id",
        *_METRIC_COLUMNS,
        "base_failed",
        passes_rules.alias("kept"),
        "lang",
        "perplexity",
        "unigram_perplexity",
        lower_bound.alias("lower_band"),
        upper_bound.alias("upper_band"),
    )


def text_measures(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and five metrics computed over each document's full text.

    The metrics count words, code points in words, the symbols ``#*$%&|<>``, non-blank lines
    that duplicate an earlier line, and words covered by a repeated trigram.
    """
    schema = ", ".join(f"{name} long" for name in ("doc_id", *_METRIC_COLUMNS))
    return deduplicate_documents(docs).mapInArrow(_compute_batch_metrics, schema)


def _compute_batch_metrics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    is_symbol = np.isin(np.arange(256), list(_SYMBOLS))
    for rows in slice_text_batches(batches):
        data, offsets = get_text_buffers(rows["text"])
        word_hashes, word_counts = hash_words(rows["text"])
        is_continuation_byte = data & 0xC0 == 0x80
        metrics = [
            word_counts,
            np.diff(offsets)
            - _count_per_text(is_whitespace(data) | is_continuation_byte, offsets),
            _count_per_text(is_symbol[data], offsets),
            [
                _count_duplicate_lines(text)
                for text in rows["text"].cast(pa.large_binary()).to_pylist()
            ],
            _count_per_text(
                _flag_repeated_ngram_words(word_hashes, word_counts),
                np.cumsum([0, *word_counts]),
            ),
        ]
        yield pa.record_batch(
            [rows["doc_id"], *metrics], names=["doc_id", *_METRIC_COLUMNS]
        )


def _count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _flag_repeated_ngram_words(
    word_hashes: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    ngram_hashes, remaining_words = hash_ngrams(
        word_hashes, word_counts, _REPEAT_NGRAM_SIZE
    )
    ngram_hashes += np.repeat(
        splitmix64(np.arange(len(word_counts), dtype=np.uint64)), word_counts
    )
    is_repeated = pd.Series(ngram_hashes).duplicated(keep=False).to_numpy()
    starts = np.flatnonzero(is_repeated & (remaining_words >= _REPEAT_NGRAM_SIZE))
    in_repeated_ngram = np.zeros(len(word_hashes), bool)
    for offset in range(_REPEAT_NGRAM_SIZE):
        in_repeated_ngram[starts + offset] = True
    return in_repeated_ngram
