"""N-gram counts over all input texts, used to estimate a Kneser-Ney model.

An n-gram is a sequence of 32-bit word hashes in reverse order: ``w0`` is predicted from ``w1``,
``w2`` and so on. N-grams are pre-aggregated in each task and then sharded by their last two
words (Brants et al., 2007). A single shuffle therefore yields the counts for bigrams and all
higher orders, while a frequent word is still distributed across all shards.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.shards import delta_encode, narrowed, compress_int_arrays, unpack
from tillroll.llm.words import (
    splitmix64,
    concat_ranges,
    runs,
    slice_text_batches,
    hash_words,
)

KEY_BITS = 48
VOCABULARY_SIZE = 1 << 32
# Counts of counts: the number of ``grams`` per ``length`` and adjusted ``count``, and the
# ``total`` of those counts.
SPECTRUM = pa.list_(
    pa.struct(dict.fromkeys(["length", "count", "grams", "total"], pa.int64()))
)

_BEGIN, _END = 0, 1
_MANY = 5
_TEXT_BYTES_PER_SHARD = 2 << 20
_MIN_SHARDS = 4
_MERGE_ROWS = 1 << 20
_SHARD = ["first_shard", "shards", "shard"]
_BLOCKS = pa.schema(dict.fromkeys(_SHARD, pa.int64()) | {"block": pa.binary()})
_COUNTS = _BLOCKS.append(pa.field("spectrum", SPECTRUM))


class NgramLevel(NamedTuple):
    """A shard's distinct ``grams`` of one length, with each ``suffix`` index in the level below.

    At the highest order, ``adjusted`` equals the raw count ``seen``. At lower orders it is the
    continuation count (the number of distinct preceding words). A shard's unigram counts are partial.
    """

    grams: np.ndarray
    seen: np.ndarray
    adjusted: np.ndarray
    suffix: np.ndarray | None


def compute_shard_layout(texts: DataFrame) -> DataFrame:
    """Allocate ``shards`` to each ``model`` by its ``text`` size, starting at its ``first_shard``."""
    required_shards = F.ceil(F.sum(F.octet_length("text")) / _TEXT_BYTES_PER_SHARD)
    models = texts.groupBy("model").agg(
        F.greatest(required_shards, F.lit(_MIN_SHARDS)).alias("shards")
    )
    end_shard = F.sum("shards").over(Window.orderBy("model"))
    return models.withColumn("first_shard", end_shard - F.col("shards"))


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return a count ``spectrum`` and a ``block`` for :func:`decode_ngram_levels` per ``shard``.

    Each ``text`` must have its model's :func:`compute_shard_layout` columns, which are preserved.
    """

    def aggregate_shard(
        key: tuple[pa.Scalar, ...], blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        ngrams, counts = _merge_blocks(blocks)
        sort_indices = np.argsort(ngrams[0].astype(np.uint64) << 32 | ngrams[1])
        last_words, *context = ngrams[:, sort_indices]
        block = compress_int_arrays(
            narrowed(counts[sort_indices]), delta_encode(last_words), *context
        )
        higher_levels = enumerate(decode_ngram_levels(block)[1:], 2)
        spectrum = [
            row
            for length, level in higher_levels
            for row in compute_count_spectrum(length, level.adjusted)
        ]
        row = [*(part.as_py() for part in key), block, spectrum]
        yield pa.record_batch([[value] for value in row], schema=_COUNTS)

    return (
        texts.select("first_shard", "shards", "text")
        .mapInArrow(partial(_build_count_blocks, order), from_arrow_schema(_BLOCKS))
        .groupBy(*_SHARD)
        .applyInArrow(aggregate_shard, from_arrow_schema(_COUNTS))
    )


def decode_ngram_levels(block: bytes) -> list[NgramLevel]:
    """Decode a shard's count block into one level per n-gram length, starting with unigrams."""
    counts, last_word_deltas, *context = unpack(block)
    ngrams = np.stack([np.cumsum(last_word_deltas, dtype=np.uint32), *context])
    counts = counts.astype(np.int64)
    levels, adjusted_counts = [], counts
    while len(ngrams) > 1:
        suffixes, suffix_indices = _deduplicate_ngrams(ngrams[:-1])
        levels.append(NgramLevel(ngrams, counts, adjusted_counts, suffix_indices))
        ngrams = suffixes
        counts = np.bincount(suffix_indices, counts)
        adjusted_counts = np.bincount(suffix_indices)
    return [NgramLevel(ngrams, counts, adjusted_counts, None), *reversed(levels)]


def compute_count_spectrum(
    length: int, adjusted_counts: np.ndarray
) -> list[tuple[int, ...]]:
    """Return ``SPECTRUM`` entries, grouping counts of five or more into the last bucket."""
    capped_counts = np.minimum(adjusted_counts, _MANY)
    frequencies = np.bincount(capped_counts)
    totals = np.bincount(capped_counts, adjusted_counts)
    return [
        (length, int(n), int(frequencies[n]), int(totals[n]))
        for n in np.flatnonzero(totals)
    ]


def extract_ngrams(
    texts: pa.Array, order: int, from_begin: bool = False
) -> tuple[np.ndarray, ...]:
    """Return the n-grams ending at each lowercased word or end marker, and their count per text.

    The result has one column per n-gram. Texts are left-padded with begin markers; with
    ``from_begin``, each text starts with an n-gram consisting only of those markers.
    """
    hashes, word_counts = hash_words(pc.utf8_lower(texts))
    ends = np.cumsum(word_counts + order + 1) - 1
    padded = np.full(ends[-1] + 1, _BEGIN, np.uint32)
    padded[concat_ranges(ends - word_counts, word_counts)] = np.maximum(
        hashes >> np.uint64(32), _END + 1
    )
    padded[ends] = _END
    ngrams_per_text = word_counts + 1 + from_begin
    positions = concat_ranges(ends + 1 - ngrams_per_text, ngrams_per_text)
    return np.stack([padded[positions - lag] for lag in range(order)]), ngrams_per_text


def hash_ngrams(ngrams: np.ndarray, seeds: np.ndarray | None = None) -> np.ndarray:
    """Return a 64-bit hash per n-gram. Pass suffix hashes as ``seeds`` to hash incrementally."""
    hashes = np.zeros(ngrams.shape[1], np.uint64) if seeds is None else seeds
    for words in ngrams:
        hashes = splitmix64(hashes + words)
    return hashes


def assign_shards(
    suffix_hashes: np.ndarray, first_shard: np.ndarray | int, shards: np.ndarray | int
) -> np.ndarray:
    """Return each n-gram's shard for counting and lookup, given the hash of up to two final words."""
    return first_shard + suffix_hashes % shards


def compute_ngram_keys(
    hashes: np.ndarray, shard_ids: np.ndarray, width: int
) -> np.ndarray:
    """Map n-gram hashes to keys within each shard's range of ``width`` keys."""
    return shard_ids * width + hashes // ((1 << 64) // width + 1)


def _build_count_blocks(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sorted_batch = batch.sort_by("first_shard")
        model_batches = (
            sorted_batch.slice(a, b - a)
            for a, b in runs(sorted_batch["first_shard"].to_numpy())
        )
        for rows in slice_text_batches(model_batches):
            layout = {name: rows[name][0].as_py() for name in ("first_shard", "shards")}
            ngrams, _ = extract_ngrams(rows["text"], order)
            ngrams, counts = _sum_ngram_counts(ngrams, np.ones(ngrams.shape[1]))
            shard_ids = narrowed(assign_shards(hash_ngrams(ngrams[:2]), **layout))
            sort_indices = np.argsort(shard_ids, kind="stable")
            blocks = []
            for start, end in runs(shard_ids[sort_indices]):
                indices = sort_indices[start:end]
                block = compress_int_arrays(
                    narrowed(counts[indices]), *ngrams[:, indices]
                )
                blocks.append(
                    layout | {"shard": int(shard_ids[indices[0]]), "block": block}
                )
            yield pa.RecordBatch.from_pylist(blocks, _BLOCKS)


def _deduplicate_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and the index of each input n-gram among them."""
    codes, distinct_hashes = pd.factorize(hash_ngrams(ngrams))
    source_indices = np.empty(len(distinct_hashes), np.int64)
    source_indices[codes] = np.arange(len(codes))
    return ngrams.take(source_indices, axis=1), codes


def _sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and the sum of ``counts`` for each."""
    distinct_ngrams, codes = _deduplicate_ngrams(ngrams)
    return distinct_ngrams, np.bincount(codes, counts).astype(np.int64)


def _merge_blocks(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """Aggregate a shard's blocks incrementally so memory scales with its distinct n-grams."""

    def merge_chunks() -> tuple[np.ndarray, ...]:
        return _sum_ngram_counts(
            *(np.concatenate(arrays, axis=-1) for arrays in zip(*chunks, strict=True))
        )

    chunks, pending_rows = [], 0
    for batch in batches:
        for block in batch["block"]:
            counts, *words = unpack(block.as_py())
            chunks.append((np.stack(words), counts))
            pending_rows += len(counts)
            if pending_rows > _MERGE_ROWS:
                chunks, pending_rows = [merge_chunks()], 0
    return merge_chunks()
