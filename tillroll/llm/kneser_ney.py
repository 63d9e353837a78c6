"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998) over sharded counts.

Given an adjusted count ``a``, its discount ``D`` and the total count ``T`` for a context ``h``::

    p(w | h) = (a(h w) - D) / T(h) + backoff(h) * p(w | h without its first word)

``backoff(h)`` is the probability mass left over by the retained (unpruned) continuations of
``h``. The recursion ends in a uniform distribution over all word hashes, which gives
out-of-vocabulary (OOV) words their probability.

N-grams are sharded by suffix, so only context totals and unigram counts need cross-shard
aggregation. Each shard sends its partial statistics to the shard that owns the key and receives
the merged totals. They are shuffled as packed blocks, since one row per n-gram would be several
times the size of the text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.ngram_counts import (
    SPECTRUM,
    VOCABULARY_SIZE,
    NgramLevel,
    hash_ngrams,
    compute_ngram_keys,
    assign_shards,
    decode_ngram_levels,
    compute_count_spectrum,
)
from tillroll.llm.shards import delta_encode, narrowed, compress_int_arrays, unpack
from tillroll.llm.words import runs
from tillroll.llm.workspace import Materializer, union_all, workspace

# Weights are quantized to multiples of this unit, so sums do not depend on summation order.
WEIGHT_UNIT = 2.0**-20

# Indices of the per-key statistics. A unigram has an adjusted count. A context has its total count,
# the pruned part of that total, and the number of retained continuations with count 1, 2 and 3+.
_AS_WORD = 0
_TOTAL = 1
_UNLISTED = 2
_LISTED = slice(3, 6)
_FIGURES = 6
# Sentinel sender values for a shard's own n-gram counts and for the keys that it owns.
_COUNTS, _OWNED = -2, -1
_PARTIAL_STATS_SCHEMA = pa.schema(
    dict.fromkeys(["first_shard", "shard", "sender"], pa.int64())
    | {"block": pa.binary()}
)
_MERGED_STATS_SCHEMA = _PARTIAL_STATS_SCHEMA.append(pa.field("spectrum", SPECTRUM))
_SHARDS_SCHEMA = pa.schema({"shard": pa.int32(), "content": pa.binary()})


def compute_ngram_weights(
    counts: DataFrame,
    width: int,
    min_count: int,
    num_passes: int,
    materialize_output: Materializer,
) -> DataFrame:
    """Convert n-gram counts to additive weights, serialized as each ``shard``'s ``content``.

    A text's log probability is the sum of the weights of its n-grams of all lengths. A retained
    n-gram's weight is its log gain over backing off, and a context's weight is its log backoff,
    so each n-gram can be looked up independently in its own shard. The unigram weights alone
    sum to the log probability of the words without any context.

    Higher-order n-grams that occur fewer than ``min_count`` times are pruned but still count
    toward all other statistics. Shards are passed to ``materialize_output`` in ``num_passes``
    batches, so that only one batch's shuffle data is on disk at a time. The result is the union
    of the materialized batches.
    """

    def group_by_shard(df: DataFrame, pass_index: int) -> GroupedData:
        return df.where(F.col("shard") % num_passes == pass_index).groupBy("shard")

    with workspace(counts.sparkSession) as materialize_temp:
        merged_stats = materialize_temp(
            counts.drop("spectrum")
            .mapInArrow(
                partial(_compute_partial_stats, width, min_count),
                from_arrow_schema(_PARTIAL_STATS_SCHEMA),
            )
            .groupBy("shard")
            .applyInArrow(_merge_partial_stats, from_arrow_schema(_MERGED_STATS_SCHEMA))
        )
        blocks = union_all([counts.withColumn("sender", F.lit(_COUNTS)), merged_stats])
        shard_ids = F.expr("explode(sequence(first_shard, first_shard + shards - 1))")
        models = materialize_temp(
            _compute_model_stats(blocks).withColumn("shard", shard_ids)
        )
        return union_all(
            materialize_output(
                group_by_shard(models, pass_index)
                .cogroup(
                    group_by_shard(
                        blocks.select("shard", "sender", "block"), pass_index
                    )
                )
                .applyInArrow(
                    partial(_build_model_shard, width, min_count),
                    from_arrow_schema(_SHARDS_SCHEMA),
                )
            )
            for pass_index in range(num_passes)
        )


def load_weights(content: bytes) -> tuple[np.ndarray, ...]:
    """Deserialize a shard into its sorted keys, weights and unigram weights."""
    key_deltas, weights, unigram_weights = unpack(content)
    return np.cumsum(key_deltas), weights.view(np.int32), unigram_weights.view(np.int32)


def _compute_model_stats(blocks: DataFrame) -> DataFrame:
    """Compute each model's ``levels``: the discounts for counts of 1, 2 and 3+ by n-gram length.

    Each level also has its ``total`` count and the amount discounted from it (``taken``).
    """

    def count_ngrams(count: int) -> Column:
        return F.sum(F.when(F.col("count") == count, F.col("grams"))).cast("double")

    def estimate_discount(count: int) -> Column:
        estimate = count - (count + 1) * count_ngrams(1) / (
            count_ngrams(1) + 2 * count_ngrams(2)
        ) * (count_ngrams(count + 1) / count_ngrams(count))
        # With sparse data, the estimate may be null or leave no probability mass for backoff.
        return F.when(estimate > 0, estimate).otherwise(count / 2)

    def sum_discounts(count: int) -> Column:
        return estimate_discount(count) * F.expr(
            f"sum(if(least(count, 3) = {count}, grams, 0))"
        )

    levels = F.sort_array(
        F.collect_list(F.struct("length", "discounts", "total", "taken"))
    )
    return (
        blocks.select("first_shard", "shards", F.inline("spectrum"))
        .groupBy("first_shard", "length")
        .agg(
            F.max("shards").alias("shards"),
            F.array(*map(estimate_discount, (1, 2, 3))).alias("discounts"),
            F.sum("total").alias("total"),
            sum(map(sum_discounts, (1, 2, 3))).alias("taken"),
        )
        .groupBy("first_shard")
        .agg(F.max("shards").alias("shards"), levels.alias("levels"))
    )


def _compute_keys(ngrams: np.ndarray, model: dict, width: int) -> np.ndarray:
    suffix_hashes = hash_ngrams(ngrams[:2])
    shard_ids = assign_shards(suffix_hashes, model["first_shard"], model["shards"])
    return compute_ngram_keys(hash_ngrams(ngrams[2:], suffix_hashes), shard_ids, width)


def _index_shared_keys(
    levels: list[NgramLevel], model: dict, width: int
) -> tuple[np.ndarray, list]:
    """Return a shard's sorted unique word and context keys, and each level's indices into them."""
    shared_ngrams = [levels[0].grams, *(level.grams[1:] for level in levels[1:])]
    keys = [_compute_keys(ngrams, model, width) for ngrams in shared_ngrams]
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return unique_keys, _split_like(inverse, keys)


def _split_like(values: np.ndarray, parts: list[np.ndarray]) -> list[np.ndarray]:
    return np.split(values, np.cumsum([len(part) for part in parts])[:-1])


def _compute_partial_stats(
    width: int, min_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each input shard's partial statistics as one block per shard that owns the keys."""
    for row in (b.slice(n, 1).to_pylist()[0] for b in batches for n in range(len(b))):
        levels = decode_ngram_levels(row["block"])
        keys, indices = _index_shared_keys(levels, row, width)
        lengths = np.ones(len(keys), np.uint8)
        stats = np.zeros((_FIGURES, len(keys)), np.int64)
        stats[_AS_WORD, indices[0]] = levels[0].adjusted
        for (ngrams, raw_counts, adjusted, _), contexts in zip(
            levels[1:], indices[1:], strict=True
        ):
            lengths[contexts] = len(ngrams) - 1
            bucket = np.minimum(adjusted, 3) * (raw_counts >= min_count)
            increments = [
                adjusted,
                adjusted * (bucket == 0),
                bucket == 1,
                bucket == 2,
                bucket == 3,
            ]
            for stat, increment in zip(stats[_TOTAL:], increments, strict=True):
                np.add.at(stat, contexts, increment.astype(np.int64))
        sender_fields = {"first_shard": row["first_shard"], "sender": row["shard"]}
        blocks = []
        for start, end in runs(keys // width):
            span = slice(start, end)
            block = compress_int_arrays(
                delta_encode(keys[span]), lengths[span], *map(narrowed, stats[:, span])
            )
            blocks.append(
                sender_fields | {"shard": int(keys[start]) // width, "block": block}
            )
        yield pa.RecordBatch.from_pylist(blocks, _PARTIAL_STATS_SCHEMA)


def _merge_partial_stats(parts: pa.Table) -> pa.Table:
    """Sum partial statistics into one block for the owner and one per sender, in the order sent."""
    key_deltas, lengths, *partial_stats = zip(
        *map(unpack, parts["block"].to_pylist()), strict=True
    )
    keys, inverse = np.unique(
        np.concatenate([*map(np.cumsum, key_deltas)]), return_inverse=True
    )
    merged_lengths = np.zeros(len(keys), np.uint8)
    np.maximum.at(merged_lengths, inverse, np.concatenate(lengths))
    stats = [
        narrowed(np.bincount(inverse, np.concatenate(values)))
        for values in partial_stats
    ]
    owner = parts.select(["first_shard", "shard"]).slice(0, 1).to_pylist()[0]
    block = compress_int_arrays(delta_encode(keys), merged_lengths, *stats)
    spectrum = compute_count_spectrum(1, stats[_AS_WORD].astype(np.int64))
    rows = [owner | {"sender": _OWNED, "block": block, "spectrum": spectrum}]
    for sender, indices in zip(
        parts["sender"].to_pylist(), _split_like(inverse, key_deltas), strict=True
    ):
        block = compress_int_arrays(*(stat[indices] for stat in stats))
        rows.append(owner | {"shard": sender, "sender": owner["shard"], "block": block})
    return pa.Table.from_pylist(rows, _MERGED_STATS_SCHEMA)


def _build_model_shard(
    width: int, min_count: int, models: pa.Table, blocks: pa.Table
) -> pa.Table:
    """Build one serialized model shard, or return an empty table if it has no entries."""
    model = models.to_pylist()[0]
    by_sender = dict(
        zip(blocks["sender"].to_pylist(), blocks["block"].to_pylist(), strict=True)
    )
    keys, weights, is_unigram = zip(
        *_iter_shard_weights(model, by_sender, width, min_count), strict=True
    )
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    if not len(unique_keys):
        return _SHARDS_SCHEMA.empty_table()
    quantized = np.rint(np.concatenate(weights) / WEIGHT_UNIT)
    unigram_quantized = quantized * np.repeat(is_unigram, [len(part) for part in keys])
    weight_sums = (
        np.bincount(inverse, w).astype(np.int32) for w in (quantized, unigram_quantized)
    )
    row = [model["shard"], compress_int_arrays(delta_encode(unique_keys), *weight_sums)]
    return pa.table([[value] for value in row], schema=_SHARDS_SCHEMA)


def _iter_shard_weights(
    model: dict, blocks: dict[int, bytes], width: int, min_count: int
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Yield a shard's weights in batches of ``(keys, weights, is_unigram)``."""
    unigram_stats = model["levels"][0]
    discounts = np.array([level["discounts"] for level in model["levels"]])
    oov_prob = unigram_stats["taken"] / unigram_stats["total"] / VOCABULARY_SIZE

    def apply_discount(length: int, adjusted: np.ndarray) -> np.ndarray:
        return adjusted - discounts[length - 1][np.minimum(adjusted, 3) - 1]

    def get_backoff_mass(
        length: int, stats: list[np.ndarray], contexts: np.ndarray
    ) -> np.ndarray:
        buckets = zip(discounts[length - 1], stats[_LISTED], strict=True)
        return stats[_UNLISTED][contexts] + sum(
            discount * counts[contexts] for discount, counts in buckets
        )

    if model["shard"] == model["first_shard"]:
        yield _compute_keys(np.zeros((0, 1), np.uint32), model, width), np.log(
            [oov_prob]
        ), True
    if _OWNED in blocks:
        key_deltas, lengths, *stats = unpack(blocks[_OWNED])
        keys = np.cumsum(key_deltas)
        is_word = stats[_AS_WORD] > 0
        discounted = (
            apply_discount(1, stats[_AS_WORD][is_word]) / unigram_stats["total"]
        )
        yield keys[is_word], np.log1p(discounted / oov_prob), True
        for length in range(2, len(discounts) + 1):
            contexts = np.flatnonzero(
                (lengths == length - 1) & np.any(stats[_LISTED], axis=0)
            )
            backoff = (
                get_backoff_mass(length, stats, contexts) / stats[_TOTAL][contexts]
            )
            yield keys[contexts], np.log(backoff), False
    if _COUNTS in blocks:
        levels = decode_ngram_levels(blocks[_COUNTS])
        _, indices = _index_shared_keys(levels, model, width)
        owner_stats = (unpack(blocks[owner]) for owner in sorted(blocks) if owner >= 0)
        stats = [np.concatenate(parts) for parts in zip(*owner_stats, strict=True)]
        probs = (
            apply_discount(1, stats[_AS_WORD][indices[0]]) / unigram_stats["total"]
            + oov_prob
        )
        for (ngrams, raw_counts, adjusted, suffix), contexts in zip(
            levels[1:], indices[1:], strict=True
        ):
            is_retained = raw_counts >= min_count
            discounted = apply_discount(len(ngrams), adjusted) * is_retained
            backoff_term = (
                get_backoff_mass(len(ngrams), stats, contexts) * probs[suffix]
            )
            yield _compute_keys(ngrams, model, width)[is_retained], np.log1p(
                discounted / backoff_term
            )[is_retained], False
            probs = (discounted + backoff_term) / stats[_TOTAL][contexts]
