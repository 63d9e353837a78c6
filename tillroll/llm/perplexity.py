"""Document perplexity under sharded Kneser-Ney models that need not fit on one machine."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.documents import (
    broadcast_if_small,
    deduplicate_documents,
    filter_by_ids,
)
from tillroll.llm.expressions import null_to_empty
from tillroll.llm.kneser_ney import WEIGHT_UNIT, load_weights, compute_ngram_weights
from tillroll.llm.ngram_counts import (
    KEY_BITS,
    count_ngrams,
    hash_ngrams,
    compute_ngram_keys,
    assign_shards,
    extract_ngrams,
    compute_shard_layout,
)
from tillroll.llm.shards import (
    ShardJoin,
    delta_encode,
    narrowed,
    compress_int_arrays,
    unpack,
)
from tillroll.llm.words import runs, slice_text_batches
from tillroll.llm.workspace import Materializer, union_all, workspace
from tillroll.scratch import materialize

# A request packs an n-gram key and its document's position in the slice into a 64-bit integer.
_POSITION_BITS = 64 - KEY_BITS
_ESTIMATE_SAMPLE_FRACTION = 0.01
# Each pass queries shards in this many groups, so no shuffle holds a full copy of the models.
_SHARD_GROUPS = 2
# Sentinel shard id for the block that maps a slice's keys to the documents that use them.
_KEY_USAGE_SHARD = -1
# ``start`` is the offset of a block's keys or weights within its slice's distinct keys.
_BLOCKS_SCHEMA = pa.schema(
    {
        "slice": pa.int64(),
        "shard": pa.int32(),
        "start": pa.int64(),
        "block": pa.binary(),
    }
)
_SUMS_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "weight", "unigram_weight", "words"], pa.int64())
)
_LOG_BIN_WIDTH = 0.002


@dataclass(frozen=True)
class ModelSettings:
    """Training and scoring settings for an n-gram model.

    By default nothing is pruned. Multi-word n-grams rarer than ``min_count`` are still counted,
    but their probability mass goes to the backoff. ``passes`` only trades extra scans for less
    disk usage: weight computation and scoring run in that many parts, one shuffle at a time.
    A task looks up n-grams for about ``slice_bytes`` of text at once, without splitting documents.
    """

    order: int = 3
    min_count: int = 1
    passes: int = 4
    slice_bytes: int = 3 << 20

    def __post_init__(self):
        if self.order < 2 or min(self.min_count, self.passes, self.slice_bytes) < 1:
            raise ValueError(
                "order must be at least 2, and the other settings at least 1"
            )


@dataclass(frozen=True)
class NgramModels:
    """A collection of sharded models. Each shard holds sorted n-gram hashes and their weights.

    Hashes have 48 bits, so with a billion entries, one in 280,000 lookups of an absent n-gram
    collides and returns another n-gram's weight. No model data passes through the driver.
    """

    layout: DataFrame
    shards: DataFrame
    shard_count: int
    settings: ModelSettings

    @classmethod
    def train(
        cls,
        texts: DataFrame,
        settings: ModelSettings = ModelSettings(),
        store_result: Materializer = materialize,
    ) -> "NgramModels":
        """Fit one model for each value of the long column ``model``, on all of its ``text``.

        The models remain valid as long as the data materialized by ``store_result`` exists.
        """
        with workspace(texts.sparkSession) as store:
            layout = store_result(compute_shard_layout(texts))
            shard_count = layout.agg(F.sum("shards")).first()[0] or 1
            texts_with_layout = texts.select("model", "text").join(
                broadcast_if_small(layout), "model"
            )
            counts = store(count_ngrams(texts_with_layout, settings.order))
            width = _shard_key_range_size(shard_count)
            shards = compute_ngram_weights(
                counts, width, settings.min_count, settings.passes, store_result
            )
        return cls(layout, shards, shard_count, settings)

    def score(self, texts: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``perplexity`` and ``unigram_perplexity`` per ``text`` with a ``model``.

        Unigram perplexity uses only the model's lowest order. That order counts a word once per
        distinct preceding word, so duplicate passages in the training data do not affect it.

        The end marker counts as one extra word. Each slice of texts requests each distinct n-gram
        once, and the weights are grouped back by slice. Shards receive no document information,
        so each document is aggregated once, regardless of how many shards its n-grams span.
        """
        passes = self.settings.passes
        is_request = F.col("shard") != _KEY_USAGE_SHARD
        texts_with_layout = texts.select("doc_id", "text", "model").join(
            broadcast_if_small(self.layout), "model"
        )
        to_blocks = partial(
            _build_request_blocks,
            self.settings,
            _shard_key_range_size(self.shard_count),
        )

        def build_requests(df: DataFrame) -> DataFrame:
            return df.mapInArrow(to_blocks, from_arrow_schema(_BLOCKS_SCHEMA))

        # The sample only determines each shard's replica count; it does not affect scores.
        sampled_requests = build_requests(
            texts_with_layout.sample(_ESTIMATE_SAMPLE_FRACTION, seed=0)
        ).where(is_request)
        request_sizes = sampled_requests.select(
            "shard", F.length("block").alias("size")
        )
        query_shards = partial(
            ShardJoin(self.shards, self.shard_count, request_sizes).ask,
            spread_by=F.col("slice"),
            load=load_weights,
            answer=_lookup_weights,
            schema=sampled_requests.schema.toDDL(),
        )
        n_groups = min(passes, _SHARD_GROUPS)
        shard_group = F.floor(F.col("shard") * n_groups / self.shard_count)

        def score_pass(pass_index: int, store_result: Materializer) -> DataFrame:
            in_pass = F.pmod(F.xxhash64("doc_id"), F.lit(passes)) == pass_index
            with workspace(texts.sparkSession) as store:
                # Materialize because a recomputed task may slice its texts differently.
                blocks = store(build_requests(texts_with_layout.where(in_pass)))
                requests = blocks.where(is_request)
                key_usage = blocks.where(~is_request)
                responses = [
                    store(query_shards(requests, among=shard_group == n))
                    for n in range(n_groups)
                ]
                slices = union_all([key_usage, *responses]).groupBy("slice")
                return store_result(
                    slices.applyInArrow(
                        _sum_weights_per_document, from_arrow_schema(_SUMS_SCHEMA)
                    ).select(
                        "doc_id",
                        _perplexity("weight").alias("perplexity"),
                        _perplexity("unigram_weight").alias("unigram_perplexity"),
                    )
                )

        with workspace(texts.sparkSession) as store:
            return materialize(
                union_all(score_pass(pass_index, store) for pass_index in range(passes))
            )


def held_out_perplexity(
    docs: DataFrame, trusted: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return ``doc_id``, ``lang`` and both perplexities under per-language models of trusted text.

    Training uses all documents whose ``doc_id`` is in ``trusted``. The corpus is split into two
    folds by text hash, and each fold is scored by the other's model. No document is scored by a
    model trained on it or an exact duplicate, so trusted documents score like other good text.
    Scores are null if the other fold has no trusted document in that language.
    Folds run sequentially, so only one fold's models are on disk at a time.
    """
    texts = deduplicate_documents(docs, "lang").withColumns(
        {
            "model": F.xxhash64("lang", F.isnull("lang")),
            "half": F.pmod(F.xxhash64(null_to_empty("text")), F.lit(2)),
        }
    )
    training_texts = filter_by_ids(texts, trusted)

    def score_fold(fold: int) -> DataFrame:
        with workspace(docs.sparkSession) as store:
            models = NgramModels.train(
                training_texts.where(F.col("half") != fold), settings, store
            )
            return models.score(texts.where(F.col("half") == fold))

    scores = union_all(map(score_fold, (0, 1)))
    return texts.select("doc_id", "lang").join(scores, "doc_id", "left")


def with_language_quantiles(
    df: DataFrame,
    scores: DataFrame,
    probabilities: Mapping[str, float],
    score_col: str = "perplexity",
) -> DataFrame:
    """Add a per-``lang`` quantile column to ``df`` for each entry in ``probabilities``.

    Quantiles are computed over ``score_col`` in all of ``scores`` and rounded up by at most
    0.2%. Scores are deduplicated first, so heavily duplicated texts do not skew the result.
    """
    lang_window = Window.partitionBy("lang")
    cdf = F.sum("count").over(lang_window.orderBy("bin")) / F.sum("count").over(
        lang_window
    )

    def estimate_quantile(probability: float) -> Column:
        return F.exp(
            F.min(F.when(F.col("reached") >= probability, F.col("bin")))
            * _LOG_BIN_WIDTH
        )

    quantiles = (
        scores.where(F.isnotnull(score_col))
        .select("lang", score_col)
        .distinct()
        .groupBy("lang", F.ceil(F.log(score_col) / _LOG_BIN_WIDTH).alias("bin"))
        .count()
        .withColumn("reached", cdf)
        .groupBy(F.col("lang").alias("_lang"))
        .agg(
            *(
                estimate_quantile(probability).alias(name)
                for name, probability in probabilities.items()
            )
        )
    )
    lookup = broadcast_if_small(materialize(quantiles))
    return df.join(lookup, F.col("lang").eqNullSafe(F.col("_lang")), "left").drop(
        "_lang"
    )


def _perplexity(weight_col: str) -> Column:
    return F.exp(-F.col(weight_col) * WEIGHT_UNIT / F.col("words"))


def _shard_key_range_size(shard_count: int) -> int:
    return (1 << KEY_BITS) // shard_count


def _build_request_blocks(
    settings: ModelSettings, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each slice of texts, yield a key usage block and one block of distinct keys per shard."""
    max_rows = 1 << _POSITION_BITS
    first_slice_id = TaskContext.get().partitionId() << 32
    capped_batches = (
        b.slice(start, max_rows)
        for b in batches
        for start in range(0, len(b), max_rows)
    )
    for slice_id, rows in enumerate(
        slice_text_batches(capped_batches, settings.slice_bytes), first_slice_id
    ):
        requests, counts = np.unique(
            _build_ngram_requests(rows, settings.order, width), return_counts=True
        )
        keys = requests >> _POSITION_BITS
        doc_indices = requests.astype(np.uint16)
        is_new_key = np.concatenate([[True], keys[1:] != keys[:-1]])
        keys = keys[is_new_key]
        key_usage = (
            is_new_key,
            doc_indices,
            narrowed(counts),
            rows["doc_id"].to_numpy(),
        )
        shard_ids = keys.view(np.int64) // width
        blocks = [
            {
                "slice": slice_id,
                "shard": _KEY_USAGE_SHARD,
                "block": compress_int_arrays(*key_usage),
            }
        ]
        for start, end in runs(shard_ids):
            block = compress_int_arrays(delta_encode(keys[start:end]))
            blocks.append(
                {
                    "slice": slice_id,
                    "shard": shard_ids[start],
                    "start": start,
                    "block": block,
                }
            )
        yield pa.RecordBatch.from_pylist(blocks, _BLOCKS_SCHEMA)


def _build_ngram_requests(rows: pa.RecordBatch, order: int, width: int) -> np.ndarray:
    """Build a lookup request for every n-gram, including the empty n-gram before each word."""
    ngrams, sizes = extract_ngrams(rows["text"], order, from_begin=True)
    doc_indices = np.repeat(np.arange(len(rows), dtype=np.uint16), sizes)
    first_shard, shard_counts = (
        np.repeat(rows[name].to_numpy().astype(np.uint32), sizes)
        for name in ("first_shard", "shards")
    )
    hashes = hash_ngrams(ngrams[:0])
    requests_by_length = []
    for length in range(order + 1):
        if length:
            hashes = hash_ngrams(ngrams[length - 1 : length], hashes)
        if length <= 2:
            shard_ids = assign_shards(hashes, first_shard, shard_counts)
        requests = (
            compute_ngram_keys(hashes, shard_ids, width) << _POSITION_BITS | doc_indices
        )
        requests_by_length.append(
            requests if length else np.delete(requests, np.cumsum(sizes) - sizes)
        )
    return np.concatenate(requests_by_length)


def _lookup_weights(
    shard: tuple[np.ndarray, ...], requests: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Look up both weights for each key in request order. Missing keys get zero weights."""
    keys, *weights = shard
    rows = requests.select(_BLOCKS_SCHEMA.names).to_pylist()
    for row in rows:
        requested_keys = np.cumsum(unpack(row["block"])[0])
        indices = np.minimum(np.searchsorted(keys, requested_keys), len(keys) - 1)
        is_match = keys[indices] == requested_keys
        row["block"] = compress_int_arrays(
            *(values[indices] * is_match for values in weights)
        )
    yield pa.RecordBatch.from_pylist(rows, _BLOCKS_SCHEMA)


def _sum_weights_per_document(blocks: pa.Table) -> pa.Table:
    """Sum the weights returned by the shards for each document in a slice."""
    key_usage, *responses = blocks.sort_by("shard").to_pylist()
    is_new_key, doc_indices, counts, doc_ids = unpack(key_usage["block"])
    key_indices = np.cumsum(is_new_key, dtype=np.int64) - 1
    weights = np.zeros((2, key_indices[-1] + 1), np.uint32)
    for response in responses:
        block_weights = unpack(response["block"])
        weights[:, response["start"] : response["start"] + len(block_weights[0])] = (
            block_weights
        )
    doc_indices = doc_indices.astype(np.int64)
    counts = counts.astype(np.int64)
    *sums, word_counts = np.zeros((3, len(doc_ids)), np.int64)
    for total, values in zip(sums, weights.view(np.int32), strict=True):
        np.add.at(total, doc_indices, values[key_indices] * counts)
    # The empty n-gram precedes every word, so the maximum count equals the word count.
    np.maximum.at(word_counts, doc_indices, counts)
    return pa.table([doc_ids.view(np.int64), *sums, word_counts], schema=_SUMS_SCHEMA)
