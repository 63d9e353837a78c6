"""Shingling, MinHash signatures and near-duplicate linking within a bounded tile of documents.

This code runs on executors; ``near_dedup`` decides which documents are compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillroll.llm.words import (
    splitmix64,
    concat_ranges,
    slice_text_batches,
    hash_ngrams,
    hash_words,
)

SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, signature array<int>"
# Small enough for a slice's shingles to stay in the CPU cache across all hash functions.
_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and false-negative rate for near-duplicate detection.

    Two documents are near-duplicates if their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``min_percent``. Signatures of length ``coordinates`` miss a
    pair at the threshold with probability at most ``miss_rate``, and closer pairs far less often.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and min_percent from 1 to 100"
            )
        if not self.min_collisions():
            raise ValueError("too few coordinates for this similarity and miss rate")

    def min_collisions(self) -> int:
        """Return how many signature positions must match before a pair is compared exactly."""
        n, p = self.coordinates, self.min_percent / 100
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)


def compute_shingle_sets(
    texts: pa.LargeStringArray, shingle_size: int
) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """
    word_hashes, word_counts = hash_words(pc.ascii_lower(texts))
    shingles, words_left = hash_ngrams(word_hashes, word_counts, shingle_size)
    is_complete = words_left >= np.repeat(
        np.minimum(word_counts, shingle_size), word_counts
    )
    end_offsets = np.cumsum(np.maximum(word_counts - shingle_size + 1, word_counts > 0))
    sorted_shingles = map(np.sort, np.split(shingles[is_complete], end_offsets[:-1]))
    return [
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in sorted_shingles
    ]


def sketch(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the size, digest and MinHash signature of each document's shingle set."""
    num_hashes = similarity.coordinates
    multipliers = splitmix64(np.arange(num_hashes, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        set_sizes = np.array([len(shingles) for shingles in shingle_sets])
        start_offsets = (np.cumsum(set_sizes) - set_sizes)[set_sizes > 0]
        hashes = np.concatenate(shingle_sets).astype(np.uint32) | np.uint32(1)
        min_hashes = [
            np.minimum.reduceat(hashes * factor, start_offsets)
            for factor in multipliers
        ]
        signatures = np.zeros((len(batch), num_hashes), np.uint32)
        signatures[set_sizes > 0] = np.transpose(min_hashes)
        list_offsets = np.arange(len(batch) + 1, dtype=np.int32) * num_hashes
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": set_sizes,
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "signature": pa.ListArray.from_arrays(
                    list_offsets, signatures.view(np.int32).ravel()
                ),
            }
        )


def link_tile(
    tile: pa.Table, similarity: SimilaritySettings, min_collisions: int
) -> pa.Table:
    """Return (``label``, ``root``) edges that merge the components of a tile's near-duplicates.

    Documents with the same ``label`` are already connected and are not compared, so a cluster
    costs about one comparison per document. Documents on ``side`` 1 are not compared with
    each other. A component's root is the label of its first document by side and id.
    """
    tile = tile.sort_by([("side", "ascending"), ("doc_id", "ascending")])
    labels = tile["label"].to_numpy()
    component_ids, roots = pd.factorize(labels)
    signatures = pc.list_flatten(tile["signature"]).to_numpy().reshape(len(tile), -1)
    texts = tile["text"].cast(pa.large_string()).combine_chunks()
    shingle_index = _TileShingleIndex(
        compute_shingle_sets(texts, similarity.shingle_words)
    )
    for probe in np.flatnonzero(tile["side"].to_numpy() < 1):
        candidates = probe + np.flatnonzero(
            component_ids[probe:] != component_ids[probe]
        )
        if len(candidates):
            prefix = tile["prefix"][probe].values.to_numpy()
            candidates = _find_candidates(
                signatures, probe, prefix, candidates, min_collisions
            )
        if len(candidates):
            merged_ids = component_ids[
                [
                    probe,
                    *shingle_index.similar(probe, candidates, similarity.min_percent),
                ]
            ]
            component_ids[np.isin(component_ids, merged_ids)] = merged_ids.min()
    is_changed = labels != roots[component_ids]
    changed_labels, first_indices = np.unique(labels[is_changed], return_index=True)
    return pa.table(
        {
            "label": changed_labels,
            "root": roots[component_ids][is_changed][first_indices],
        }
    )


def _find_candidates(
    signatures: np.ndarray,
    probe: int,
    prefix: np.ndarray,
    candidates: np.ndarray,
    min_collisions: int,
) -> np.ndarray:
    """Return the ``candidates`` matching ``probe`` in at least ``min_collisions`` positions.

    Prefix filtering merges only the short posting lists in ``prefix``. The long lists cannot
    reach the threshold alone, so they are checked only for documents found in the short ones.
    """
    probe_signature = signatures[probe]
    prefix_matches = candidates[
        (signatures[np.ix_(candidates, prefix)] == probe_signature[prefix]).any(axis=1)
    ]
    return prefix_matches[
        (signatures[prefix_matches] == probe_signature).sum(axis=1) >= min_collisions
    ]


class _TileShingleIndex:
    """A tile's full shingle sets, dictionary-encoded for single-pass one-to-many comparison."""

    def __init__(self, shingle_sets: list[np.ndarray]):
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._codes, unique_shingles = pd.factorize(np.concatenate(shingle_sets))
        self._marked = np.zeros(len(unique_shingles), bool)

    def similar(
        self, probe: int, candidates: np.ndarray, min_percent: int
    ) -> np.ndarray:
        probe_codes = self._codes[self._starts[probe] :][: self._sizes[probe]]
        sizes = self._sizes[candidates]
        self._marked[probe_codes] = True
        hits = self._marked[self._codes[concat_ranges(self._starts[candidates], sizes)]]
        self._marked[probe_codes] = False
        num_shared = np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)
        return candidates[
            100 * num_shared >= min_percent * (len(probe_codes) + sizes - num_shared)
        ]
