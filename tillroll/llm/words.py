"""Vectorized word and n-gram hashing for batches of text. Runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 3 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield row slices with about ``target_bytes`` of ``text``, replacing null text with ''."""
    # Workers are reused across jobs and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()
    for batch in batches:
        texts = batch["text"].fill_null("").cast(pa.large_string())
        filled_batch = batch.set_column(
            batch.schema.get_field_index("text"), "text", texts
        )
        for start, end in runs(get_text_buffers(texts)[1][:-1] // target_bytes):
            yield filled_batch.slice(start, end - start)


def get_text_buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the ``len(texts) + 1`` offsets delimiting texts."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_words(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word in text order, and the word count of each text."""
    data, offsets = get_text_buffers(texts)
    is_space = np.concatenate([[True], is_whitespace(data), [True]])
    is_boundary = is_space[:-1] != is_space[1:]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & ~is_space[1:])
    ends = np.flatnonzero(is_boundary & ~is_space[:-1])
    return _hash_spans(data, starts, ends - starts), np.diff(
        np.searchsorted(starts, offsets)
    )


def hash_ngrams(
    word_hashes: np.ndarray, word_counts: np.ndarray, n: int
) -> tuple[np.ndarray, ...]:
    """Return the hash of the n-gram starting at each word, and the words remaining in its text.

    N-grams are truncated at the end of a text. The remaining count includes the word itself.
    """
    remaining = np.repeat(np.cumsum(word_counts), word_counts) - np.arange(
        len(word_hashes)
    )
    hashes = word_hashes
    for step in range(1, n):
        hashes = np.where(
            remaining > step, splitmix64(hashes) + np.roll(word_hashes, -step), hashes
        )
    return splitmix64(hashes), remaining


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    mixed = values + _GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and exclusive end index of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)] if len(values) else [])


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans in 8-byte chunks, salting each chunk with its distance from the span end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = 8 * concat_ranges(0, chunk_counts)
    remaining = (np.repeat(lengths, chunk_counts) - chunk_offsets).astype(np.uint64)
    values = uint64_windows[np.repeat(starts, chunk_counts) + chunk_offsets]
    values <<= 8 * (8 - np.minimum(remaining, 8))
    return np.add.reduceat(
        splitmix64(splitmix64(values) + remaining),
        np.cumsum(chunk_counts) - chunk_counts,
    )
