"""Batch tokenization and sentence boundary detection. Runs on executors."""

import re
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillroll.llm.words import concat_ranges

_SENTENCE_END = r"""[.!?…。！？]["')\]»”]*"""
_MAX_REMEMBERED_WORDS = 1_500_000
_WORDS_PER_CALL = 256
# Synthetic text to detect whether whitespace or adjacent words affect a word's token IDs.
_PROBE = " It's  4.5 o'clock,\tdéjà\n\nvu!\r\n(Again) "


class EncodedBatch(NamedTuple):
    """The concatenated token ``ids`` of a batch, with the end offset of each text and sentence."""

    ids: np.ndarray
    text_ends: np.ndarray
    sentence_ends: np.ndarray


class TextEncoder:
    """Produces the same token IDs as tokenizing each full text without adding special tokens.

    A tokenizer that drops whitespace encodes words independently. In that case each distinct
    word is encoded once and cached, which is much faster. The cache is cleared when full.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text_ids = self._tokenizer.encode(_PROBE, add_special_tokens=False).ids
        self._by_word = full_text_ids == self._encode_words(_PROBE.split())[0].tolist()
        self._forget()

    def encode(self, texts: pa.LargeStringArray) -> EncodedBatch:
        return self._word_by_word(texts) if self._by_word else self._text_by_text(texts)

    def _text_by_text(self, texts: pa.LargeStringArray) -> EncodedBatch:
        ids, text_ends, sentence_ends = [], [], []
        for text in texts.to_pylist():
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            sentence_char_ends = [
                match.end() for match in re.finditer(rf"{_SENTENCE_END}(?!\S)", text)
            ]
            token_starts = [start for start, _ in encoding.offsets]
            sentence_ends.append(
                len(ids) + np.searchsorted(token_starts, sentence_char_ends)
            )
            ids += encoding.ids
            text_ends.append(len(ids))
        return EncodedBatch(
            np.array(ids, np.uint32), np.array(text_ends), np.concatenate(sentence_ends)
        )

    def _word_by_word(self, texts: pa.LargeStringArray) -> EncodedBatch:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        codes = dict_encoded.indices.to_numpy()
        cache_indices = self._remember(dict_encoded.dictionary)
        starts = self._bounds[cache_indices]
        lengths = (self._bounds[cache_indices + 1] - starts)[codes]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        is_sentence_end = pc.match_substring_regex(
            dict_encoded.dictionary, f"{_SENTENCE_END}$"
        )
        return EncodedBatch(
            self._ids[concat_ranges(starts[codes], lengths)],
            offsets[np.cumsum(words.value_lengths().to_numpy())],
            offsets[1:][is_sentence_end.to_numpy(zero_copy_only=False)[codes]],
        )

    def _remember(self, words: pa.LargeStringArray) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, caching any new ones."""
        if len(self._words) > _MAX_REMEMBERED_WORDS:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids, lengths = self._encode_words(new_words.to_pylist())
        self._words = pa.concat_arrays([self._words, new_words])
        self._bounds = np.concatenate(
            [self._bounds, len(self._ids) + np.cumsum(lengths)]
        )
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoding.ids)
            word_ids = np.array(encoding.word_ids, np.int64)
            lengths[start : start + len(batch)] = np.bincount(
                word_ids, minlength=len(batch)
            )
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._bounds = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)
