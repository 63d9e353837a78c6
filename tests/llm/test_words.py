"""The array helpers that run inside tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import split_words
from tillroll.llm.words import slice_text_batches, hash_words

TEXTS = st.lists(
    st.none() | st.text("ab\x00é😀 \n\t\x0b ", max_size=40), min_size=1, max_size=8
)


@settings(max_examples=300)
@given(TEXTS, st.integers(1, 60))
def test_words_have_equal_hashes_exactly_if_they_are_equal(texts, slice_bytes):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    parts = [
        hash_words(rows["text"]) for rows in slice_text_batches([batch], slice_bytes)
    ]
    hashes, counts = (
        np.concatenate(side).tolist() for side in zip(*parts, strict=True)
    )
    words = [split_words(text or "") for text in texts]
    assert counts == [len(each) for each in words]
    pairs = set(zip(hashes, sum(words, []), strict=True))
    assert len(pairs) == len(set(hashes)) == len(set(sum(words, [])))
