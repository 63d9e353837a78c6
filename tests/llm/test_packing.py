"""Test cut points against a brute-force search and packed token IDs against the tokenizer."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.brute_force import total_cut_cost, min_cut_cost
from tests.llm.support import (
    TextGenerator,
    documents,
    edge_case_documents,
    edge_case_rows,
    find_plan_nodes,
    read_sample_texts,
    tokenizer_file,
)
from tillroll.llm import tokenizing
from tillroll.llm.packing import (
    PackingSettings,
    find_optimal_cuts,
    pack_documents,
    build_padded_sequences,
)
from tillroll.llm.queries import TOKENIZER, sequence_packing
from tillroll.session import overridden

TOKENIZER_FILES = [TOKENIZER, "byte_bpe_50k.json"]


def encode_texts(
    texts: list[str | None], tokenizer_name: str = TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def encoders(request):
    tokenizer_json = Path(tokenizer_file(request.param)).read_text()
    return tokenizing.TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 14)), min_size=1, max_size=9)
)
def test_cuts_minimize_total_cost(candidates):
    gaps, penalties = zip(*candidates, strict=True)
    penalty_by_position = dict(zip(accumulate(gaps), penalties, strict=True))
    cuts = find_optimal_cuts(list(penalty_by_position), penalties, 10)
    assert cuts[-1] == sum(gaps)
    assert total_cut_cost(cuts, penalty_by_position, 10) == min_cut_cost(
        penalty_by_position, 10
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*" \t\n\r\x0b\x0c\x1c\x85 ́.Σİ1", "'s", "<|endoftext|>"])
            | st.text()
        ).map("".join),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "_MAX_REMEMBERED_WORDS", 50)
        encoded = encoder.encode(pa.array(texts, pa.large_string()))
    assert [
        ids.tolist() for ids in np.split(encoded.ids, encoded.text_ends[:-1])
    ] == expected


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_rows_round_trip_in_order(spark, name):
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        docs_df = edge_case_documents(spark).coalesce(2)
        chunks = sorted(
            pack_documents(
                docs_df, tokenizer_file(name), PackingSettings(window=100)
            ).collect()
        )
    sequence_lengths = Counter()
    tokens_by_doc = defaultdict(list)
    for chunk in chunks:
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        assert chunk.start == len(
            tokens_by_doc[chunk.row_id, chunk.doc_id, chunk.doc_tokens]
        )
        assert chunk.length == len(unpack_token_ids(chunk.ids)) > 0
        sequence_lengths[chunk.sequence_id] += chunk.length
        tokens_by_doc[chunk.row_id, chunk.doc_id, chunk.doc_tokens] += unpack_token_ids(
            chunk.ids
        )
    assert max(sequence_lengths.values()) <= 100
    doc_ids, texts = zip(
        *(row[:2] for row in edge_case_rows() if row[0] is not None), strict=True
    )
    expected = [
        (n, len(ids), ids)
        for n, ids in zip(doc_ids, encode_texts(texts, name), strict=True)
    ]
    assert [
        (doc_id, size, ids) for (_, doc_id, size), ids in tokens_by_doc.items()
    ] == expected
    assert pack_documents(documents(spark, []), tokenizer_file(name)).count() == 0


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splits_documents_only_at_sentence_boundaries(spark, name):
    generator = TextGenerator(1)
    docs_df = documents(
        spark, [generator.sentences(count) for count in range(60)]
    ).coalesce(1)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        chunks = pack_documents(
            docs_df, tokenizer_file(name), PackingSettings(window=256)
        ).collect()
    assert {unpack_token_ids(chunk.ids)[-1] for chunk in chunks} == set(
        encode_texts(["."], name)[0]
    )


def test_pads_sequences_unless_length_is_a_power_of_two(spark):
    texts = ["a " * 14, "a b", "c d e f", "a " * 13]
    docs_df = documents(spark, texts).coalesce(1)
    chunks_df = pack_documents(
        docs_df, tokenizer_file(TOKENIZER), PackingSettings(window=16)
    )
    rows = (
        build_padded_sequences(chunks_df, window=16, pad_id=70_000)
        .orderBy("sequence_id")
        .collect()
    )
    first, second, third, last = encode_texts(texts)
    assert [(row.length, row.offsets, unpack_token_ids(row.ids)) for row in rows] == [
        (15, [0], [*first, 70_000]),
        (8, [0, 3], second + third),
        (14, [0], [*last, 70_000, 70_000]),
    ]


def test_query_packs_sample_data_densely_without_a_shuffle(spark, sample_dir):
    result_df = sequence_packing(spark, sample_dir)
    texts = read_sample_texts(sample_dir)
    assert find_plan_nodes(result_df, ["Exchange"]) == []
    expected = dict(zip(texts, encode_texts(texts.values()), strict=True))
    chunks = result_df.collect()
    for chunk in chunks:
        ids = expected[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    total_tokens = sum(map(len, expected.values()))
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert total_tokens / (4096 * len({chunk.sequence_id for chunk in chunks})) > 0.985
