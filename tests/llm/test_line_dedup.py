"""Tests for the cuckoo filter and the line deduplication index built on it."""

import random

import duckdb
import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    edge_case_documents,
    edge_case_texts,
)
from tests.support import assert_same_rows, make_df
from tillroll.llm import line_dedup, queries
from tillroll.llm.cuckoo import SHARD_BYTES, SHARD_CAPACITY, CuckooFilter
from tillroll.llm.expected_sql import DOCUMENTS_WITHOUT_REPEATED_LINES
from tillroll.llm.line_dedup import LineIndex, drop_repeated_lines

RESULT_COLUMNS = ("text", "n_lines", "n_dropped")


def random_keys(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(-(2**63), 2**63 - 1, count)


def random_texts(seed: int, ids: range) -> dict[int, str]:
    rng = random.Random(seed)
    lines = [f"line {n}" for n in range(60)] + [
        "",
        " \t",
        "Line 1\r",
        " LINE 2 ",
        "É",
        "é",
        " ",
    ]
    return {
        doc_id: "\n".join(rng.choices(lines, k=rng.randint(1, 9))) for doc_id in ids
    }


@pytest.mark.parametrize("count", [SHARD_CAPACITY, int(SHARD_CAPACITY * 1.21)])
def test_filter_has_no_false_negatives_and_few_false_positives_even_over_capacity(
    count,
):
    keys = random_keys(1, count)
    shard = CuckooFilter()
    for key in keys.tolist():
        shard.add(key)
    assert (len(shard.to_bytes()) > SHARD_BYTES) == (count > SHARD_CAPACITY)
    shard = CuckooFilter(shard.to_bytes())
    assert shard.contains(keys).all()
    assert shard.contains(random_keys(2, 200_000)).mean() < 3e-4
    for key in keys[::2].tolist():
        shard.remove(key)
    assert shard.contains(keys[1::2]).all()
    for key in keys[1::2].tolist():
        shard.remove(key)
    assert shard.to_bytes() == CuckooFilter().to_bytes()


def test_repeated_lines_are_counted_once_per_document_and_dropped_from_all(spark):
    texts = [
        "Menu\nown\n\n menu ",
        "MENU\r\n\nÉ",
        "menu",
        "twice\ntwice\ntwice\n\né\nÉ",
    ]
    assert collect_by_id(
        drop_repeated_lines(documents(spark, texts), min_documents=3), *RESULT_COLUMNS
    ) == {
        0: ("own\n", 4, 2),
        1: ("\nÉ", 3, 1),
        2: ("", 1, 1),
        3: (texts[3], 6, 0),
    }


def test_incremental_inserts_and_deletes_match_full_recompute(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(line_dedup, "SHARD_CAPACITY", 12)

    def assert_matches_reference(
        index: LineIndex, texts: dict[int, str], **options
    ) -> None:
        cleaned = index.clean(
            make_df(spark, DOCUMENTS_SCHEMA, texts.items()), **options
        )
        assert collect_by_id(
            cleaned, *RESULT_COLUMNS
        ) == brute_force.remove_repeated_lines(texts, 4)

    first_batch = random_texts(1, range(20))
    second_batch = random_texts(2, range(15, 70))
    small_index = LineIndex.empty(spark, 4).insert(
        make_df(spark, DOCUMENTS_SCHEMA, first_batch.items())
    )
    small_index.insert(make_df(spark, DOCUMENTS_SCHEMA, second_batch.items())).save(
        str(tmp_path / "index")
    )
    large_index = LineIndex.load(spark, str(tmp_path / "index"))
    assert small_index.shard_count == 1 < large_index.shard_count
    assert_matches_reference(small_index, first_batch)
    assert_matches_reference(large_index, first_batch | second_batch)
    assert_matches_reference(
        large_index, first_batch | second_batch, max_broadcast_bytes=0
    )

    halved_index = large_index.delete(spark.range(0, 200, 2).toDF("doc_id"))
    assert 0 < halved_index.repeated_keys < large_index.repeated_keys
    assert_matches_reference(
        halved_index,
        {
            doc_id: text
            for doc_id, text in (first_batch | second_batch).items()
            if doc_id % 2
        },
    )

    empty_index = halved_index.delete(spark.range(200).toDF("doc_id"))
    assert empty_index.repeated_keys == empty_index.references.count() == 0
    assert {bytes(row.content) for row in empty_index.filters.collect()} == {
        bytes(SHARD_BYTES)
    }


def test_filter_false_positive_drops_no_lines(spark):
    docs = documents(spark, ["same", "same"])
    index = LineIndex.empty(spark, 2).insert(docs)
    higher_threshold_index = LineIndex(
        index.references, index.counts, index.filters, min_documents=3
    )
    assert collect_by_id(higher_threshold_index.clean(docs), "text") == {
        0: "same",
        1: "same",
    }


def test_handles_edge_cases_and_empty_input(spark):
    cleaned = drop_repeated_lines(
        edge_case_documents(spark), "source", "line", min_documents=2
    )
    assert cleaned.columns == ["doc_id", *RESULT_COLUMNS, "source", "line"]
    assert collect_by_id(cleaned, *RESULT_COLUMNS) == brute_force.remove_repeated_lines(
        edge_case_texts(), 2
    )
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(DOCUMENTS_WITHOUT_REPEATED_LINES).fetchall()
    assert_same_rows(queries.line_dedup(spark, sample_dir), expected)
