"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.brute_force import find_near_duplicate_groups
from tests.llm.support import (
    TextGenerator,
    collect_by_id,
    documents,
    edge_case_documents,
    edge_case_texts,
    read_sample_texts,
)
from tillroll.llm import near_dedup
from tillroll.llm.minhash import SimilaritySettings, sketch
from tillroll.llm.near_dedup import near_duplicate_groups
from tillroll.llm.queries import near_duplicates

RESULT_COLUMNS = ("n_shingles", "component_id")


def test_minhash_collisions_match_binomial_distribution():
    texts = []
    for pair in range(3000):
        words = [f"{pair}.{n}" for n in range(40)]
        texts += [" ".join(words[:37]), " ".join(words[3:])]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    similarity = SimilaritySettings(shingle_words=1, min_percent=85)
    sketches = pa.Table.from_batches(sketch(similarity, [batch]))
    signatures = np.array(sketches["signature"].to_pylist())
    collisions = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.85, abs=0.3)
    assert collisions.var() == pytest.approx(128 * 0.85 * 0.15, rel=0.1)
    assert collisions.min() > similarity.min_collisions() == 87


@pytest.mark.parametrize("block_shingles", [1 << 18, 4000])
def test_chains_clusters_and_shared_passages_match_brute_force(spark, block_shingles):
    generator = TextGenerator(1, vocabulary=5000)
    chain = [generator.text(200)]
    for _ in range(40):
        chain.append(generator.edited(chain[-1], 4))
    base_text = generator.text(150)
    passage = generator.text(160)
    cluster = [generator.edited(base_text, num_edits % 9) for num_edits in range(120)]
    variants = [generator.edited(text, 2) for text in cluster[:60]]
    shared_passage_texts = [
        f"{generator.text(n % 30)} {passage} {generator.text(n % 7)}" for n in range(80)
    ]
    texts = (
        chain
        + cluster
        + variants
        + shared_passage_texts
        + [base_text.upper(), generator.text(100)]
    )
    random.Random(2).shuffle(texts)
    groups_df = near_duplicate_groups(
        documents(spark, texts), SimilaritySettings(3, 85), block_shingles
    )
    expected = find_near_duplicate_groups(dict(enumerate(texts)), 3, 85)
    assert 50 < len({group for _, group in expected.values()}) < 200
    assert collect_by_id(groups_df, *RESULT_COLUMNS) == expected


def test_similarity_threshold_is_inclusive(spark):
    first, second = ([f"{prefix}{n}" for n in range(104)] for prefix in "ab")
    texts = [" ".join(words) for words in (first, first[:84], second, second[:83])]
    groups_df = near_duplicate_groups(
        documents(spark, [*texts, "É b", "é b", "é  B\n"])
    )
    assert collect_by_id(groups_df, "component_id") == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
        4: 4,
        5: 5,
        6: 5,
    }
    assert sorted(
        n for n, kept in collect_by_id(groups_df, "kept").items() if not kept
    ) == [1, 6]


def test_large_group_needs_about_one_candidate_row_per_distinct_document(
    spark, monkeypatch
):
    tile_row_counts = []
    original_link = near_dedup._CandidateLinker._link

    def link_spy(self, df, tile):
        tile_row_counts.extend(
            row["count"] for row in df.groupBy(*tile).count().collect()
        )
        return original_link(self, df, tile)

    monkeypatch.setattr(near_dedup._CandidateLinker, "_link", link_spy)
    generator = TextGenerator(3, vocabulary=5000)
    base_text = generator.text(200)
    texts = [generator.edited(base_text, 1) for _ in range(3000)] + [base_text] * 3000
    groups_df = near_duplicate_groups(documents(spark, texts))
    assert set(collect_by_id(groups_df, "component_id").values()) == {0}
    assert max(tile_row_counts) < 600 and sum(tile_row_counts) < 3100


def test_handles_edge_cases_and_empty_input(spark):
    groups_df = near_duplicate_groups(edge_case_documents(spark))
    assert collect_by_id(groups_df, *RESULT_COLUMNS) == find_near_duplicate_groups(
        edge_case_texts(), 5, 80
    )
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_rejects_settings_that_could_miss_pairs():
    with pytest.raises(ValueError, match="too few coordinates"):
        SimilaritySettings(min_percent=30, coordinates=16)


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = find_near_duplicate_groups(read_sample_texts(sample_dir), 3, 85)
    assert (
        collect_by_id(near_duplicates(spark, sample_dir), *RESULT_COLUMNS) == expected
    )
