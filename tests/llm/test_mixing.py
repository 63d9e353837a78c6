"""Tests for source mixing: per-source targets, the schedule and its blocks."""

from collections import Counter, defaultdict

import pytest

from tests.llm.brute_force import capped_targets, split_words
from tests.llm.support import (
    collect_by_id,
    documents,
    edge_case_documents,
    edge_case_texts,
    read_sample_rows,
)
from tests.support import make_df, collect_rows
from tillroll.llm.mixing import cyclic_weights, mix_sources
from tillroll.llm.queries import source_mix
from tillroll.session import overridden

BLOCK_WORDS = 20
WEIGHTS = {"hot": 1, "mid": 3, "tiny": 4, None: 2, "unwanted": 0}
SOURCE_DOC_COUNTS = {
    "hot": 500,
    "mid": 150,
    "tiny": 6,
    None: 120,
    "unwanted": 30,
    "unlisted": 30,
}
TEXTS = [
    ("w " * (7 * n % 190), "en", name)
    for name in SOURCE_DOC_COUNTS
    for n in range(SOURCE_DOC_COUNTS[name])
]


def build_mix(spark, docs, **options):
    weights = make_df(spark, "source string, weight int", WEIGHTS.items())
    return mix_sources(docs, weights, block_words=BLOCK_WORDS, **options)


@pytest.fixture(scope="module")
def mix(spark):
    return build_mix(spark, documents(spark, TEXTS))


@pytest.fixture(scope="module")
def pieces(mix):
    return sorted(mix.pieces.collect())


@pytest.fixture(scope="module")
def targets():
    sizes = Counter()
    for text, _, source in TEXTS:
        sizes[source] += len(split_words(text))
    return capped_targets(sizes, WEIGHTS, sizes.total(), 3)


def test_source_totals_are_within_one_word_of_capped_targets(mix, targets):
    sampled_words = Counter()
    for row in mix.taken().collect():
        assert row.target == pytest.approx(targets[row.source])
        assert (
            row.taken == 3 * row.size
            if row.source == "tiny"
            else row.taken <= 3 * row.size
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_every_schedule_prefix_matches_target_proportions(pieces, targets):
    source_by_slot = {piece.slot: TEXTS[piece.doc_id][2] for piece in pieces}
    assert list(source_by_slot) == list(range(len(source_by_slot)))
    slot_counts = Counter()
    total = sum(targets.values())
    for slot, source in source_by_slot.items():
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] - (slot + 1) * targets[name] / total) < 5
            for name in targets
        )


def test_blocks_are_full_and_use_each_word_once_per_epoch(pieces):
    block_sizes, words_read = Counter(), Counter()
    for piece in pieces:
        assert piece.offset == block_sizes[piece.slot]
        assert piece.first_word == words_read[piece.doc_id, piece.epoch]
        block_sizes[piece.slot] += piece.words
        words_read[piece.doc_id, piece.epoch] += piece.words
    assert max(block_sizes.values()) == BLOCK_WORDS
    assert sum(size < BLOCK_WORDS for size in block_sizes.values()) <= sum(
        map(bool, WEIGHTS.values())
    )


def test_whole_documents_rounds_to_nearest_repeat_count(mix):
    repeat_counts = Counter(
        doc_id for (doc_id,) in collect_rows(mix.whole_documents(), "doc_id")
    )
    for row in mix.taken().collect():
        assert abs(repeat_counts[row.doc_id] * row.size - row.taken) <= row.size / 2


def test_schedule_depends_on_seed_but_not_partitioning(spark, pieces):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        repartitioned_mix = build_mix(spark, documents(spark, TEXTS).repartition(5))
        assert sorted(repartitioned_mix.pieces.collect()) == pieces
    assert (
        sorted(build_mix(spark, documents(spark, TEXTS), seed=1).pieces.collect())
        != pieces
    )


def test_oversampling_is_capped_at_max_epochs(spark):
    docs = documents(spark, [("a b c", "en", "hot"), ("d e", "en", "mid")])
    assert collect_by_id(
        build_mix(spark, docs, share=9.0, max_epochs=2).taken(), "taken"
    ) == {0: 6, 1: 4}


def test_handles_edge_cases_and_empty_input(spark):
    docs = edge_case_documents(spark)
    weights = cyclic_weights(docs, [5, 2, 1])
    assert collect_by_id(weights, "weight") == {"": 5, "a": 2, "b": 1, "É": 5, None: 2}
    rows = collect_by_id(mix_sources(docs, weights).taken(), "size", "taken")
    sizes = {
        doc_id: len(split_words(text)) for doc_id, text in edge_case_texts().items()
    }
    assert {doc_id: size for doc_id, (size, _) in rows.items()} == sizes
    assert all(
        sampled_words == 3 * size
        for n, (size, sampled_words) in rows.items()
        if n not in (4, 6, 7, 9)
    )
    null_text_mix = mix_sources(documents(spark, [None]), weights)
    assert collect_rows(null_text_mix.taken()) == [(0, None, 0, 0, 0, 0)]
    assert mix_sources(documents(spark, []), weights).taken().count() == 0


def test_query_meets_targets_on_sample_data(spark, sample_dir):
    sizes = Counter()
    for row in read_sample_rows(sample_dir):
        sizes[row["source"]] += len(split_words(row["text"]))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))}
    targets = capped_targets(sizes, weights, sizes.total(), 3)
    sampled_words = defaultdict(int)
    for row in source_mix(spark, sample_dir).collect():
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)
