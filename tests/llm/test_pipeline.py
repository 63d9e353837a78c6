"""Test that each corpus pipeline stage's output propagates to the next stage."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.brute_force import split_words
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    TextGenerator,
    track_lookup_row_counts,
    documents,
    edge_case_documents,
)
from tests.support import make_arrow_table
from tillroll.llm.documents import DOCUMENT_COLUMNS, read_corpus_table
from tillroll.scratch import materialize

CLEAN_DOC_COUNT = 300


def write_corpus(corpus_dir, rows: list[tuple], labels: list[tuple]) -> str:
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(LABELS_SCHEMA, labels), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def collect_stage_results(spark, docs_df, corpus_dir: str) -> dict[str, list]:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert name == "quality_rules" or docs_df.columns == DOCUMENT_COLUMNS
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        results[name] = docs_df.collect()
    return results


@pytest.fixture(scope="module")
def bodies() -> list[str]:
    generator = TextGenerator(1)
    return [generator.sentences(30) for _ in range(CLEAN_DOC_COUNT)]


@pytest.fixture(scope="module")
def stages(spark, bodies, tmp_path_factory):
    generator = TextGenerator(2)
    with_footer = [
        f"{body}\nRead more" if n < 40 else body for n, body in enumerate(bodies)
    ]
    duplicates = [bodies[0], generator.edited(bodies[50], 1)]
    # Intentionally corrupted texts: too short, repetitive and garbled.
    low_quality_texts = [
        "too short",
        bodies[1][:80] * 30,
        bodies[2].replace(" ", "$$$ "),
    ]
    rows = [
        (n, t, "en", "abc"[n % 3], len(t))
        for n, t in enumerate(with_footer + duplicates + low_quality_texts)
    ]
    labels = [(doc_id, 1, 0) for doc_id in range(0, CLEAN_DOC_COUNT, 2)]
    corpus_dir = write_corpus(tmp_path_factory.mktemp("corpus"), rows, labels)
    return collect_stage_results(
        spark, read_corpus_table(spark, corpus_dir), corpus_dir
    )


def test_quality_stage_drops_low_quality_documents(stages):
    assert sorted(row.doc_id for row in stages["quality_rules"]) == list(
        range(CLEAN_DOC_COUNT + 2)
    )


def test_quality_stage_uses_fewer_lookup_rows_than_documents(
    spark, bodies, tmp_path, monkeypatch
):
    lookup_row_counts = track_lookup_row_counts(monkeypatch)
    docs_df = documents(spark, bodies).coalesce(1)
    assert (
        corpus_pipeline.filter_by_quality(spark, docs_df, str(tmp_path)).count()
        == CLEAN_DOC_COUNT
    )
    assert 0 < sum(lookup_row_counts) < CLEAN_DOC_COUNT


def test_line_dedup_removes_footers(stages, bodies):
    rows = sorted(stages["line_dedup"])
    assert [(row.text, row.n_chars) for row in rows[:CLEAN_DOC_COUNT]] == [
        (b, len(b)) for b in bodies
    ]
    assert len(rows) == CLEAN_DOC_COUNT + 2


def test_near_dedup_keeps_one_document_per_group(stages):
    assert (
        sorted(stages["near_dedup"]) == sorted(stages["line_dedup"])[:CLEAN_DOC_COUNT]
    )


def test_source_mix_resamples_whole_documents_to_target_shares(stages):
    assert set(stages["source_mix"]) < set(stages["near_dedup"])
    for rows, tolerance in [
        (stages["source_mix"], 0.005),
        (stages["source_mix"][:100], 0.1),
    ]:
        word_counts = Counter()
        for row in rows:
            word_counts[row.source] += len(split_words(row.text))
        shares = {
            source: count / word_counts.total() for source, count in word_counts.items()
        }
        assert shares == pytest.approx(
            {"a": 5 / 8, "b": 2 / 8, "c": 1 / 8}, abs=tolerance
        )


def test_packing_preserves_source_mix_rows_and_order(stages):
    chunks = sorted(
        stages["packing"], key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )
    first_chunks = [chunk for chunk in chunks if chunk.start == 0]
    assert [chunk.doc_id for chunk in first_chunks] == [
        row.doc_id for row in stages["source_mix"]
    ]
    assert sum(chunk.length for chunk in chunks) == sum(
        chunk.doc_tokens for chunk in first_chunks
    )


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [], [(8, 1, None), (None, 1, 0), (9, None, 0)])
    docs_df = edge_case_documents(spark)
    id_counts = {
        name: Counter(row.doc_id for row in stage(spark, docs_df, corpus_dir).collect())
        for name, stage in corpus_pipeline.STAGES
    }
    all_ids = {*range(1, 10), -(2**63), 2**63 - 1}
    assert id_counts["quality_rules"] == Counter([6, 8, 9, -(2**63)])
    assert id_counts["line_dedup"] == Counter(all_ids)
    assert id_counts["near_dedup"] == Counter(all_ids - {8, 2**63 - 1})
    assert id_counts["source_mix"][8] == 3 and not id_counts["source_mix"].keys() & {
        1,
        2,
        3,
        None,
    }
    assert id_counts["packing"].keys() == all_ids


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    chunks_df = corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path, [], []))
    assert chunks_df.count() == 0 and "ids_crc32" in chunks_df.columns
