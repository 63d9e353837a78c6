"""Tests for edge-case row handling and the intermediate table helpers."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.llm.support import (
    collect_by_id,
    edge_case_documents,
    edge_case_texts,
    find_plan_nodes,
)
from tillroll.llm import documents
from tillroll.llm.workspace import workspace
from tillroll.session import overridden


def test_deduplication_keeps_min_text_per_id(spark):
    rows = collect_by_id(
        documents.deduplicate_documents(edge_case_documents(spark), "source"),
        "text",
        "source",
    )
    assert {
        doc_id: text or "" for doc_id, (text, _) in rows.items()
    } == edge_case_texts()
    assert rows[9][1] == "b"


@pytest.mark.parametrize(
    ("bound", "join"), [(5, "BroadcastHashJoin"), (4, "SortMergeJoin")]
)
def test_broadcasts_ids_only_within_row_limit(spark, monkeypatch, bound, join):
    monkeypatch.setattr(documents, "_MAX_BROADCAST_ROWS", bound)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = documents.filter_by_ids(
            spark.range(9).toDF("doc_id"), spark.range(5).toDF("doc_id")
        )
        assert find_plan_nodes(filtered_df, ["BroadcastHashJoin", "SortMergeJoin"]) == [
            join
        ]
        assert filtered_df.count() == 5


def test_workspace_deletes_tables_on_exit(spark):
    with workspace(spark) as store:
        stored_df = store(spark.range(3))
        file = Path(urlparse(stored_df.inputFiles()[0]).path)
        assert stored_df.count() == 3
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not file.exists()
