"""Tests for the corpus CLI, run in the test Spark session."""

import pytest

from tests.llm.support import read_sample_rows
from tillroll.llm.__main__ import parse_arguments, run


@pytest.mark.parametrize(
    ("name", "table", "key"),
    [
        ("fingerprints", "documents", "doc_id"),
        ("formatted_chats", "conversations", "conv_id"),
    ],
)
def test_saves_query_result_with_one_row_per_id(
    spark, sample_dir, tmp_path, name, table, key
):
    output_path = str(tmp_path / "result")
    assert (
        run(spark, parse_arguments([name, "--data", sample_dir, "--save", output_path]))
        == 0
    )
    expected_ids = sorted({row[key] for row in read_sample_rows(sample_dir, table)})
    assert (
        sorted(row[key] for row in spark.read.parquet(output_path).collect())
        == expected_ids
    )
