"""Tests for splitting and running SQL scripts."""

import json

import pytest

from tests.support import assert_same_rows, make_df, collect_rows, query_duckdb
from tillroll.plans.rental import expected_sql
from tillroll.plans.rental.sql_text import (
    QUESTIONS,
    run_script,
    split_statements,
    union_results_as_json,
)
from tillroll.queries.rental_sql import rental_sql_script


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT 'a;b', \"c;d\" AS `e;f`",
        r"SELECT 'it\'s;', 'it''s;', r'\'",
        "-- it's; a comment\nSELECT 1",
        "/* outer; /* inner; */ it's; */ SELECT /*+ COALESCE(1) */ 1",
        "SELECT '--', '/*'",
    ],
)
def test_semicolons_in_quotes_and_comments_do_not_split(statement):
    assert split_statements(f"{statement};\n{statement}") == [statement, statement]


def test_empty_statements_and_trailing_comments_are_dropped():
    assert split_statements(";; SELECT 1 ; /* done */ ; -- really") == ["SELECT 1"]


def test_unterminated_comment_raises():
    with pytest.raises(ValueError, match="never closed"):
        split_statements("SELECT 1; /* SELECT 2;")


def test_statements_can_query_input_tables_and_earlier_views(spark):
    script = """
    /* Фільми без копій. */
    CREATE OR REPLACE TEMP VIEW unstocked AS
    SELECT f.title label FROM film f LEFT JOIN inventory i USING (film_id) WHERE i.film_id IS NULL;
    -- How many are there?
    SELECT label, count(*) films FROM unstocked GROUP BY label
    """
    tables = {
        "film": make_df(spark, "film", [(1, "Stocked"), (2, "Lost")]),
        "inventory": make_df(spark, "inventory", [(1, 1)]),
    }
    assert [result.collect() for result in run_script(spark, script, tables)] == [
        [],
        [("Lost", 1)],
    ]


def test_statement_numbering_counts_statements_without_results(spark, odd_dir):
    script = (
        "CREATE OR REPLACE TEMP VIEW one AS SELECT 1 AS n, NULL AS m; SELECT * FROM one"
    )
    assert collect_rows(rental_sql_script(spark, odd_dir, script)) == [
        (2, '{"n":1,"m":null}')
    ]


def test_default_script_matches_reference_sql_for_every_question(spark, odd_dir):
    rows = collect_rows(rental_sql_script(spark, odd_dir))
    for question_no, question in enumerate(QUESTIONS, start=1):
        assert_same_rows(
            [
                json.loads(row_json).values()
                for statement_no, row_json in rows
                if statement_no == question_no
            ],
            query_duckdb(odd_dir, getattr(expected_sql, question.upper())),
        )


def test_comment_only_script_returns_no_rows(spark):
    results_df = union_results_as_json(
        spark, run_script(spark, "/* nothing; */\n-- yet;\n", {})
    )
    assert (results_df.columns, results_df.count()) == (["statement_no", "row_json"], 0)
