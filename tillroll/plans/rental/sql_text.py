"""Run bundled SQL queries and user-supplied scripts against the rental tables."""

import re
from collections.abc import Iterator, Mapping
from functools import reduce
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RENTAL_TABLES = (
    "film",
    "actor",
    "category",
    "film_actor",
    "film_category",
    "inventory",
    "rental",
    "payment",
)
QUESTIONS = (
    "films_per_category",
    "top_rented_actors",
    "top_revenue_category",
    "films_not_in_inventory",
    "top_children_actors",
    "films_in_inventory",
)

_TOKEN_PATTERN = re.compile(
    r"""(?P<comment>--[^\n]*) | (?P<block>/\*)
    | \b[rR]'[^']*' | \b[rR]"[^"]*"
    | '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*` | \S""",
    re.VERBOSE | re.DOTALL,
)
_BLOCK_COMMENT_DELIMITER = re.compile(r"/\*|\*/")


def question_sql(name: str) -> str:
    """Return the Spark SQL text of a bundled query listed in :data:`QUESTIONS`."""
    return files("tillroll.plans.rental").joinpath("sql", f"{name}.sql").read_text()


def run_script(
    spark: SparkSession, script: str, tables: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    """Register ``tables`` as temporary views and yield the result of each statement.

    Statements run lazily as the iterator advances, so a caller can consume one result
    before a later statement modifies the underlying data.
    """
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    for statement in split_statements(script):
        yield spark.sql(statement)


def union_results_as_json(
    spark: SparkSession, results: Iterator[DataFrame]
) -> DataFrame:
    """Union results of any schema into a DataFrame of ``statement_no`` and ``row_json``."""
    return reduce(
        DataFrame.union,
        (
            result.select(
                F.lit(statement_no).alias("statement_no"),
                F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias(
                    "row_json"
                ),
            )
            for statement_no, result in enumerate(results, start=1)
        ),
        spark.sql("SELECT 0 AS statement_no, '' AS row_json LIMIT 0"),
    )


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons outside quotes and comments, dropping empty statements."""
    statements = []
    start, position, has_code = 0, 0, False
    while token := _TOKEN_PATTERN.search(script, position):
        position = (
            _find_block_comment_end(script, token.start())
            if token["block"]
            else token.end()
        )
        if token[0] == ";":
            if has_code:
                statements.append(script[start : token.start()].strip())
            start, has_code = position, False
        elif token.lastgroup is None:
            has_code = True
    return [*statements, script[start:].strip()] if has_code else statements


def _find_block_comment_end(script: str, start: int) -> int:
    """Return the offset just past the block comment at ``start``, handling nested comments."""
    depth = 0
    for delimiter in _BLOCK_COMMENT_DELIMITER.finditer(script, start):
        depth += 1 if delimiter[0] == "/*" else -1
        if depth == 0:
            return delimiter.end()
    raise ValueError(f"the comment at offset {start} is never closed")
