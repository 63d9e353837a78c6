"""Entry points that run the standard rental queries as Spark SQL on a data directory."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.rental.sql_text import (
    QUESTIONS,
    RENTAL_TABLES,
    question_sql,
    run_script,
    union_results_as_json,
)
from tillroll.sources.tables import read_table


def rental_sql_script(
    spark: SparkSession, data_dir: str, script: str | None = None
) -> DataFrame:
    """Run a SQL script (the standard queries by default) and return all result rows as JSON."""
    if script is None:
        script = "\n".join(map(question_sql, QUESTIONS))
    return union_results_as_json(spark, _run_rental_script(spark, data_dir, script))


def films_per_category_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films per category name, using Spark SQL."""
    return _run_named_query(spark, data_dir, "films_per_category")


def top_rented_actors_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten actor names by rental count, using Spark SQL."""
    return _run_named_query(spark, data_dir, "top_rented_actors")


def top_revenue_category_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category name with the highest revenue, using Spark SQL."""
    return _run_named_query(spark, data_dir, "top_revenue_category")


def films_not_in_inventory_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct titles of films that are not in inventory, using Spark SQL."""
    return _run_named_query(spark, data_dir, "films_not_in_inventory")


def films_in_inventory_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title of each film in inventory, using Spark SQL."""
    return _run_named_query(spark, data_dir, "films_in_inventory")


def top_children_actors_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three actor names by appearances in children's films, using Spark SQL."""
    return _run_named_query(spark, data_dir, "top_children_actors")


def _run_named_query(spark: SparkSession, data_dir: str, question: str) -> DataFrame:
    return next(_run_rental_script(spark, data_dir, question_sql(question)))


def _run_rental_script(
    spark: SparkSession, data_dir: str, script: str
) -> Iterator[DataFrame]:
    tables = {name: read_table(spark, data_dir, name) for name in RENTAL_TABLES}
    return run_script(spark, script, tables)
