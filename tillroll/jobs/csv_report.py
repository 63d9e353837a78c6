"""Run the five standard rental queries on a directory of CSV exports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.arguments import require_directory
from tillroll.plans.rental import questions
from tillroll.scratch import materialize
from tillroll.sources.csv_folder import read_csv_folder


def build_rental_report(spark: SparkSession, csv_dir: str | None) -> DataFrame:
    """Load the exports and union the query results as ``question``, ``label``, ``measure``.

    1. films per category, 2. the top ten actors by rentals, 3. the top category by
    revenue, 4. the titles in stock, 5. the top three actors by children's film appearances.
    Rankings keep their order; ``measure`` is null for queries 4 and 5.
    """
    tables = read_csv_folder(spark, require_directory("csv_dir", csv_dir))
    # Several queries read these two large tables, so materialize their keys to parse them once.
    tables["rental"] = materialize(tables["rental"].select("rental_id", "inventory_id"))
    tables["inventory"] = materialize(
        tables["inventory"].select("inventory_id", "film_id")
    )

    def get_tables(*names: str) -> list[DataFrame]:
        return [tables[name] for name in names]

    top_children_film_actors = questions.top_actors_in_category(
        *get_tables("film", "film_actor", "actor", "film_category", "category")
    )
    results = [
        questions.films_per_category(*get_tables("film", "film_category", "category")),
        questions.top_rented_actors(
            *get_tables("rental", "inventory", "film_actor", "actor")
        ),
        questions.top_revenue_category(
            *get_tables("payment", "rental", "inventory", "film_category", "category")
        ),
        questions.films_in_inventory(*get_tables("film", "inventory")).select(
            "title", F.lit(None)
        ),
        top_children_film_actors.select("actors", F.lit(None)),
    ]
    return reduce(
        DataFrame.union,
        (
            result.toDF("label", "measure").select(
                F.lit(question_no).alias("question"),
                "label",
                F.col("measure").cast("double"),
            )
            for question_no, result in enumerate(results, start=1)
        ),
    )
