"""Single-pass schema inference over all lines of CSV tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.csv_text import (
    csv_fields,
    strict_boolean,
    strict_integer,
    strict_number,
)
from tillroll.functions.dates import strict_utc_time
from tillroll.functions.evaluation import evaluate_once

# A column gets the first type that parses all of its non-null values. Numeric types widen
# from int to bigint to double; any other mix of types falls back to string.
_PARSERS = {
    "int": lambda text: strict_integer(text, "int"),
    "bigint": strict_integer,
    "double": strict_number,
    "timestamp": strict_utc_time,
    "boolean": strict_boolean,
    "string": lambda text: text,
}
_CANDIDATE_TYPES = list(_PARSERS)


def infer_schemas(csv_lines: DataFrame) -> DataFrame:
    """Return the ordinal, name, non-null count and inferred type of each table's columns."""
    column_key = ["table_name", "position"]
    fields = csv_lines.select(
        "table_name",
        "line_no",
        F.posexplode(csv_fields(F.col("line_text"))).alias("position", "text"),
    )
    headers = (
        fields.filter("line_no = 1")
        .groupBy(*column_key)
        .agg(F.coalesce(F.min("text"), F.lit("")).alias("column_name"))
    )
    narrowest_type_index = F.coalesce(
        *(
            F.when(parse(F.col("text")).isNotNull(), index)
            for index, parse in enumerate(_PARSERS.values())
        )
    )
    column_stats = (
        fields.filter("line_no > 1 AND text IS NOT NULL")
        .withColumn("type", evaluate_once(narrowest_type_index))
        .groupBy(*column_key)
        .agg(
            F.count("*").alias("filled_count"),
            F.min("type").alias("first_type"),
            F.max("type").alias("last_type"),
        )
    )
    max_type = F.col("last_type")
    is_compatible = (max_type == F.col("first_type")) | (
        max_type <= _CANDIDATE_TYPES.index("double")
    )
    inferred_type = F.when(is_compatible, F.lit(_CANDIDATE_TYPES)[max_type]).otherwise(
        "string"
    )
    return headers.join(column_stats, column_key, "left").select(
        "table_name",
        (F.col("position") + 1).alias("ordinal"),
        "column_name",
        F.coalesce("filled_count", F.lit(0)).alias("filled_count"),
        inferred_type.alias("inferred_type"),
    )
