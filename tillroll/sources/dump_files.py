"""Read CSV dumps as raw lines, so malformed records can be traced to a file and line number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ranking import with_row_index


def read_dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``TABLE/DUMPDATE_NUMBER.csv`` files under ``folder`` into the ``csv_lines`` schema.

    Large files are split across tasks as usual, so fields must not span lines.
    """
    lines = spark.read.text(
        folder, recursiveFileLookup=True, pathGlobFilter="*.csv"
    ).select(
        F.substring_index("_metadata.file_path", "/", -2).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line_text"),
    )
    return with_row_index(lines, ["file_name"], [F.col("block"), F.col("row")]).select(
        "file_name",
        F.substring_index("file_name", "/", 1).alias("table_name"),
        (F.col("position") + 1).cast("int").alias("line_no"),
        "line_text",
    )
