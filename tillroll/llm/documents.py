"""Helpers for reading a corpus and joining small tables to it without shuffling the text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ranking import top_k_per_group
from tillroll.scratch import materialize
from tillroll.storage import Folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
WORD = r"[^\x20\x09-\x0D]+"

_MAX_BROADCAST_ROWS = 2_000_000


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of each document labelled as high quality and not as toxic."""
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Return the :func:`trusted_ids` from the ``labels`` table, or None if it does not exist."""
    if not Folder(spark, data_dir).exists("labels.parquet"):
        return None
    return trusted_ids(read_corpus_table(spark, data_dir, "labels"))


def deduplicate_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and any extra ``columns``, with one row per non-null ID.

    Among duplicates, the first row ordered by text and then ``columns`` (nulls last) is kept.
    Text is only shuffled for rows with duplicate IDs.
    """
    extra_columns = [
        name for name in dict.fromkeys(columns) if name not in ("doc_id", "text")
    ]
    df = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_columns
    )
    df = df.filter("doc_id IS NOT NULL")
    duplicate_ids = df.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if not duplicate_ids.count():
        return df
    duplicate_ids = broadcast_if_small(materialize(duplicate_ids))
    order = [F.asc_nulls_last(name) for name in ("text", *extra_columns)]
    deduplicated = top_k_per_group(
        df.join(duplicate_ids, "doc_id", "semi"), ["doc_id"], order, 1, "_place"
    )
    return df.join(duplicate_ids, "doc_id", "anti").unionByName(
        deduplicated.drop("_place")
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids``."""
    return docs.join(
        broadcast_if_small(materialize(ids.select("doc_id"))), "doc_id", "semi"
    )


def broadcast_if_small(rows: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``rows`` is small enough; larger inputs use a shuffle join.

    Intended for materialized DataFrames with a few numeric columns. If the rows contain arrays,
    pass their total length as ``size``.
    """
    size = rows.count() if size is None else size
    return F.broadcast(rows) if size <= _MAX_BROADCAST_ROWS else rows
