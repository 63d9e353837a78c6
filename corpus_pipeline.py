"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last return the ``documents`` schema and drop any other columns. Rows with a null
``doc_id`` are dropped, null text is treated as empty, and empty input yields empty output. Rows
are deduplicated by ``doc_id`` up to the mixing stage, which intentionally repeats rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.documents import (
    DOCUMENT_COLUMNS,
    broadcast_if_small,
    deduplicate_documents,
    filter_by_ids,
    read_corpus_table,
    read_trusted_ids,
)
from tillroll.llm.line_dedup import drop_repeated_lines
from tillroll.llm.mixing import cyclic_weights, mix_sources
from tillroll.llm.near_dedup import near_duplicate_groups
from tillroll.llm.quality_rules import apply_quality_rules
from tillroll.llm.queries import SOURCE_WEIGHTS, pack_with_checksums
from tillroll.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. Trusted ids come from ``labels``, if present."""
    return _filter_kept_documents(
        docs, apply_quality_rules(docs, read_trusted_ids(spark, sf_dir))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that occur in ten or more documents. Documents left empty are retained."""
    cleaned = drop_repeated_lines(docs, "lang", "source", min_documents=10)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (80% similarity on five-word shingles)."""
    return _filter_kept_documents(docs, near_duplicate_groups(docs))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents by source weight, zero to three times each, in schedule order."""
    schedule = mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).whole_documents()
    return (
        deduplicate_documents(docs, *DOCUMENT_COLUMNS)
        .join(broadcast_if_small(materialize(schedule)), "doc_id")
        .orderBy("slot", "offset")
        .select(*DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into chunks packed into 4096-token sequences, including their token ids."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_by_source),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    return filter_by_ids(
        deduplicate_documents(docs, *DOCUMENT_COLUMNS), keep_flags.filter("kept")
    )
