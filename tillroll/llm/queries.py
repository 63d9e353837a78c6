"""Queries that run each operator on a full table and return one row per document or chunk."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.chat import format_chats, parse_turns, extract_loss_text
from tillroll.llm.documents import read_corpus_table, read_trusted_ids, trusted_ids
from tillroll.llm.fingerprints import fingerprint_documents
from tillroll.llm.licence_scan import find_licences
from tillroll.llm.line_dedup import drop_repeated_lines
from tillroll.llm.minhash import SimilaritySettings
from tillroll.llm.mixing import cyclic_weights, mix_sources
from tillroll.llm.near_dedup import near_duplicate_groups
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality_classifier import classify_quality
from tillroll.llm.quality_rules import apply_quality_rules
from tillroll.llm.secret_scan import DETECTORS, find_secrets

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts by kind and verdict."""
    docs = read_corpus_table(spark, sf_dir)
    finding = F.struct("start", "detector", "end", "kind", "base", "verdict")
    all_findings = F.col("found")

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    def count_findings(field: str, value: str) -> Column:
        return (
            F.size(F.filter(all_findings, lambda f: f[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    return _collect_findings_per_document(docs, find_secrets(docs), finding).select(
        "doc_id",
        *(
            count_findings("kind", detector.kind)
            for detector in DETECTORS
            if detector.base
        ),
        F.sha2(format_spans(F.filter(all_findings, lambda f: f["base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(all_findings).alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in ("live", "shared", "example")
        ),
        F.array_join(all_findings["verdict"], ",").alias("verdicts"),
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines that appear in ten or more documents and hash each document's remaining text."""
    cleaned = drop_repeated_lines(read_corpus_table(spark, sf_dir), min_documents=10)
    return cleaned.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of the trusted documents, and a keep flag."""
    trusted = trusted_ids(read_corpus_table(spark, sf_dir, "labels"))
    return classify_quality(read_corpus_table(spark, sf_dir), trusted)


def fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's Order MinHash fingerprint."""
    return fingerprint_documents(read_corpus_table(spark, sf_dir))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 85% similarity of three-word shingles."""
    similarity = SimilaritySettings(shingle_words=3, min_percent=85)
    return near_duplicate_groups(read_corpus_table(spark, sf_dir), similarity)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 5, 2, 1."""
    docs = read_corpus_table(spark, sf_dir)
    sampled = mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).taken()
    return sampled.select("doc_id", "size", "source_size", "target", "taken", "source")


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the position of each chunk."""
    return pack_with_checksums(read_corpus_table(spark, sf_dir)).drop("ids")


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, its language's perplexity band, and a keep flag."""
    return apply_quality_rules(
        read_corpus_table(spark, sf_dir), read_trusted_ids(spark, sf_dir)
    )


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List confirmed licence families per document; ``licence`` is the likeliest, or 'unknown'."""
    docs = read_corpus_table(spark, sf_dir)
    finding = F.struct("probability", "family", "paragraph_no", "overlap", "confirmed")
    confirmed = F.filter("found", lambda f: f["confirmed"])
    best_match = F.array_max(confirmed)
    return _collect_findings_per_document(docs, find_licences(docs), finding).select(
        "doc_id",
        F.coalesce(best_match["family"], F.lit("unknown")).alias("licence"),
        *(
            best_match[name].alias(name)
            for name in ("probability", "paragraph_no", "overlap")
        ),
        F.array_join(F.sort_array(F.array_distinct(confirmed["family"])), ",").alias(
            "families"
        ),
        F.size(confirmed).cast("long").alias("n_confirmed"),
        (F.size("found") - F.size(confirmed)).cast("long").alias("n_unconfirmed"),
    )


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans that the loss applies to."""
    return format_chats(read_corpus_table(spark, sf_dir, "conversations"))


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` and checksum each chunk. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER}")
    return pack_documents(docs, os.path.join(resolved_dir, TOKENIZER)).select(
        *("doc_id", "start", "length"),
        F.crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "row_id", "ids"),
    )


def compute_chat_digests(chats: DataFrame) -> DataFrame:
    """Parse formatted chats and compute digests of each conversation's turns and loss text.

    A digest covers a whole conversation, so multi-part conversations are merged into one row.
    """
    turns = parse_turns(F.col("formatted"))
    turn_texts = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    parts = chats.withColumn("turns", turns).select(
        *("conv_id", "part", "parts"),
        F.size("turns").cast("long").alias("n_turns"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.array_join(turn_texts, "").alias("plain"),
        extract_loss_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
    )

    def concat_parts(name: str) -> Column:
        ordered = F.sort_array(F.collect_list(F.struct("part", name)))
        return F.array_join(ordered[name], "").alias(name)

    merged = (
        parts.filter("parts > 1")
        .groupBy("conv_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
            *map(concat_parts, ("plain", "trained")),
        )
    )
    return merged.unionByName(parts.filter("parts = 1").drop("part", "parts")).select(
        "conv_id",
        "n_turns",
        F.sha2("plain", 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _collect_findings_per_document(
    docs: DataFrame, findings: DataFrame, finding: Column
) -> DataFrame:
    """Collect findings into a sorted ``found`` array for every ``doc_id``, empty if it has none."""
    doc_ids = docs.select(F.col("doc_id").cast("long")).filter("doc_id IS NOT NULL")
    return (
        findings.select("doc_id", finding.alias("finding"))
        .unionByName(doc_ids, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("finding")).alias("found"))
    )
