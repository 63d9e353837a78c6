"""Interleave sources evenly so that any contiguous range of the mix follows the target weights."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from math import gcd, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.documents import WORD, broadcast_if_small, deduplicate_documents
from tillroll.llm.expressions import null_to_empty
from tillroll.operators.ranking import with_row_index
from tillroll.scratch import materialize

_INVERSE_GOLDEN_RATIO = (sqrt(5) - 1) / 2
_POINTS_PER_CELL = 4096


@dataclass(frozen=True)
class Mix:
    """A schedule of fixed-size blocks of words.

    ``documents`` has ``doc_id``, ``source``, ``size``, and the source's ``source_size`` and
    ``target``. Each row of ``pieces`` maps a span of ``doc_id`` in a given ``epoch`` (start
    ``first_word``, length ``words``) to word ``offset`` of the block at ``slot``.
    """

    documents: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return ``documents`` with each one's sampled word count, ``taken``, including repeats."""
        word_counts_df = self.pieces.groupBy("doc_id").agg(
            F.sum("words").alias("taken")
        )
        return self.documents.join(word_counts_df, "doc_id", "left").fillna(
            0, ["taken"]
        )

    def whole_documents(self) -> DataFrame:
        """Return ``doc_id``, ``epoch``, ``slot`` and ``offset`` per unsplit document occurrence.

        Each occurrence is placed at the piece containing its middle word, so a document
        truncated by its source's last block is included if most of it is in the mix.
        """
        midpoint_offset = F.expr("size div 2") - F.col("first_word")
        return (
            self.pieces.join(self.documents.select("doc_id", "size"), "doc_id")
            .filter((midpoint_offset >= 0) & (midpoint_offset < F.col("words")))
            .select("doc_id", "epoch", "slot", "offset")
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Sample ``share`` of the total word count, using each ``source``'s ``weight`` in ``weights``.

    Each source is capped at ``max_epochs`` times its word count; any shortfall is redistributed
    among the others by weight. A source without a positive weight contributes nothing.

    Slot ``i`` maps to the golden-ratio point ``i / phi`` modulo 1 and is assigned to the source
    whose interval of the cumulative targets contains it. A source's documents are shuffled by
    ``seed``, repeated as needed and split into blocks of ``block_words``; its n-th slot gets its
    n-th block. Its last block ends at its target, rounded to a word. The result is deterministic.

    Documents with no words are never sampled. Other edge cases follow the package's conventions.
    """
    word_count = (
        F.regexp_count(null_to_empty("text"), F.lit(WORD)).cast("long").alias("size")
    )
    sizes_df = materialize(
        deduplicate_documents(docs, "source").select("doc_id", "source", word_count)
    )
    sources_df = materialize(
        _join_on_source(
            sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")),
            weights.groupBy("source").agg(
                F.max("weight").cast("double").alias("weight")
            ),
        ).withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    word_budget = share * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    sources_df = (
        sources_df.withColumn(
            "target", _compute_capped_target(sources_df, word_budget, max_epochs)
        )
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("slots", F.ceil(F.col("quota") / block_words))
    )
    sources_df = materialize(
        _with_offsets(sources_df, [], [F.col("source")], "slots", "first_point")
    )
    documents_df = _join_on_source(sizes_df, broadcast_if_small(sources_df))
    blocks_df = _split_into_blocks(
        documents_df.filter("size > 0 AND slots > 0"), block_words, max_epochs, seed
    )
    pieces_df = blocks_df.join(
        _build_schedule(sources_df.filter("slots > 0")), ["first_point", "position"]
    )
    return Mix(
        documents_df.select("doc_id", "source", "size", "source_size", "target"),
        pieces_df.select("slot", "offset", "doc_id", "epoch", "first_word", "words"),
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources_df = docs.filter("doc_id IS NOT NULL").select("source").distinct()
    cycle_index = (F.col("position") % len(cycle)).cast("int")
    return with_row_index(sources_df, [], [F.asc_nulls_last("source")]).select(
        "source",
        F.lit([float(weight) for weight in cycle])[cycle_index].alias("weight"),
    )


def _join_on_source(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    join_condition = F.col("source").eqNullSafe(F.col("_source"))
    return df.join(
        lookup_df.withColumnRenamed("source", "_source"), join_condition, "left"
    ).drop("_source")


def _compute_capped_target(
    sources_df: DataFrame, word_budget: float, max_epochs: int
) -> Column:
    """Compute targets by raising words per unit weight until uncapped sources fill the budget."""
    max_words = F.col("source_size") * max_epochs
    weight = F.col("weight")
    rate = 0.0
    while True:
        is_capped = weight * rate > max_words
        capped_words, uncapped_weight = sources_df.agg(
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (word_budget - capped_words) / uncapped_weight <= rate
        ):
            return F.least(max_words.cast("double"), weight * rate)
        rate = (word_budget - capped_words) / uncapped_weight


def _build_schedule(sources_df: DataFrame) -> DataFrame:
    """Return each ``slot`` with its source's ``first_point`` and its ``position`` in that source.

    Slots map to lattice points using a stride coprime with the total slot count. The mapping
    is therefore a permutation, and each source gets exactly its allocated number of slots.
    """
    total_slots = sources_df.agg(F.sum("slots")).first()[0] or 1
    stride = next(
        n
        for n in count(round(total_slots * _INVERSE_GOLDEN_RATIO))
        if gcd(n, total_slots) == 1
    )
    point = (F.col("slot").cast("decimal(18,0)") * stride % total_slots).cast("long")
    first_point = F.col("first_point")
    last_point = F.col("first_point") + F.col("slots") - 1

    def to_cell(point_col: Column) -> Column:
        return F.floor(point_col / _POINTS_PER_CELL)

    cells = F.explode(F.sequence(to_cell(first_point), to_cell(last_point)))
    intervals_df = sources_df.select(first_point, "slots", cells.alias("cell"))
    slots_df = (
        sources_df.sparkSession.range(total_slots)
        .toDF("slot")
        .select("slot", point.alias("point"), to_cell(point).alias("cell"))
        .join(materialize(intervals_df), "cell")
        .filter(F.col("point").between(first_point, last_point))
    )
    return with_row_index(
        slots_df.select("first_point", "slot"), ["first_point"], [F.col("slot")]
    )


def _split_into_blocks(
    documents_df: DataFrame, block_words: int, max_epochs: int, seed: int
) -> DataFrame:
    """Split each source's shuffled and repeated documents into blocks of ``block_words`` words."""
    shuffle_order = [F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id")]
    projected_df = documents_df.select(
        "doc_id", "size", "source_size", "first_point", "quota"
    )
    start = F.col("start")
    end = F.least(F.col("start") + F.col("size"), "quota")
    block_indices = F.sequence(
        F.floor(start / block_words), F.floor((end - 1) / block_words)
    )
    block_start = F.col("position") * block_words
    piece_start = F.greatest(start, block_start)
    return (
        _with_offsets(projected_df, ["first_point"], shuffle_order, "size", "before")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("start", F.col("epoch") * F.col("source_size") + F.col("before"))
        .filter(start < end)
        .withColumn("position", F.explode(block_indices))
        .select(
            *("first_point", "position", "doc_id", "epoch"),
            (piece_start - block_start).alias("offset"),
            (piece_start - start).alias("first_word"),
            (F.least(end, block_start + block_words) - piece_start).alias("words"),
        )
    )


def _with_offsets(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    size_col: str,
    output_col: str,
) -> DataFrame:
    """Add an exclusive prefix sum of ``size_col`` per group. A group may span many partitions."""
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_part", F.spark_partition_id()
        )
    )
    partition_cumsum = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_part")
    )
    partition_offsets_df = (
        partitioned_df.groupBy(*group_cols, "_part")
        .agg(F.sum(size_col).alias("_size"))
        .select(
            *group_cols, "_part", (partition_cumsum - F.col("_size")).alias("_shift")
        )
    )
    row_cumsum = F.sum(size_col).over(
        Window.partitionBy(*group_cols, "_part").orderBy(*order_cols)
    )
    return partitioned_df.join(partition_offsets_df, [*group_cols, "_part"]).select(
        *df.columns, (F.col("_shift") + row_cumsum - F.col(size_col)).alias(output_col)
    )
