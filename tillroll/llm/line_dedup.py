"""Remove lines repeated across documents, using an incremental index that supports deletes."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.cuckoo import SHARD_BYTES, SHARD_CAPACITY, CuckooFilter
from tillroll.llm.documents import (
    broadcast_if_small,
    deduplicate_documents,
    filter_by_ids,
)
from tillroll.llm.expressions import create_literal_df, null_to_empty
from tillroll.llm.shards import ShardJoin
from tillroll.llm.words import concat_ranges, runs, slice_text_batches
from tillroll.llm.workspace import use_small_arrow_batches
from tillroll.operators.joins import sum_by
from tillroll.scratch import materialize

# Lines are keyed by a 128-bit hash: the high half selects the shard, the low half the filter slots.
_KEY = ["high", "low"]
_LINES = "doc_id long, line int, high long, low long"
_TABLES = {
    "references": "doc_id long, high long, low long",
    "counts": "high long, low long, documents long",
    "filters": "shard int, content binary",
}
_SIZES = "min_documents long, shard_count long, repeated_keys long"


@dataclass(frozen=True)
class LineIndex:
    """Index of the lines that occur in at least ``min_documents`` of the inserted documents.

    Lines are keyed after trimming ASCII whitespace and lowercasing A-Z. Empty keys are never
    counted. ``references`` lists each document's keys, ``counts`` stores exact document counts
    per key as a log of deltas, and the sharded cuckoo ``filters`` hold the repeated keys.
    The filters let nearly all non-repeated lines skip the lookup in ``counts``. The counts
    eliminate false positives and determine when a key is added to or removed from a filter.

    The index is immutable: :meth:`insert` and :meth:`delete` return a new one.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_documents: int
    shard_count: int = 1
    repeated_keys: int = 0

    @classmethod
    def empty(cls, spark: SparkSession, min_documents: int = 10) -> "LineIndex":
        if min_documents < 1:
            raise ValueError("min_documents must be at least 1")
        tables = (
            create_literal_df(spark, [], schema).limit(0) for schema in _TABLES.values()
        )
        return cls(*tables, min_documents)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LineIndex":
        """Load an index written by :meth:`save`."""
        tables = {name: spark.read.parquet(f"{folder}/{name}") for name in _TABLES}
        return cls(**tables, **spark.read.parquet(f"{folder}/sizes").first().asDict())

    def save(self, folder: str) -> None:
        """Write the index to a new folder, compacting count deltas. ``sizes`` is written last."""
        compacted = replace(self, counts=_sum_document_counts(self.counts))
        for name in _TABLES:
            getattr(compacted, name).write.parquet(f"{folder}/{name}")
        metadata = {
            name: value for name, value in vars(self).items() if name not in _TABLES
        }
        create_literal_df(self.counts.sparkSession, [metadata], _SIZES).write.parquet(
            f"{folder}/sizes"
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Upsert ``docs`` into the index, replacing any documents that are already indexed."""
        texts_df = deduplicate_documents(docs)
        with use_small_arrow_batches(docs.sparkSession):
            references_df = materialize(
                texts_df.mapInArrow(_distinct_document_line_keys, _TABLES["references"])
            )
        return self._changed(texts_df, references_df)

    def delete(self, ids: DataFrame) -> "LineIndex":
        """Delete documents by ``doc_id``, as if they had never been inserted."""
        return self._changed(ids, self.references.limit(0))

    def clean(
        self, docs: DataFrame, *columns: str, max_broadcast_bytes: int = 32 << 20
    ) -> DataFrame:
        """Return ``doc_id``, the cleaned ``text``, ``n_lines``, ``n_dropped`` and ``columns``.

        Every occurrence of a repeated line is removed from every document; other lines are
        unchanged. Null or empty text counts as one empty line. It is returned as an empty string,
        as is text whose lines are all removed. Other edge cases follow the package's conventions.

        The filters are broadcast if they fit in ``max_broadcast_bytes``. Otherwise the line
        keys are shuffled to their shards. Both strategies give the same result.
        """
        texts_df = deduplicate_documents(docs, *columns)
        can_broadcast = self.shard_count * SHARD_BYTES <= max_broadcast_bytes
        probe = self._probe_in_place if can_broadcast else self._probe_at_shards
        with use_small_arrow_batches(docs.sparkSession):
            candidates_df = materialize(probe(texts_df))
        candidate_keys_df = broadcast_if_small(
            materialize(candidates_df.select(*_KEY).distinct())
        )
        confirmed_keys_df = materialize(
            self._repeated(self.counts.join(candidate_keys_df, _KEY, "semi"))
        )
        dropped_lines_df = (
            candidates_df.join(broadcast_if_small(confirmed_keys_df), _KEY, "semi")
            .groupBy("doc_id")
            .agg(F.collect_list("line").alias("_dropped"))
        )
        lines = F.col("_lines")
        dropped_indices = F.coalesce("_dropped", F.array())
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_indices
        )
        return (
            texts_df.join(
                broadcast_if_small(dropped_lines_df, candidates_df.count()),
                "doc_id",
                "left",
            )
            .withColumn("_lines", F.split(null_to_empty("text"), "\n"))
            .select(
                "doc_id",
                F.array_join(
                    F.transform(retained_indices, lambda i: lines[i]), "\n"
                ).alias("text"),
                F.size(lines).cast("long").alias("n_lines"),
                F.size(dropped_indices).cast("long").alias("n_dropped"),
                *columns,
            )
        )

    def _changed(
        self, removed_docs_df: DataFrame, added_refs_df: DataFrame
    ) -> "LineIndex":
        """Return a new index after deleting ``removed_docs_df``, then adding ``added_refs_df``."""
        removed_refs_df = materialize(filter_by_ids(self.references, removed_docs_df))
        deltas_df = materialize(
            _sum_document_counts(
                added_refs_df.withColumn("documents", F.lit(1)).unionByName(
                    removed_refs_df.withColumn("documents", F.lit(-1))
                )
            )
        )
        crossings = materialize(self._crossings(deltas_df))
        removed_ids_df = broadcast_if_small(removed_refs_df.select("doc_id"))
        index = replace(
            self,
            references=self.references.join(
                removed_ids_df, "doc_id", "anti"
            ).unionByName(added_refs_df),
            counts=self.counts.unionByName(deltas_df),
            repeated_keys=self.repeated_keys
            + (crossings.agg(F.sum("step")).first()[0] or 0),
        )
        if index.repeated_keys <= index.shard_count * SHARD_CAPACITY:
            return index._with_filters(self.filters, crossings)
        # Fingerprints cannot be resharded, so rebuild the filters from the counts.
        resized_index = replace(
            index, shard_count=ceil(2 * index.repeated_keys / SHARD_CAPACITY)
        )
        repeated_keys_df = self._repeated(index.counts).withColumn("step", F.lit(1))
        return resized_index._with_filters(self.filters.limit(0), repeated_keys_df)

    def _crossings(self, deltas_df: DataFrame) -> DataFrame:
        """Return keys that reach ``min_documents`` (``step`` 1) or fall below it (``step`` -1)."""
        affected_counts_df = self.counts.join(
            broadcast_if_small(deltas_df.select(*_KEY)), _KEY, "semi"
        )
        previous_counts_df = _sum_document_counts(affected_counts_df).withColumnRenamed(
            "documents", "earlier"
        )
        previous_count = F.coalesce("earlier", F.lit(0))

        def is_repeated(doc_count: Column) -> Column:
            return (doc_count >= self.min_documents).cast("int")

        step = is_repeated(previous_count + F.col("documents")) - is_repeated(
            previous_count
        )
        steps_df = deltas_df.join(previous_counts_df, _KEY, "left").select(
            *_KEY, step.alias("step")
        )
        return steps_df.filter("step != 0")

    def _with_filters(self, filters: DataFrame, crossings: DataFrame) -> "LineIndex":
        updated_filters_df = (
            filters.groupBy("shard")
            .cogroup(crossings.withColumn("shard", self._shard()).groupBy("shard"))
            .applyInArrow(_update_filter, _TABLES["filters"])
        )
        return replace(self, filters=materialize(updated_filters_df))

    def _repeated(self, counts: DataFrame) -> DataFrame:
        return (
            _sum_document_counts(counts)
            .filter(F.col("documents") >= self.min_documents)
            .select(*_KEY)
        )

    def _shard(self) -> Column:
        return F.pmod("high", F.lit(self.shard_count)).cast("int")

    def _probe_in_place(self, texts_df: DataFrame) -> DataFrame:
        broadcast_filters = texts_df.sparkSession.sparkContext.broadcast(
            dict(self.filters.collect())
        )
        shard_count = self.shard_count

        def probe_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filters = {
                shard: CuckooFilter(content)
                for shard, content in broadcast_filters.value.items()
            }
            for lines in _hash_lines(batches):
                shard_ids = lines["high"].to_numpy() % shard_count
                sort_order = np.argsort(shard_ids)
                for start, end in runs(shard_ids[sort_order]):
                    if shard := filters.get(shard_ids[sort_order[start]]):
                        yield from _probe_filter(
                            shard, lines.take(sort_order[start:end])
                        )

        return texts_df.select("doc_id", "text").mapInArrow(probe_batches, _LINES)

    def _probe_at_shards(self, texts_df: DataFrame) -> DataFrame:
        lines_df = texts_df.select("doc_id", "text").mapInArrow(_hash_lines, _LINES)
        lines_df = materialize(lines_df.withColumn("shard", self._shard()))
        shard_join = ShardJoin(
            self.filters, self.shard_count, lines_df.withColumn("size", F.lit(1))
        )
        return shard_join.ask(
            lines_df,
            spread_by=F.col("doc_id"),
            load=CuckooFilter,
            answer=_probe_filter,
            schema=_LINES,
        )


def drop_repeated_lines(
    docs: DataFrame, *columns: str, min_documents: int = 10
) -> DataFrame:
    """Index ``docs`` and remove their repeated lines; see :meth:`LineIndex.clean` for the output."""
    return (
        LineIndex.empty(docs.sparkSession, min_documents)
        .insert(docs)
        .clean(docs, *columns)
    )


def _sum_document_counts(counts: DataFrame) -> DataFrame:
    return sum_by(counts, _KEY, ["documents"]).filter("documents != 0")


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        line_counts = np.array([text.count(b"\n") + 1 for text in texts])
        normalized_lines = [
            line.strip() for text in texts for line in text.lower().split(b"\n")
        ]
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, normalized_lines)), "<i8"
        )
        yield pa.record_batch(
            {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), line_counts),
                "line": concat_ranges(0, line_counts).astype(np.int32),
                "high": hashes[0::2],
                "low": hashes[1::2],
            }
        ).filter(np.fromiter(map(bool, normalized_lines), bool))


def _distinct_document_line_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for lines in _hash_lines(batches):
        grouped = pa.table(lines).group_by(["doc_id", *_KEY], use_threads=False)
        yield from grouped.aggregate([]).to_batches()


def _probe_filter(
    shard: CuckooFilter, lines: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    yield lines.select(["doc_id", "line", *_KEY]).filter(
        shard.contains(lines["low"].to_numpy())
    )


def _update_filter(
    key: tuple[pa.Scalar, ...], stored: pa.Table, crossings: pa.Table
) -> pa.Table:
    shard = CuckooFilter(*stored["content"].to_pylist())
    for crossing in crossings.sort_by(
        [("step", "ascending"), ("low", "ascending")]
    ).to_pylist():
        (shard.add if crossing["step"] > 0 else shard.remove)(crossing["low"])
    return pa.table({"shard": pa.array([key[0]]), "content": [shard.to_bytes()]})
