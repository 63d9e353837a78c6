"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets.
2. Index each document under every (coordinate, value) of its signature and apply prefix
   filtering: two documents with enough collisions must share one of their rarest postings.
3. Compare each document within a block anchored on the most representative member of its
   posting lists. This resolves a near-duplicate cluster of any size in linear time.
4. Process posting lists that still contain unconnected documents in tiles (pairs of blocks).

Block size is bounded, and candidate pairs exist only inside a task. The task counts their
collisions, verifies them on the full shingle sets, and returns no more edges than documents.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.documents import deduplicate_documents, filter_by_ids
from tillroll.llm.minhash import SKETCH_SCHEMA, SimilaritySettings, link_tile, sketch
from tillroll.llm.workspace import Materializer, workspace
from tillroll.operators.components import connected_components
from tillroll.scratch import materialize

# Each document counts as at least this many shingles, which bounds the documents per block.
_MIN_WEIGHT = 512


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_shingles: int = 1 << 18,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Words are split on ASCII whitespace, with A-Z lowercased. ``component_id`` is the smallest
    id in a connected component of near duplicates, and that document is marked ``kept``.
    ``block_shingles`` controls task size and does not affect the result.

    A text shorter than the shingle size forms a single shingle. A null text or one without
    words matches nothing. Other edge cases follow the package's conventions.
    """
    texts = deduplicate_documents(docs)
    with workspace(docs.sparkSession) as store:
        sketches = store(texts.mapInArrow(partial(sketch, similarity), SKETCH_SCHEMA))
        distinct_sets = store(
            sketches.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(
                F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")
            )
        )
        prefixes = store(
            _select_prefix_postings(distinct_sets, similarity.min_collisions(), store)
        )
        coordinates = F.transform(
            "postings", lambda posting: F.shiftright(posting, 32).cast("int")
        )
        candidates = store(
            filter_by_ids(texts, prefixes)
            .join(filter_by_ids(distinct_sets, prefixes), "doc_id")
            .join(prefixes.drop("n_shingles"), "doc_id")
            .select("doc_id", "text", "signature", coordinates.alias("prefix"))
        )
        components = _CandidateLinker(
            candidates, similarity, block_shingles, store
        ).components(prefixes)
        digest_components = store(
            distinct_sets.join(components, "doc_id", "left").select(
                "digest", F.coalesce("component_id", "doc_id").alias("component_id")
            )
        )
        component_id = F.coalesce("component_id", "doc_id")
        return materialize(
            sketches.join(digest_components, "digest", "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == F.col("doc_id")).alias("kept"),
            )
        )


def _select_prefix_postings(
    distinct_sets: DataFrame, min_collisions: int, store: Materializer
) -> DataFrame:
    """Return the rarest shared ``postings`` of each document with enough shared postings.

    ``typical`` is the total length of the document's posting lists and measures how representative
    it is. ``hub`` is its longest posting list, which most of its near duplicates share.
    """
    posting = F.shiftleft(F.col("pos").cast("long"), 32) + F.col("col").bitwiseAND(
        0xFFFFFFFF
    )
    postings = distinct_sets.select(
        "doc_id", "n_shingles", F.posexplode("signature")
    ).select("doc_id", "n_shingles", posting.alias("posting"))
    posting_counts = store(postings.groupBy("posting").count().filter("count > 1"))
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "posting")))
    prefix_length = F.size("shared") - min_collisions + 1
    return (
        postings.join(posting_counts, "posting")
        .groupBy("doc_id", "n_shingles")
        .agg(rarest_first.alias("shared"), F.sum("count").alias("typical"))
        .filter(prefix_length > 0)
        .withColumn("postings", F.slice("shared.posting", 1, prefix_length))
        .withColumn("hub", F.array_max("shared"))
        .drop("shared")
    )


class _CandidateLinker:
    """Runs tiled comparisons of ``candidates`` that share a posting list and may be unconnected."""

    def __init__(
        self,
        candidates: DataFrame,
        similarity: SimilaritySettings,
        block_shingles: int,
        store: Materializer,
    ):
        self._candidates = candidates
        self._similarity = similarity
        self._block_shingles = block_shingles
        self._store = store

    def components(self, prefixes: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``component_id`` of every candidate."""
        posting_lists = self._lists_with_leaders(prefixes)
        labels = self._label_around_leaders(posting_lists)
        label_edges = labels.join(
            labels.select(F.col("label").alias("doc_id")).distinct(), "doc_id"
        )
        edges = self._link_the_rest(
            posting_lists, labels, prefixes.select("doc_id", "hub")
        ).union(label_edges)
        label_components = connected_components(edges.toDF("a", "b")).toDF(
            "label", "component"
        )
        members = self._store(
            labels.join(label_components, "label", "left").select(
                "doc_id", F.coalesce("component", "label").alias("component")
            )
        )
        component_ids = members.groupBy("component").agg(
            F.min("doc_id").alias("component_id")
        )
        return members.join(self._store(component_ids), "component").drop("component")

    def _lists_with_leaders(self, prefixes: DataFrame) -> DataFrame:
        entries = prefixes.withColumn("posting", F.explode("postings"))
        leader = F.max(F.struct("typical", "doc_id")).alias("leader")
        leaders = self._store(entries.groupBy("posting").agg(leader))
        return self._store(entries.drop("postings", "typical").join(leaders, "posting"))

    def _label_around_leaders(self, posting_lists: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with a ``label``, the id of a document in the same component."""
        anchor = F.max("leader")["doc_id"].alias("anchor")
        members = self._in_blocks(
            posting_lists.groupBy("doc_id", "n_shingles").agg(anchor), ["anchor"]
        )
        anchors = members.select("block", F.col("anchor").alias("doc_id")).distinct()
        assignments = members.select(
            "block", "doc_id", F.lit(0).alias("side")
        ).unionByName(anchors.withColumn("side", F.lit(-1)))
        edges = self._link(assignments.withColumn("label", F.col("doc_id")), ["block"])
        return self._store(
            members.join(edges.toDF("doc_id", "root"), "doc_id", "left").select(
                "doc_id", F.coalesce("root", "doc_id").alias("label")
            )
        )

    def _link_the_rest(
        self, posting_lists: DataFrame, labels: DataFrame, hubs: DataFrame
    ) -> DataFrame:
        """Return the remaining edges between labels.

        Of any two distinct labels in a posting list, at least one differs from the leader's.
        """
        entries = self._store(
            posting_lists.withColumn("leader_id", F.col("leader.doc_id"))
            .join(labels.toDF("leader_id", "leader_label"), "leader_id")
            .join(labels, "doc_id")
            .withColumn("strays", F.col("label") != F.col("leader_label"))
            .drop("leader_id", "leader_label")
        )
        unresolved = entries.join(
            self._store(entries.filter("strays").select("posting").distinct()),
            "posting",
            "semi",
        )
        doc_anchors = unresolved.groupBy("doc_id", "n_shingles", "label").agg(
            F.max("leader")["doc_id"].alias("anchor"),
            F.max_by("strays", "leader").alias("apart"),
        )
        members = self._pooled(
            self._in_blocks(doc_anchors.join(hubs, "doc_id"), ["anchor", "apart"])
        )
        posting_blocks = self._store(
            unresolved.join(members.select("doc_id", "block"), "doc_id")
            .groupBy("posting", "block")
            .agg(F.max("strays").alias("strays"))
        )
        tiles = (
            posting_blocks.filter("strays")
            .join(
                posting_blocks.select("posting", F.col("block").alias("other")),
                "posting",
            )
            .select(
                F.least("block", "other").alias("a"),
                F.greatest("block", "other").alias("b"),
            )
            .distinct()
        )
        sides = F.posexplode(F.array_distinct(F.array("a", "b"))).alias("side", "block")
        assignments = tiles.select("a", "b", sides).join(members, "block")
        return self._link(assignments, ["a", "b"])

    def _in_blocks(self, members: DataFrame, group_cols: list[str]) -> DataFrame:
        """Add a ``block`` column by salting ``group_cols`` according to each group's size."""
        members = self._store(members)
        salt_counts = members.groupBy(*group_cols).agg(
            F.ceil(self._fill()).alias("parts")
        )
        block = F.xxhash64(*group_cols, F.pmod(F.xxhash64("doc_id"), "parts"))
        return members.join(self._store(salt_counts), group_cols).withColumn(
            "block", block
        )

    def _pooled(self, members: DataFrame) -> DataFrame:
        """Merge each hub's blocks that are less than half full.

        This reduces shuffle volume, since a document is sent once per block it is compared with.
        """
        blocks = members.groupBy("block").agg(
            F.max("hub").alias("hub"), self._fill().alias("fill")
        )
        small_blocks = self._store(blocks.filter("fill < 0.5"))
        pool_counts = self._store(
            small_blocks.groupBy("hub").agg(F.ceil(F.sum("fill")).alias("pools"))
        )
        pool = F.xxhash64("hub", F.pmod("block", "pools")).alias("pool")
        pooled = members.join(
            small_blocks.join(pool_counts, "hub").select("block", pool), "block", "left"
        )
        return self._store(pooled.withColumn("block", F.coalesce("pool", "block")))

    def _fill(self) -> Column:
        """Return an aggregate expression for a group's size as a fractional number of blocks."""
        return (
            F.sum(F.greatest("n_shingles", F.lit(_MIN_WEIGHT))) / self._block_shingles
        )

    def _link(self, assignments: DataFrame, tile_cols: list[str]) -> DataFrame:
        similarity = self._similarity
        min_collisions = self._similarity.min_collisions()

        def find_edges(rows: pa.Table) -> pa.Table:
            return link_tile(rows, similarity, min_collisions)

        return (
            assignments.select(*tile_cols, "doc_id", "side", "label")
            .join(self._candidates, "doc_id")
            .groupBy(*tile_cols)
            .applyInArrow(find_edges, "label long, root long")
        )
