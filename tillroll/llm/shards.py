"""Lookups against a sharded table, where each shard fits in one task's memory."""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import runs
from tillroll.operators.joins import sum_by
from tillroll.scratch import materialize
from tillroll.session import get_shuffle_partitions


class ShardJoin:
    """Joins requests to ``shards``, whose rows hold a ``shard`` ID and binary ``content``.

    ``request_sizes`` gives the expected request volume (``size``) for each ``shard``. To handle
    skew from hot keys, each shard is replicated across tasks in proportion to its share of that
    volume. The number of extra replicas is always less than the number of tasks.
    """

    def __init__(self, shards: DataFrame, shard_count: int, request_sizes: DataFrame):
        self._tasks = get_shuffle_partitions(shards.sparkSession)
        self._stride = ceil(self._tasks / shard_count)
        shard_loads = materialize(sum_by(request_sizes, ["shard"], ["size"]))
        load_per_task = (shard_loads.agg(F.sum("size")).first()[0] or 1) / self._tasks
        replica_counts = shard_loads.select(
            "shard", F.ceil(F.col("size") / load_per_task).alias("copies")
        )
        self._busy = F.broadcast(replica_counts.filter("copies > 1"))
        self._offered = self._with_copy(
            shards, lambda n: F.explode(F.sequence(F.lit(0), n - 1))
        )

    def ask[Shard](
        self,
        requests: DataFrame,
        *,
        spread_by: Column,
        load: Callable[[bytes], Shard],
        answer: Callable[[Shard, pa.RecordBatch], Iterator[pa.RecordBatch]],
        schema: str,
        among: Column | str = "true",
    ) -> DataFrame:
        """Look up all ``requests`` whose ``shard`` exists, hashing ``spread_by`` to pick a replica.

        Each task loads one shard at a time and streams its requests, so memory use is independent
        of the request count. Only shards matching the ``among`` filter are shuffled and queried.
        """

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            loaded_shard_id, loaded_shard = None, None
            for batch in batches:
                shard_ids = batch["shard"].to_numpy()
                is_shard = batch["content"].is_valid().to_numpy(zero_copy_only=False)
                for start, end in runs(2 * shard_ids + is_shard):
                    if is_shard[start]:
                        loaded_shard_id = shard_ids[start]
                        loaded_shard = load(batch["content"][start].as_py())
                    elif shard_ids[start] == loaded_shard_id:
                        yield from answer(loaded_shard, batch.slice(start, end - start))

        partition_id = (F.col("shard") * self._stride + F.col("copy")).cast("int")
        return (
            self._with_copy(requests, lambda n: F.pmod(F.hash(spread_by), n))
            .unionByName(self._offered, allowMissingColumns=True)
            .filter(among)
            .repartitionById(self._tasks, partition_id)
            .sortWithinPartitions("shard", F.isnull("content"))
            .mapInArrow(process_partition, schema)
        )

    def _with_copy(
        self, df: DataFrame, assign_replica: Callable[[Column], Column]
    ) -> DataFrame:
        replica_id = assign_replica(F.coalesce("copies", F.lit(1)))
        return (
            df.join(self._busy, "shard", "left")
            .withColumn("copy", replica_id)
            .drop("copies")
        )


def compress_int_arrays(*arrays: np.ndarray) -> bytes:
    """Compress integer arrays, byte-shuffling them first so that small values compress well."""
    header = np.array(
        [len(arrays), *(n for a in arrays for n in (len(a), a.itemsize))], "<i4"
    )
    byte_planes = b"".join(
        np.ascontiguousarray(array)
        .view(np.uint8)
        .reshape(-1, array.itemsize)
        .T.tobytes()
        for array in arrays
    )
    return header.tobytes() + pa.compress(byte_planes, "zstd", asbytes=True)


def unpack(block: bytes) -> list[np.ndarray]:
    """Decompress the output of :func:`compress_int_arrays` into unsigned integer arrays."""
    array_count = int.from_bytes(block[:4], "little")
    shapes = np.frombuffer(block, "<i4", 2 * array_count, 4).reshape(array_count, 2)
    ends = np.cumsum(shapes.prod(axis=1))
    data = np.frombuffer(
        pa.decompress(block[4 + 8 * array_count :], ends[-1], "zstd"), np.uint8
    )
    return [
        np.stack(byte_planes.reshape(width, length), axis=1).view(f"<u{width}").ravel()
        for byte_planes, (length, width) in zip(
            np.split(data, ends[:-1]), shapes, strict=True
        )
    ]


def delta_encode(sorted_values: np.ndarray) -> np.ndarray:
    """Delta-encode sorted values for better compression. Decode with a cumulative sum."""
    return np.diff(sorted_values, prepend=sorted_values.dtype.type(0))


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them all."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))
