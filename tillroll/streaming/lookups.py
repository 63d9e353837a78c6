"""A static lookup table that micro-batches can join without a full scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.scratch import cached, get_scratch_root
from tillroll.sinks.partitioned import PartitionedTable
from tillroll.storage import TempFolder

_MAX_RANGE_WIDTH = 2**63 - 1


class RangeLookup:
    """A temporary table of ``rows``, partitioned by equal-width ranges of the integer ``key``.

    When IDs increase over time, each micro-batch touches only a few partitions.
    """

    def __init__(self, rows: DataFrame, key: str, rows_per_range: int = 1_000_000):
        spark = rows.sparkSession
        folder = TempFolder(spark, get_scratch_root(spark), "lookup")
        schema = f"{rows.schema.toNullable().toDDL()}, key_range bigint"
        self._table = PartitionedTable(spark, folder.path, schema, ["key_range"])
        with cached(rows):
            count, min_key, max_key = (
                rows.agg(F.count(key), F.min(key), F.max(key)).fillna(0).first()
            )
            width = min(
                (max_key - min_key) * rows_per_range // max(count, 1) + 1,
                _MAX_RANGE_WIDTH,
            )
            self._range = F.expr(f"{key} div {width}").alias("key_range")
            self._is_covered = F.col(key).between(min_key, max_key)
            self._table.append(rows.select("*", self._range))
        folder.remove_at_exit()

    def around(self, batch: DataFrame) -> DataFrame:
        """Read the range partitions covering the keys in ``batch``, without listing the others."""
        ranges = batch.filter(self._is_covered).select(self._range).distinct().collect()
        return self._table.read(self._table.partition(*row) for row in ranges).drop(
            "key_range"
        )
