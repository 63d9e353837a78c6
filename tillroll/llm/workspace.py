"""Temporary storage for intermediate tables, kept until an operator has written its result."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillroll.scratch import get_scratch_root
from tillroll.session import overridden
from tillroll.storage import TempFolder

Materializer = Callable[[DataFrame], DataFrame]

# Each step writes its output to shared storage, so its shuffle files are not needed afterwards.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "6m"}


def use_small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Limit the size of Arrow batches sent to Python, since each has several off-heap copies."""
    return overridden(spark, _SMALL_ARROW_BATCH_CONF)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in a shared temp folder, deleted on exit."""
    folder = TempFolder(spark, get_scratch_root(spark), "workspace")
    table_ids = count()

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{folder.path}/{next(table_ids)}"
        df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    try:
        with overridden(spark, _SHUFFLE_CLEANUP_CONF), use_small_arrow_batches(spark):
            yield materialize
    finally:
        folder.remove()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
