"""Start Structured Streaming queries with a ``foreachBatch`` sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.scratch import cached
from tillroll.session import overridden

# The jobs never drop late data, so they have no watermarks and per-ID state grows unbounded.
# Use RocksDB to keep that state on disk rather than on the executor heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per task for stream-stream joins instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def for_each_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    table_dir: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the query that writes to ``table_dir`` and stores its checkpoint there.

    With a ``trigger_interval`` such as ``"1 minute"``, the query runs until stopped. Without
    one, it processes all available data and terminates.

    ``batch_handler`` receives each non-empty micro-batch and its batch ID. Spark may replay the
    last batch after a restart, so the handler must be idempotent. It may skip a replayed batch,
    but the state store must still be updated. Every batch is therefore fully computed and cached
    before the handler is called.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if batch_df.count():
                # Stateful queries disable AQE, but a cached micro-batch is static and can use it.
                with overridden(
                    batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
                ):
                    batch_handler(batch_df, batch_id)

    trigger_options = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with overridden(stream_df.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{table_dir}/_checkpoint")
            .trigger(**trigger_options)
            .start()
        )
