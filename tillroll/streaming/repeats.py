"""Stream deduplication. Rows with the same non-null ID are duplicates."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row for each ID, no matter how late its duplicates arrive."""
    return drop_local_duplicates(stream_df, id_column).dropDuplicates([id_column])


def drop_local_duplicates(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Drop duplicates within each Arrow batch, without state or a shuffle.

    Streaming joins and ``dropDuplicates`` do no map-side aggregation before the shuffle. Without
    this step, a producer that keeps resending one row would create a hot key on a single task.
    Only the ID column is transferred from the JVM to Python.
    """

    def is_first_occurrence(ids: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(ids, ids), pa.array(np.arange(len(ids))))

    return stream_df.filter(
        F.arrow_udf(is_first_occurrence, "boolean").asNondeterministic()(id_column)
    )
