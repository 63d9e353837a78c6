"""Test joining lookup requests to shards and serializing their integer arrays."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force import group_by_key
from tests.support import collect_rows
from tillroll.llm.shards import ShardJoin, compress_int_arrays, unpack


def test_processes_each_request_once_and_replicates_only_hot_shards(spark):
    def lookup(content, request_batch):
        yield pa.record_batch(
            {"id": request_batch["id"], "content": [content] * len(request_batch)}
        )

    shards_df = spark.range(39).selectExpr(
        "int(id) AS shard", "binary(string(id)) AS content"
    )
    requests_df = spark.range(900).selectExpr(
        "id", "int(if(id < 300, 7, id % 40)) AS shard", "1 size"
    )
    responses_df = ShardJoin(shards_df, 40, requests_df).ask(
        requests_df,
        spread_by=F.col("id"),
        load=int,
        answer=lookup,
        schema="id long, content long",
    )
    rows = sorted(collect_rows(responses_df.withColumn("task", F.spark_partition_id())))
    assert [row[:2] for row in rows] == collect_rows(
        requests_df.filter("shard < 39"), "id", "shard"
    )
    partitions_by_shard = group_by_key(row[1:] for row in rows)
    assert {
        shard: len(partitions)
        for shard, partitions in partitions_by_shard.items()
        if len(partitions) > 1
    } == {7: 3}


@settings(max_examples=100)
@given(
    st.lists(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**16 - 1), min_size=1)
)
def test_compressed_arrays_round_trip(uint64_values, uint16_values):
    block = compress_int_arrays(
        np.array(uint64_values, np.uint64), np.array(uint16_values, np.uint16)[::-1]
    )
    assert [column.tolist() for column in unpack(block)] == [
        uint64_values,
        uint16_values[::-1],
    ]
