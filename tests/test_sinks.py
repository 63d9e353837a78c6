"""Tests for table sinks: partition overwrites, upserts and recovery from interrupted writes."""

import shutil

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    DAY,
    assert_same_rows,
    get_file_mtimes,
    make_df,
    replies,
    collect_rows,
    make_response_rows,
    stopping_at,
)
from tillroll.jobs.daily_csv import backfill
from tillroll.sinks.daily_csv import DailyCsvStore
from tillroll.sinks.keyed import KeyedTable
from tillroll.sinks.partitioned import PartitionedTable
from tillroll.storage import Folder, TempFolder

SCHEMA = "day int, value bigint"
CSV_TEXT = st.none() | st.text(
    st.sampled_from("a ,\"'\\\r\n\t#\0\ufeffé🛒"), max_size=5
)
KEYS = CSV_TEXT.map(str) | st.sampled_from(
    ["A", "day", "_day", "Day", "feed_id", "_", "c0"]
)


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = PartitionedTable(spark, str(tmp_path), SCHEMA, ["day"])
    partitioned_table.append(make_df(spark, SCHEMA, [(1, 10), (2, 20), (3, 30)]))
    return partitioned_table


def test_replace_clears_listed_partitions_and_preserves_others(spark, table, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path / "day=3")
    table.replace(
        make_df(spark, SCHEMA, [(1, 11), (4, 40)]), ["day=1", "day=2", "day=9"]
    )
    assert_same_rows(table.read(), [(1, 11), (3, 30), (4, 40)])
    assert_same_rows(table.read(["day=4", "day=9"]), [(4, 40)])
    assert get_file_mtimes(tmp_path / "day=3") == mtimes_before


def test_rewrite_cleans_up_backup(table, tmp_path):
    table.rewrite(
        table.read(["day=1"]).withColumn("value", F.col("value") + 1), ["day=1"]
    )
    assert_same_rows(table.read(), [(1, 11), (2, 20), (3, 30)])
    assert not list(tmp_path.glob("_rewrites/*"))


def test_interruption_between_partition_drop_and_move_loses_no_data(
    spark, table, tmp_path
):
    with stopping_at(PartitionedTable, "_overwrite"):
        table.rewrite(
            table.read(["day=1"]).union(make_df(spark, SCHEMA, [(1, 11)])), ["day=1"]
        )
    shutil.rmtree(tmp_path / "day=1")
    table.recover()
    assert_same_rows(table.read(["day=1"]), [(1, 10), (1, 11)])
    table.replace(make_df(spark, SCHEMA, [(1, 12)]))
    table.recover()
    assert collect_rows(table.read(["day=1"])) == [(1, 12)]


def test_recover_rolls_back_possibly_incomplete_new_partition(spark, table):
    with stopping_at(TempFolder, "remove"):
        table.rewrite(make_df(spark, SCHEMA, [(4, 40)]), ["day=4"])
    table.recover()
    assert_same_rows(table.read(), [(1, 10), (2, 20), (3, 30)])


def test_keyed_table_upserts_match_dict_model_across_snapshots(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["day"], snapshot_every=3)
    steps = [
        {1: 1, None: 2},
        {1: 3},
        {None: None, 2: 4},
        {3: 5},
        {},
        {1: None, None: 6},
        {1: 7},
    ]
    expected = {}
    for i, changes in enumerate(steps):
        changes_df = make_df(spark, SCHEMA, changes.items()).withColumn(
            "removed", F.isnull("value")
        )
        keyed_table.upsert(f"step_{i}", changes_df)
        expected = {day: value for day, value in (expected | changes).items() if value}
        assert_same_rows(keyed_table.read(), expected.items())
    assert keyed_table.steps() == [f"step_{i}" for i in range(len(steps))]


def test_job_deletes_only_its_own_outdated_versions(spark, tmp_path):
    for steps in ([0], [1, 2, 3, 4]):
        keyed_table = KeyedTable(
            spark, str(tmp_path), SCHEMA, ["day"], snapshot_every=2, grace_steps=0
        )
        for step in steps:
            keyed_table.upsert(step, make_df(spark, SCHEMA, [(step, 1)]))
            assert keyed_table.read().count() == step + 1
    assert sorted(path.name.split("-")[1] for path in tmp_path.glob("version-*")) == [
        "0",
        "3",
        "4",
    ]


def test_step_is_applied_exactly_once_when_interrupted_or_replayed(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["day"])
    keyed_table.add(0, make_df(spark, SCHEMA, [(1, 1), (2, 1)]))
    increments_df = make_df(spark, SCHEMA, [(1, 10), (1, 10), (3, 10)])
    with stopping_at(Folder, "create"):
        keyed_table.add(1, increments_df)
    assert_same_rows(keyed_table.read(), [(1, 1), (2, 1)])
    keyed_table.add(1, increments_df)
    keyed_table.add(1, increments_df)
    assert_same_rows(keyed_table.read(), [(1, 21), (2, 1), (3, 10)])


@given(st.lists(st.tuples(CSV_TEXT, CSV_TEXT, CSV_TEXT), min_size=50, max_size=100))
def test_csv_store_round_trips_text_and_reads_empty_strings_as_null(
    spark, tmp_path_factory, text_rows
):
    store = DailyCsvStore(spark, str(tmp_path_factory.mktemp("store")))
    store.import_purchases(
        make_df(spark, "purchase_archive", [(1, DAY, *row, -5) for row in text_rows])
    )
    expected = [
        (1, "2022", "08", "09", *(text or None for text in row), "-5")
        for row in text_rows
    ]
    assert_same_rows(store.read(), expected)


@settings(max_examples=3)
@given(
    st.lists(
        st.dictionaries(KEYS, CSV_TEXT, min_size=1, max_size=3),
        min_size=30,
        max_size=40,
    )
)
def test_csv_store_round_trips_arbitrary_keys_without_collisions(
    spark, tmp_path_factory, records
):
    def get_non_empty_fields(record):
        return sorted((key, value) for key, value in record.items() if value)

    store_dir = str(tmp_path_factory.mktemp("store"))
    for feed_id in (0, 1):
        backfill(
            replies(spark, make_response_rows(feed_id, records[feed_id::2])),
            DAY,
            store_dir,
        )
    stored_rows = DailyCsvStore(spark, store_dir).read_fields().collect()
    assert sorted(get_non_empty_fields(row.fields) for row in stored_rows) == sorted(
        map(get_non_empty_fields, records)
    )
