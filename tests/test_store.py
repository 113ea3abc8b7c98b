"""Tests that TableStore commits are atomic across tables and never overwrite existing files."""

from math import log2
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gleanhouse.schemas import NEWS_QUEUE, Table
from gleanhouse.sources import store as store_module
from gleanhouse.sources.store import (
    ConcurrentCommitError,
    TableStore,
    append,
    replace,
    upsert,
)
from tests.support.tables import create_df, collect_sorted_tuples

NOTES_TABLE = Table(
    "notes", {"id": "bigint", "text": "string", "n": "int"}, ("id",), {"n": "7"}
)


def test_append_upsert_and_replace_apply_in_order(spark, store):
    assert collect_sorted_tuples(store.read(NOTES_TABLE)) == []
    store.commit(append(NOTES_TABLE, create_df(spark, "id", (1,), (2,))))
    store.commit(upsert(NOTES_TABLE, create_df(spark, "id text", (2, "b"), (3, "c"))))
    store.commit(
        upsert(NOTES_TABLE, create_df(spark, "id n", (3, 0))),
        append(NOTES_TABLE, create_df(spark, "id", (4,))),
    )
    expected = [(1, None, 7), (2, "b", 7), (3, None, 0), (4, None, 7)]
    assert collect_sorted_tuples(store.reopen().read(NOTES_TABLE)) == expected

    store.commit(replace(NOTES_TABLE, store.read(NOTES_TABLE).where("id > 2")))
    assert collect_sorted_tuples(store.read(NOTES_TABLE)) == expected[2:]


def test_missing_input_folder_raises(spark, store):
    with pytest.raises(FileNotFoundError):
        TableStore(spark, store.location, f"{store.inputs}-typo")


def test_failed_commit_leaves_tables_and_progress_unchanged(spark, store):
    failing_df = spark.range(1).select(F.raise_error("disk full").alias("seq_no"))
    with pytest.raises(Exception, match="disk full"):
        store.commit(
            append(NOTES_TABLE, spark.range(3)),
            append(NEWS_QUEUE, failing_df),
            progress={"at": 1},
        )
    assert store.reopen().progress == {}
    assert store.reopen().read(NOTES_TABLE).count() == 0


def test_concurrent_commit_is_rejected(spark, store):
    stale_store = store.reopen()
    store.commit(append(NOTES_TABLE, spark.range(1)))
    with pytest.raises(ConcurrentCommitError):
        stale_store.commit(append(NOTES_TABLE, spark.range(5)))
    assert store.reopen().read(NOTES_TABLE).count() == 1


def test_commit_writes_only_changed_rows_and_preserves_input_file(store, awkward_dir):
    source_path = Path(awkward_dir, "news_queue.parquet")
    original_bytes = source_path.read_bytes()
    original_df = store.read(NEWS_QUEUE)
    updates_df = (
        original_df.orderBy("seq_no").limit(1).withColumn("status", F.lit("new"))
    )
    (written_df,) = store.commit(upsert(NEWS_QUEUE, updates_df))
    assert (
        written_df.count() == store.read(NEWS_QUEUE).exceptAll(original_df).count() == 1
    )
    assert store.read(NEWS_QUEUE).count() == original_df.count()
    assert source_path.read_bytes() == original_bytes


def test_deltas_are_compacted_without_rewriting_base_files(spark, store, monkeypatch):
    def get_data_folders():
        return {
            Path(file).parent for file in store.reopen().read(NOTES_TABLE).inputFiles()
        }

    monkeypatch.setattr(store_module, "MERGE_FOLDERS", 2)
    store.commit(replace(NOTES_TABLE, create_df(spark, "id n", (0, 0))))
    (base_folder,) = get_data_folders()
    for n in range(1, 5):
        updates_df = create_df(spark, "id n", (0, n), (n - 1, n))
        inserts_df = create_df(spark, "id n", (n, 0))
        store.commit(
            upsert(NOTES_TABLE, updates_df.distinct()), append(NOTES_TABLE, inserts_df)
        )
    expected = [(0, 4), (1, 2), (2, 3), (3, 4), (4, 0)]
    assert collect_sorted_tuples(store.read(NOTES_TABLE), "id", "n") == expected
    assert base_folder in get_data_folders() and len(get_data_folders()) == 3

    assert collect_sorted_tuples(store.compact(NOTES_TABLE), "id", "n") == expected
    assert len(get_data_folders()) == 1


def count_written_rows(store, pattern):
    return sum(
        pq.read_metadata(file).num_rows for file in Path(store.location).rglob(pattern)
    )


def test_equal_sized_commits_write_at_most_n_log_n_rows(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_FOLDERS", 4)
    num_commits, batch_size = 32, 1_000
    for start in range(0, num_commits * batch_size, batch_size):
        store.commit(
            append(NOTES_TABLE, spark.range(start, start + batch_size, numPartitions=1))
        )
    assert (
        store.read(NOTES_TABLE).distinct().count()
        == store.read(NOTES_TABLE).count()
        == num_commits * batch_size
    )
    assert (
        count_written_rows(store, "*.parquet")
        <= num_commits * log2(num_commits) * batch_size
    )
    assert (
        len({Path(file).parent for file in store.read(NOTES_TABLE).inputFiles()}) <= 8
    )


def test_compacting_one_partition_does_not_rewrite_others(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_FOLDERS", 2)
    daily_table = Table(
        "daily", {"id": "int", "n": "int", "day": "int"}, ("day", "id"), {}, ("day",)
    )
    for n, day in enumerate((1, 2, 3, 3, 3)):
        store.commit(upsert(daily_table, create_df(spark, "id n day", (0, n, day))))
    assert collect_sorted_tuples(store.read(daily_table), "day", "n") == [
        (1, 0),
        (2, 1),
        (3, 4),
    ]
    assert [count_written_rows(store, f"day={day}/*.parquet") for day in (1, 2, 3)] == [
        1,
        1,
        5,
    ]
    assert len(store.read(daily_table, {"day=3"}).inputFiles()) == 1
