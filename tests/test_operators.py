"""Tests for the row-level semantics of the generic DataFrame operators."""

from random import Random

import pytest
from pyspark.sql import functions as F

from gleanhouse.operators import ordering
from gleanhouse.operators.cleansing import (
    RawField,
    drop_invalid,
    fill_nulls,
    map_fields,
)
from gleanhouse.operators.dedup import first_per_key, last_per_key
from gleanhouse.operators.joins import skew_safe_join
from gleanhouse.operators.merge import delete_set_null, upsert_rows
from gleanhouse.operators.quality import (
    ForeignKey,
    MaxLength,
    Unique,
    count_constraint_violations,
)
from tests.support.tables import create_df, collect_sorted_tuples


def test_deduplication_keeps_entire_row_including_nulls(spark):
    df = create_df(
        spark,
        "key n value",
        ("a", 1, "x"),
        ("a", 2, None),
        (None, 3, "y"),
        (None, 4, "z"),
    )
    assert collect_sorted_tuples(first_per_key(df, ["key"], ["n"])) == [
        (None, 3, "y"),
        ("a", 1, "x"),
    ]
    assert collect_sorted_tuples(last_per_key(df, ["key"], ["n"])) == [
        (None, 4, "z"),
        ("a", 2, None),
    ]


def test_row_numbers_are_contiguous_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    shuffled_df = spark.range(10_000, numPartitions=7).select(
        (F.col("id") * 7919 % 10_000).alias("n")
    )
    numbered_df = ordering.number_rows(shuffled_df, ["n"], after=2**40)
    assert len(numbered_df.inputFiles()) == 8
    assert collect_sorted_tuples(numbered_df, "n", "seq_no") == [
        (n, 2**40 + n + 1) for n in range(10_000)
    ]


@pytest.mark.parametrize(
    ("offset", "size"), [(3, 10), (2990, 50), (5, None), (0, 2000)]
)
def test_slice_rows_applies_offset_and_limit(spark, offset, size):
    sliced_df = ordering.slice_rows(
        spark.range(0, 6000, 2).repartition(4), "id", offset, size
    )
    assert [n for (n,) in collect_sorted_tuples(sliced_df)] == list(range(0, 6000, 2))[
        offset:
    ][:size]


def test_tied_scores_get_same_rank(spark):
    ranked_df = ordering.rank_by_count(
        create_df(spark, "score", (5,), (-1,), (5,), (9,)), "score"
    )
    assert collect_sorted_tuples(ranked_df) == [(-1, 4), (5, 2), (5, 2), (9, 1)]


def test_skew_safe_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        skew_safe_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


@pytest.mark.parametrize("seed", range(2))
def test_batch_upsert_matches_row_by_row_upsert(spark, seed):
    choose = Random(seed).choice
    target_rows = [(key, -1, "kept", "old") for key in ("a", "b", "untouched", None)]
    source_rows = [
        (choose([*"abcd", None]), n, f"first {n}", choose(["", None, "x"]))
        for n in range(25)
    ]
    expected = list(target_rows)
    for record in source_rows:
        keys = [row[0] for row in expected]
        if record[0] is not None and record[0] in keys:
            index = keys.index(record[0])
            expected[index] = (*expected[index][:3], record[3])
        else:
            expected.append(record)

    input_dfs = (
        create_df(spark, "key n fixed changing", *rows)
        for rows in (target_rows, source_rows)
    )
    updated_df, inserted_df = upsert_rows(
        *input_dfs, key="key", updatable=["changing"], order="n"
    )
    assert set(collect_sorted_tuples(updated_df.unionByName(inserted_df))) == set(
        expected
    ) - set(target_rows)


def test_deleting_parents_sets_child_foreign_keys_to_null(spark):
    parent_df = create_df(spark, "id old", (1, True), (2, False), (3, None))
    child_df = create_df(
        spark, "name parent", ("a", 1), ("b", 2), ("c", 3), ("d", None), ("e", 9)
    )
    remaining_df, orphaned_df = delete_set_null(
        parent_df, child_df, F.col("old"), "id", "parent"
    )
    assert collect_sorted_tuples(remaining_df, "id") == [(2,), (3,)]
    assert collect_sorted_tuples(orphaned_df) == [("a", None), ("e", None)]


def test_cleansing_applies_custom_mapping_and_rules(spark):
    raw_df = create_df(spark, "a b", (" x\t", " 7"), ("　", "oops"), ("y", "-1"))
    mapping = {
        "name": RawField("a"),
        "size": RawField("b", lambda text: text.try_cast("int")),
    }
    typed_df = fill_nulls(map_fields(raw_df, mapping), {"name": "?", "size": 0})
    assert collect_sorted_tuples(
        drop_invalid(typed_df, {"negative": F.col("size") < 0})
    ) == [("?", 0), ("x", 7)]


def test_counts_custom_constraint_violations_ignoring_nulls(spark):
    tables = {
        "child": create_df(spark, "name", ("가",), ("가",), ("b",), (None,), (None,)),
        "parent": create_df(spark, "id", ("b",), ("b",)),
    }
    constraints = [
        Unique("unique", "child", "name"),
        MaxLength("characters", "child", "name", 2),
        MaxLength("bytes", "child", "name", 2, in_bytes=True),
        ForeignKey("known", "child", "name", "parent", "id"),
    ]
    violations = dict(count_constraint_violations(tables, constraints).collect())
    assert violations == {"unique": 1, "characters": 0, "bytes": 2, "known": 2}
