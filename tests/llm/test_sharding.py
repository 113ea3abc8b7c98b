import random
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gleanhouse.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import make_df


def size(row):
    return len((row.text or "").encode()) + 1


def assert_balanced(rows, num_shards):
    shard_sizes = [
        sum(size(row) for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    target_size = sum(shard_sizes) / num_shards
    tolerance = max(0.002 * target_size, *map(size, rows)) + 1
    assert all(
        abs(total - target_size * n) <= tolerance
        for n, total in enumerate(accumulate(shard_sizes), 1)
    )
    for shard, count in Counter(row.shard for row in rows).items():
        assert 0 <= shard < num_shards
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


def test_balances_shard_sizes_despite_duplicate_text_skew(spark):
    rng = random.Random(9)
    texts = [f"{n} " + "é" * rng.randint(0, 60) for n in range(1_000)] * 2
    texts += ["x" * 70] * 1_000
    rows = [*enumerate(texts), (None, None), (5_000, ""), (7, texts[7])]
    docs = make_df(spark, rows).withColumns(
        {"slot": F.lit("old"), "range": F.lit("kept")}
    )
    sharded = assign_shards(docs, 8).collect()
    assert Counter(row[:3] for row in sharded) == Counter(
        (*row, "kept") for row in rows
    )
    assert_balanced(sharded, 8)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in sharded}
    )
    assert [text for text, num_shards in shards_per_text.items() if num_shards > 1] == [
        "x" * 70
    ]


def test_shards_are_balanced_and_sorted_with_skewed_key(spark):
    docs = make_df(spark, [(n, "word " * (n % 9)) for n in range(-5, 600)])
    sharded = assign_shards(docs, 3, key=F.pow("doc_id", 5)).collect()
    assert_balanced(sharded, 3)
    assert [row.doc_id for row in sorted(sharded, key=lambda row: row[2:])] == list(
        range(-5, 600)
    )


def test_fewer_rows_than_shards(spark):
    sharded = assign_shards(
        make_df(spark, [(1, "long " * 50_000), (2, None)]), 8
    ).collect()
    assert len(sharded) == 2
    assert_balanced(sharded, 8)


def test_writes_shard_in_slot_order(spark, tmp_path):
    write_shards(
        make_df(spark, [(n, str(n)) for n in range(200)]), str(tmp_path / "out"), 2
    )
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(len(slots))) and 90 < len(slots) < 110
