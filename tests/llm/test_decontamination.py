import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gleanhouse.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from gleanhouse.llm.edit_search import cgk_embed, min_substring_edit_distance
from gleanhouse.llm.words import mix64
from tests.llm.corpus import apply_random_edits, make_df, random_words

ITEMS_SCHEMA = "item_id long, text string"


def reference_min_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, item_symbol in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def test_high_recall_at_edit_limit_with_no_false_positives(spark):
    rng = random.Random(6)
    items = [random_words(rng, size) for size in (5, 9, 15, 20, 34, 60, 100)]
    corpus = []
    for doc_id in range(700):
        item = items[doc_id % len(items)]
        num_edits = len(item) // 5 * rng.choice([0, 1, 1, 1, 2])
        padding = [random_words(rng, rng.choice([0, 3, 25])) for _ in range(2)]
        corpus.append(
            padding[0] + apply_random_edits(rng, item, num_edits) + padding[1]
        )
    docs = make_df(spark, enumerate(map(" ".join, corpus)))
    rows = find_leaks(
        docs, make_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    ).collect()

    actual = {(row.doc_id, *leak) for row in rows for leak in row.leaks}
    distances = (
        (n, n % 7, reference_min_edit_distance(items[n % 7], doc))
        for n, doc in enumerate(corpus)
    )
    expected = {leak for leak in distances if leak[2] <= len(items[leak[1]]) // 5}
    assert actual <= expected
    assert len(actual) >= 0.98 * len(expected)
    assert all(leak in actual for leak in expected if leak[2] == 0)


def test_edge_case_rows_and_multi_pass_benchmark_search(spark):
    rng = random.Random(7)
    short_item = random_words(rng, 30)
    long_item = random_words(rng, 300)
    unnormalized = "“" + "!! ".join(short_item).upper() + "”"
    texts = [
        None,
        "",
        "?!",
        unnormalized,
        " ".join(random_words(rng, 50_000) + long_item[100:200]),
        "clean",
    ]
    docs = make_df(spark, [*enumerate(texts), (None, unnormalized), (5, "clean")])
    docs = docs.withColumns({"leaks": F.lit("old"), "row": F.lit(1)})
    items = [(1, " ".join(short_item))] * 2 + [
        (2, " ".join(long_item)),
        (3, None),
        (None, "..."),
    ]
    benchmark = make_df(spark, items, ITEMS_SCHEMA)
    config = LeakSearchConfig(index_bytes=1_000)

    leaks = {
        row.doc_id: row.leaks for row in find_leaks(docs, benchmark, config).collect()
    }
    assert leaks == {
        0: [],
        1: [],
        2: [],
        3: [(1, 0)],
        4: [(2, 0)],
        5: [],
        None: [(1, 0)],
    }
    decontaminated = drop_contaminated(docs, benchmark)
    assert (
        decontaminated.collect()
        == docs.where(F.col("doc_id").isin(0, 1, 2, 5)).collect()
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert (
        drop_contaminated(docs, benchmark.where("item_id IS NULL")).count()
        == docs.count()
    )


def test_detects_excerpt_of_long_item_at_any_offset(spark):
    rng = random.Random(8)
    items, texts, expected = [], [], []
    for item_id, (size, length) in enumerate([(200, 80), (101, 41), (250, 68)]):
        items.append(item := random_words(rng, size))
        for start in range(size - length + 1):
            for num_words, leaks in [(length, [item_id]), (length // 2, [])]:
                for padding in (0, 30):
                    excerpt = item[start : start + num_words]
                    texts.append(
                        random_words(rng, padding)
                        + excerpt
                        + random_words(rng, padding)
                    )
                    expected.append(leaks)
    docs = make_df(spark, enumerate(map(" ".join, texts)))
    rows = find_leaks(
        docs, make_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    ).collect()
    actual = {row.doc_id: [leak.item_id for leak in row.leaks] for row in rows}
    assert [
        doc_id for doc_id, leaks in enumerate(expected) if actual[doc_id] != leaks
    ] == []


def test_single_edit_gives_small_embedding_hamming_distance():
    item = mix64(np.arange(1, 201, dtype=np.uint64))
    symbols = np.concatenate([item, np.delete(item, 20)])
    embeddings = cgk_embed(
        symbols, np.array([0, 200]), np.array([200, 399]), 400, range(200)
    )
    assert np.median((embeddings[:, :, 0] != embeddings[:, :, 1]).sum(axis=0)) < 12


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert min_substring_edit_distance(item, text) == reference_min_edit_distance(
        item, text
    )
