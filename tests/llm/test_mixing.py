import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gleanhouse.llm import mixing
from gleanhouse.llm.mixing import (
    MixConfig,
    mix_sources,
    permute,
    assign_cyclic_weights,
    compute_source_targets,
)
from tests.llm.corpus import make_df

SCHEMA = "doc_id long, source string, text string"
WEIGHTS = {"hot": 1, "rare": 5, "even": 2, None: 1, "blank": 1}
RECIPE = MixConfig(WEIGHTS, block_words=16, shard_blocks=100)


@pytest.fixture(scope="module")
def rows():
    """Generate documents whose words encode their document ID and position, plus edge cases."""
    rng = random.Random(8)
    sources = (
        ["hot"] * 150 + ["even"] * 60 + [None] * 30 + ["rare"] * 4 + ["unweighted"] * 3
    )
    sizes = [3_000] + [rng.randint(1, 80) for _ in sources[1:]]
    rows = [
        (doc_id, source, " ".join(f"{doc_id}.{pos}" for pos in range(size)))
        for doc_id, (source, size) in enumerate(zip(sources, sizes))
    ]
    return [
        *rows,
        rows[-4],
        (None, "rare", "no id"),
        (900, "blank", None),
        (901, "rare", " \n"),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(
        make_df(spark, rows, SCHEMA).withColumn("size", F.lit("large")), RECIPE
    )


@pytest.fixture(scope="module")
def usage(mix):
    return mix.usage().collect()


def test_excess_from_capped_sources_is_redistributed_by_weight():
    targets = compute_source_targets(
        {"a": 10, "b": 100, "c": 890}, MixConfig({"a": 5, "b": 2, "c": 1})
    )
    assert targets == {"a": 30, "b": 300, "c": 670}


def test_each_source_meets_target_and_samples_documents_evenly(usage, rows):
    assert Counter(row.doc_id for row in usage) == Counter(row[0] for row in rows)
    for source in {row.source for row in usage}:
        source_rows = [row for row in usage if row.source == source]
        epochs = source_rows[0].target / max(source_rows[0].source_size, 1)
        assert sum(row.size for row in source_rows) == source_rows[0].source_size
        assert sum(row.taken for row in source_rows) == round(source_rows[0].target)
        assert all(
            epochs // 1 * row.size <= row.taken <= -(-epochs // 1) * row.size
            for row in source_rows
        )
        assert epochs == {"rare": 3, "unweighted": 0}.get(source, epochs) <= 3


def test_blocks_are_full_and_contain_sampled_words(mix, usage):
    blocks = mix.blocks().collect()
    assert sorted(row.shard * 100 + row.slot for row in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(row.words) != 16 for row in blocks) <= 3 * len(WEIGHTS)
    sampled_counts = sum(
        (Counter({str(row.doc_id): row.taken}) for row in usage), Counter()
    )
    doc_ids = (
        word.split(".")[0] if "." in word else "None"
        for row in blocks
        for word in row.words
    )
    assert Counter(doc_ids) == sampled_counts
    fraction = sum(row.source == "even" for row in blocks) / len(blocks)
    shard_counts = Counter(row.shard for row in blocks if row.source == "even")
    assert all(
        abs(shard_counts[shard] - 100 * fraction) < 20
        for shard in range(len(blocks) // 100)
    )


def build_expected_blocks(mix):
    """Slice each slot's block from its source's concatenated words. Assumes one text per ID."""
    texts = {row.doc_id: row.text or "" for row in mix.docs.collect()}
    words_by_source = {}
    for row in mix.layout.orderBy("start").collect():
        words = [(row, word) for word in texts[row.row_key.doc_id].split()]
        words_by_source.setdefault(row.source_no, []).extend(words)
    for slot in mix.slots.collect():
        start = slot.block * mix.block_words
        docs, words = zip(
            *words_by_source[slot.source_no][start : start + slot.block_size]
        )
        doc_ids = [doc.row_key.doc_id for doc in dict.fromkeys(docs)]
        yield slot.shard, slot.slot, docs[0].source, doc_ids, list(words)


@pytest.mark.parametrize("partitions", [1, 7, 150])
def test_blocks_are_complete_across_partition_boundaries(
    spark, rows, configure, partitions
):
    configure(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    duplicates = [rows[5]] * 60 + [(None, "rare", "no id")] * 90
    tiny_docs = [(1_000 + n, None, [None, "", f"word{n}"][n % 3]) for n in range(600)]
    mix = mix_sources(make_df(spark, rows + duplicates + tiny_docs, SCHEMA), RECIPE)
    assert sorted(map(tuple, mix.blocks().collect())) == sorted(
        build_expected_blocks(mix)
    )
    assert Counter(mix.packed_usage().collect()) == Counter(mix.usage().collect())


@pytest.mark.parametrize("wordless", [[], [(1, "hot", None), (None, None, " ")]])
def test_empty_or_blank_corpus_produces_no_blocks(spark, wordless):
    mix = mix_sources(make_df(spark, wordless, SCHEMA), RECIPE)
    assert mix.blocks().collect() == []
    assert [row.taken for row in mix.packed_usage().collect()] == [0] * len(wordless)


def test_packing_shuffles_the_texts_once(mix, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    mix.blocks().explain("formatted")
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput.*", capsys.readouterr().out, re.MULTILINE
    )
    (text_exchange,) = (exchange for exchange in exchanges if "source#" in exchange)
    assert "text#" in text_exchange


def test_larger_corpus_is_packed_in_more_evenly_sized_partitions(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(mixing, "_STRETCH_WORDS", 10 * RECIPE.block_words)
    docs = make_df(spark, [(n, "hot", "a b c d e") for n in range(640)], SCHEMA)
    blocks = (
        mix_sources(docs, RECIPE)
        .blocks()
        .select(F.spark_partition_id(), "words")
        .collect()
    )
    assert Counter(partition_id for partition_id, _ in blocks) == dict.fromkeys(
        range(20), 10
    )


def test_document_copy_counts_match_usage(mix, usage):
    documents = mix.documents()
    copies = Counter(row.doc_id for row in documents.collect())
    assert documents.columns == ["doc_id", "source", "text", "size"]
    assert (copies[None], copies[243], copies[246], copies[900]) == (3, 6, 0, 0)
    hot_rows = [row for row in usage if row.source == "hot"]
    assert all(abs(copies[row.doc_id] - row.taken / row.size) < 1 for row in hot_rows)


def test_partitioning_does_not_change_the_mix(spark, rows, usage):
    actual = mix_sources(
        make_df(spark, rows[::-1], SCHEMA).repartition(5), RECIPE
    ).usage()
    assert Counter(actual.collect()) == Counter(usage)


def test_slots_are_unchanged_when_source_spans_multiple_buckets(mix, monkeypatch):
    monkeypatch.setattr(mixing, "_BUCKET_SHARDS", 2)
    slots = sorted(mix_sources(mix.docs, RECIPE).slots.collect())
    assert slots[-1].shard > 4 and slots == sorted(mix.slots.collect())


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = make_df(
        spark, [(name,) for name in (None, "b", "a", "B", "a")], "source string"
    )
    assert assign_cyclic_weights(docs, (5, 2, 1)) == {"B": 5, "a": 2, "b": 1, None: 5}


def test_permutations_are_one_to_one_and_differ_by_key(spark):
    permutations = [permute(F.col("id"), F.lit(97), F.lit(key)) for key in (1, 2)]
    first, second = zip(*spark.range(97).select(*permutations).collect())
    assert sorted(first) == sorted(second) == list(range(97))
    assert sum(a == b for a, b in zip(first, second)) < 8
