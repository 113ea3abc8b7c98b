import random
from collections import Counter
from dataclasses import replace
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from gleanhouse.llm import queries
from gleanhouse.llm.mixing import MixConfig, mix_sources, assign_cyclic_weights
from gleanhouse.llm.sharding import assign_shards
from gleanhouse.llm.tables import SCHEMAS
from tests.llm.corpus import make_df, random_words


@pytest.fixture
def docs(spark, tmp_path):
    rng = random.Random(21)
    texts = [" \n".join(random_words(rng, rng.randint(1, 1_500))) for _ in range(20)]
    rows = [
        (n, text, "en", "ab"[n % 2], 0) for n, text in enumerate([*texts, None, " "])
    ]
    docs = make_df(
        spark, [*rows, rows[0], (None, "no id", None, None, 0)], SCHEMAS["documents"]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    return docs


def test_balanced_shards_computes_sizes_and_checksums_from_sharded_texts(
    spark, docs, tmp_path, monkeypatch
):
    def assign_shards_with_suffix(*args, **kwargs):
        return assign_shards(*args, **kwargs).withColumn(
            "text", F.concat("text", F.lit("!"))
        )

    monkeypatch.setattr(queries, "assign_shards", assign_shards_with_suffix)
    actual = queries.balanced_shards(spark, str(tmp_path)).collect()
    texts = [
        (row.doc_id, f"{row.text}!".encode() if row.text else b"")
        for row in docs.collect()
    ]
    expected = Counter((doc_id, len(text) + 1, crc32(text)) for doc_id, text in texts)
    assert Counter(row[:3] for row in actual) == expected


def test_source_mix_counts_words_from_packed_blocks(spark, docs, tmp_path, monkeypatch):
    mix = mix_sources(
        docs, MixConfig(assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS))
    )
    assert Counter(queries.source_mix(spark, str(tmp_path)).collect()) == Counter(
        mix.usage().collect()
    )

    mix_without_docs = replace(mix, docs=docs.limit(0))
    monkeypatch.setattr(queries, "mix_sources", lambda *_: mix_without_docs)
    assert {
        row.taken for row in queries.source_mix(spark, str(tmp_path)).collect()
    } == {0}
