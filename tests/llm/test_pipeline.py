from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gleanhouse.llm import queries
from gleanhouse.llm.frames import stage
from gleanhouse.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.corpus import make_df


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    columns, results = docs.columns, [docs.collect()]
    for _, transform in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(transform(spark, docs, sample_dir))
        results.append(docs.collect())
    raw, filtered, deduplicated, decontaminated, mixed, sharded = results
    assert (
        set(raw) > set(filtered) > set(deduplicated) > set(decontaminated) > set(mixed)
    )

    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    passed_ids = {row.doc_id for row in filtered}
    assert sum(
        (row["doc_id"] in passed_ids) == row["quality"] for row in labels
    ) > 0.97 * len(labels)
    assert (
        len({row.text for row in deduplicated})
        == len(deduplicated)
        > 0.8 * len(filtered)
    )
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    assert not any(item in row.text for row in decontaminated for item in items)
    assert len(decontaminated) > 0.95 * len(deduplicated)
    assert 1 < max(Counter(mixed).values()) <= 3
    assert Counter(row[: len(columns)] for row in sharded) == Counter(map(tuple, mixed))
    assert {row.shard for row in sharded} == set(range(queries.SHARDS))


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_df(spark, [], schema).toArrow(), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.language_model_scores,
        queries.page_main_texts,
        queries.secret_spans,
        queries.source_mix,
    ],
)
def test_empty_tables_produce_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
