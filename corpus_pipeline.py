"""Pipeline that converts raw documents into sharded training data.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
``data_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gleanhouse.llm.decontamination import drop_contaminated
from gleanhouse.llm.frames import stage_result
from gleanhouse.llm.jaccard import drop_near_duplicates
from gleanhouse.llm.mixing import MixConfig, mix_sources, assign_cyclic_weights
from gleanhouse.llm.quality import fit_classifier
from gleanhouse.llm.queries import SHARDS, SOURCE_WEIGHTS
from gleanhouse.llm.sharding import assign_shards
from gleanhouse.llm.tables import read_corpus_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents."""
    return fit_classifier(docs, read_corpus_table(spark, data_dir, "labels")).keep_good(
        docs
    )


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match each source's target share of words."""
    return mix_sources(
        docs, MixConfig(assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    ).documents()


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to each row."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stages in order, writing each result to shared storage and reading it back."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_result(spark, partial(stage_fn, spark, docs, data_dir))
    return docs
