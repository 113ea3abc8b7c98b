"""Queries that run the corpus operators on a directory of tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanhouse.llm.decontamination import find_leaks
from gleanhouse.llm.frames import null_to_empty
from gleanhouse.llm.html_text import extract_main_text
from gleanhouse.llm.jaccard import SimilarityConfig, near_duplicate_groups
from gleanhouse.llm.katz import train_and_score
from gleanhouse.llm.mixing import MixConfig, mix_sources, assign_cyclic_weights
from gleanhouse.llm.quality import fit_classifier
from gleanhouse.llm.secret_scan import scan_secrets
from gleanhouse.llm.sharding import assign_shards, stored_bytes
from gleanhouse.llm.tables import read_corpus_table

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 8


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model trained on 80% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = train_and_score(docs, training=~_is_held_out(5))
    metric_cols = "n_tokens", "n_known", "train_tokens", "base_score", "score"
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), *metric_cols)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with boilerplate removed."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the regex matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    regex_kinds = "assign", "access", "hex"
    docs = read_corpus_table(spark, data_dir, "documents")
    return scan_secrets(docs, whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in regex_kinds
        ),
        F.sha2(format_spans(filter_spans(*regex_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to the packed blocks of a corpus-sized mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(
        docs, MixConfig(assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    ).packed_usage()


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with item ids and minimum word edit distance."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs.select("doc_id", "text"), items).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.array_min("leaks.edits").alias("least_edits"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training on two thirds of the labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _is_held_out(3)
    classifier = fit_classifier(docs, labels.where(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), classifier.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.9 on three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(width=3, threshold=0.9))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of near-equal byte size."""
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), SHARDS
    ).select(
        "doc_id",
        stored_bytes().alias("size"),
        F.crc32(null_to_empty("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _is_held_out(n_folds: int) -> Column:
    """Flag one of ``n_folds`` folds by hashing ``doc_id``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)
