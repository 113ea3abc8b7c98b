"""Unsupervised clustering of stored news articles into themes."""

from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanhouse.functions.text import terms
from gleanhouse.models.clustering import fit_kmeans, has_converged
from gleanhouse.operators.ordering import top_per_group
from gleanhouse.plans.news_trends import deduplicate_articles, with_week
from gleanhouse.sources.scratch import materialize

# Feature hashing covers every term and bounds the model size as the corpus grows.
TERM_BUCKETS = 1 << 15
NUM_TOP_TERMS = 8
# Over-cluster: with one cluster per theme, k-means splits large themes and merges small ones.
CLUSTERS_PER_THEME = 4
# K-means converges when no centroid moves more than this fraction of an article vector's norm.
TOLERANCE = 0.01


class _Theme(NamedTuple):
    clusters: frozenset[int]
    size: int
    centre: np.ndarray


def assign_article_themes(master_df: DataFrame, themes: int = 8) -> DataFrame:
    """Return each distinct, non-empty article with its week, ``theme_no`` and ``leading_terms``.

    Full titles and bodies are encoded as L2-normalized TF-IDF vectors and grouped into a few dozen
    k-means clusters; ``converged`` reports whether the fit converged. The closest clusters are
    then merged into themes, numbered from 1 by descending size.
    """
    words = terms(F.concat_ws(" ", "news_title", "news_desc")).alias("words")
    articles = deduplicate_articles(
        with_week(master_df), "week_start", "news_title", "news_desc"
    )
    articles = materialize(articles.select("seq_no", "week_start", words))
    clustered_df = _cluster_articles(articles.where(F.array_size("words") > 0), themes)
    themed_df = clustered_df.join(F.broadcast(_describe_groups(clustered_df)), "group")
    return themed_df.select(
        "seq_no", "week_start", "theme_no", "leading_terms", "converged"
    )


def weekly_shares(themed_df: DataFrame) -> DataFrame:
    """Return each theme's weekly ``articles`` count and ``share``. A null week means undated."""
    weekly_df = themed_df.groupBy(
        "theme_no", "leading_terms", "converged", "week_start"
    ).agg(F.count("*").alias("articles"))
    week_total = F.sum("articles").over(Window.partitionBy("week_start"))
    return weekly_df.withColumn("share", F.col("articles") / week_total)


def _cluster_articles(articles: DataFrame, themes: int) -> DataFrame:
    """Add a ``group`` column assigning each article to one of at most ``themes`` groups."""
    single_group_df = articles.withColumns(
        {"group": F.lit(0), "converged": F.lit(True)}
    )
    if articles.isEmpty():
        return single_group_df
    stages = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=TERM_BUCKETS),
        IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features"),
    ]
    vectors = Pipeline(stages=stages).fit(articles).transform(articles)
    # Deduplicate vectors so that repeated boilerplate doesn't dominate the initial centroids.
    by_hash = vectors.groupBy(F.xxhash64("features"))
    distinct_df = materialize(
        by_hash.agg(F.first("features").alias("features")).select("features")
    )
    num_clusters = min(themes * CLUSTERS_PER_THEME, distinct_df.count())
    if num_clusters < 2:
        return single_group_df
    # The default k-means|| init yields averaged centroids that attract nearly all sparse vectors.
    model = fit_kmeans(
        distinct_df, k=num_clusters, initMode="random", seed=0, tol=TOLERANCE
    )
    merged = _merge_clusters(model, themes)
    group_ids = {
        cluster: idx for idx, theme in enumerate(merged) for cluster in theme.clusters
    }
    group = F.get(
        F.lit([group_ids.get(idx, 0) for idx in range(num_clusters)]), "prediction"
    )
    label_cols = group.alias("group"), F.lit(has_converged(model)).alias("converged")
    return materialize(model.transform(vectors).select(*articles.columns, *label_cols))


def _merge_clusters(model: KMeansModel, themes: int) -> list[_Theme]:
    """Merge clusters by Ward linkage on their centroids until at most ``themes`` remain."""

    def ward_cost(pair: tuple[_Theme, _Theme]) -> float:
        a, b = pair
        return (
            a.size * b.size / (a.size + b.size) * np.square(a.centre - b.centre).sum()
        )

    clusters = enumerate(zip(model.summary.clusterSizes, model.clusterCenters()))
    groups = [
        _Theme(frozenset([i]), size, centroid)
        for i, (size, centroid) in clusters
        if size
    ]
    while len(groups) > themes:
        a, b = min(combinations(groups, 2), key=ward_cost)
        centroid = (a.size * a.centre + b.size * b.centre) / (a.size + b.size)
        merged = _Theme(a.clusters | b.clusters, a.size + b.size, centroid)
        groups = [group for group in groups if group is not a and group is not b] + [
            merged
        ]
    return groups


def _describe_groups(clustered_df: DataFrame) -> DataFrame:
    """Return each group's size rank and its most overrepresented terms by document frequency."""
    sizes = clustered_df.groupBy("group").agg(F.count("*").alias("size"))
    size_rank = F.row_number().over(Window.orderBy(F.desc("size"), "group"))
    total = F.sum("size").over(Window.partitionBy())
    sizes = sizes.withColumns({"theme_no": size_rank, "total": total})
    terms_df = clustered_df.select(
        "group", F.explode(F.array_distinct("words")).alias("term")
    )
    counts = terms_df.groupBy("group", "term").count().join(F.broadcast(sizes), "group")
    baseline_freq = F.sum("count").over(Window.partitionBy("term")) / F.col("total")
    lift_df = counts.withColumn("lift", F.col("count") / F.col("size") - baseline_freq)
    order_by = [F.desc("lift"), F.desc("count"), "term"]
    top = top_per_group(lift_df, ["group"], order_by, NUM_TOP_TERMS).groupBy(
        "group", "theme_no"
    )
    ranked_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    return top.agg(F.array_join(ranked_terms, " ").alias("leading_terms"))
