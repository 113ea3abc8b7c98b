"""Engagement metrics and trends for forum topics, authors and external domains."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanhouse.functions.text import non_empty
from gleanhouse.functions.times import days_between, parse_relative_age
from gleanhouse.functions.urls import link_host, topic_id
from gleanhouse.operators.ordering import rank_by_count
from gleanhouse.plans.captures import CAPTURE_ORDER, extract_per_capture
from gleanhouse.plans.item_pages import filter_loaded_topic_pages, with_votes
from gleanhouse.plans.sites import DEFAULT_FORUM, Forum


def compute_vote_trend(captures: DataFrame) -> DataFrame:
    """Return each topic's last parsable vote count per day and ``gain`` since its previous day."""
    pages = (
        filter_loaded_topic_pages(captures)
        .select(topic_id("url").alias("topic_id"), "html", *CAPTURE_ORDER)
        .where(F.col("topic_id").isNotNull())
    )
    daily_votes = (
        extract_per_capture(pages, with_votes)
        .where(F.col("votes").isNotNull())
        .groupBy("topic_id", F.col("fetched_at").cast("date").alias("fetch_day"))
        .agg(
            F.count("*").alias("captures"),
            F.max_by("votes", F.struct(*CAPTURE_ORDER)).alias("votes"),
        )
    )
    prev_votes = F.lag("votes").over(
        Window.partitionBy("topic_id").orderBy("fetch_day")
    )
    return daily_votes.withColumn("gain", F.col("votes").cast("bigint") - prev_votes)


def compute_comment_growth(queue: DataFrame) -> DataFrame:
    """Compute the growth of each topic's comment count across its queue rows.

    Pinned topics are re-enqueued indefinitely and skew the data, so no window spans all of a
    topic's rows. Instead, the rows are evenly range-partitioned and aggregated per partition, and
    the deltas across partition boundaries are derived from those aggregates.
    """
    order_cols = ("create_dt", "seq_no")
    observations = (
        queue.select(
            topic_id("source_url").alias("topic_id"), *order_cols, "comment_cnt"
        )
        .dropna()
        .repartitionByRange("topic_id", *order_cols)
        .withColumn("range", F.spark_partition_id())
    )
    partition_window = Window.partitionBy("topic_id", "range").orderBy(*order_cols)
    observation = F.struct(*order_cols, "comment_cnt")
    partition_stats = (
        observations.withColumn(
            "step",
            _comment_delta_sort_key(
                F.lag("comment_cnt").over(partition_window), observation
            ),
        )
        .groupBy("topic_id", "range")
        .agg(
            F.count("*").alias("sightings"),
            F.min(observation).alias("first"),
            F.max(observation).alias("last"),
            F.min("step").alias("best"),
        )
    )
    prev_last_count = F.lag("last.comment_cnt").over(
        Window.partitionBy("topic_id").orderBy("range")
    )
    topic_stats = (
        partition_stats.withColumn(
            "entry", _comment_delta_sort_key(prev_last_count, F.col("first"))
        )
        .groupBy("topic_id")
        .agg(
            F.sum("sightings").alias("sightings"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.min(F.least("best", "entry")).alias("best"),
        )
    )
    growth = F.col("last.comment_cnt").cast("bigint") - F.col("first.comment_cnt")
    elapsed_days = days_between(F.col("first.create_dt"), F.col("last.create_dt"))
    return topic_stats.where(F.col("sightings") > 1).select(
        "topic_id",
        "sightings",
        F.col("first.comment_cnt").alias("first_count"),
        F.col("last.comment_cnt").alias("last_count"),
        (-F.col("best.drop")).alias("best_step"),
        F.col("best.at").alias("best_step_at"),
        F.try_divide(growth, elapsed_days).alias("per_day"),
    )


def rank_domains(master: DataFrame, forum: Forum = DEFAULT_FORUM) -> DataFrame:
    """Rank external domains by the total votes of the topics that link to them."""
    votes = _votes()
    hosts = (
        master.where(F.col("topic_id").isNotNull())
        .withColumn("host", link_host("external_url"))
        .where(F.col("host") != link_host(F.lit(forum.base_url)))
        .groupBy("host")
        .agg(
            F.count("*").alias("topics"),
            F.sum(votes).alias("votes"),
            F.count_distinct(non_empty("author")).alias("authors"),
            F.min_by("topic_id", F.struct(-votes, "seq_no")).alias("top_topic_id"),
        )
    )
    return rank_by_count(hosts, "votes")


def summarize_author_activity(master: DataFrame) -> DataFrame:
    """Summarize each author's topics, votes and active period. Publish time = crawl time - age."""
    return (
        master.where(F.col("author") != "")
        .withColumn(
            "published", F.col("crawl_dt") - parse_relative_age("news_pub_date")
        )
        .groupBy("author")
        .agg(
            F.count("*").alias("topics"),
            F.sum(_votes()).alias("votes"),
            F.min("published").alias("first_published"),
            F.max("published").alias("last_published"),
            F.count_distinct(F.col("published").cast("date")).alias("active_days"),
        )
    )


def _votes() -> Column:
    return F.coalesce("vote_count", F.lit(0)).cast("bigint")


def _comment_delta_sort_key(prev_count: Column, observation: Column) -> Column:
    """Build a key that sorts the largest comment increase first, breaking ties by earliest time."""
    decrease = prev_count.cast("bigint") - observation["comment_cnt"]
    return F.when(
        decrease.isNotNull(),
        F.struct(decrease.alias("drop"), observation["create_dt"].alias("at")),
    )
