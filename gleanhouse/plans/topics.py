"""Topic metadata ingestion: one master row per topic id, regardless of the source URL."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanhouse.functions.times import timestamp_ntz_literal
from gleanhouse.functions.urls import topic_id
from gleanhouse.operators.joins import anti_join, skew_safe_join
from gleanhouse.operators.merge import UpsertResult, upsert_rows
from gleanhouse.operators.ordering import assign_next_seq_no
from gleanhouse.plans.captures import with_page_content
from gleanhouse.plans.item_pages import with_info, with_metadata
from gleanhouse.plans.queue import (
    DONE,
    load_error_message,
    get_requested_captures,
    with_outcome,
    join_on_url,
)
from gleanhouse.plans.sites import DEFAULT_FORUM, Forum

# Fields that can change on a topic's page. Other fields keep their initially stored values.
MUTABLE_FIELDS = (
    "news_title",
    "news_desc",
    "topic_info",
    "author",
    "vote_count",
    "news_pub_date",
)


def extract_topics(
    batch: DataFrame, captures: DataFrame, forum: Forum = DEFAULT_FORUM
) -> DataFrame:
    """Extract topic metadata per batch URL, setting ``error`` if the page failed to load."""
    error = F.when(F.isnull("html"), load_error_message())
    return with_metadata(
        with_page_content(get_requested_captures(batch, captures), captures), forum
    ).select("url", error.alias("error"), "topic_id", "external_url", *MUTABLE_FIELDS)


def finalize_queue_rows(
    batch: DataFrame, topics: DataFrame, run_time: datetime
) -> DataFrame:
    """Mark each queue row in the batch as done, or as failed with its error."""
    joined = join_on_url(batch, topics.select("url", "error"))
    return with_outcome(joined, F.col("error"), run_time).select(*batch.columns)


def upsert_topics(
    batch: DataFrame, topics: DataFrame, master: DataFrame, run_time: datetime
) -> UpsertResult:
    """Return the master rows to update and insert, as if the batch ran in queue order."""
    requests = batch.select(F.col("seq_no").alias("ready_seq_no"), "source_url")
    records = (
        join_on_url(requests, topics.where(F.isnull("error")).drop("error"), "inner")
        .withColumnRenamed("source_url", "news_url")
        .withColumn("crawl_dt", timestamp_ntz_literal(run_time))
    )
    updated, inserted = upsert_rows(
        master, records, "topic_id", (*MUTABLE_FIELDS, "crawl_dt"), order="ready_seq_no"
    )
    return UpsertResult(updated, assign_next_seq_no(master, inserted, ["ready_seq_no"]))


def with_stored_topic(finalized: DataFrame, upserted: DataFrame) -> DataFrame:
    """Add the matching upserted master row to each done queue row as a ``topic`` struct."""

    def build_join_key(topic_id_col: Column, seq_no_col: str) -> Column:
        return F.coalesce(topic_id_col, F.concat(F.lit("row "), seq_no_col))

    stored = upserted.select(
        build_join_key(F.col("topic_id"), "ready_seq_no").alias("identity"),
        F.struct("*").alias("topic"),
    )
    join_key = F.when(
        F.col("status") == DONE, build_join_key(topic_id("source_url"), "seq_no")
    )
    return skew_safe_join(
        finalized.withColumn("identity", join_key), stored, ["identity"]
    ).drop("identity")


def backfill_topic_metadata(master: DataFrame) -> DataFrame:
    """Return the rows that have raw HTML but no collected metadata, backfilled from that HTML.

    A missing topic id is parsed from the URL, unless it is already in use. If several rows parse
    to the same id, only the one with the lowest ``seq_no`` gets it.
    """
    archived = master.where(F.isnotnull("full_contents") & F.isnull("crawl_dt"))
    missing_id_groups = archived.where(F.isnull("topic_id")).groupBy(
        topic_id("news_url").alias("new_id")
    )
    candidate_ids = missing_id_groups.agg(F.min("seq_no").alias("seq_no"))
    unused_ids = anti_join(
        candidate_ids, master.selectExpr("topic_id AS new_id"), ["new_id"]
    )
    joined = archived.join(unused_ids.hint("shuffle_hash"), "seq_no", "left")
    values = {
        "topic_id": F.coalesce("topic_id", "new_id"),
        "html": F.col("full_contents"),
    }
    return with_info(joined.withColumns(values)).select(*master.columns)


def consolidate_topics(master: DataFrame) -> DataFrame:
    """Merge both flows into one record per topic, keeping each field's latest non-empty value."""
    last_seen = F.greatest("crawl_dt", "news_update")

    def latest_non_empty(name: str) -> Column:
        return F.max_by(
            name, F.when(F.col(name) != "", F.struct(last_seen, "seq_no"))
        ).alias(name)

    return (
        master.withColumn("topic_key", F.coalesce("topic_id", topic_id("news_url")))
        .where(F.col("topic_key").isNotNull())
        .groupBy("topic_key")
        .agg(
            F.count("*").alias("master_rows"),
            F.min("seq_no").alias("first_seq_no"),
            F.max(last_seen).alias("last_seen"),
            *map(
                latest_non_empty,
                ("news_title", "external_url", "author", "news_comments"),
            ),
            F.max("vote_count").alias("vote_count"),
        )
    )
