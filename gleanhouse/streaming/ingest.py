"""Streaming ingestion of articles, threads and topics from page captures.

A batch job processes only a URL's latest capture. A stream receives every capture, in any order,
so a queue row it marks as failed stays retryable and succeeds once a valid capture arrives.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gleanhouse.functions.urls import topic_id
from gleanhouse.operators.extract import repartition_if_small
from gleanhouse.operators.joins import (
    semi_join,
    filter_by_batch_keys,
    make_key_prefilter,
)
from gleanhouse.plans import item_pages, news, queue
from gleanhouse.plans.sites import DEFAULT_FORUM, Forum
from gleanhouse.plans.topics import MUTABLE_FIELDS
from gleanhouse.schemas import NEWS_MASTER, NEWS_QUEUE, TOPIC_MASTER, TOPIC_QUEUE, Table
from gleanhouse.sources.scratch import materialize
from gleanhouse.sources.store import Change, TableStore, append, upsert
from gleanhouse.streaming.capture_merge import CaptureMerge
from gleanhouse.streaming.runner import get_max_seq_no, start_stream

ARTICLES = CaptureMerge(
    "articles",
    NEWS_MASTER,
    key="news_url",
    from_first=(*news.ARTICLE_FIELDS, "publisher", "news_update"),
)
THREADS = CaptureMerge(
    "threads",
    TOPIC_MASTER,
    key="news_url",
    from_first=("news_title", "news_desc", "external_url", "full_contents"),
    from_last=("news_comments",),
    stamp="news_update",
)
TOPICS = CaptureMerge(
    "topics",
    TOPIC_MASTER,
    key="topic_id",
    from_first=("news_url", "external_url"),
    from_last=MUTABLE_FIELDS,
    stamp="crawl_dt",
)


def stream_articles(
    store: TableStore,
    captures: DataFrame,
    every: str | None = None,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Ingest each pending news URL from its earliest valid capture and update its queue status."""

    def build_changes(
        snapshot: TableStore, batch_df: DataFrame, _: int
    ) -> list[Change]:
        now = clock()
        affected_urls_df = batch_df.select("url").union(
            _find_newly_queued_duplicates(snapshot)
        )
        unresolved = _UnresolvedQueueRows(
            snapshot, ARTICLES, NEWS_QUEUE, queue.NEWS_FLOW, affected_urls_df
        )
        pages_df = item_pages.with_article(unresolved.wanted(batch_df))
        incoming_df = ARTICLES.arrivals(news.to_master_rows(pages_df, now))

        urls_df = unresolved.rows.groupBy("url").agg(
            F.min("seq_no").alias("first_seq_no")
        )
        stored_df = queue.get_stored_urls(snapshot.read(NEWS_MASTER), unresolved.narrow)
        results_df = urls_df.join(stored_df, "url", "left").join(
            _aggregate_validation_results(incoming_df), "url", "left"
        )
        resolved_df = results_df.where(
            F.col("target_seq_no").isNotNull() | F.col("captured")
        )
        finalized_df = news.finalize_queue_rows(unresolved.rows, resolved_df, now)
        return [
            *ARTICLES.changes(snapshot, incoming_df),
            *unresolved.changes(finalized_df),
        ]

    return start_stream(ARTICLES.name, store, captures, build_changes, every)


def stream_threads(
    store: TableStore,
    captures: DataFrame,
    every: str | None = None,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Insert pending threads from their earliest valid capture, with comments from the latest."""

    def build_changes(
        snapshot: TableStore, batch_df: DataFrame, _: int
    ) -> list[Change]:
        unresolved = _UnresolvedQueueRows(
            snapshot, THREADS, TOPIC_QUEUE, queue.THREAD_FLOW, batch_df.select("url")
        )
        pages_df = item_pages.with_thread(unresolved.wanted(batch_df))
        column_mapping = {"url": "news_url", "html": "full_contents"}
        incoming_df = THREADS.arrivals(pages_df.withColumnsRenamed(column_mapping))

        results_df = queue.join_on_url(
            unresolved.rows, _aggregate_validation_results(incoming_df), "inner"
        )
        finalized_df = queue.with_status(
            results_df, queue.status_from_error("fail_reason"), clock()
        )
        return [
            *THREADS.changes(snapshot, incoming_df),
            *unresolved.changes(finalized_df),
        ]

    return start_stream(THREADS.name, store, captures, build_changes, every)


def stream_topics(
    store: TableStore,
    captures: DataFrame,
    every: str | None = None,
    forum: Forum = DEFAULT_FORUM,
) -> StreamingQuery:
    """Upsert every captured topic by ID, keeping the latest title and votes."""

    def build_changes(
        snapshot: TableStore, batch_df: DataFrame, _: int
    ) -> list[Change]:
        pages_df = item_pages.with_metadata(repartition_if_small(batch_df), forum)
        topics_df = pages_df.withColumns(
            {"news_url": F.col("url"), "fail_reason": F.lit(None)}
        )
        return TOPICS.changes(snapshot, TOPICS.arrivals(topics_df))

    topic_captures_df = item_pages.filter_loaded_topic_pages(captures).where(
        topic_id("url").isNotNull()
    )
    return start_stream(TOPICS.name, store, topic_captures_df, build_changes, every)


class _UnresolvedQueueRows:
    """Queue rows for the given URLs that are pending or were marked as failed by this stream."""

    def __init__(
        self,
        store: TableStore,
        merge: CaptureMerge,
        table: Table,
        flow: str,
        urls_df: DataFrame,
    ):
        self._store = store
        self._merge = merge
        self._table = table
        self._failures = Table(
            f"{merge.name}_failures", {"seq_no": "bigint", "url": "string"}
        )
        urls_df = materialize(urls_df.distinct())
        status = F.col("status")
        self.narrow = make_key_prefilter(urls_df, ["url"])
        unresolved_df = _with_url(store.read(table)).where(
            (F.col("source_type") == flow) & status.isin(queue.PENDING, queue.FAILED)
        )
        matched_df = semi_join(self.narrow(unresolved_df), urls_df, ["url"])
        failures_df = self.narrow(store.read(self._failures)).selectExpr(
            "seq_no", "true AS ours"
        )
        joined_df = matched_df.join(
            failures_df.distinct(), "seq_no", "left"
        ).withColumn("old_status", status)
        self.rows = materialize(
            joined_df.where((status == queue.PENDING) | F.col("ours"))
        )

    def wanted(self, captures: DataFrame) -> DataFrame:
        """Return the captures to parse: those for unresolved rows or previously ingested URLs."""
        ingested_urls_df = self._store.read(self._merge.origins).selectExpr(
            "news_url AS url"
        )
        urls_df = self.rows.select("url").union(self.narrow(ingested_urls_df))
        return repartition_if_small(semi_join(captures, urls_df, ["url"]))

    def changes(self, finalized_df: DataFrame) -> list[Change]:
        changed_df = finalized_df.where(F.col("status") != F.col("old_status"))
        staged_change = self._store.prepare(upsert(self._table, changed_df))
        failed_df = staged_change.rows.where(F.col("status") == queue.FAILED)
        return [staged_change, append(self._failures, _with_url(failed_df))]


def _find_newly_queued_duplicates(store: TableStore) -> DataFrame:
    """Return news URLs queued since the last batch that are already stored and need no capture."""
    progress_key = f"{ARTICLES.name}/last_queued"
    high_water_mark = store.progress.get(progress_key)
    pending_df = _with_url(queue.pending(store.read(NEWS_QUEUE), queue.NEWS_FLOW))
    if get_max_seq_no(store, NEWS_QUEUE, progress_key) == high_water_mark:
        return pending_df.select("url").limit(0)
    if high_water_mark is not None:
        pending_df = pending_df.where(F.col("seq_no") > high_water_mark)
    return filter_by_batch_keys(
        store.read(NEWS_MASTER).selectExpr("news_url AS url"), pending_df, ["url"]
    )


def _with_url(rows: DataFrame) -> DataFrame:
    return rows.withColumn("url", F.col("source_url"))


def _aggregate_validation_results(arrivals: DataFrame) -> DataFrame:
    """Flag each URL as ``captured``, with a null ``fail_reason`` if any of its captures is valid."""
    return arrivals.select(
        F.col("news_url").alias("url"),
        F.when(F.isnull("earliest"), "no valid capture").alias("fail_reason"),
        F.lit(True).alias("captured"),
    )
