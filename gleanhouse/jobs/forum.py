"""Forum ingestion jobs for threads with their comments, and for topic metadata."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanhouse.functions.times import timestamp_ntz_literal
from gleanhouse.jobs.enqueue import discover_topics, enqueue_sweeps, has_enqueued
from gleanhouse.jobs.report import JobReport, log_job_report
from gleanhouse.operators.quality import count_where
from gleanhouse.plans import threads, topics
from gleanhouse.plans.discovery import DUPLICATE_LIMIT, build_forum_flow
from gleanhouse.plans.queue import (
    COLLECTING,
    DONE,
    FAILED,
    PENDING,
    RETRY_LIMIT,
    THREAD_FLOW,
    get_next_batch,
    with_outcome,
    join_on_url,
)
from gleanhouse.plans.sites import DEFAULT_FORUM, Forum
from gleanhouse.schemas import PAGE_CAPTURES, TOPIC_MASTER, TOPIC_QUEUE
from gleanhouse.sources.scratch import materialize, scratch_scope
from gleanhouse.sources.store import TableStore, append, upsert


@scratch_scope()
def ingest_threads(
    store: TableStore,
    run_time: datetime,
    offset: int = 0,
    batch_size: int | None = None,
    status: str = PENDING,
) -> JobReport:
    """Ingest pending threads: insert new ones and refresh the comments of existing ones.

    Returns the finalized queue rows; done rows include their thread's ``master_seq_no``. When
    ``status`` is ``COLLECTING`` (rows loaded by a fetcher), failed rows also record the error.
    """
    master_df = store.read(TOPIC_MASTER)
    batch_df = get_next_batch(
        store.read(TOPIC_QUEUE), THREAD_FLOW, offset, batch_size, status
    )
    extracted_df = materialize(
        threads.extract_threads(batch_df, master_df, store.read(PAGE_CAPTURES))
    )
    outcomes_df = threads.resolve_queue_outcomes(batch_df, extracted_df).withColumn(
        "update_dt", timestamp_ntz_literal(run_time)
    )
    if status == COLLECTING:
        outcomes_df = with_outcome(outcomes_df, F.col("error"), run_time)
    finalized_df, updated_df, inserted_df = store.commit(
        upsert(TOPIC_QUEUE, outcomes_df),
        lambda: upsert(
            TOPIC_MASTER,
            threads.build_thread_updates(extracted_df, master_df, run_time),
        ),
        lambda: append(
            TOPIC_MASTER,
            threads.build_thread_inserts(extracted_df, master_df, run_time),
        ),
    )
    master_keys_df = updated_df.union(inserted_df).selectExpr(
        "news_url AS url", "seq_no AS master_seq_no"
    )
    counts = _count_outcomes(finalized_df, inserted_df, updated_df)
    return log_job_report(
        "ingest_threads", join_on_url(finalized_df, master_keys_df), **counts
    )


def crawl_threads(
    store: TableStore,
    run_time: datetime,
    duplicate_limit: int = DUPLICATE_LIMIT,
    forum: Forum = DEFAULT_FORUM,
) -> JobReport:
    """Enqueue forum links, then ingest their threads. Returns the rows from ``ingest_threads``.

    The enqueue step requeues finished threads, so a restart with the same ``run_time`` skips it.
    """
    flow = build_forum_flow(forum)
    queued_count = 0
    skipped_count = 0
    if not has_enqueued(store, flow, run_time):
        enqueue_report = enqueue_sweeps(store, flow, run_time, duplicate_limit)
        queued_count = enqueue_report.counts["saved"]
        skipped_count = enqueue_report.counts["skipped"]
    result_df, counts = ingest_threads(store, run_time)
    return log_job_report(
        "crawl_threads", result_df, queued=queued_count, skipped=skipped_count, **counts
    )


def retry_threads(store: TableStore, retry_limit: int = RETRY_LIMIT) -> JobReport:
    """Retry failed threads against successive captures. Returns all previously failed rows."""
    queue_df = store.read(TOPIC_QUEUE)
    captures_df = store.read(PAGE_CAPTURES)
    result_df = materialize(
        threads.simulate_retries(queue_df, captures_df, retry_limit)
    )
    store.commit(upsert(TOPIC_QUEUE, result_df.where(F.col("attempts") > 0)))
    status = F.col("status")
    counts = count_where(
        result_df, recovered=status == DONE, exhausted=status == FAILED
    )
    return log_job_report("retry_threads", result_df, **counts)


@scratch_scope()
def ingest_topics(
    store: TableStore,
    run_time: datetime,
    offset: int = 0,
    batch_size: int | None = None,
    forum: Forum = DEFAULT_FORUM,
    status: str = PENDING,
) -> JobReport:
    """Upsert metadata for pending topics of any source type, keyed by topic id.

    Returns the finalized queue rows; done rows include their master row in the ``topic`` struct.
    """
    batch_df = get_next_batch(store.read(TOPIC_QUEUE), None, offset, batch_size, status)
    extracted_df = materialize(
        topics.extract_topics(batch_df, store.read(PAGE_CAPTURES), forum)
    )
    changes = topics.upsert_topics(
        batch_df, extracted_df, store.read(TOPIC_MASTER), run_time
    )
    finalized_df, updated_df, inserted_df = store.commit(
        upsert(
            TOPIC_QUEUE, topics.finalize_queue_rows(batch_df, extracted_df, run_time)
        ),
        upsert(TOPIC_MASTER, changes.updated),
        append(TOPIC_MASTER, changes.inserted),
    )
    result_df = topics.with_stored_topic(finalized_df, updated_df.union(inserted_df))
    return log_job_report(
        "ingest_topics",
        result_df,
        **_count_outcomes(finalized_df, inserted_df, updated_df),
    )


def crawl_topics(
    store: TableStore, run_time: datetime, forum: Forum = DEFAULT_FORUM
) -> JobReport:
    """Discover new topics, then upsert all pending topics.

    Returns the rows from ``ingest_topics``, with ``discovered`` set on those enqueued by this run.
    """
    discovered_df, discovery_counts = discover_topics(store, run_time, forum)
    ingested_df, ingest_counts = ingest_topics(store, run_time, forum=forum)
    flagged_df = ingested_df.join(
        discovered_df.selectExpr("seq_no", "true AS discovered"), "seq_no", "left"
    )
    return log_job_report(
        "crawl_topics",
        flagged_df.fillna({"discovered": False}),
        queued=discovery_counts["saved"],
        skipped=discovery_counts["skipped"],
        invalid=discovery_counts["invalid"],
        **ingest_counts,
    )


def backfill_from_archive(store: TableStore) -> JobReport:
    """Backfill thread metadata from stored pages. Returns the reprocessed rows."""
    backfilled_df = topics.backfill_topic_metadata(store.read(TOPIC_MASTER))
    (written_df,) = store.commit(upsert(TOPIC_MASTER, backfilled_df))
    return log_job_report(
        "backfill_from_archive", written_df, reprocessed=written_df.count()
    )


def _count_outcomes(
    finalized_df: DataFrame, inserted_df: DataFrame, updated_df: DataFrame
) -> dict[str, int]:
    """Count ``stored`` and ``failed`` queue rows, and ``inserted`` and ``updated`` master rows."""
    events_df = (
        finalized_df.select(F.col("status").alias("event"))
        .union(inserted_df.select(F.lit("inserted")))
        .union(updated_df.select(F.lit("updated")))
    )
    event_by_metric = {
        "stored": DONE,
        "failed": FAILED,
        "inserted": "inserted",
        "updated": "updated",
    }
    return count_where(
        events_df,
        **{name: F.col("event") == event for name, event in event_by_metric.items()},
    )
