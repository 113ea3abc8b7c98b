"""Queue maintenance jobs: claiming batches, retries, crash recovery and purging."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanhouse.functions.times import timestamp_ntz_literal
from gleanhouse.jobs.report import JobReport, log_job_report
from gleanhouse.operators.merge import delete_set_null
from gleanhouse.operators.quality import count_where
from gleanhouse.plans import queue
from gleanhouse.plans.audit import union_queues
from gleanhouse.schemas import (
    NEWS_MASTER,
    NEWS_QUEUE,
    PAGE_CAPTURES,
    STATUS_CHANGES,
    TOPIC_MASTER,
    TOPIC_QUEUE,
    Table,
)
from gleanhouse.sources.scratch import materialize
from gleanhouse.sources.store import TableStore, replace, upsert


def claim_batches(
    store: TableStore,
    run_time: datetime,
    table: Table = NEWS_QUEUE,
    source_type: str = queue.NEWS_FLOW,
    offsets: Sequence[int] = (0,),
    batch_size: int = 10,
) -> JobReport:
    """Claim one batch of pending rows per fetcher offset, oldest first.

    Returns the claimed rows with their ``batch_offset``.
    """
    if any(
        next_offset - offset < batch_size
        for offset, next_offset in pairwise(sorted(offsets))
    ):
        raise ValueError(
            "Offsets less than a batch apart would give one row to two fetchers."
        )
    queue_df = store.read(table)
    batch_dfs = (
        queue.get_next_batch(queue_df, source_type, offset, batch_size).withColumn(
            "batch_offset", F.lit(offset)
        )
        for offset in offsets
    )
    claimed_df = queue.with_status(
        reduce(DataFrame.union, batch_dfs), queue.CLAIMED, run_time
    )
    (written_df,) = store.commit(upsert(table, claimed_df))
    return log_job_report("claim_batches", claimed_df, claimed=written_df.count())


def record_fetches(store: TableStore, table: Table = NEWS_QUEUE) -> JobReport:
    """Mark claimed rows as collecting or failed by their latest capture. Returns those rows."""
    fetched_df = queue.apply_fetch_results(store.read(table), store.read(PAGE_CAPTURES))
    (written_df,) = store.commit(upsert(table, fetched_df))
    is_failed = F.col("status") == queue.FAILED
    return log_job_report(
        "record_fetches",
        written_df,
        **count_where(written_df, loaded=~is_failed, failed=is_failed)
    )


def apply_status_changes(
    store: TableStore, changes: DataFrame, table: Table = TOPIC_QUEUE
) -> JobReport:
    """Apply reported status changes to a queue, with each row's latest change taking precedence.

    ``changes`` must have the ``STATUS_CHANGES`` columns. Returns the updated rows.
    """
    updated_df = materialize(
        queue.apply_changes(store.read(table), STATUS_CHANGES.conform(changes))
    )
    store.commit(upsert(table, updated_df))
    return log_job_report(
        "apply_status_changes", updated_df, changed=updated_df.count()
    )


def retry_failed(
    store: TableStore, run_time: datetime, retry_limit: int = queue.RETRY_LIMIT
) -> JobReport:
    """Reset failed topic rows below the retry limit to pending. Returns those rows."""
    retried_df = queue.retry_failed(store.read(TOPIC_QUEUE), run_time, retry_limit)
    (written_df,) = store.commit(upsert(TOPIC_QUEUE, retried_df))
    return log_job_report("retry_failed", written_df, retried=written_df.count())


def recover_stranded(
    store: TableStore,
    run_time: datetime,
    patience: timedelta = queue.STALE_CLAIM_TIMEOUT,
) -> JobReport:
    """Release stale fetcher claims in both queues.

    A news row whose article is already stored is marked done to avoid a duplicate insert. Returns
    each released row with its ``old_status`` and ``new_status``.
    """
    articles_df = store.read(NEWS_MASTER)
    news_df = queue.release_stale_claims(
        store.read(NEWS_QUEUE), run_time, patience, articles_df
    )
    topics_df = queue.release_stale_claims(store.read(TOPIC_QUEUE), run_time, patience)
    written_dfs = store.commit(
        upsert(NEWS_QUEUE, news_df), upsert(TOPIC_QUEUE, topics_df)
    )

    status = F.col("status")
    statuses_df = reduce(DataFrame.union, (df.select(status) for df in written_dfs))
    counts = count_where(
        statuses_df, released=status == queue.PENDING, done=status == queue.DONE
    )
    dfs_by_name = {NEWS_QUEUE.name: news_df, TOPIC_QUEUE.name: topics_df}
    result_df = union_queues(
        dfs_by_name, "seq_no", "source_url", "old_status", "status"
    )
    return log_job_report(
        "recover_stranded",
        result_df.withColumnRenamed("status", "new_status"),
        **counts
    )


def purge_finished(store: TableStore, before: datetime) -> JobReport:
    """Delete topic queue rows completed before the cutoff time. Their master rows are retained.

    Returns the master rows whose ``ready_seq_no`` foreign key was set to null.
    """
    queue_df = store.read(TOPIC_QUEUE)
    is_expired = (F.col("status") == queue.DONE) & (
        F.col("update_dt") < timestamp_ntz_literal(before)
    )
    remaining_df, detached_df = delete_set_null(
        queue_df,
        store.read(TOPIC_MASTER),
        is_expired,
        key="seq_no",
        foreign_key="ready_seq_no",
    )
    _, detached_df = store.commit(
        replace(TOPIC_QUEUE, remaining_df), upsert(TOPIC_MASTER, detached_df)
    )
    deleted_count = queue_df.where(is_expired).count()
    return log_job_report(
        "purge_finished",
        detached_df,
        deleted=deleted_count,
        detached=detached_df.count(),
    )
