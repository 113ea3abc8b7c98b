"""Collect articles and threads with external fetchers: claim rows, record fetch results, ingest.

Each stage reads only what the previous stage committed, so it can run independently and a restart
resumes where the last run stopped without releasing any claimed rows.
"""

from collections import Counter
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanhouse.jobs.forum import ingest_threads
from gleanhouse.jobs.news import ingest_articles
from gleanhouse.jobs.report import JobReport, log_job_report
from gleanhouse.operators.quality import count_where
from gleanhouse.plans import queue
from gleanhouse.plans.audit import union_queues
from gleanhouse.plans.queue import CLAIMED, COLLECTING, DUPLICATE, FAILED, PENDING
from gleanhouse.schemas import NEWS_MASTER, NEWS_QUEUE, PAGE_CAPTURES, TOPIC_QUEUE
from gleanhouse.sources.scratch import scratch_scope
from gleanhouse.sources.store import TableStore, upsert

_QUEUES = NEWS_QUEUE, TOPIC_QUEUE
_FLOWS = queue.NEWS_FLOW, queue.THREAD_FLOW
_QUEUE_ROW_KEY = ["queue_name", "seq_no"]


def claim_pending(store: TableStore, run_time: datetime) -> JobReport:
    """Claim all pending articles and threads for the fetchers. Returns the claimed rows."""
    claimed_dfs = (
        queue.with_status(df, CLAIMED, run_time)
        for df in _read_queues_by_status(store, PENDING)
    )
    result_df = _union_queues(store.commit(*map(upsert, _QUEUES, claimed_dfs)))
    return log_job_report("claim_pending", result_df, claimed=result_df.count())


@scratch_scope()
def note_loads(store: TableStore, run_time: datetime) -> JobReport:
    """Mark claimed rows as collecting or failed by latest capture, or as duplicate if stored."""
    articles_df, threads_df = _read_queues_by_status(store, CLAIMED)
    captures_df = store.read(PAGE_CAPTURES)
    master_df = store.read(NEWS_MASTER)
    written_dfs = store.commit(
        upsert(
            NEWS_QUEUE,
            queue.resolve_claimed_rows(articles_df, captures_df, run_time, master_df),
        ),
        upsert(
            TOPIC_QUEUE, queue.resolve_claimed_rows(threads_df, captures_df, run_time)
        ),
    )
    result_df = _union_queues(written_dfs)
    status = F.col("status")
    counts = count_where(
        result_df, duplicates=status == DUPLICATE, failed=status == FAILED
    )
    return log_job_report("note_loads", result_df, **counts)


def finish_collecting(store: TableStore, run_time: datetime) -> JobReport:
    """Ingest the pages for rows in collecting status, or mark the rows as failed with a reason."""
    article_report = ingest_articles(store, run_time, status=COLLECTING)
    thread_report = ingest_threads(store, run_time, status=COLLECTING)
    result_df = _union_queues(
        [article_report.rows, thread_report.rows], "master_seq_no"
    )
    return log_job_report(
        "finish_collecting", result_df, **_sum_counts(article_report, thread_report)
    )


def collect_pages(store: TableStore, run_time: datetime) -> JobReport:
    """Process all unfinished articles and threads through to their final status.

    Returns them with their ``status_path``, such as '0>1>2>9', ``error_msg`` and ``master_seq_no``.
    """
    result_df = _union_queues(
        _read_queues_by_status(store, PENDING, CLAIMED, COLLECTING)
    ).toDF(*_QUEUE_ROW_KEY, "status_path")
    reports = [
        stage(store, run_time)
        for stage in (claim_pending, note_loads, finish_collecting)
    ]
    for updated_df, _ in reports:
        extended_path = F.concat_ws(">", "status_path", "status")
        result_df = (
            result_df.join(updated_df, _QUEUE_ROW_KEY, "left")
            .withColumn("status_path", extended_path)
            .drop("status")
        )
    errors_df = union_queues(
        {TOPIC_QUEUE.name: store.read(TOPIC_QUEUE)}, "seq_no", "error_msg"
    )
    result_df = result_df.join(errors_df, _QUEUE_ROW_KEY, "left")[
        [*_QUEUE_ROW_KEY, "status_path", "error_msg", "master_seq_no"]
    ]
    return log_job_report("collect_pages", result_df, **_sum_counts(*reports))


def _read_queues_by_status(store: TableStore, *statuses: str) -> list[DataFrame]:
    return [
        store.read(table).where(
            (F.col("source_type") == flow) & F.col("status").isin(*statuses)
        )
        for table, flow in zip(_QUEUES, _FLOWS)
    ]


def _union_queues(queue_dfs: Sequence[DataFrame], *columns: str) -> DataFrame:
    dfs_by_name = {table.name: df for table, df in zip(_QUEUES, queue_dfs)}
    return union_queues(dfs_by_name, "seq_no", "status", *columns)


def _sum_counts(*reports: JobReport) -> dict[str, float]:
    total = Counter()
    for _, counts in reports:
        total.update(counts)
    return dict(total)
