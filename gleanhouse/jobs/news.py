"""News ingestion jobs that extract articles from captured pages and update queue statuses."""

from datetime import datetime
from itertools import zip_longest
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanhouse.jobs.enqueue import enqueue_sweeps
from gleanhouse.jobs.report import JobReport, log_job_report
from gleanhouse.operators.ordering import number_rows
from gleanhouse.operators.quality import count_where
from gleanhouse.plans import news
from gleanhouse.plans.discovery import DUPLICATE_LIMIT, build_news_flow
from gleanhouse.plans.queue import (
    DONE,
    DUPLICATE,
    FAILED,
    NEWS_FLOW,
    PENDING,
    get_next_batch,
    pending,
)
from gleanhouse.schemas import DRAIN_LOG, NEWS_MASTER, NEWS_QUEUE, PAGE_CAPTURES
from gleanhouse.session import map_concurrently
from gleanhouse.sources.scratch import materialize, scratch_scope
from gleanhouse.sources.store import TableStore, append, replace, upsert


def ingest_articles(
    store: TableStore,
    run_time: datetime,
    offset: int = 0,
    batch_size: int | None = None,
    status: str = PENDING,
) -> JobReport:
    """Ingest pending news URLs: flag duplicates, store valid articles and mark the rest as failed.

    Returns the finalized queue rows; rows that produced an article include its ``master_seq_no``
    and fields. The queue and master tables are updated in a single commit. When ``status`` is
    ``COLLECTING``, processes the rows already loaded by fetchers instead.
    """
    batch_df = get_next_batch(
        store.read(NEWS_QUEUE), NEWS_FLOW, offset, batch_size, status
    )
    finalized_df, inserts_df = _resolve_queue_rows(store, batch_df, run_time)
    finalized_df, _ = store.commit(
        upsert(NEWS_QUEUE, finalized_df), append(NEWS_MASTER, inserts_df)
    )
    articles_df = inserts_df.selectExpr(
        "first_seq_no AS seq_no", "seq_no AS master_seq_no", *news.ARTICLE_FIELDS
    )
    result_df = finalized_df.join(articles_df, "seq_no", "left")
    return log_job_report(
        "ingest_articles",
        result_df,
        **count_where(finalized_df, **_outcome_conditions()),
    )


@scratch_scope()
def crawl_news(
    store: TableStore, run_time: datetime, duplicate_limit: int = DUPLICATE_LIMIT
) -> JobReport:
    """Enqueue news links, then ingest their articles. Returns the full updated article table."""
    enqueue_report = enqueue_sweeps(store, build_news_flow(), run_time, duplicate_limit)
    ingest_report = ingest_articles(store, run_time)
    counts = {
        "queued": enqueue_report.counts["saved"],
        "skipped": enqueue_report.counts["skipped"],
    }
    return log_job_report(
        "crawl_news", store.read(NEWS_MASTER), **counts, **ingest_report.counts
    )


@scratch_scope()
def drain_in_batches(
    store: TableStore, run_time: datetime, batches: int = 5
) -> JobReport:
    """Ingest all pending news URLs, oldest first, with one commit per batch. Returns the batch log.

    A row's outcome doesn't depend on batch boundaries, so captures are scanned once rather than
    per batch. An interrupted drain resumes from its last commit, unless another job has since
    picked up its next row, in which case a new drain starts.
    """
    pending_df = pending(store.read(NEWS_QUEUE), NEWS_FLOW)
    pending_count, min_seq_no = pending_df.agg(F.count("*"), F.min("seq_no")).first()
    checkpoint = store.progress.get(DRAIN_LOG.name)
    if pending_count == 0:
        if checkpoint:
            store.commit(progress={DRAIN_LOG.name: None})
        return log_job_report(
            "drain_in_batches", DRAIN_LOG.rows(store.spark), batches=0
        )
    if not checkpoint or checkpoint.get("next") != min_seq_no:
        checkpoint = {"size": ceil(pending_count / batches), "done": 0}
    finalized_df, inserts_df = _resolve_queue_rows(store, pending_df, run_time)
    finalized_df = number_rows(finalized_df, ["seq_no"], "place")

    # Rows enqueued since an interruption increase the batch size, not the number of batches.
    batch_size = max(
        checkpoint["size"], ceil(pending_count / max(batches - checkpoint["done"], 1))
    )
    planned_batches = _summarize_batches(
        finalized_df, batch_size, first=checkpoint["done"] + 1
    )
    for batch, next_batch in zip_longest(planned_batches, planned_batches[1:]):
        batch_number = batch["round_no"]
        bounds = (batch["first_seq_no"], batch["last_seq_no"])
        changes = (
            upsert(NEWS_QUEUE, finalized_df.where(F.col("seq_no").between(*bounds))),
            append(
                NEWS_MASTER, inserts_df.where(F.col("first_seq_no").between(*bounds))
            ),
        )
        staged_changes = map_concurrently(store.spark, store.prepare, changes)
        log_entry_df = DRAIN_LOG.rows(
            store.spark,
            {**batch, **_count_pending_and_master_rows(store.after(*staged_changes))},
        )
        log_operation = replace if batch_number == 1 else append
        next_checkpoint = next_batch and {
            "size": batch_size,
            "done": batch_number,
            "next": next_batch["first_seq_no"],
        }
        store.commit(
            *staged_changes,
            log_operation(DRAIN_LOG, log_entry_df),
            progress={DRAIN_LOG.name: next_checkpoint},
        )
    return log_job_report(
        "drain_in_batches", store.read(DRAIN_LOG), batches=len(planned_batches)
    )


def _count_pending_and_master_rows(store: TableStore) -> dict[str, int]:
    pending_df = pending(store.read(NEWS_QUEUE), NEWS_FLOW).selectExpr("true AS waits")
    combined_df = pending_df.union(store.read(NEWS_MASTER).selectExpr("false"))
    return count_where(
        combined_df, pending_left=F.col("waits"), master_rows=~F.col("waits")
    )


def _resolve_queue_rows(
    store: TableStore, batch_df: DataFrame, run_time: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the queue rows with their final status, and the articles to insert."""
    master_df = store.read(NEWS_MASTER)
    articles_df = materialize(
        news.extract_articles(batch_df, master_df, store.read(PAGE_CAPTURES))
    )
    return news.finalize_queue_rows(
        batch_df, articles_df, run_time
    ), news.build_article_inserts(articles_df, master_df, run_time)


def _summarize_batches(
    finalized_df: DataFrame, batch_size: int, first: int
) -> list[dict[str, int]]:
    """Batch rows in ``place`` order and return each batch's ``seq_no`` range and outcome counts."""
    summary_df = finalized_df.groupBy(
        F.expr(f"(place - 1) DIV {batch_size} + {first}").alias("round_no")
    ).agg(
        F.min("seq_no").alias("first_seq_no"),
        F.max("seq_no").alias("last_seq_no"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in _outcome_conditions().items()
        ),
    )
    return [batch.asDict() for batch in sorted(summary_df.collect())]


def _outcome_conditions() -> dict[str, Column]:
    status = F.col("status")
    return {
        "stored": status == DONE,
        "duplicates": status == DUPLICATE,
        "failed": status == FAILED,
    }
