"""Test every column of the crawl jobs' output tables, including after a crash and rerun."""

from collections import Counter

import pytest

from gleanhouse.jobs import collection, enqueue, forum, news, queues
from gleanhouse.plans.discovery import build_forum_flow, build_news_flow
from gleanhouse.schemas import (
    DRAIN_LOG,
    NEWS_MASTER,
    NEWS_QUEUE,
    PAGE_CAPTURES,
    TOPIC_MASTER,
    TOPIC_QUEUE,
)
from gleanhouse.sources.store import append
from tests.support import row_by_row
from tests.support.row_by_row import NOW
from tests.support.stops import Stopped, stop_at_commit
from tests.support.tables import (
    assert_same_rows,
    assert_same_tables,
    collect_sorted_tuples,
)


def test_low_duplicate_limit_stops_sweeps_early(store, expected):
    sweeps = row_by_row.news_sweep_counters(expected, limit=3)
    enqueued = row_by_row.news_list_enqueue(expected, limit=3)
    scanned = sum(sweep["fresh"] + sweep["skipped"] for sweep in sweeps)
    ignored = sum(sweep["ignored"] for sweep in sweeps)
    assert enqueued and ignored

    counts = enqueue.enqueue_sweeps(
        store, build_news_flow(), NOW, duplicate_limit=3
    ).counts
    assert counts == {
        "saved": len(enqueued),
        "skipped": scanned - len(enqueued),
        "ignored": ignored,
    }
    assert_same_tables(store, expected, NEWS_QUEUE)


def test_forum_list_enqueue_is_idempotent(store, expected):
    enqueued = row_by_row.forum_list_enqueue(expected, limit=5)
    saved = [
        enqueue.enqueue_sweeps(store, build_forum_flow(), NOW, 5).counts["saved"]
        for _ in range(2)
    ]
    assert saved == [len(enqueued), 0]
    assert_same_tables(store, expected, TOPIC_QUEUE)


def test_news_ingest_processes_one_batch_at_offset(store, expected):
    statuses = Counter(
        row["status"] for row in row_by_row.news_article_ingest(expected, slice(4, 29))
    )
    counts = news.ingest_articles(store, NOW, offset=4, batch_size=25).counts
    assert counts == {
        "stored": statuses["9"],
        "duplicates": statuses["8"],
        "failed": statuses["5"],
    }
    assert all(counts.values())
    assert_same_tables(store, expected, NEWS_QUEUE, NEWS_MASTER)


def test_interrupted_drain_resumes_after_last_committed_batch(store, expected):
    with stop_at_commit(3), pytest.raises(Stopped):
        news.drain_in_batches(store, NOW)
    assert store.reopen().read(DRAIN_LOG).count() == 2

    log_df = news.drain_in_batches(store.reopen(), NOW).rows
    assert_same_rows(log_df, row_by_row.news_ingest_in_batches(expected))
    assert_same_tables(store, expected, NEWS_QUEUE, NEWS_MASTER)
    assert news.drain_in_batches(store.reopen(), NOW).counts == {"batches": 0}


def test_new_drain_does_not_resume_abandoned_run(spark, store):
    with stop_at_commit(2), pytest.raises(Stopped):
        news.drain_in_batches(store, NOW)
    news.ingest_articles(store, NOW)
    new_rows_df = spark.range(200).selectExpr(
        "id + 9e15 AS seq_no", "string(id) AS source_url"
    )
    store.commit(append(NEWS_QUEUE, new_rows_df))
    log_df = news.drain_in_batches(store, NOW).rows
    assert collect_sorted_tuples(log_df, "round_no", "pending_left") == [
        (n, 200 - 40 * n) for n in range(1, 6)
    ]


def test_fetched_rows_complete_after_crash_without_recovery_job(store, expected):
    with stop_at_commit(3), pytest.raises(Stopped):
        collection.collect_pages(store, NOW)
    assert collection.collect_pages(store.reopen(), NOW).counts["claimed"] == 0
    rows = row_by_row.queue_claim_fetch_finish(expected)
    errors = {
        row["seq_no"]: row["error_msg"]
        for row in rows
        if row["queue_name"] == "topic_queue"
    }
    for row in expected.topic_queue:
        row["error_msg"] = errors.get(row["seq_no"], row["error_msg"])
    assert_same_tables(
        store, expected, NEWS_QUEUE, NEWS_MASTER, TOPIC_QUEUE, TOPIC_MASTER
    )


def test_failed_fetch_records_error_on_topic_row(spark, store):
    row = {
        "seq_no": 2**50,
        "source_url": "u",
        "status": "1",
        "capture_id": 2**50,
        "url": "u",
    }
    row |= {"load_error": "timed out", "fetched_at": NOW.isoformat()}
    store.commit(
        *(
            append(table, table.rows(spark, row))
            for table in (TOPIC_QUEUE, PAGE_CAPTURES)
        )
    )
    fetched_df = queues.record_fetches(store, TOPIC_QUEUE).rows.where(
        "source_url = 'u'"
    )
    assert collect_sorted_tuples(fetched_df, "status", "error_msg") == [
        ("5", "timed out")
    ]


@pytest.mark.parametrize(
    ("crawl", "by_rows", "tables"),
    [
        (news.crawl_news, row_by_row.news_crawl_end_to_end, (NEWS_QUEUE, NEWS_MASTER)),
        (
            forum.crawl_threads,
            row_by_row.forum_thread_crawl_end_to_end,
            (TOPIC_QUEUE, TOPIC_MASTER),
        ),
        (forum.crawl_topics, row_by_row.forum_topic_crawl, (TOPIC_QUEUE, TOPIC_MASTER)),
    ],
    ids=["news", "threads", "topics"],
)
def test_crawl_recovers_from_crash_and_is_idempotent(
    store, expected, crawl, by_rows, tables
):
    with stop_at_commit(2), pytest.raises(Stopped):
        crawl(store, NOW)
    assert_same_tables(store, expected, tables[1])

    assert crawl(store.reopen(), NOW).counts["stored"] > 0
    rerun_counts = crawl(store.reopen(), NOW).counts
    assert (
        rerun_counts["queued"] == rerun_counts["stored"] == rerun_counts["failed"] == 0
    )
    by_rows(expected)
    assert_same_tables(store, expected, *tables)


def test_topic_ingest_in_two_batches_matches_single_batch(store, expected):
    forum.ingest_topics(store, NOW, batch_size=20)
    forum.ingest_topics(store, NOW)
    row_by_row.topic_master_upsert(expected)
    assert_same_tables(store, expected, TOPIC_QUEUE, TOPIC_MASTER)


def test_retries_update_only_status_and_retry_count(store, expected):
    forum.retry_threads(store)
    row_by_row.thread_retry_until_settled(expected)
    assert_same_tables(store, expected, TOPIC_QUEUE)


def test_claim_updates_only_claimed_rows(store, expected):
    queues.claim_batches(
        store, NOW, TOPIC_QUEUE, source_type="1", offsets=[2], batch_size=3
    )
    pending = [
        row
        for row in expected.topic_queue
        if (row["source_type"], row["status"]) == ("1", "0")
    ]
    for row in sorted(pending, key=lambda row: row["seq_no"])[2:5]:
        row.update(status="1", update_dt=NOW)
    assert_same_tables(store, expected, TOPIC_QUEUE)
    with pytest.raises(ValueError, match="two fetchers"):
        queues.claim_batches(store, NOW, offsets=[0, 9])


def test_purge_deletes_expired_done_rows_and_clears_references(store, expected):
    def is_expired(row):
        return (
            row["status"] == "9"
            and row["update_dt"] is not None
            and row["update_dt"] < NOW
        )

    deleted = {row["seq_no"] for row in expected.topic_queue if is_expired(row)}
    expected.topic_queue = [row for row in expected.topic_queue if not is_expired(row)]
    detached = [row for row in expected.topic_master if row["ready_seq_no"] in deleted]
    for row in detached:
        row["ready_seq_no"] = None

    counts = queues.purge_finished(store, before=NOW).counts
    assert counts == {"deleted": len(deleted), "detached": len(detached)}
    assert_same_tables(store, expected, TOPIC_QUEUE, TOPIC_MASTER)


@pytest.mark.parametrize(
    "job", [queues.retry_failed, queues.recover_stranded, queues.purge_finished]
)
def test_maintenance_job_is_idempotent(store, job):
    assert all(job(store, NOW).counts.values())
    assert not any(job(store, NOW).counts.values())
