"""Queries for the forum crawl jobs and topic trends."""

from pyspark.sql import DataFrame, SparkSession

from gleanhouse.jobs import enqueue, forum
from gleanhouse.plans import threads, topic_trends, topics
from gleanhouse.plans.discovery import build_forum_flow, compute_sweep_counters
from gleanhouse.plans.queue import THREAD_FLOW, pending
from gleanhouse.queries.dry_run import RUN_TIME, create_scratch_store
from gleanhouse.schemas import LIST_CAPTURES, PAGE_CAPTURES, TOPIC_MASTER, TOPIC_QUEUE
from gleanhouse.sources.parquet import read_table


def forum_list_enqueue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the forum list job enqueues for new, finished or changed threads."""
    result = enqueue.enqueue_sweeps(
        create_scratch_store(spark, data_dir), build_forum_flow(), RUN_TIME
    )
    return result.rows.select(
        "seq_no",
        "source_type",
        "source_url",
        "comment_cnt",
        "status",
        "retry_count",
        "create_dt",
    )


def forum_sweep_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new or changed, skipped and unreached topics per sweep of the forum list."""
    captures, queue = (
        read_table(spark, data_dir, t) for t in (LIST_CAPTURES, TOPIC_QUEUE)
    )
    return compute_sweep_counters(build_forum_flow(), captures, queue)


def topic_archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic table after backfilling thread id, author, votes and info from raw HTML."""
    store = create_scratch_store(spark, data_dir)
    backfilled = forum.backfill_from_archive(store).rows.selectExpr(
        "seq_no", "true AS reprocessed"
    )
    columns = (
        "topic_id",
        "news_url",
        "topic_info",
        "author",
        "vote_count",
        "news_pub_date",
    )
    master = store.read(TOPIC_MASTER).select("seq_no", *columns)
    return master.join(backfilled, "seq_no", "left").fillna({"reprocessed": False})


def thread_queue_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending thread row's route (insert or update), status and failure reason."""
    batch = pending(read_table(spark, data_dir, TOPIC_QUEUE), THREAD_FLOW)
    master, captures = (
        read_table(spark, data_dir, t) for t in (TOPIC_MASTER, PAGE_CAPTURES)
    )
    return threads.resolve_queue_outcomes(
        batch, threads.extract_threads(batch, master, captures)
    ).select("seq_no", "source_url", "route", "target_seq_no", "status", "fail_reason")


def forum_thread_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic table after the thread job inserts new threads and refreshes comments."""
    store = create_scratch_store(spark, data_dir)
    forum.ingest_threads(store, RUN_TIME)
    content_cols = (
        "external_url",
        "news_title",
        "news_desc",
        "news_comments",
        "news_update",
    )
    return store.read(TOPIC_MASTER).select(
        "seq_no", "topic_id", "news_url", *content_cols
    )


def forum_thread_crawl_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic queue after the list and thread jobs, with each done row's master key."""
    store = create_scratch_store(spark, data_dir)
    master_keys = forum.crawl_threads(store, RUN_TIME).rows.select(
        "seq_no", "master_seq_no"
    )
    queue = store.read(TOPIC_QUEUE).select(
        "seq_no", "source_type", "source_url", "comment_cnt", "status", "update_dt"
    )
    return queue.join(master_keys, "seq_no", "left")


def thread_retry_until_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed thread's final state after retrying it against successive captures."""
    return forum.retry_threads(create_scratch_store(spark, data_dir)).rows.select(
        "seq_no", "status", "retry_count", "attempts", "capture_id", "fail_reason"
    )


def forum_topic_discover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows enqueued for the topics on the latest list and in the comment feed."""
    return enqueue.discover_topics(
        create_scratch_store(spark, data_dir), RUN_TIME
    ).rows.select(
        "seq_no", "source_type", "source_url", "status", "retry_count", "create_dt"
    )


def topic_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic table after upserting the metadata of every pending topic."""
    store = create_scratch_store(spark, data_dir)
    forum.ingest_topics(store, RUN_TIME)
    return store.read(TOPIC_MASTER).drop("view_count", "full_contents", "news_update")


def forum_topic_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queue row processed in one discovery and upsert run, with its upserted topic."""
    rows = forum.crawl_topics(create_scratch_store(spark, data_dir), RUN_TIME).rows
    return rows.selectExpr(
        "seq_no AS ready_seq_no",
        "source_url",
        "discovered",
        "status",
        "error_msg",
        "topic.seq_no AS master_seq_no",
        "topic.topic_id",
        "topic.news_title",
        "topic.author",
        "topic.vote_count",
    )


def topic_vote_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's end-of-day vote count and gain for every day it was captured."""
    return topic_trends.compute_vote_trend(read_table(spark, data_dir, PAGE_CAPTURES))


def topic_master_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge topic flow metadata and thread flow comments into one record per topic."""
    return topics.consolidate_topics(read_table(spark, data_dir, TOPIC_MASTER))


TOPIC_MASTER_CONSOLIDATE_SQL = r"""
WITH keyed AS (
    SELECT *, greatest(crawl_dt, news_update) AS seen,
           coalesce(topic_id, nullif(regexp_extract(news_url, 'topic\?id=(\d+)', 1), ''))
               AS topic_key
    FROM topic_master
), aged AS (
    SELECT *, row_number() OVER (PARTITION BY topic_key ORDER BY seen DESC NULLS LAST, seq_no DESC)
                  AS n
    FROM keyed WHERE topic_key IS NOT NULL
)
SELECT topic_key, count(*) AS master_rows, min(seq_no) AS first_seq_no, max(seen) AS last_seen,
       arg_min(nullif(news_title, ''), n) AS news_title,
       arg_min(nullif(external_url, ''), n) AS external_url,
       arg_min(nullif(author, ''), n) AS author,
       arg_min(nullif(news_comments, ''), n) AS news_comments,
       max(vote_count) AS vote_count
FROM aged GROUP BY topic_key
"""


def topic_comment_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's comment growth from the counts recorded at enqueue time."""
    return topic_trends.compute_comment_growth(read_table(spark, data_dir, TOPIC_QUEUE))


TOPIC_COMMENT_GROWTH_SQL = r"""
WITH seen AS (
    SELECT regexp_extract(source_url, 'topic\?id=(\d+)', 1) AS topic_id, *
    FROM topic_queue WHERE comment_cnt IS NOT NULL AND create_dt IS NOT NULL
), steps AS (
    SELECT *, row_number() OVER w AS n, comment_cnt::BIGINT - lag(comment_cnt) OVER w AS step
    FROM seen WHERE topic_id <> '' WINDOW w AS (PARTITION BY topic_id ORDER BY create_dt, seq_no)
)
SELECT topic_id, count(*) AS sightings,
       arg_min(comment_cnt, n) AS first_count, arg_max(comment_cnt, n) AS last_count,
       max(step) AS best_step, first(create_dt ORDER BY step DESC NULLS LAST, n) AS best_step_at,
       sum(step) / nullif(epoch(max(create_dt) - min(create_dt)) / 86400, 0) AS per_day
FROM steps GROUP BY topic_id HAVING count(*) > 1
"""


def topic_domain_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank external domains by the total votes of the topics that link to them."""
    return topic_trends.rank_domains(read_table(spark, data_dir, TOPIC_MASTER))


TOPIC_DOMAIN_RANKING_SQL = r"""
WITH linked AS (
    SELECT *, coalesce(vote_count, 0) AS earned,
           regexp_extract(lower(external_url), '^https?://(www\.)?([^/?#:]*)', 2) AS host
    FROM topic_master WHERE topic_id IS NOT NULL
)
SELECT host, count(*) AS topics, sum(earned)::BIGINT AS votes,
       count(DISTINCT nullif(author, '')) AS authors,
       first(topic_id ORDER BY earned DESC, seq_no) AS top_topic_id,
       rank() OVER (ORDER BY sum(earned) DESC)::INT AS place
FROM linked WHERE host NOT IN ('', 'forum.example') GROUP BY host
"""


def topic_author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each forum author's topics, votes and active period."""
    return topic_trends.summarize_author_activity(
        read_table(spark, data_dir, TOPIC_MASTER)
    )


TOPIC_AUTHOR_ACTIVITY_SQL = r"""
WITH aged AS (
    SELECT *, regexp_extract(news_pub_date, '^(\d{1,5})(분전|시간전|일전)$', ['n', 'unit']) AS age
    FROM topic_master WHERE author <> ''
), dated AS (
    SELECT *, crawl_dt - to_minutes(TRY_CAST(age.n AS BIGINT)
              * CASE age.unit WHEN '분전' THEN 1 WHEN '시간전' THEN 60 ELSE 1440 END) AS published
    FROM aged
)
SELECT author, count(*) AS topics, sum(coalesce(vote_count, 0))::BIGINT AS votes,
       min(published) AS first_published, max(published) AS last_published,
       count(DISTINCT published::DATE) AS active_days
FROM dated GROUP BY author
"""
