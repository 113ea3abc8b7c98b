"""Queries for the news crawl jobs and article trends."""

from pyspark.sql import DataFrame, SparkSession

from gleanhouse.jobs import enqueue, news
from gleanhouse.plans import discovery, list_pages, news_trends
from gleanhouse.plans.news import ARTICLE_FIELDS
from gleanhouse.queries.dry_run import RUN_TIME, create_scratch_store
from gleanhouse.schemas import LIST_CAPTURES, NEWS_MASTER, NEWS_QUEUE
from gleanhouse.sources.parquet import read_table


def news_list_enqueue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the news list job enqueues."""
    result = enqueue.enqueue_sweeps(
        create_scratch_store(spark, data_dir), discovery.build_news_flow(), RUN_TIME
    )
    return result.rows.select(
        "seq_no", "source_type", "source_url", "status", "create_dt"
    )


def news_backfill_enqueue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows enqueued when no sweep stops early, with each link's first occurrence."""
    result = enqueue.enqueue_backfill(
        create_scratch_store(spark, data_dir), discovery.build_news_flow(), RUN_TIME
    )
    return result.rows.select("seq_no", "source_url", "capture_id", "pos", "sightings")


def news_sweep_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, skipped (already known) and unreached links per sweep of the news list."""
    captures, queue = (
        read_table(spark, data_dir, t) for t in (LIST_CAPTURES, NEWS_QUEUE)
    )
    return discovery.compute_sweep_counters(
        discovery.build_news_flow(), captures, queue
    )


def news_crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listed articles per day that are stored, waiting, lost or never queued."""
    pages = list_pages.news_list_pages(read_table(spark, data_dir, LIST_CAPTURES))
    queue, master = (
        read_table(spark, data_dir, table) for table in (NEWS_QUEUE, NEWS_MASTER)
    )
    return discovery.compute_crawl_coverage(
        list_pages.explode_links(pages), queue, master
    )


def news_article_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the news item job's outcome for each pending row, with the stored article if any."""
    result = news.ingest_articles(create_scratch_store(spark, data_dir), RUN_TIME)
    return result.rows.withColumnRenamed("seq_no", "ready_seq_no").select(
        "ready_seq_no",
        "source_url",
        "status",
        "update_dt",
        "master_seq_no",
        *ARTICLE_FIELDS,
    )


def news_ingest_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the pending news queue in five batches and return the counters for each commit."""
    return news.drain_in_batches(create_scratch_store(spark, data_dir), RUN_TIME).rows


def news_crawl_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article table after running both the list job and the item job."""
    master = news.crawl_news(create_scratch_store(spark, data_dir), RUN_TIME).rows
    return master.select(
        "seq_no", "news_url", *ARTICLE_FIELDS, "publisher", "news_update"
    )


def news_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct articles per hour of publication."""
    return news_trends.count_articles_by_hour(read_table(spark, data_dir, NEWS_MASTER))


_ARTICLES = """articles AS (
    SELECT * FROM news_master
    QUALIFY news_url IS NULL OR row_number() OVER (PARTITION BY news_url ORDER BY seq_no) = 1
)"""

NEWS_HOURLY_VOLUME_SQL = rf"""
WITH {_ARTICLES}
SELECT CASE WHEN regexp_full_match(news_pub_date,
                                   '\d{{4}}-\d\d-\d\d(오전|오후) (0?[1-9]|1[0-2]):[0-5]\d')
            THEN date_trunc('hour', try_strptime(
                replace(replace(news_pub_date, '오전', ' AM'), '오후', ' PM'), '%Y-%m-%d %p %I:%M'))
       END AS pub_hour,
       count(*) AS articles
FROM articles GROUP BY 1
"""


def news_trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten title terms by week-over-week lift."""
    return news_trends.find_trending_terms(read_table(spark, data_dir, NEWS_MASTER))


NEWS_TRENDING_TERMS_SQL = rf"""
WITH {_ARTICLES}, mentions AS (
    SELECT seq_no, date_trunc('week', TRY_CAST(news_pub_date[:10] AS DATE))::DATE AS week_start,
           lower(unnest(regexp_extract_all(news_title, '[\pL\pN]{{2,}}'))) AS term
    FROM articles WHERE regexp_matches(news_pub_date, '^\d{{4}}-\d\d-\d\d')
), weekly AS (
    SELECT week_start, term, count(DISTINCT seq_no) AS articles
    FROM mentions WHERE week_start IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT w.*, coalesce(p.articles, 0) AS prior_articles,
           (w.articles + 1) / (coalesce(p.articles, 0) + 1) AS lift
    FROM weekly w LEFT JOIN weekly p ON p.term = w.term AND p.week_start = w.week_start - 7
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY lift DESC, articles DESC, term)::INT
           AS place,
       term, articles, prior_articles, lift
FROM compared QUALIFY place <= 10
"""
