"""Queries that replay an input table through a stream in micro-batches and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanhouse.plans.discovery import ListFlow, build_forum_flow, build_news_flow
from gleanhouse.plans.news import ARTICLE_FIELDS
from gleanhouse.plans.queue import DONE, NEWS_FLOW, pending
from gleanhouse.plans.topics import MUTABLE_FIELDS
from gleanhouse.queries.dry_run import RUN_TIME, create_scratch_store
from gleanhouse.queries.stores import DISTRICT_LEADERS_SQL
from gleanhouse.queries.weather import WEATHER_FEED_LOAD_SQL
from gleanhouse.schemas import (
    LIST_CAPTURES,
    NEWS_MASTER,
    NEWS_QUEUE,
    PAGE_CAPTURES,
    STORE_MART,
    STORE_ODS,
    TOPIC_MASTER,
    WEATHER_CONDITIONS,
    WEATHER_HOURLY,
    WEATHER_PAYLOADS,
)
from gleanhouse.streaming import ingest, weather
from gleanhouse.streaming.discovery import stream_links
from gleanhouse.streaming.runner import replay_as_stream
from gleanhouse.streaming.warehouse import stream_stores


def stream_news_discover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated article URLs enqueued by polling the news lists."""
    enqueued = _get_newly_queued_rows(spark, data_dir, build_news_flow())
    return enqueued.select("source_url", "source_type", "status", "seq_no")


def stream_forum_requeue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threads enqueued by polling the forum lists, one row per URL and comment count."""
    enqueued = _get_newly_queued_rows(spark, data_dir, build_forum_flow())
    return enqueued.select(
        "source_url", "comment_cnt", "source_type", "status", "seq_no"
    )


def stream_news_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captures and return each pending news row's final status and stored article."""
    store_before = create_scratch_store(spark, data_dir)
    captures = replay_as_stream(spark, data_dir, PAGE_CAPTURES)
    ingest.stream_articles(
        store_before, captures, clock=lambda: RUN_TIME
    ).awaitTermination()
    store_after = store_before.reopen()

    initially_pending = pending(store_before.read(NEWS_QUEUE), NEWS_FLOW)
    queue_rows = store_after.read(NEWS_QUEUE).join(
        initially_pending, "seq_no", "left_semi"
    )
    origins = store_after.read(ingest.ARTICLES.origins).select(
        "seq_no", "first.capture_id"
    )
    articles = store_after.read(NEWS_MASTER).join(origins, "seq_no").drop("seq_no")
    join_condition = (F.col("status") == DONE) & (
        F.col("source_url") == F.col("news_url")
    )
    return queue_rows.join(articles, join_condition, "left").select(
        F.col("seq_no").alias("ready_seq_no"),
        "source_url",
        "status",
        "capture_id",
        *ARTICLE_FIELDS,
    )


def stream_thread_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captures and return the master row for each pending thread."""
    store = create_scratch_store(spark, data_dir)
    captures = replay_as_stream(spark, data_dir, PAGE_CAPTURES)
    ingest.stream_threads(store, captures, clock=lambda: RUN_TIME).awaitTermination()
    store = store.reopen()

    origins = store.read(ingest.THREADS.origins).select("seq_no", "first")
    threads = store.read(TOPIC_MASTER).join(origins, "seq_no")
    content_cols = (
        "news_title",
        "news_desc",
        "external_url",
        "news_comments",
        "news_update",
    )
    return threads.select(
        "news_url", F.col("first").isNotNull().alias("inserted"), *content_cols
    )


def stream_topic_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert topics from the capture stream and return all topics with a non-null ID."""
    store = create_scratch_store(spark, data_dir)
    ingest.stream_topics(
        store, replay_as_stream(spark, data_dir, PAGE_CAPTURES)
    ).awaitTermination()
    topics = store.reopen().read(TOPIC_MASTER).where(F.col("topic_id").isNotNull())
    return topics.select(
        "topic_id", "news_url", "external_url", *MUTABLE_FIELDS, "crawl_dt"
    )


def stream_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return hourly aggregates per station, including late corrections."""
    store = create_scratch_store(spark, data_dir)
    weather.stream_hourly(
        store, replay_as_stream(spark, data_dir, WEATHER_PAYLOADS)
    ).awaitTermination()
    return store.reopen().read(WEATHER_HOURLY)


STREAM_WEATHER_HOURLY_SQL = f"""
SELECT station_id, date_trunc('hour', observed_at) AS hour_start, count(*) AS readings,
       avg(temp_c) AS mean_temp, max(wind) AS max_wind, sum(rain) AS rain_sum
FROM ({WEATHER_FEED_LOAD_SQL}) GROUP BY ALL
"""


def stream_weather_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the latest reading for each station."""
    store = create_scratch_store(spark, data_dir)
    weather.stream_conditions(
        store, replay_as_stream(spark, data_dir, WEATHER_PAYLOADS)
    ).awaitTermination()
    return store.reopen().read(WEATHER_CONDITIONS)


STREAM_WEATHER_LATEST_SQL = f"""
SELECT station_id, station_name, province, observed_at, temp_c, humidity, wind, rain
FROM ({WEATHER_FEED_LOAD_SQL}) LEFT JOIN weather_stations USING (station_id)
QUALIFY observed_at = max(observed_at) OVER (PARTITION BY station_id)
"""


def stream_store_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw store records and return each district's top category."""
    store = create_scratch_store(spark, data_dir)
    stream_stores(
        store, replay_as_stream(spark, data_dir, STORE_ODS)
    ).awaitTermination()
    return store.reopen().read(STORE_MART).drop("rn")


STREAM_STORE_MART_SQL = DISTRICT_LEADERS_SQL


def _get_newly_queued_rows(
    spark: SparkSession, data_dir: str, flow: ListFlow
) -> DataFrame:
    store_before = create_scratch_store(spark, data_dir)
    captures = replay_as_stream(spark, data_dir, LIST_CAPTURES)
    stream_links(
        store_before, captures, flow, clock=lambda: RUN_TIME
    ).awaitTermination()
    return (
        store_before.reopen()
        .read(flow.queue)
        .join(store_before.read(flow.queue), "seq_no", "left_anti")
    )
