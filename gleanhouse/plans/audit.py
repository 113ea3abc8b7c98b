"""Crawl health checks for the queues, master tables and captured pages."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanhouse.functions.numbers import format_percent, percentage
from gleanhouse.functions.text import loose_key
from gleanhouse.functions.times import seconds_between, week_start
from gleanhouse.operators.cleansing import first_violation
from gleanhouse.operators.quality import ForeignKey, MaxLength, NotNull, OneOf, Unique
from gleanhouse.operators.sketches import estimate_distinct_count
from gleanhouse.plans.captures import (
    CAPTURE_ORDER,
    extract_per_capture,
    get_latest_captures,
)
from gleanhouse.plans.item_pages import (
    ARTICLE_SELECTORS,
    NOT_LOADED,
    THREAD_SELECTORS,
    with_verdict,
)
from gleanhouse.plans.queue import DONE, DUPLICATE, FAILED, STATUS_CODES, join_on_url
from gleanhouse.plans.sites import FORUM, NEWS
from gleanhouse.plans.stores import MAX_ID_LENGTH

# The constraints that a relational database would enforce on these tables.
CONSTRAINTS = (
    Unique("queue_key", "topic_queue", "seq_no"),
    Unique("topic_id_unique", "topic_master", "topic_id"),
    Unique("news_url_unique", "news_master", "news_url"),
    Unique("store_id_unique", "store_ods", "col1"),
    NotNull("queue_url_filled", "topic_queue", "source_url"),
    NotNull("news_title_filled", "news_master", "news_title"),
    NotNull("store_id_filled", "store_ods", "col1"),
    MaxLength("queue_url_length", "topic_queue", "source_url", 255, in_bytes=True),
    MaxLength("author_length", "topic_master", "author", 100),
    MaxLength("store_id_length", "store_ods", "col1", MAX_ID_LENGTH),
    OneOf("status_code", "topic_queue", "status", STATUS_CODES),
    ForeignKey(
        "ready_reference", "topic_master", "ready_seq_no", "topic_queue", "seq_no"
    ),
    ForeignKey(
        "news_url_reference", "news_master", "news_url", "news_queue", "source_url"
    ),
)
WAIT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def union_queues(queues: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union the given columns of several queues, tagging each row with its ``queue_name``."""
    tagged_queues = (
        queue.select(F.lit(name).alias("queue_name"), *columns)
        for name, queue in queues.items()
    )
    return reduce(DataFrame.union, tagged_queues)


def check_page_availability(queue: DataFrame, captures: DataFrame) -> DataFrame:
    """Join each queue row to its URL's latest capture and flag whether the page was loaded."""
    html_length = F.length("html").cast("bigint").alias("html_chars")
    capture_sizes = captures.select("url", *CAPTURE_ORDER, html_length)
    return join_on_url(queue, get_latest_captures(capture_sizes)).select(
        "seq_no",
        "source_url",
        "status",
        "capture_id",
        "fetched_at",
        F.col("html_chars").isNotNull().alias("loaded"),
        "html_chars",
    )


def reconcile_queue_with_master(queue: DataFrame, master: DataFrame) -> DataFrame:
    """Return the URLs where a queue and its insert-only master disagree, with the ``problem``."""
    queue_counts = queue.groupBy(F.col("source_url").alias("url")).agg(
        F.count("*").alias("queue_rows"),
        F.count_if(F.col("status") == DONE).alias("done_rows"),
    )
    master_counts = (
        master.where(F.col("news_url").isNotNull())
        .groupBy(F.col("news_url").alias("url"))
        .agg(F.count("*").alias("master_rows"))
    )
    done_rows = F.col("done_rows")
    master_rows = F.col("master_rows")
    problem = first_violation(
        {
            "stored_twice": master_rows > 1,
            "never_queued": F.col("queue_rows") == 0,
            "stored_not_done": (master_rows == 1) & (done_rows == 0),
            "done_not_stored": (master_rows == 0) & (done_rows > 0),
        }
    )
    return (
        queue_counts.join(master_counts, "url", "full")
        .fillna(0)
        .select(
            "url", problem.alias("problem"), "queue_rows", "done_rows", "master_rows"
        )
        .where(F.col("problem").isNotNull())
    )


def find_duplicate_url_variants(queues: Mapping[str, DataFrame]) -> DataFrame:
    """Find URLs in each queue with multiple variants that differ only in case or space padding."""
    variants = (
        union_queues(queues, "source_url", "seq_no")
        .groupBy("queue_name", "source_url")
        .agg(F.count("*").alias("rows"), F.min("seq_no").alias("seq_no"))
    )
    return (
        variants.groupBy("queue_name", loose_key("source_url").alias("url_key"))
        .agg(
            F.count("*").alias("spellings"),
            F.sum("rows").alias("queue_rows"),
            F.min("seq_no").alias("keep_seq_no"),
            F.min_by("source_url", "seq_no").alias("keep_url"),
        )
        .where(F.col("spellings") > 1)
    )


def compute_selector_health(captures: DataFrame) -> DataFrame:
    """Count valid captures, and validation failures by reason, per site and day.

    A sudden drop in matches for one element means that the site has changed its layout.
    """

    def validate_site(site: str, required_selectors: Mapping[str, str]) -> DataFrame:
        pages = captures.where(F.col("site") == site).select(
            "site", "html", *CAPTURE_ORDER
        )
        return extract_per_capture(
            pages, partial(with_verdict, required=required_selectors)
        )

    fail_reason = F.col("fail_reason")
    reasons = (NOT_LOADED, *ARTICLE_SELECTORS)
    return (
        validate_site(NEWS, ARTICLE_SELECTORS)
        .union(validate_site(FORUM, THREAD_SELECTORS))
        .groupBy("site", F.col("fetched_at").cast("date").alias("fetch_day"))
        .agg(
            F.count("*").alias("captures"),
            F.count_if(fail_reason.isNull()).alias("passed"),
            *(
                F.count_if(fail_reason == reason).alias(f"no_{reason}")
                for reason in reasons
            ),
        )
        .withColumn(
            "pass_text", format_percent(percentage(F.col("passed"), F.col("captures")))
        )
    )


def estimate_weekly_distinct_urls(captures: DataFrame) -> DataFrame:
    """Estimate the distinct URLs loaded per site and week. A null week marks the site total."""
    loaded = captures.where(F.col("html").isNotNull())
    return (
        loaded.select(
            "site", week_start(F.col("fetched_at")).alias("week_start"), "url"
        )
        .groupingSets([("site", "week_start"), ("site",)], "site", "week_start")
        .agg(estimate_distinct_count("url").alias("distinct_urls"))
    )


def estimate_wait_quantiles(queues: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate quantiles of the seconds from enqueue to completion, per queue and final status."""
    created_at = F.col("create_dt")
    updated_at = F.col("update_dt")
    summaries = (
        union_queues(queues, "status", "create_dt", "update_dt")
        .where(
            F.col("status").isin(FAILED, DUPLICATE, DONE) & (updated_at >= created_at)
        )
        .withColumn("wait", seconds_between(created_at, updated_at))
        .groupBy("queue_name", "status")
        .agg(
            F.count("*").alias("waits"),
            F.percentile_approx("wait", list(WAIT_QUANTILES.values())).alias(
                "quantiles"
            ),
            F.max("wait").alias("max_wait"),
        )
    )
    quantiles = (
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(WAIT_QUANTILES)
    )
    return summaries.select("queue_name", "status", "waits", *quantiles, "max_wait")
