"""News article ingestion. Each URL is stored once; further requests are marked as duplicates."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanhouse.functions.times import timestamp_ntz_literal
from gleanhouse.operators.ordering import assign_next_seq_no
from gleanhouse.plans import queue
from gleanhouse.plans.captures import with_page_content
from gleanhouse.plans.item_pages import with_article
from gleanhouse.plans.queue import DONE, DUPLICATE, FAILED

ARTICLE_FIELDS = ("news_title", "news_pub_date", "news_desc")
# Columns that determine the status of a URL's queue rows.
RESULT_COLUMNS = ("url", "first_seq_no", "target_seq_no", "fail_reason")


def extract_articles(
    batch: DataFrame, master: DataFrame, captures: DataFrame
) -> DataFrame:
    """Return the validation result and article per batch URL. Stored URLs aren't parsed again."""
    requested = queue.get_requested_captures(batch, captures, master)
    to_parse = requested.withColumn(
        "capture_id", F.when(F.isnull("target_seq_no"), F.col("capture_id"))
    )
    return with_article(with_page_content(to_parse, captures)).select(
        *RESULT_COLUMNS, *ARTICLE_FIELDS
    )


def finalize_queue_rows(
    batch: DataFrame, results: DataFrame, run_time: datetime
) -> DataFrame:
    """Finalize the batch rows that have a result. Only a new URL's first row can be marked done."""
    status = (
        F.when(F.col("target_seq_no").isNotNull(), DUPLICATE)
        .when(F.col("fail_reason").isNotNull(), FAILED)
        .when(F.col("seq_no") == F.col("first_seq_no"), DONE)
        .otherwise(DUPLICATE)
    )
    joined = queue.join_on_url(batch, results.select(*RESULT_COLUMNS), "inner")
    return queue.with_status(joined, status, run_time).select(*batch.columns)


def to_master_rows(articles: DataFrame, run_time: datetime) -> DataFrame:
    """Add the remaining master table columns to extracted articles."""
    return articles.withColumns(
        {
            "news_url": F.col("url"),
            "publisher": F.lit(""),
            "news_update": timestamp_ntz_literal(run_time),
        }
    )


def build_article_inserts(
    articles: DataFrame, master: DataFrame, run_time: datetime
) -> DataFrame:
    """Build master table inserts from ``extract_articles`` output, numbered in queue order."""
    valid_articles = articles.where(F.isnull("fail_reason"))
    return to_master_rows(
        assign_next_seq_no(master, valid_articles, ["first_seq_no"]), run_time
    )
