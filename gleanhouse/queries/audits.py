"""Exact and sketch-based data quality checks for the stored tables and captured pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanhouse.functions.text import terms
from gleanhouse.operators.quality import (
    Rule,
    count_constraint_violations,
    profile_text_columns,
)
from gleanhouse.operators.sketches import find_frequent_items
from gleanhouse.plans import audit
from gleanhouse.schemas import (
    NEWS_MASTER,
    NEWS_QUEUE,
    PAGE_CAPTURES,
    RAW_STORE_COLUMNS,
    STORE_ODS,
    TOPIC_MASTER,
    TOPIC_QUEUE,
)
from gleanhouse.sources.parquet import read_table, read_tables


def constraint_audit(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = audit.CONSTRAINTS
) -> DataFrame:
    """Count violations of each uniqueness, not-null, length, allowed-value and foreign key rule."""
    tables = (TOPIC_QUEUE, TOPIC_MASTER, NEWS_QUEUE, NEWS_MASTER, STORE_ODS)
    return count_constraint_violations(read_tables(spark, data_dir, *tables), rules)


CONSTRAINT_AUDIT_SQL = """
SELECT 'queue_key' AS rule_name, count(seq_no) - count(DISTINCT seq_no) AS violations
    FROM topic_queue
UNION ALL SELECT 'topic_id_unique', count(topic_id) - count(DISTINCT topic_id) FROM topic_master
UNION ALL SELECT 'news_url_unique', count(news_url) - count(DISTINCT news_url) FROM news_master
UNION ALL SELECT 'store_id_unique', count(col1) - count(DISTINCT col1) FROM store_ods
UNION ALL SELECT 'queue_url_filled', count(*) FROM topic_queue WHERE source_url IS NULL
UNION ALL SELECT 'news_title_filled', count(*) FROM news_master WHERE news_title IS NULL
UNION ALL SELECT 'store_id_filled', count(*) FROM store_ods WHERE col1 IS NULL
UNION ALL SELECT 'queue_url_length', count(*) FROM topic_queue WHERE strlen(source_url) > 255
UNION ALL SELECT 'author_length', count(*) FROM topic_master WHERE length(author) > 100
UNION ALL SELECT 'store_id_length', count(*) FROM store_ods WHERE length(col1) > 20
UNION ALL SELECT 'status_code', count(*) FROM topic_queue
    WHERE status NOT IN ('0', '1', '2', '5', '6', '7', '8', '9')
UNION ALL SELECT 'ready_reference', count(ready_seq_no)
    FROM topic_master ANTI JOIN topic_queue q ON ready_seq_no = q.seq_no
UNION ALL SELECT 'news_url_reference', count(news_url)
    FROM news_master ANTI JOIN news_queue ON news_url = source_url
"""


def news_queue_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the news queue with the article table and return the mismatched URLs."""
    queue, master = (
        read_table(spark, data_dir, table) for table in (NEWS_QUEUE, NEWS_MASTER)
    )
    return audit.reconcile_queue_with_master(queue, master)


NEWS_QUEUE_RECONCILE_SQL = """
WITH counted AS (
    SELECT url, count(status) AS queue_rows, count(*) FILTER (status = '9') AS done_rows,
           count(*) - count(status) AS master_rows
    FROM (SELECT source_url AS url, status FROM news_queue
          UNION ALL SELECT news_url, NULL FROM news_master WHERE news_url IS NOT NULL)
    GROUP BY url
)
SELECT url,
       CASE WHEN master_rows > 1 THEN 'stored_twice'
            WHEN queue_rows = 0 THEN 'never_queued'
            WHEN master_rows = 1 AND done_rows = 0 THEN 'stored_not_done'
            WHEN master_rows = 0 AND done_rows > 0 THEN 'done_not_stored' END AS problem,
       queue_rows, done_rows, master_rows
FROM counted WHERE problem IS NOT NULL
"""


def queue_loose_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queued URLs that differ only in case or trailing spaces, and the variant to keep."""
    return audit.find_duplicate_url_variants(
        read_tables(spark, data_dir, NEWS_QUEUE, TOPIC_QUEUE)
    )


QUEUE_LOOSE_DUPLICATES_SQL = """
SELECT queue_name,
       translate(rtrim(source_url, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS url_key,
       count(DISTINCT source_url) AS spellings, count(*) AS queue_rows,
       min(seq_no) AS keep_seq_no, arg_min(source_url, seq_no) AS keep_url
FROM (SELECT 'news_queue' AS queue_name, seq_no, source_url FROM news_queue
      UNION ALL SELECT 'topic_queue', seq_no, source_url FROM topic_queue)
GROUP BY 1, 2 HAVING spellings > 1
"""


def selector_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid captures, and invalid ones by missing element, per site and day."""
    return audit.compute_selector_health(read_table(spark, data_dir, PAGE_CAPTURES))


def approx_weekly_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct URLs loaded per site, weekly and overall."""
    return audit.estimate_weekly_distinct_urls(
        read_table(spark, data_dir, PAGE_CAPTURES)
    )


def approx_queue_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency from enqueue to outcome."""
    return audit.estimate_wait_quantiles(
        read_tables(spark, data_dir, NEWS_QUEUE, TOPIC_QUEUE)
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms with a frequency of at least 0.5% across article bodies, with estimated counts."""
    articles = read_table(spark, data_dir, NEWS_MASTER)
    words = articles.select(F.explode(terms("news_desc")).alias("term"))
    frequent = find_frequent_items(words, "term", share=0.005, tolerance=0.001)
    return frequent.withColumnRenamed("total", "total_terms")


def approx_ods_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 39 raw store columns: blanks, max length and approximate distinct count."""
    return profile_text_columns(
        read_table(spark, data_dir, STORE_ODS), RAW_STORE_COLUMNS
    )
