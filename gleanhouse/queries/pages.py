"""Links, articles, topics and comments extracted from captured pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanhouse.operators.extract import (
    GLUED_TEXT,
    HREF,
    every,
    extract_fields,
    first,
    repartition_if_small,
)
from gleanhouse.plans import discovery, item_pages, list_pages
from gleanhouse.plans.captures import extract_per_capture
from gleanhouse.plans.sites import DEFAULT_SECTIONS, FORUM, NEWS
from gleanhouse.schemas import LIST_CAPTURES, PAGE_CAPTURES, PAGES
from gleanhouse.sources.html_files import read_html_folder, write_html_folder
from gleanhouse.sources.parquet import read_table
from gleanhouse.sources.scratch import create_scratch_folder

WEB_PAGE_FIELDS = {
    "title": first("title"),
    "headline": first("article>h1"),
    "body_text": first("article"),
    "ad_text": first("div.ad", GLUED_TEXT),
    "nav_links": every("nav>ul>li>a[href]", HREF),
}


def page_field_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, headline, body, ad text and navigation links from arbitrary web pages."""
    pages = repartition_if_small(read_table(spark, data_dir, PAGES))
    return extract_fields(pages, WEB_PAGE_FIELDS).select("page_id", *WEB_PAGE_FIELDS)


def news_list_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract article links and their positions from each captured news list page."""
    pages = list_pages.news_list_pages(read_table(spark, data_dir, LIST_CAPTURES))
    return list_pages.explode_links(pages).select(
        "capture_id", "pos", "sweep_id", "page_no", "url"
    )


def forum_list_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topic URLs and comment counts from each captured forum list page."""
    pages = list_pages.forum_list_pages(read_table(spark, data_dir, LIST_CAPTURES))
    return list_pages.explode_links(pages).select(
        "capture_id", "pos", "url", "comment_cnt"
    )


def latest_topic_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topic links from each captured latest-topics page, in either layout."""
    pages = list_pages.parse_latest_topic_pages(
        read_table(spark, data_dir, LIST_CAPTURES)
    )
    return list_pages.explode_links(pages).select("capture_id", "pos", "url", "title")


def more_topic_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the topic links that "load more" added to each latest-topics page."""
    captures = read_table(spark, data_dir, LIST_CAPTURES)
    links = list_pages.extract_load_more_links(
        captures, list_pages.parse_latest_topic_pages(captures)
    )
    return links.select("capture_id", "pos", "url", "title")


def comment_feed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topic links, comment ages and previews from each captured comment feed page."""
    links = list_pages.extract_comment_feed_links(
        read_table(spark, data_dir, LIST_CAPTURES)
    )
    return links.select("capture_id", "pos", "url", "time_text", "preview")


def news_article_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each captured article's title, publication date and body, or a failure reason."""
    captures = read_table(spark, data_dir, PAGE_CAPTURES).where(F.col("site") == NEWS)
    return extract_per_capture(captures, item_pages.with_article).select(
        "capture_id", "url", "fail_reason", "news_title", "news_pub_date", "news_desc"
    )


def topic_thread_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each captured thread's title, body, link and comment digest, or a failure reason."""
    captures = read_table(spark, data_dir, PAGE_CAPTURES).where(F.col("site") == FORUM)
    fields = ("fail_reason", "news_title", "news_desc", "external_url", "news_comments")
    return extract_per_capture(captures, item_pages.with_thread).select(
        "capture_id", "url", *fields
    )


def topic_headline_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ID, title, external link and summary from each loaded topic page."""
    captures = item_pages.filter_loaded_topic_pages(
        read_table(spark, data_dir, PAGE_CAPTURES)
    )
    return extract_per_capture(captures, item_pages.with_headline).select(
        "capture_id",
        "topic_id",
        "news_title",
        "external_url",
        "link_domain",
        "news_desc",
    )


def topic_info_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the info line, author, age and vote count from each loaded topic page."""
    captures = item_pages.filter_loaded_topic_pages(
        read_table(spark, data_dir, PAGE_CAPTURES)
    )
    return extract_per_capture(captures, item_pages.with_info).select(
        "capture_id", "topic_info", "author", "news_pub_date", "vote_count"
    )


def thread_comment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per comment in the latest successful capture of each thread."""
    return item_pages.extract_comments(read_table(spark, data_dir, PAGE_CAPTURES))


def html_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the list captures through HTML files and return each one's length and hash."""
    captures = read_table(spark, data_dir, LIST_CAPTURES)
    folder = create_scratch_folder(spark, "html")
    write_html_folder(captures, folder)
    return read_html_folder(spark, folder, index=captures).select(
        "capture_id",
        "url",
        F.length("html").cast("bigint").alias("html_chars"),
        F.sha2("html", 256).alias("html_sha256"),
    )


HTML_FOLDER_SCAN_SQL = """
SELECT DISTINCT capture_id, url, length(html) AS html_chars, sha256(html) AS html_sha256
FROM list_captures WHERE html <> ''
"""


def list_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list pages to fetch per section, with their capture count and last fetch time."""
    plan = discovery.build_page_plan(spark, DEFAULT_SECTIONS)
    return discovery.compute_plan_coverage(
        plan, read_table(spark, data_dir, LIST_CAPTURES)
    )


LIST_PAGE_PLAN_SQL = """
WITH sections(section, prefix, last_page) AS (
    VALUES ('all', 'https://news.example/list?section=all&page=', 50),
           ('local', 'https://news.example/list?section=local&page=', 3),
           ('world', 'https://news.example/list?section=world&page=', 5),
           ('forum', 'https://forum.example/?page=', 50)
), plan AS (
    SELECT section, prefix, unnest(generate_series(1, last_page))::INT AS page_no FROM sections
)
SELECT section, plan.page_no, prefix || plan.page_no AS url,
       count(DISTINCT capture_id) AS captures, max(fetched_at) AS last_fetched_at
FROM plan LEFT JOIN list_captures c ON c.url = prefix || plan.page_no AND c.html IS NOT NULL
GROUP BY 1, 2, 3
"""
