"""Extract fields from article and topic pages.

Each ``with_*`` function adds columns to a DataFrame with ``url`` and ``html``. It parses each page
once and requires no shuffle, so it works in both batch and streaming jobs.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanhouse.functions.numbers import parse_int
from gleanhouse.functions.text import format_comment_digest, non_empty, or_empty
from gleanhouse.functions.times import clean_pub_date, find_relative_age
from gleanhouse.functions.urls import is_relative_topic_link, topic_id
from gleanhouse.operators.cleansing import first_violation
from gleanhouse.operators.extract import (
    GLUED_TEXT,
    HREF,
    PRESENT,
    SPACED_TEXT,
    Field,
    every,
    extract_fields,
    first,
    record,
)
from gleanhouse.plans.captures import get_latest_capture_ids, with_page_content
from gleanhouse.plans.sites import DEFAULT_FORUM, FORUM, Forum

# Selectors for required elements, in validation order. The first missing one is reported.
ARTICLE_SELECTORS = {
    "title": "#title_area>span",
    "date": "div.media_end_head_info_datestamp>div>span",
    "body": "#dic_area",
}
THREAD_SELECTORS = {"title": "div.topictitle.link>a>h1", "body": "#topic_contents"}
# Failure reason for a page with null HTML.
NOT_LOADED = "load"
# Separator between a topic's info line and its link domain (the label is Korean for "domain").
DOMAIN_LABEL = " | 도메인: "

# Extraction rules for optional topic fields.
_COMMENTS = first(
    "#comment_thread", every("div.comment_row", first("div.commentTD>span"))
)
_HEADLINE_LINK = first("div.topictitle.link>a", HREF)
_DOMAIN = first("div.topictitle", first("span", GLUED_TEXT))
_VOTES = first("div.votenum", GLUED_TEXT)
_HEADLINE_FIELDS = {
    "linked_heading": first("#tr1>h1", GLUED_TEXT),
    "link_text": first("#tr1", GLUED_TEXT),
    "any_heading": first("h1", GLUED_TEXT),
    "page_title": first("title", GLUED_TEXT),
    "headline_hrefs": first("div.topictitle", every("a", HREF)),
    "domain": _DOMAIN,
    "summary": first(
        "div.topicdesc", record(link=first("a.c99", GLUED_TEXT), whole=GLUED_TEXT)
    ),
}
_INFO_FIELDS = {
    "info": first("div.topicinfo", record(glued=GLUED_TEXT, spaced=SPACED_TEXT)),
    "user": first("div.topicinfo", first('a[href*="/user?id="]', GLUED_TEXT)),
    "domain": _DOMAIN,
    "votes": _VOTES,
}


def with_verdict(pages: DataFrame, required: Mapping[str, str]) -> DataFrame:
    """Add only ``fail_reason``: 'load', the first missing element, or null. Empty elements pass."""
    fields = {name: first(selector, PRESENT) for name, selector in required.items()}
    return _extract_columns(pages, fields, {"fail_reason": _fail_reason(required)})


def with_article(pages: DataFrame) -> DataFrame:
    """Add ``fail_reason`` and, for valid pages, the article's title, publication date and body."""
    columns = {
        "news_title": F.col("title"),
        "news_pub_date": clean_pub_date("date"),
        "news_desc": F.col("body"),
    }
    return _extract_and_validate(pages, ARTICLE_SELECTORS, {}, columns)


def with_thread(pages: DataFrame) -> DataFrame:
    """Add ``fail_reason`` and, for valid pages, the thread's title, body, link and comments."""
    columns = {
        "news_title": F.col("title"),
        "news_desc": F.col("body"),
        "external_url": F.col("link"),
        "news_comments": format_comment_digest("comments"),
    }
    optional = {"link": _HEADLINE_LINK, "comments": _COMMENTS}
    return _extract_and_validate(pages, THREAD_SELECTORS, optional, columns)


def with_headline(pages: DataFrame, forum: Forum = DEFAULT_FORUM) -> DataFrame:
    """Add a topic's ID, title, external URL and summary. Each has fallbacks, so no page fails."""
    return _extract_columns(pages, _HEADLINE_FIELDS, _headline_columns(forum))


def with_info(pages: DataFrame) -> DataFrame:
    """Add a topic's info line, author, age and vote count, defaulting to '' or 0 if missing."""
    return _extract_columns(pages, _INFO_FIELDS, _info_columns())


def with_metadata(pages: DataFrame, forum: Forum = DEFAULT_FORUM) -> DataFrame:
    """Add the ``with_headline`` and ``with_info`` columns, parsing each page only once."""
    columns = _headline_columns(forum) | _info_columns()
    return _extract_columns(pages, _HEADLINE_FIELDS | _INFO_FIELDS, columns)


def with_votes(pages: DataFrame) -> DataFrame:
    """Add ``votes``, which is null rather than 0 if the count is missing or unparseable."""
    return extract_fields(pages, {"votes": _VOTES}).withColumn(
        "votes", parse_int("votes")
    )


def filter_loaded_topic_pages(captures: DataFrame) -> DataFrame:
    """Return forum captures with non-null HTML."""
    return captures.where((F.col("site") == FORUM) & F.col("html").isNotNull())


def extract_comments(captures: DataFrame) -> DataFrame:
    """Return one row per comment from the latest successful capture of each forum thread."""
    latest_pages = with_page_content(
        get_latest_capture_ids(filter_loaded_topic_pages(captures)), captures
    )
    comments = extract_fields(latest_pages, {"comments": _COMMENTS}).select(
        "url", "capture_id", F.posexplode("comments").alias("pos", "comment_text")
    )
    non_null_comments = comments.where(F.col("comment_text").isNotNull())
    return non_null_comments.select("url", "pos", "capture_id", "comment_text")


def _headline_columns(forum: Forum) -> dict[str, Column]:
    page_title = F.replace("page_title", F.lit(forum.title_suffix), F.lit(""))
    titles = map(non_empty, ("linked_heading", "link_text", "any_heading", page_title))
    fallback_title = F.concat(
        F.lit("Topic "), F.coalesce(topic_id("url"), F.lit("None"))
    )
    hrefs = F.transform("headline_hrefs", or_empty)
    external_hrefs = F.filter(hrefs, lambda href: ~is_relative_topic_link(href))
    return {
        "topic_id": topic_id("url"),
        "news_title": F.coalesce(*titles, fallback_title),
        "external_url": or_empty(F.get(external_hrefs, 0)),
        "link_domain": or_empty("domain"),
        "news_desc": or_empty(F.coalesce("summary.link", "summary.whole")),
    }


def _info_columns() -> dict[str, Column]:
    return {
        "topic_info": F.concat_ws(
            DOMAIN_LABEL, or_empty("info.glued"), non_empty("domain")
        ),
        "author": or_empty("user"),
        # Use space-separated text so digits in a username like 'user42' don't merge into the age.
        "news_pub_date": find_relative_age("info.spaced"),
        "vote_count": F.coalesce(parse_int("votes"), F.lit(0)),
    }


def _fail_reason(required: Mapping[str, str]) -> Column:
    return first_violation(
        {NOT_LOADED: F.isnull("html")} | {name: F.isnull(name) for name in required}
    )


def _extract_and_validate(
    pages: DataFrame,
    required: Mapping[str, str],
    optional: dict[str, Field],
    columns: Mapping[str, Column],
) -> DataFrame:
    fields = {name: first(selector) for name, selector in required.items()} | optional
    reason = _fail_reason(required)
    validated_columns = {
        name: F.when(reason.isNull(), value) for name, value in columns.items()
    }
    return _extract_columns(pages, fields, {"fail_reason": reason} | validated_columns)


def _extract_columns(
    pages: DataFrame, fields: Mapping[str, Field], columns: dict[str, Column]
) -> DataFrame:
    return extract_fields(pages, fields).withColumns(columns).drop(*fields)
