"""Extract links from captured list pages.

The ``*_pages`` functions return one row per capture with ``links``, an array of structs whose
first fields are ``pos`` and ``url``. ``pos`` is the item's zero-based index on the page; items
without a valid link leave gaps. ``explode_links`` flattens the result to one row per link.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanhouse.functions.numbers import parse_int
from gleanhouse.functions.text import or_empty, preview, strip_text
from gleanhouse.functions.urls import TOPIC_PATH, absolute_topic_url
from gleanhouse.operators.dedup import first_per_key
from gleanhouse.operators.extract import (
    GLUED_TEXT,
    HREF,
    PRESENT,
    Field,
    every,
    extract_fields,
    first,
    of_parent,
    record,
)
from gleanhouse.operators.joins import skew_safe_join
from gleanhouse.plans.captures import CAPTURE_ORDER, extract_per_capture
from gleanhouse.plans.sites import DEFAULT_FORUM, Forum

LINK_ORDER = (*CAPTURE_ORDER, "pos")
PAGE_COLUMNS = ("capture_id", "sweep_id", "page_no", "fetched_at")

# Prefix and suffix around the count in a list item's comment label, e.g. '댓글 3개'.
COMMENTS_WORD, COUNTER_WORD = "댓글 ", "개"
# Query parameter that identifies a link to a topic's comments rather than to the topic.
COMMENTS_PARAMETER = "go=comments"
# Number of topics on a latest-topics page without headline blocks; later links aren't list items.
BARE_LAYOUT_ITEMS = 20

# Extraction rules for list items on both sites.
_LINK = record(href=HREF, text=GLUED_TEXT)
_TOPIC_LINKS = every(f'a[href*="{TOPIC_PATH}"]', _LINK)
_NEWS_ITEMS = first(
    "#main_content>div.list_body.newsflash_body>ul.type06_headline",
    every("li", first("a", HREF)),
)
_FORUM_ITEM = record(
    href=first("div.topicdesc>a", HREF), label=first("div.topicinfo>a.u")
)
_FORUM_ITEMS = first("article>div", every("div.topic_row", _FORUM_ITEM))
_LATEST_ITEMS = record(
    titled=every("div.topictitle", of_parent(_TOPIC_LINKS)),
    bare=every(
        f'a[href^="{TOPIC_PATH}"]', of_parent(_TOPIC_LINKS), limit=BARE_LAYOUT_ITEMS
    ),
)
_MORE_BLOCK = record(titled=first("div.topictitle", PRESENT), links=_TOPIC_LINKS)
_MORE_ITEMS = first("body>main>article", every("div>div", _MORE_BLOCK))
_FEED_ITEM = record(
    links=first("div.commentinfo", every("a", _LINK)),
    text=first("div.comment", GLUED_TEXT),
)
_FEED_ITEMS = every("div[id^=cid]", _FEED_ITEM)


def explode_links(pages: DataFrame) -> DataFrame:
    """Return one row per link, with its capture ID, sweep ID, page number and fetch time."""
    return pages.select(*PAGE_COLUMNS, F.inline("links"))


def news_list_pages(captures: DataFrame) -> DataFrame:
    """Parse news list pages, extracting each headline item's first link without normalizing it."""
    return _parse_list_pages(
        captures, "news_list", _NEWS_ITEMS, lambda href: {"url": href}
    )


def forum_list_pages(captures: DataFrame, forum: Forum = DEFAULT_FORUM) -> DataFrame:
    """Parse paginated forum lists, extracting each topic's URL and ``comment_cnt``."""

    def build_link_columns(item: Column) -> dict[str, Column]:
        return {
            "url": F.concat(F.lit(f"{forum.base_url}/"), item["href"]),
            "comment_cnt": comment_count(item["label"]),
        }

    return _parse_list_pages(captures, "forum_list", _FORUM_ITEMS, build_link_columns)


def parse_latest_topic_pages(
    captures: DataFrame, forum: Forum = DEFAULT_FORUM
) -> DataFrame:
    """Parse latest-topics pages in either layout, extracting each topic's URL and ``title``."""

    def select_by_layout(extracted: Column) -> Column:
        return F.when(
            F.array_size(extracted["titled"]) > 0, extracted["titled"]
        ).otherwise(extracted["bare"])

    return _parse_list_pages(
        captures,
        "latest",
        _LATEST_ITEMS,
        partial(_topic_link_columns, forum),
        select_by_layout,
    )


def extract_load_more_links(
    captures: DataFrame, latest_pages: DataFrame, forum: Forum = DEFAULT_FORUM
) -> DataFrame:
    """Return the links added by "load more", deduplicated by capture and URL.

    A "load more" page starts by repeating the items of its sweep's first page in ``latest_pages``
    (the output of ``parse_latest_topic_pages``), so those positions are skipped.
    """

    def select_topic_links(blocks: Column) -> Column:
        return F.filter(blocks, lambda block: block["titled"])["links"]

    pages = _parse_list_pages(
        captures,
        "more",
        _MORE_ITEMS,
        partial(_topic_link_columns, forum),
        select_topic_links,
    )
    first_page_counts = latest_pages.groupBy("sweep_id").agg(
        F.min_by("item_count", F.struct(*CAPTURE_ORDER)).alias("seen")
    )
    links = skew_safe_join(explode_links(pages), first_page_counts, ["sweep_id"])
    new_links = links.where(F.col("pos") >= F.coalesce("seen", F.lit(0))).drop("seen")
    return first_per_key(new_links, ["capture_id", "url"], ["pos"])


def extract_comment_feed_links(
    captures: DataFrame, forum: Forum = DEFAULT_FORUM
) -> DataFrame:
    """Return each feed page's topics, with their first comment's ``time_text`` and ``preview``."""

    def build_link_columns(comment: Column) -> dict[str, Column]:
        hrefs = comment["links"]["href"]
        href = F.get(F.filter(hrefs, lambda url: url.contains(f"/{TOPIC_PATH}")), 0)
        host = F.when(href.startswith("/"), forum.base_url).otherwise("")
        return {
            "url": F.concat(host, href),
            "time_text": or_empty(F.get(comment["links"], 1)["text"]),
            "preview": preview(comment["text"]),
        }

    pages = _parse_list_pages(captures, "comments", _FEED_ITEMS, build_link_columns)
    return first_per_key(explode_links(pages), ["capture_id", "url"], ["pos"])


def comment_count(label: Column) -> Column:
    """Parse the count from a comment label, returning 0 for null or unrecognized text."""
    count_text = strip_text(
        F.regexp_replace(label, f"{COMMENTS_WORD}|{COUNTER_WORD}", "")
    )
    count = F.when(label.startswith(COMMENTS_WORD), parse_int(count_text, signed=False))
    return F.coalesce(count, F.lit(0))


def _topic_link_columns(forum: Forum, links: Column) -> dict[str, Column]:
    topic_link = F.get(
        F.filter(links, lambda link: ~link["href"].contains(COMMENTS_PARAMETER)), 0
    )
    return {
        "url": absolute_topic_url(topic_link["href"], forum.base_url),
        "title": topic_link["text"],
    }


def _parse_list_pages(
    captures: DataFrame,
    kind: str,
    field: Field,
    build_link_columns: Callable[[Column], Mapping[str, Column]],
    select_items: Callable[[Column], Column] = lambda extracted: extracted,
) -> DataFrame:
    """Extract ``field`` from pages of one kind, select its items and map each to a link struct."""

    def to_link_struct(item: Column, pos: Column) -> Column:
        values = (value.alias(name) for name, value in build_link_columns(item).items())
        return F.struct(pos.alias("pos"), *values)

    def parse_pages(pages: DataFrame) -> DataFrame:
        items = select_items(F.col("found"))
        links = F.filter(
            F.transform(items, to_link_struct), lambda link: link["url"].isNotNull()
        )
        return extract_fields(pages, {"found": field}).select(
            *PAGE_COLUMNS,
            F.coalesce(F.array_size(items), F.lit(0)).alias("item_count"),
            F.coalesce(links, F.array()).alias("links"),
        )

    return extract_per_capture(
        captures.where(F.col("kind") == kind).select(*PAGE_COLUMNS, "html"), parse_pages
    )
