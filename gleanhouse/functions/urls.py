"""Parse forum topic URLs and extract hosts from external links."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanhouse.functions.text import non_empty

# The URL path prefix that precedes a forum topic's id.
TOPIC_PATH = "topic?id="


def topic_id(url: Column | str) -> Column:
    """Extract the first numeric topic id from a URL as a string; null if there is none."""
    return non_empty(F.regexp_extract(url, rf"\Q{TOPIC_PATH}\E([0-9]+)", 1))


def is_topic_url(url: Column, base_url: str) -> Column:
    """Check whether a URL is an absolute topic URL under ``base_url`` (case-sensitive)."""
    return url.startswith(f"{base_url}/{TOPIC_PATH}")


def is_relative_topic_link(href: Column) -> Column:
    """Check whether a link is a relative topic URL."""
    return href.startswith(TOPIC_PATH) | href.startswith(f"/{TOPIC_PATH}")


def absolute_topic_url(href: Column, base_url: str) -> Column:
    """Resolve a link to one of this forum's topics to an absolute URL; null for other links."""
    resolved = F.concat(F.lit(f"{base_url}/"), F.ltrim(href, F.lit("/")))
    return F.when(is_relative_topic_link(href), resolved).when(
        is_topic_url(href, base_url), href
    )


def link_host(url: Column | str) -> Column:
    """Extract an HTTP(S) URL's lowercase host without port or leading 'www.'; otherwise null."""
    host = F.lower(F.regexp_extract(url, r"\A(?i:https?)://([^/?#:]*)", 1))
    return non_empty(F.regexp_replace(host, r"\Awww\.", ""))
