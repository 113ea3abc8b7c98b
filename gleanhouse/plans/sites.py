"""Crawl configuration for the news and forum sites, excluding HTML selectors."""

from typing import NamedTuple

# The values of page_captures.site.
NEWS, FORUM = "news", "forum"
# Sentinel for Section.last_page: the section has no page limit of its own.
UNBOUNDED = -1


class Forum(NamedTuple):
    """The forum's base URL (without a trailing slash) and page title suffix."""

    base_url: str = "https://forum.example"
    title_suffix: str = " - Forum"


class Section(NamedTuple):
    """A paginated list. Each page's URL is ``url_prefix`` followed by the page number."""

    name: str
    url_prefix: str
    last_page: int = UNBOUNDED


DEFAULT_FORUM = Forum()
DEFAULT_SECTIONS = (
    Section("all", "https://news.example/list?section=all&page="),
    Section("local", "https://news.example/list?section=local&page=", 3),
    Section("world", "https://news.example/list?section=world&page=", 5),
    Section("forum", "https://forum.example/?page="),
)
