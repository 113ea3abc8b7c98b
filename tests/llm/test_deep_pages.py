"""Tests for deeply nested HTML, using synthetic pages with intentionally unclosed tags."""

from gleanhouse.llm.html_text import extract_main_text
from tests.llm.corpus import make_df

BOILERPLATE_HTML = (
    "<nav>Menu</nav><aside>More</aside><div class=advert>Buy</div>"
    "<div class=comments><p>First!</div><footer>Imprint</footer>"
)
ARTICLE_HTML = "<header><h1>Title</h1></header><p>The story.</p>"


def test_extracts_article_without_boilerplate_from_deeply_nested_pages(spark):
    pages = []
    for depth in (57, 58, 59, 60, 61, 70, 3_000):
        nested_divs = "<div>" * depth
        pages += [
            f"<article>{ARTICLE_HTML}{nested_divs}</article><p>Not the story.</p>{BOILERPLATE_HTML}",
            f"<article>{nested_divs}{ARTICLE_HTML}{BOILERPLATE_HTML}</article>",
            f"{nested_divs}<form><div class=with-sidebar><article>{ARTICLE_HTML}<div class=sidebar>Links</div>",
        ]
    rows = [(n, f"//host{n}/", html) for n, html in enumerate(pages)]
    actual = extract_main_text(
        make_df(spark, rows, "page_id long, url string, html string")
    )
    assert [row.text for row in actual.collect()] == ["Title\nThe story."] * len(pages)
