"""Test field extraction from malformed HTML. All markup here is synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gleanhouse.operators.extract import (
    GLUED_TEXT,
    HREF,
    OUTER_TEXT,
    PRESENT,
    SPACED_TEXT,
    attribute,
    every,
    extract_fields,
    first,
    of_parent,
    record,
)
from gleanhouse.operators.markup import ROOT, Page
from tests.support import dom

HTML_FRAGMENTS = [
    *("<div>", "<DIV class='b a'>", '<div id=x title="a > b">', "</div>", "</DIV >"),
    *(
        "<p>",
        "</p>",
        "<span class=a>",
        "</span>",
        "<span/>",
        "<br>",
        "<img src=/a/>",
        "</i>",
    ),
    *("<a href=/x/>", '<a HREF="?a=1&amp;b=2" href=second>', "<a>", "</a>"),
    *("<script>'<div>no</div>'</script>", "<STYLE>a>b{}</style>"),
    *("<!-- <p> -->", "<!DOCTYPE html>"),
    *(" ", "\n", "text", "말　", "&nbsp;", "&lt;b&gt;", "&#32;", " < ", " & "),
]


def read(field, html):
    return field.read(Page(html), ROOT)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_extraction_matches_standard_parser(html):
    for selector in ("div", "a", ".a", "div.a.b", "#x>p", "div>div>span"):
        actual = read(
            every(selector, record(outer=OUTER_TEXT, glued=GLUED_TEXT, href=HREF)), html
        )
        assert actual == [
            (e.outer(), e.glued(), e.href) for e in dom.parse(html).all(selector)
        ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.text(alphabet="<>/!-=\"'&#; a1\n"))
def test_extraction_does_not_raise_on_arbitrary_text(html):
    read(every("*", record(text=GLUED_TEXT, href=attribute("a"))), html)


def test_text_extraction_modes():
    text_fields = record(outer=OUTER_TEXT, glued=GLUED_TEXT, spaced=SPACED_TEXT)
    assert read(first("p", text_fields), "<p>a <b>b</b>c</p>") == (
        "a bc",
        "abc",
        "a  b c",
    )


@pytest.mark.parametrize(
    ("selector", "expected"),
    [
        ("ul a", ["1", "2"]),
        ("ul > li > a", ["1"]),
        ("ul>*>b a", ["2"]),
        ("a[href]", ["1", "2"]),
        ("a[href^='/x']", ["1"]),
        ('a[href$="/x"]', ["2"]),
        ("A[HREF*=x]", ["1", "2"]),
        ("a[rel~=next]", ["3"]),
        ("a[rel=next]", []),
    ],
)
def test_selectors(selector, expected):
    html = (
        "<ul><li><a href=/x1>1</a></li><li><b><a href=y/x>2</a></ul><a rel='up next'>3"
    )
    assert read(every(selector), html) == expected


@pytest.mark.parametrize(
    "selector", ["", "a, b", "a + b", "a:first-child", "> a", "a >", "a[x|=y]"]
)
def test_unsupported_selectors_are_rejected_at_definition_time(selector):
    with pytest.raises(ValueError, match="Unsupported selector"):
        first(selector)


def test_parent_extraction_with_match_limit():
    parents = every("a", of_parent(GLUED_TEXT), limit=2)
    assert read(parents, "<p>x<a>1</a></p><a>2</a><a>3") == ["x1", "x123"]


@pytest.mark.parametrize("end", ['<a href="/x>y', "<a", "</p", "<!-- y", "<script>y"])
def test_truncated_page_is_parsed_up_to_truncation(end):
    assert read(first("p"), f"<p>x{end}") == "x"


def test_query_parameters_are_not_decoded_as_entities():
    assert (
        read(first("a", HREF), "<a href='?a&section=1&copy=2&amp;b'>")
        == "?a&section=1&copy=2&b"
    )


@pytest.mark.parametrize("unit", ["<div>", "</b>", "<a x='", "<!--", "<", "&#1", "9"])
def test_extraction_terminates_on_pathological_pages(unit):
    assert read(first("p", PRESENT), "<p>&#" + unit * 200_000)
    assert read(first("p"), "<p>&#" + unit * 200_000) is not None


def test_schema_matches_fields_and_invalid_pages_are_isolated(spark):
    contents = F.array(F.lit(b"<a href=x>\xff</a>"), F.lit(b""), F.lit(None))
    pages_df = spark.range(1).select(
        F.posexplode(contents.cast("array<string>")).alias("id", "html")
    )
    fields = {"text": first("a"), "links": every("a", record(href=HREF))}
    result_df = extract_fields(pages_df, fields).drop("html")
    assert result_df.dtypes[1:] == [
        ("text", "string"),
        ("links", "array<struct<href:string>>"),
    ]
    assert result_df.orderBy("id").collect() == [
        (0, "�", [("x",)]),
        (1, None, []),
        (2, None, None),
    ]
