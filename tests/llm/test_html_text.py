"""Tests for main text extraction. Sites are synthetic, with some intentionally malformed HTML."""

import random
import re
from functools import reduce

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gleanhouse.llm import html_text
from gleanhouse.llm.page_tokens import tokenize_page
from gleanhouse.llm.wrappers import Evidence, align, from_shape, to_regex
from tests.llm.corpus import make_df, random_words

PAGES_SCHEMA = "page_id long, url string, html string"
MARKUP_TOKENS = "<div> </div> <p> <h2> <ul> <li> </ul> x x x".split()
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>"
        "</header>{body}<div class='ad'>{noise}</div><section id=comments>{comments}</section>"
        "</article></main><aside>{noise}</aside><form>Search</form><footer>{noise}</footer>"
    ),
    "named": (
        "<form><div class='page with-sidebar'><div class=topMenu>{menu}</div>{notice}"
        "<div id='post-{number}'><h1>{title}</h1><div class=text>{body}</div></div>"
        "<div class=sidebar>{noise}</div><div class=comment-list>{comments}</div></div></form>"
    ),
    "anonymous": (
        "<div>{menu}</div>{notice}<div class=k1><h1>{title}</h1>{body}<div class=k2>Tell a friend."
        "</div></div><div class=k3>{comments}</div><div>{legal}</div>"
    ),
}
# Layouts that separate the headline from the body or embed boilerplate in the article.
HARD_LAYOUTS = {
    "subheading": "<div><h1>Site</h1>{menu}</div><div><h2>{title}</h2><div id=k>{body}</div></div>",
    "far": "<div id=k1><h1>{title}</h1></div><div id=k2><div id=k3>{body}</div><div>{menu}</div>",
    "boxed": "<header><h1>Site</h1></header><div id=post-header><h1>{title}</div><div>{body}</div>",
    "linked": "<div id=k1><h1><a href=/self>{title}</a></h1></div><div id=k2>{body}</div>",
    "announced": "<article><h1>{title}</h1>{body}<section><h2>Comments ({number})</h2>{comments}",
    "nested": "<article><h1>{title}</h1>{body}<div><article><p>{noise}</article></div></article>",
    "inline": (
        "<article><h1>{title}<span hidden><span>a</span>b</span></h1><ins class=ads>{noise}</ins>"
        "<span class=advert>never closed{body}</article>"
    ),
}


def generate_page(rng, layout, page_number):
    def random_sentence(length):
        return " ".join(random_words(rng, length))

    tags = ["p", *rng.choices(["p", "p", "p", "h2", "blockquote"], k=rng.randint(1, 9))]
    title = random_sentence(5)
    blocks = [random_sentence(rng.randint(15, 50)) for _ in tags]
    comments = (
        f"<div><h4>{random_sentence(1)}</h4><p>{random_sentence(20)}</div>"
        for _ in range(page_number % 5)
    )
    html = (LAYOUTS | HARD_LAYOUTS)[layout].format(
        number=page_number,
        title=title,
        body="".join(f"<{tag}>{text}</{tag}>" for tag, text in zip(tags, blocks)),
        menu="".join(
            f"<li><a href='/{word}'>{word}</a>" for word in random_words(rng, 6)
        ),
        notice="<div><p>This site keeps notes about you.</p></div>" * (page_number % 2),
        noise=random_sentence(30),
        comments="".join(comments),
        legal="All rights are reserved. " * 200,
    )
    return f"https://{layout}.example/{page_number}", html, "\n".join([title, *blocks])


def wrapper_of(html):
    shape, slots = tokenize_page(html)
    return from_shape(shape, [Evidence(1, 1, 0, 0, 0, 0, 0)] * len(slots))


def test_extracts_articles_across_layouts_including_unseen_pages(spark, monkeypatch):
    rng = random.Random(14)
    cases = [
        generate_page(rng, layout, page_number)
        for page_number in range(40)
        for layout in LAYOUTS
    ]
    pages = make_df(
        spark, [(n, url, html) for n, (url, html, _) in enumerate(cases)], PAGES_SCHEMA
    )
    expected = {n: text for n, (*_, text) in enumerate(cases)}
    assert (
        dict(html_text.extract_main_text(pages)[["page_id", "text"]].collect())
        == expected
    )

    monkeypatch.setattr(html_text, "MAX_BROADCAST_BYTES", 0)
    train_pages = pages.where("page_id < 30")
    wrappers = html_text.learn_wrappers(train_pages).collect()
    assert sorted(wrappers) == sorted(
        html_text.learn_wrappers(train_pages.repartition(5)).collect()
    )
    actual = html_text.extract_main_text(
        pages, make_df(spark, wrappers, "host string, wrapper string")
    )
    assert dict(actual[["page_id", "text"]].collect()) == expected


def test_keeps_detached_headlines_and_removes_embedded_comments_and_ads(spark):
    rng = random.Random(15)
    cases = [
        generate_page(rng, layout, n) for n in range(12) for layout in HARD_LAYOUTS
    ]
    pages = make_df(
        spark, [(n, url, html) for n, (url, html, _) in enumerate(cases)], PAGES_SCHEMA
    )
    actual = html_text.extract_main_text(pages)[["url", "text"]].collect()
    assert dict(actual) == {url: text for url, _, text in cases}


def test_extracts_articles_from_hosts_with_thousands_of_wrapper_terms(spark):
    rng = random.Random(16)

    def make_links(prefix, count):
        css_classes = (f"{prefix}x{n // 100}x{n % 100}" for n in range(count))
        return "".join(
            f"<div class={css_class}><a href=/>go</a></div>"
            for css_class in css_classes
        )

    cases = []
    for layout in ("anonymous", "far"):
        for n in range(60):
            url, html, text = generate_page(rng, layout, n)
            themed = html.replace("=k", f"=t{n // 4}k") + make_links(f"t{n // 4}", 100)
            variants = {"themed": themed, "unique": html + make_links(f"p{n}", 30)}
            if n < 6:
                variants |= {"small": html, "long": html + make_links("all", 1_100)}
            cases += [
                (url.replace("//", f"//{name}."), markup, text)
                for name, markup in variants.items()
            ]
    cases.append(("https://unique.far.example/empty", None, ""))
    pages = make_df(
        spark, [(n, url, html) for n, (url, html, _) in enumerate(cases)], PAGES_SCHEMA
    )
    expected = sorted((url, text) for url, _, text in cases)
    assert (
        sorted(html_text.extract_main_text(pages)[["url", "text"]].collect())
        == expected
    )

    wrappers = html_text.learn_wrappers(
        pages.where(~F.col("url").endswith("/5"))
    ).collect()
    actual = html_text.extract_main_text(
        pages, make_df(spark, wrappers, "host string, wrapper string")
    )
    assert sorted(actual[["url", "text"]].collect()) == expected


def test_edge_case_pages(spark):
    cases = {
        None: "",
        "<nav>only a menu</nav>": "",
        "just  text &amp;amp; 1 < 2": "just text &amp; 1 < 2",
        "<title>t</title><P title='>'>a<b>b</B>\n c<br>d&#233;<!-- <p>x --><p>e": "ab c\ndé\ne",
        "<script>'</p>'</script><p hidden>x</p><p>cut off <a href=": "cut off",
        "<div>" * 3_000 + "deep": "deep",
        "<article>"
        + "<p>one</p><h2>two</h2>" * 2_000: "\n".join(["one", "two"] * 2_000),
    }
    rows = [(n, f"//host{n}/" if n else None, html) for n, html in enumerate(cases)]
    pages = make_df(spark, rows * 3, PAGES_SCHEMA).withColumns(
        {"text": F.lit(0), "host": F.lit("kept")}
    )
    actual = html_text.extract_main_text(pages)
    assert actual.columns == ["page_id", "url", "host", "text"]
    assert sorted(actual[["page_id", "text"]].collect()) == sorted(
        [*enumerate(cases.values())] * 3
    )


def test_mismatches_become_optional_and_repeated_groups():
    entry = "<dt>term</dt><dd>meaning</dd>"
    pages = [f"<div class=note>n</div><dl>{entry}</dl>", f"<dl>{entry * 3}</dl>"]
    wrapper = reduce(align, map(wrapper_of, pages))
    assert to_regex(wrapper) == "(div.note (# )/ )?(dl ((dt (# )/ )?(dd (# )/ )?)*/ )+"


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(MARKUP_TOKENS), max_size=14), min_size=2, max_size=5
    )
)
def test_wrapper_matches_all_training_pages(token_lists):
    pages = ["".join(tokens) for tokens in token_lists]
    partial_wrappers = (
        reduce(align, map(wrapper_of, half)) for half in (pages[::2], pages[1::2])
    )
    pattern = to_regex(align(*partial_wrappers))
    for page in pages:
        shape, _ = tokenize_page(page)
        assert re.fullmatch(pattern, "".join(f"{token} " for token in shape.split()))
