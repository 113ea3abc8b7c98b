"""Pure Python reference implementation of the per-page extraction rules."""

import re

from tests.support.dom import parse

BASE_URL = "https://forum.example"


def parse_int32(text, pattern="[+-]?[0-9]+"):
    return (
        int(text)
        if re.fullmatch(pattern, text) and -(2**31) <= int(text) < 2**31
        else None
    )


def topic_id(url):
    match = re.search(r"topic\?id=([0-9]+)", url)
    return match and match[1]


def parse_web_page(html):
    if html is None:
        return dict.fromkeys(("title", "headline", "body_text", "ad_text", "nav_links"))
    page = parse(html)
    title, headline, body, ad = map(
        page.one, ("title", "article>h1", "article", "div.ad")
    )
    return {
        "title": title.outer() if title else None,
        "headline": headline.outer() if headline else None,
        "body_text": body.outer() if body else None,
        "ad_text": ad.glued() if ad else None,
        "nav_links": [a.href for a in page.all("nav>ul>li>a") if a.href is not None],
    }


def news_items(html):
    listing = parse(html).one(
        "#main_content>div.list_body.newsflash_body>ul.type06_headline"
    )
    return [{"url": item.one("a").href} for item in listing.all("li")]


def forum_items(html):
    items = []
    for row in parse(html).one("article>div").all("div.topic_row"):
        href = row.one("div.topicdesc>a").href
        label = row.one("div.topicinfo>a.u").outer()
        digits = label.replace("댓글 ", "").replace("개", "").strip()
        count = parse_int32(digits, "[0-9]+") if label.startswith("댓글 ") else 0
        items.append(
            {
                "url": None if href is None else f"{BASE_URL}/{href}",
                "comment_cnt": count or 0,
            }
        )
    return items


def latest_items(html):
    page = parse(html)
    topic_links = [a for a in page.all("a") if (a.href or "").startswith("topic?id=")]
    return [
        _parse_topic_item(node.parent)
        for node in page.all("div.topictitle") or topic_links[:20]
    ]


def more_items(html):
    blocks = parse(html).one("body>main>article").all("div>div")
    return [_parse_topic_item(block) for block in blocks if block.one("div.topictitle")]


def _parse_topic_item(item):
    for link in item.all("a"):
        href = link.href or ""
        if "topic?id=" in href and "go=comments" not in href:
            base_by_prefix = {
                "/topic?id=": BASE_URL,
                "topic?id=": f"{BASE_URL}/",
                f"{BASE_URL}/topic?id=": "",
            }
            urls = (
                base + href
                for prefix, base in base_by_prefix.items()
                if href.startswith(prefix)
            )
            return {"url": next(urls, None), "title": link.glued()}
    return {"url": None}


def feed_items(html):
    items = []
    for comment in parse(html).all("div"):
        if not comment.attributes.get("id", "").startswith("cid"):
            continue
        links, body = comment.one("div.commentinfo").all("a"), comment.one(
            "div.comment"
        )
        url = next((a.href for a in links if "/topic?id=" in (a.href or "")), None)
        items.append(
            {
                "url": BASE_URL + url if url and url.startswith("/") else url,
                "time_text": links[1].glued() if len(links) > 1 else "",
                "preview": body.glued()[:50] + "..." if body else "",
            }
        )
    return items


def _get_fail_reason(html, **required):
    if html is None:
        return "load"
    return next((name for name, element in required.items() if not element), None)


def article(html):
    page = parse(html)
    title, body = page.one("#title_area>span"), page.one("#dic_area")
    date = page.one("div.media_end_head_info_datestamp>div>span")
    fields = {
        "news_title": title.outer(),
        "news_pub_date": date.outer().replace(". ", "").replace(".", "-"),
        "news_desc": body.outer(),
    }
    reason = _get_fail_reason(html, title=title, date=date, body=body)
    return {"fail_reason": reason, **(dict.fromkeys(fields) if reason else fields)}


def parse_comments(html):
    rows = parse(html).one("#comment_thread").all("div.comment_row")
    spans = enumerate(row.one("div.commentTD>span") for row in rows)
    return {pos: span.outer() for pos, span in spans if span}


def thread(html):
    page = parse(html)
    title, body = page.one("div.topictitle.link>a>h1"), page.one("#topic_contents")
    fields = {
        "news_title": title.outer(),
        "news_desc": body.outer(),
        "external_url": page.one("div.topictitle.link>a").href,
        "news_comments": "".join(
            f"- {text}\n" for text in parse_comments(html).values()
        ),
    }
    reason = _get_fail_reason(html, title=title, body=body)
    return {"fail_reason": reason, **(dict.fromkeys(fields) if reason else fields)}


def parse_vote_count(html):
    return parse_int32(parse(html).one("div.votenum").glued())


def parse_topic_metadata(url, html):
    page = parse(html)
    heading, summary, info = map(
        page.one, ("div.topictitle", "div.topicdesc", "div.topicinfo")
    )
    titles = [page.one(selector).glued() for selector in ("#tr1>h1", "#tr1", "h1")]
    titles += [
        page.one("title").glued().replace(" - Forum", ""),
        f"Topic {topic_id(url)}",
    ]
    hrefs = (a.href or "" for a in heading.all("a"))
    external_urls = (
        href for href in hrefs if not href.startswith(("topic?id=", "/topic?id="))
    )
    users = (a.glued() for a in info.all("a") if "/user?id=" in (a.href or ""))
    domain = heading.one("span").glued()
    age_match = re.search("[0-9]+(분전|시간전|일전)", " ".join(info.texts()))
    return {
        "topic_id": topic_id(url),
        "news_title": next(filter(None, titles)),
        "external_url": next(external_urls, ""),
        "link_domain": domain,
        "news_desc": (summary.one("a.c99") or summary).glued(),
        "topic_info": info.glued() + (domain and f" | 도메인: {domain}"),
        "author": next(users, ""),
        "news_pub_date": age_match[0] if age_match else "",
        "vote_count": parse_vote_count(html) or 0,
    }
