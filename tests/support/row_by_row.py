"""Row-by-row reference implementation of the crawl; each row sees the effects of earlier rows.

The library is set-based and decides once per URL, but must produce the same results. Each public
function is named after a query, takes ``Tables`` and mutates them as the job would.
"""

import unicodedata
from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from math import ceil
from operator import itemgetter
from statistics import fmean

from gleanhouse import schemas
from tests.support import page_rules as rules

NOW = datetime(2025, 9, 1)
CHANGING = (
    "news_title",
    "news_desc",
    "topic_info",
    "author",
    "vote_count",
    "news_pub_date",
)
NO_ARTICLE = dict.fromkeys(("news_title", "news_pub_date", "news_desc"))
_DEFAULTS = {
    "status": "0",
    "retry_count": 0,
    "vote_count": 0,
    "comment_count": 0,
    "view_count": 0,
}


def _filter_and_sort_captures(captures, **filters):
    distinct = {
        row["capture_id"]: row for row in captures if filters.items() <= row.items()
    }
    return sorted(distinct.values(), key=itemgetter("fetched_at", "capture_id"))


def _group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def _newest(tables):
    missing = {"html": None, "load_error": None}
    return defaultdict(
        lambda: missing,
        {row["url"]: row for row in _filter_and_sort_captures(tables.page_captures)},
    )


def _get_pending_rows(queue, source_type=None):
    rows = [
        row
        for row in queue
        if row["status"] == "0" and source_type in (None, row["source_type"])
    ]
    return sorted(rows, key=itemgetter("seq_no"))


def _first_row_by_key(master, key):
    return {
        row[key]: row for row in sorted(master, key=itemgetter("seq_no"), reverse=True)
    }


def _insert(tables, table, values):
    rows = getattr(tables, table.name)
    row = {name: values.get(name, _DEFAULTS.get(name)) for name in table.columns}
    row["seq_no"] = max((stored["seq_no"] for stored in rows), default=0) + 1
    rows.append(row)
    return row


def _extract_links(tables, kind, parse_items):
    return [
        {**capture, **item, "pos": pos}
        for capture in _filter_and_sort_captures(tables.list_captures, kind=kind)
        for pos, item in enumerate(parse_items(capture["html"]))
        if item["url"] is not None
    ]


def _deduplicate_links_per_page(links):
    return list(
        {(link["capture_id"], link["url"]): link for link in reversed(links)}.values()
    )


def page_field_extract(tables):
    return [{**page, **rules.parse_web_page(page["html"])} for page in tables.pages]


def news_list_links(tables):
    return _extract_links(tables, "news_list", rules.news_items)


def forum_list_rows(tables):
    return _extract_links(tables, "forum_list", rules.forum_items)


def latest_topic_links(tables):
    return _extract_links(tables, "latest", rules.latest_items)


def more_topic_links(tables):
    offsets = {}
    for capture in _filter_and_sort_captures(tables.list_captures, kind="latest"):
        offsets.setdefault(
            capture["sweep_id"], len(rules.latest_items(capture["html"]))
        )
    links = _extract_links(tables, "more", rules.more_items)
    return _deduplicate_links_per_page(
        [link for link in links if link["pos"] >= offsets.get(link["sweep_id"], 0)]
    )


def comment_feed_links(tables):
    return _deduplicate_links_per_page(
        _extract_links(tables, "comments", rules.feed_items)
    )


def news_article_fields(tables):
    captures = _filter_and_sort_captures(tables.page_captures, site="news")
    return [{**row, **rules.article(row["html"])} for row in captures]


def topic_thread_fields(tables):
    captures = _filter_and_sort_captures(tables.page_captures, site="forum")
    return [{**row, **rules.thread(row["html"])} for row in captures]


def _get_topic_pages(tables):
    return [
        row
        for row in _filter_and_sort_captures(tables.page_captures, site="forum")
        if row["html"] is not None
    ]


def topic_headline_fields(tables):
    return [
        {**row, **rules.parse_topic_metadata(row["url"], row["html"])}
        for row in _get_topic_pages(tables)
    ]


def topic_info_fields(tables):
    return topic_headline_fields(tables)


def thread_comment_rows(tables):
    return [
        {**capture, "pos": pos, "comment_text": text}
        for capture in {row["url"]: row for row in _get_topic_pages(tables)}.values()
        for pos, text in rules.parse_comments(capture["html"]).items()
    ]


def topic_vote_trend(tables):
    daily_votes = defaultdict(list)
    for row in _get_topic_pages(tables):
        topic_id = rules.topic_id(row["url"])
        votes = rules.parse_vote_count(row["html"])
        if topic_id is not None and votes is not None:
            daily_votes[topic_id, row["fetched_at"].date()].append(votes)
    result, previous_votes = [], {}
    for (topic_id, day), counts in daily_votes.items():
        gain = (
            counts[-1] - previous_votes[topic_id]
            if topic_id in previous_votes
            else None
        )
        previous_votes[topic_id] = counts[-1]
        result.append(
            dict(
                topic_id=topic_id,
                fetch_day=day,
                captures=len(counts),
                votes=counts[-1],
                gain=gain,
            )
        )
    return result


def selector_health_daily(tables):
    daily_reasons = defaultdict(Counter)
    for row in news_article_fields(tables) + topic_thread_fields(tables):
        daily_reasons[row["site"], row["fetched_at"].date()][row["fail_reason"]] += 1
    result = []
    for (site, day), reasons in daily_reasons.items():
        exact_pct = Decimal(100) * reasons[None] / reasons.total()
        pass_pct = exact_pct.quantize(Decimal("0.01"), ROUND_HALF_UP)
        missing = {
            f"no_{name}": reasons[name] for name in ("load", "title", "date", "body")
        }
        counts = dict(captures=reasons.total(), passed=reasons[None], **missing)
        result.append(
            dict(site=site, fetch_day=day, pass_text=f"{pass_pct}%", **counts)
        )
    return result


def _dedup_key(link):
    return link["url"], link.get("comment_cnt")


def _classify_sweep_links(links, known, limit):
    """Mark each link as fresh, skipped or ignored, and return the stop page by sweep ID."""
    seen = set()
    skip_counts = Counter()
    stop_pages = {}
    for link in links:
        sweep_id = link["sweep_id"]
        if sweep_id in stop_pages:
            link["outcome"] = "ignored"
        elif _dedup_key(link) in known or (sweep_id, _dedup_key(link)) in seen:
            link["outcome"] = "skipped"
            skip_counts[link["capture_id"]] += 1
            if skip_counts[link["capture_id"]] == limit:
                stop_pages[sweep_id] = link["page_no"]
        else:
            link["outcome"] = "fresh"
            seen.add((sweep_id, _dedup_key(link)))
    return stop_pages


def _enqueue(tables, table, source_type, links, known, limit, key):
    links = [dict(link, spelling=link["url"], url=key(link["url"])) for link in links]
    _classify_sweep_links(links, {(key(url), count) for url, count in known}, limit)
    enqueued = {}
    for link in links:
        if link["outcome"] == "fresh" and _dedup_key(link) not in enqueued:
            values = dict(link, source_type=source_type, create_dt=NOW)
            values["source_url"] = link.get("spelling", link["url"])
            enqueued[_dedup_key(link)] = {**link, **_insert(tables, table, values)}
    return list(enqueued.values())


def _known_news_keys(tables):
    return {
        (row["source_url"], None)
        for row in tables.news_queue
        if row["source_type"] == "0"
    }


def news_list_enqueue(tables, limit=30, key=str):
    links = news_list_links(tables)
    return _enqueue(
        tables, schemas.NEWS_QUEUE, "0", links, _known_news_keys(tables), limit, key
    )


def news_backfill_enqueue(tables):
    url_counts = Counter(link["url"] for link in news_list_links(tables))
    return [
        dict(row, sightings=url_counts[row["url"]])
        for row in news_list_enqueue(tables, None)
    ]


def news_sweep_counters(tables, limit=30):
    return _compute_sweep_counters(
        tables, "news_list", news_list_links(tables), _known_news_keys(tables), limit
    )


def forum_sweep_counters(tables):
    return _compute_sweep_counters(
        tables, "forum_list", forum_list_rows(tables), _pending_topic_keys(tables), 30
    )


def _compute_sweep_counters(tables, kind, links, known, limit):
    stop_pages = _classify_sweep_links(links, known, limit)
    outcomes = Counter((link["sweep_id"], link["outcome"]) for link in links)
    captures = _filter_and_sort_captures(tables.list_captures, kind=kind)
    result = []
    for sweep_id, pages in _group_by(captures, "sweep_id").items():
        counts = {
            name: outcomes[sweep_id, name] for name in ("fresh", "skipped", "ignored")
        }
        totals = dict(captures=len(pages), links=sum(counts.values()))
        result.append(
            dict(
                sweep_id=sweep_id,
                stop_page=stop_pages.get(sweep_id),
                **totals,
                **counts,
            )
        )
    return result


def _pending_topic_keys(tables):
    return {
        (row["source_url"], row["comment_cnt"])
        for row in _get_pending_rows(tables.topic_queue, "0")
    }


def forum_list_enqueue(tables, limit=30, key=str):
    links = forum_list_rows(tables)
    return _enqueue(
        tables, schemas.TOPIC_QUEUE, "0", links, _pending_topic_keys(tables), limit, key
    )


def forum_topic_discover(tables, key=str):
    links = (
        latest_topic_links(tables)
        + more_topic_links(tables)
        + comment_feed_links(tables)
    )
    links = [
        link for link in links if link["url"].startswith(f"{rules.BASE_URL}/topic?id=")
    ]
    links.sort(key=itemgetter("fetched_at", "capture_id", "pos"))
    known = {(row["source_url"], None) for row in tables.topic_queue}
    return _enqueue(tables, schemas.TOPIC_QUEUE, "1", links, known, None, key)


def crawl_enqueue_case_blind(tables):
    def normalize_url(url):
        char_pairs = (
            (unicodedata.normalize("NFD", char)[0], char) for char in url.rstrip(" ")
        )
        return "".join(
            base if base.isascii() else char for base, char in char_pairs
        ).lower()

    articles = news_list_enqueue(tables, key=normalize_url)
    topics = forum_list_enqueue(tables, key=normalize_url) + forum_topic_discover(
        tables, normalize_url
    )
    news_rows = [
        dict(row, queue_name="news_queue", comment_cnt=None) for row in articles
    ]
    return news_rows + [dict(row, queue_name="topic_queue") for row in topics]


def news_crawl_coverage(tables):
    first_listed = {
        link["url"]: link["fetched_at"] for link in reversed(news_list_links(tables))
    }
    queued = _group_by(
        (row for row in tables.news_queue if row["source_type"] == "0"), "source_url"
    )
    stored = _group_by(tables.news_master, "news_url")
    outcomes = defaultdict(Counter)
    delays = defaultdict(list)
    for url, listed_at in first_listed.items():
        is_waiting = any(row["status"] in ("0", "1", "2") for row in queued[url])
        flags = dict(
            stored=stored[url], waiting=is_waiting, lost=queued[url], never_queued=True
        )
        outcomes[listed_at.date()][next(filter(flags.get, flags))] += 1
        update_times = [row["news_update"] for row in stored[url] if row["news_update"]]
        if update_times and min(update_times) >= listed_at:
            delays[listed_at.date()].append(
                int((min(update_times) - listed_at).total_seconds())
            )
    return [
        {
            "listed_day": day,
            "listed": counts.total(),
            **{
                name: counts[name]
                for name in ("stored", "waiting", "lost", "never_queued")
            },
            "mean_delay": fmean(delays[day]) if delays[day] else None,
            "max_delay": max(delays[day], default=None),
        }
        for day, counts in outcomes.items()
    ]


def news_article_ingest(tables, batch=slice(None)):
    pages = _newest(tables)
    stored = {row["news_url"] for row in tables.news_master}
    result = []
    for row in _get_pending_rows(tables.news_queue, "0")[batch]:
        url = row["source_url"]
        inserted = {"seq_no": None, **NO_ARTICLE}
        article = rules.article(pages[url]["html"])
        status = "8" if url in stored else "5" if article["fail_reason"] else "9"
        if status == "9":
            stored.add(url)
            values = dict(article, news_url=url, publisher="", news_update=NOW)
            inserted = _insert(tables, schemas.NEWS_MASTER, values)
        row.update(status=status, update_dt=NOW)
        result.append(
            {
                **inserted,
                **row,
                "ready_seq_no": row["seq_no"],
                "master_seq_no": inserted["seq_no"],
            }
        )
    return result


def news_ingest_in_batches(tables):
    batch_size = ceil(len(_get_pending_rows(tables.news_queue, "0")) / 5)
    log = []
    while rows := news_article_ingest(tables, slice(batch_size)):
        statuses = Counter(row["status"] for row in rows)
        log.append(
            {
                "round_no": len(log) + 1,
                "first_seq_no": rows[0]["seq_no"],
                "last_seq_no": rows[-1]["seq_no"],
                "stored": statuses["9"],
                "duplicates": statuses["8"],
                "failed": statuses["5"],
                "pending_left": len(_get_pending_rows(tables.news_queue, "0")),
                "master_rows": len(tables.news_master),
            }
        )
    return log


def news_crawl_end_to_end(tables):
    news_list_enqueue(tables)
    news_article_ingest(tables)
    return tables.news_master


def thread_queue_outcomes(tables, batch=slice(None)):
    pages = _newest(tables)
    existing = _first_row_by_key(tables.topic_master, "news_url")
    stored, result = dict(existing), []
    for row in _get_pending_rows(tables.topic_queue, "0")[batch]:
        url = row["source_url"]
        thread = rules.thread(pages[url]["html"])
        fail_reason = thread["fail_reason"]
        route = "update" if url in stored else "insert"
        if not fail_reason and url in stored:
            stored[url].update(news_comments=thread["news_comments"], news_update=NOW)
        elif not fail_reason:
            values = dict(
                thread, news_url=url, full_contents=pages[url]["html"], news_update=NOW
            )
            stored[url] = _insert(tables, schemas.TOPIC_MASTER, values)
        row.update(status="5" if fail_reason else "9", update_dt=NOW)
        master_keys = {
            "target_seq_no": existing[url]["seq_no"] if url in existing else None,
            "master_seq_no": None if fail_reason else stored[url]["seq_no"],
        }
        result.append(dict(row, route=route, fail_reason=fail_reason, **master_keys))
    return result


def forum_thread_ingest(tables):
    thread_queue_outcomes(tables)
    return tables.topic_master


def queue_claim_fetch_finish(tables):
    """Ingest all unfinished queue rows and return their results and status transitions."""
    pages = _newest(tables)
    stored = {row["news_url"] for row in tables.news_master}
    result = []
    for name, job in ("news_queue", news_article_ingest), (
        "topic_queue",
        thread_queue_outcomes,
    ):
        initial_statuses = {}
        for row in getattr(tables, name):
            if row["source_type"] == "0" and row["status"] in ("0", "1", "2"):
                initial_statuses[row["seq_no"]], row["status"] = int(row["status"]), "0"
        for row in job(tables):
            url = row["source_url"]
            initial = initial_statuses[row["seq_no"]]
            error = row.get("error_msg")
            html = pages[url]["html"]
            load_error = pages[url]["load_error"]
            fetched = html is not None and not (name == "news_queue" and url in stored)
            path = [
                *"012"[initial : 3 if fetched or initial == 2 else 2],
                row["status"],
            ]
            if name == "topic_queue" and row["status"] == "5":
                fetch_error = "no page" if load_error is None else load_error[:500]
                error = fetch_error if html is None else row["fail_reason"]
            result.append(
                dict(row, queue_name=name, status_path=">".join(path), error_msg=error)
            )
    return result


def topic_archive_backfill(tables):
    used_ids = {row["topic_id"] for row in tables.topic_master}
    for row in sorted(tables.topic_master, key=itemgetter("seq_no")):
        row["reprocessed"] = (
            row["full_contents"] is not None and row["crawl_dt"] is None
        )
        if row["reprocessed"]:
            parsed = rules.parse_topic_metadata(
                row["news_url"] or "", row["full_contents"]
            )
            row.update({name: parsed[name] for name in CHANGING[2:]})
            if row["topic_id"] is None and parsed["topic_id"] not in used_ids:
                row["topic_id"] = parsed["topic_id"]
                used_ids.add(parsed["topic_id"])
    return tables.topic_master


def forum_thread_crawl_end_to_end(tables):
    forum_list_enqueue(tables)
    master_seq_nos = {
        row["seq_no"]: row["master_seq_no"] for row in thread_queue_outcomes(tables)
    }
    return [
        dict(row, master_seq_no=master_seq_nos.get(row["seq_no"]))
        for row in tables.topic_queue
    ]


def _upsert_topics(tables):
    pages = _newest(tables)
    stored = _first_row_by_key(tables.topic_master, "topic_id")
    processed = []
    for row in _get_pending_rows(tables.topic_queue):
        url = row["source_url"]
        topic = defaultdict(lambda: None)
        html = pages[url]["html"]
        error = pages[url]["load_error"]
        if html is None:
            row.update(
                status="5", error_msg="no page" if error is None else error[:500]
            )
        else:
            row["status"] = "9"
            parsed = dict(
                rules.parse_topic_metadata(url, html),
                ready_seq_no=row["seq_no"],
                news_url=url,
            )
            if parsed["topic_id"] is None or parsed["topic_id"] not in stored:
                stored[parsed["topic_id"]] = _insert(
                    tables, schemas.TOPIC_MASTER, parsed
                )
            topic = stored[parsed["topic_id"]]
            topic.update({name: parsed[name] for name in CHANGING}, crawl_dt=NOW)
        row["update_dt"] = NOW
        processed.append((row, topic))
    return processed


def topic_master_upsert(tables):
    _upsert_topics(tables)
    return tables.topic_master


def forum_topic_crawl(tables):
    discovered = {row["seq_no"] for row in forum_topic_discover(tables)}
    return [
        {
            **row,
            **{
                name: topic[name]
                for name in ("topic_id", "news_title", "author", "vote_count")
            },
            "ready_seq_no": row["seq_no"],
            "discovered": row["seq_no"] in discovered,
            "master_seq_no": topic["seq_no"],
        }
        for row, topic in _upsert_topics(tables)
    ]


def thread_retry_until_settled(tables):
    captures = _group_by(_filter_and_sort_captures(tables.page_captures), "url")
    result = []
    for row in tables.topic_queue:
        if (row["source_type"], row["status"]) != ("0", "5"):
            continue
        retry_state = dict(attempts=0, capture_id=None, fail_reason=None)
        pages = iter(captures[row["source_url"]])
        while row["status"] == "5" and row["retry_count"] < 3:
            page = next(pages, {"html": None})
            row["retry_count"] += 1
            retry_state["attempts"] += 1
            retry_state["fail_reason"] = rules.thread(page["html"])["fail_reason"]
            if retry_state["fail_reason"] is None:
                row["status"], retry_state["capture_id"] = "9", page["capture_id"]
        result.append({**row, **retry_state})
    return result


def _parse_valid_pages(captures, parse):
    return [
        page
        for row in captures
        if not (page := {**row, **parse(row["html"])})["fail_reason"]
    ]


def stream_news_ingest(tables):
    captures = _group_by(_filter_and_sort_captures(tables.page_captures), "url")
    stored = {row["news_url"] for row in tables.news_master}
    result = []
    for row in _get_pending_rows(tables.news_queue, "0"):
        url = row["source_url"]
        article = {"capture_id": None, **NO_ARTICLE}
        valid_pages = _parse_valid_pages(captures[url], rules.article)
        row["status"] = (
            "8"
            if url in stored
            else "9" if valid_pages else "5" if captures[url] else "0"
        )
        if row["status"] == "9":
            stored.add(url)
            article = dict(valid_pages[0], news_url=url, publisher="", news_update=NOW)
            _insert(tables, schemas.NEWS_MASTER, article)
        result.append({**article, **row, "ready_seq_no": row["seq_no"]})
    return result


def _is_later(stored, fetched_at):
    return stored is not None and stored > fetched_at


def stream_thread_ingest(tables):
    captures = _group_by(_filter_and_sort_captures(tables.page_captures), "url")
    stored = _first_row_by_key(tables.topic_master, "news_url")
    result = []
    for url, rows in _group_by(
        _get_pending_rows(tables.topic_queue, "0"), "source_url"
    ).items():
        valid_pages = _parse_valid_pages(captures[url], rules.thread)
        for row in rows:
            row["status"] = "9" if valid_pages else "5" if captures[url] else "0"
        if not valid_pages:
            continue
        first = dict(valid_pages[0], news_url=url, full_contents=valid_pages[0]["html"])
        last = valid_pages[-1]
        thread = stored.get(url) or _insert(tables, schemas.TOPIC_MASTER, first)
        if not _is_later(thread["news_update"], last["fetched_at"]):
            thread.update(
                news_comments=last["news_comments"], news_update=last["fetched_at"]
            )
        result.append(dict(thread, inserted=url not in stored))
    return result


def stream_topic_upsert(tables):
    stored = _first_row_by_key(tables.topic_master, "topic_id")
    for topic_id, pages in _group_by(topic_headline_fields(tables), "topic_id").items():
        if topic_id is None:
            continue
        first, last = dict(pages[0], news_url=pages[0]["url"]), pages[-1]
        topic = stored.get(topic_id) or _insert(tables, schemas.TOPIC_MASTER, first)
        if not _is_later(topic["crawl_dt"], last["fetched_at"]):
            topic.update(
                {name: last[name] for name in CHANGING}, crawl_dt=last["fetched_at"]
            )
    return [row for row in tables.topic_master if row["topic_id"] is not None]
