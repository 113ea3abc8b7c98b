"""Test that sketch-based reports stay within their documented error bounds."""

import re
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from gleanhouse.operators.sketches import estimate_distinct_count, find_frequent_items
from gleanhouse.queries import audits
from gleanhouse.schemas import RAW_STORE_COLUMNS
from tests.support.tables import Tables, collect_sorted_tuples


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_distinct_urls_per_week_and_overall(spark, data_dir):
    urls = defaultdict(set)
    for row in Tables(data_dir).page_captures:
        day = row["fetched_at"].date()
        for week in (
            (day - timedelta(day.weekday()), None) if row["html"] is not None else ()
        ):
            urls[row["site"], week].add(row["url"])
    estimates = {
        (site, week): n
        for site, week, n in collect_sorted_tuples(
            audits.approx_weekly_distinct_urls(spark, data_dir)
        )
    }
    assert estimates == {
        group: approx_count(len(distinct)) for group, distinct in urls.items()
    }


def test_wait_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for name in ("news_queue", "topic_queue"):
        for row in getattr(Tables(data_dir), name):
            start, end = row["create_dt"], row["update_dt"]
            if row["status"] in ("5", "8", "9") and start and end and end >= start:
                groups[name, row["status"]].append((end - start).total_seconds())
    rows = audits.approx_queue_wait_quantiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        waits = groups[row.queue_name, row.status]
        assert (row.waits, row.max_wait) == (len(waits), max(waits))
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in waits
            assert sum(wait <= value for wait in waits) >= (quantile - 0.01) * len(
                waits
            )
            assert sum(wait < value for wait in waits) <= (quantile + 0.01) * len(waits)


def assert_frequent_items(result, counts):
    total = counts.total()
    estimates = {item: estimate for item, estimate, _ in result}
    assert {reported_total for _, _, reported_total in result} == {total}
    assert {item for item, n in counts.items() if n >= 0.005 * total} <= set(estimates)
    for item, estimate in estimates.items():
        assert counts[item] >= 0.004 * total
        assert abs(estimate - counts[item]) <= 0.001 * total


def test_frequent_terms(spark, data_dir):
    bodies = (row["news_desc"] or "" for row in Tables(data_dir).news_master)
    counts = Counter(
        term.lower() for body in bodies for term in re.findall(r"[^\W_]{2,}", body)
    )
    assert_frequent_items(
        audits.approx_frequent_terms(spark, data_dir).collect(), counts
    )


def test_sketches_meet_error_bounds_at_high_cardinality(spark):
    item_expr = "IF(id % 2 = 0, CAST(sqrt(id % 20000) AS INT), -id)"
    items_df = spark.range(400_000, numPartitions=5).selectExpr(
        f"string({item_expr}) AS item"
    )
    counts = Counter(items_df.toArrow()["item"].to_pylist())
    assert_frequent_items(
        find_frequent_items(items_df, "item", share=0.005, tolerance=0.001).collect(),
        counts,
    )
    assert items_df.agg(estimate_distinct_count("item")).first()[0] == approx_count(
        len(counts)
    )


def test_raw_column_profile(spark, data_dir):
    records, expected = Tables(data_dir).store_ods, []
    for name in sorted(RAW_STORE_COLUMNS):
        values = [value for row in records if (value := (row[name] or "").strip())]
        max_length = max(map(len, values), default=None)
        expected.append(
            (
                name,
                len(records) - len(values),
                max_length,
                approx_count(len(set(values))),
            )
        )
    assert collect_sorted_tuples(audits.approx_ods_profile(spark, data_dir)) == expected


def test_estimates_of_empty_tables(spark, empty_dir):
    assert collect_sorted_tuples(audits.approx_frequent_terms(spark, empty_dir)) == []
    profile = collect_sorted_tuples(audits.approx_ods_profile(spark, empty_dir))
    assert profile == [(name, 0, None, 0) for name in sorted(RAW_STORE_COLUMNS)]
