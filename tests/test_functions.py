"""Edge case tests for the column functions."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gleanhouse.functions import numbers, text, times, urls
from gleanhouse.plans.list_pages import comment_count

BASE_URL = "https://forum.example"
# This time falls in a daylight saving gap in the session time zone.
DST_GAP_TIME = "2025-03-09 02:30:05"

CASES = {
    text.strip_text: {"\t　 a b\xa0\n": "a b", " ": "", None: None},
    text.preview: {"hi": "hi...", "": "...", "🙂" * 51: "🙂" * 50 + "...", None: ""},
    text.loose_key: {" A/É  ": " a/É", "A\t": "a\t"},
    text.terms: {"R2-D2, a 가나 ÉÉ_x": ["r2", "d2", "가나", "éé"], "𝒜": [], None: []},
    text.split_digest: {
        "- a\n- \n- a\n": ["a", "", "a"],
        "before\n- b\nc - d\n-e": ["b\nc - d\n-e"],
        "- ": [""],
        "": [],
    },
    numbers.parse_int: {
        "+17": 17,
        "-2147483648": -(2**31),
        "0" * 30 + "7": 7,
        **dict.fromkeys(
            ["2147483648", "1,234", "3.0", " 7", "7\n", "２", "-", "", None]
        ),
    },
    numbers.parse_coordinate: {
        "127": Decimal(127),
        "-0.0000000000005": Decimal("-1e-12"),
        "999." + "9" * 60: Decimal(1000),
        **dict.fromkeys(["1270", "+1", "1.", ".5", "1e2", ""]),
    },
    times.parse_year_month: {
        "201803": date(2018, 3, 1),
        **dict.fromkeys(
            ["201813", "201800", "000001", "20183", "2018-03", "201803\n", ""]
        ),
    },
    times.leading_date: {
        "2025-08-11-": date(2025, 8, 11),
        "2025-02-30": None,
        "2025-8-1": None,
    },
    times.clean_pub_date: {
        "2025.08.11. 오후 3:05": "2025-08-11오후 3:05",
        "2025.08.11.": "2025-08-11-",
    },
    times.parse_pub_time: {
        "2025-08-11오전 12:05": datetime(2025, 8, 11, 0, 5),
        "2025-08-11오후 12:05": datetime(2025, 8, 11, 12, 5),
        "2025-08-11오후 03:05": datetime(2025, 8, 11, 15, 5),
        **dict.fromkeys(
            ["2025-08-11오후 13:05", "2025-08-11오전 0:05", "2025-02-30오전 1:00"]
        ),
    },
    times.find_relative_age: {
        "by kim 3시간전 5분전": "3시간전",
        "2달전": "",
        "3시간 전": "",
        None: "",
    },
    times.parse_relative_age: {
        "5분전": timedelta(minutes=5),
        "99999일전": timedelta(days=99999),
        **dict.fromkeys(["100000일전", " 5분전", "2달전", None]),
    },
    urls.topic_id: {
        "/topic?id=042#cid9": "042",
        "topic?id=&topic?id=5": "5",
        "Topic?id=1": None,
    },
    urls.link_host: {
        "HTTP://WWW.Out.example:80/x": "out.example",
        "https://www.www.a?q": "www.a",
        **dict.fromkeys(["https://www.", "ftp://a", " http://a"]),
    },
    comment_count: {
        "댓글 12개": 12,
        "댓글과 토론": 0,
        "댓글 1,204개": 0,
        "댓글 -1개": 0,
        None: 0,
    },
}


def evaluate(spark, function, values):
    df = spark.range(1).select(
        F.explode(F.lit(list(values)).cast("array<string>")).alias("given")
    )
    return dict(df.select("given", function(F.col("given"))).collect())


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_functions(spark, function):
    assert evaluate(spark, function, CASES[function]) == CASES[function]


def test_absolute_topic_url_resolves_only_same_site_topic_links(spark):
    topic_url = f"{BASE_URL}/topic?id=7"
    cases = dict.fromkeys(["topic?id=7", "/topic?id=7", topic_url], topic_url)
    cases |= dict.fromkeys(
        ["//topic?id=7", "/Topic?id=7", "https://other.example/topic?id=7"]
    )
    assert (
        evaluate(spark, lambda href: urls.absolute_topic_url(href, BASE_URL), cases)
        == cases
    )


def test_digest_keeps_empty_comments_and_skips_nulls(spark):
    digests = (
        text.format_comment_digest(F.lit(c).cast("array<string>"))
        for c in (["a", None, ""], None)
    )
    assert tuple(spark.range(1).select(*digests).first()) == ("- a\n- \n", "")


def test_percentages_round_half_up_to_two_decimal_places(spark):
    cases = {
        (2, 3): "66.67%",
        (1, 2): "50.00%",
        (201, 20000): "1.01%",
        (0, 5): "0.00%",
        (0, 0): None,
    }
    labels = (
        numbers.format_percent(numbers.percentage(*map(F.lit, pair))) for pair in cases
    )
    assert list(spark.range(1).select(*labels).first()) == list(cases.values())


def test_format_thousands_is_exact_beyond_double_precision(spark):
    formatted = (
        spark.range(1).select(numbers.format_thousands(F.lit(-(2**62) - 1))).first()[0]
    )
    assert formatted == f"{-(2**62) - 1:,}"


def test_ntz_timestamps_ignore_session_time_zone(spark):
    timestamp = times.timestamp_ntz_literal(datetime.fromisoformat(DST_GAP_TIME))
    midnight = times.timestamp_ntz_literal(datetime(2025, 3, 9))
    result_df = spark.range(1).select(
        times.format_audit_timestamp(timestamp),
        times.hour_start(timestamp),
        times.week_start(timestamp),
        times.seconds_between(midnight, timestamp),
    )
    assert tuple(result_df.first()) == (
        DST_GAP_TIME,
        datetime(2025, 3, 9, 2),
        date(2025, 3, 3),
        9005,
    )
