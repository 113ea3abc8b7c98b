"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gleanhouse.functions.text import blind_key
from gleanhouse.operators import nearest
from gleanhouse.plans import store_reports, topic_trends, weather
from gleanhouse.plans.queue import apply_changes
from gleanhouse.schemas import TOPIC_MASTER
from tests.support.tables import create_df, collect_sorted_tuples


def test_regional_mix(spark):
    fact = create_df(
        spark, "addr1 cate3_nm", ("N", "tea"), ("N", "rice"), ("S", "tea"), ("S", "tea")
    )
    assert collect_sorted_tuples(store_reports.compute_regional_mix(fact)) == [
        ("N", "rice", 1, 0.5, 0.5 / 0.25),
        ("N", "tea", 1, 0.5, 0.5 / 0.75),
        ("S", "tea", 2, 1.0, 1.0 / 0.75),
    ]


def test_address_rollup(spark):
    rows = (
        ("N", "a", "x", "tea", 127),
        ("N", "a", "x", "rice", 0),
        ("N", "a", "y", "tea", 127),
    )
    fact = create_df(spark, "addr1 addr2 addr3 cate3_cd lon", *rows)
    assert collect_sorted_tuples(store_reports.build_address_rollup(fact)) == [
        (0, None, None, None, 3, 2, 2),
        (1, "N", None, None, 3, 2, 2),
        (2, "N", "a", None, 3, 2, 2),
        (3, "N", "a", "x", 2, 2, 1),
        (3, "N", "a", "y", 1, 1, 1),
    ]


def test_domain_ranking(spark):
    links = [
        "https://www.a.example/1",
        "http://A.example:80/2",
        "https://b.example",
        "/inside",
    ]
    rows = [
        (n, str(n), link, votes)
        for n, (link, votes) in enumerate(zip(links, (3, 4, 5, 9)))
    ]
    master = TOPIC_MASTER.conform(
        create_df(spark, "seq_no topic_id external_url vote_count", *rows)
    )
    ranking = topic_trends.rank_domains(master)
    assert collect_sorted_tuples(ranking, "place", "host", "topics", "votes") == [
        (1, "a.example", 2, 7),
        (2, "b.example", 1, 5),
    ]


def test_feed_gaps_within_a_day_and_across_midnight(spark):
    def make_timestamp(day, hour, minute):
        return datetime(2025, 8, day, hour, minute)

    timestamps = (
        make_timestamp(1, 23, 50),
        make_timestamp(1, 23, 51),
        make_timestamp(1, 23, 51),
        make_timestamp(1, 23, 58),
        make_timestamp(2, 0, 2),
    )
    rows = [(1, ts.isoformat(), ts.date()) for ts in timestamps]
    readings = create_df(spark, "station_id observed_at obs_day", *rows)
    readings = readings.withColumn(
        "observed_at", F.col("observed_at").cast("timestamp_ntz")
    )
    assert collect_sorted_tuples(weather.find_feed_gaps(readings)) == [
        (1, make_timestamp(1, 23, 52), make_timestamp(1, 23, 57), 6),
        (1, make_timestamp(1, 23, 59), make_timestamp(2, 0, 1), 3),
    ]


def test_finds_nearest_station_across_antimeridian(spark, monkeypatch):
    monkeypatch.setattr(nearest, "_SITES_PER_BLOCK", 2)
    sites = [
        (1, -179.0, 1.0),
        (2, 170.0, 1.0),
        (4, 10.0, 51.0),
        (3, 10.0, 51.0),
        (5, 0.0, 50.0),
    ]
    columns = "station_id lon lat observed_at temp_c rain"
    stations = create_df(spark, columns, *((*site, "", 0.0, 0.0) for site in sites))
    stores = [
        ("east", 179, 1),
        ("tie", 10, 50),
        ("nowhere", 0, 50),
        ("swapped", 37, 127),
    ]
    fact = create_df(
        spark,
        "smb_id lon lat",
        *((name, *map(Decimal, coords)) for name, *coords in stores)
    )
    actual = collect_sorted_tuples(
        store_reports.with_local_weather(fact, stations), "station_id", "distance_km"
    )
    one_degree_km = pytest.approx(111.195, abs=0.001)
    assert actual == [
        (None, None),
        (None, None),
        (1, pytest.approx(222.36, abs=0.01)),
        (3, one_degree_km),
    ]


def test_applies_latest_status_change(spark):
    queue = create_df(
        spark, "seq_no status error_msg update_dt", (1, "0", "old", 5), (2, "0", "", 5)
    )
    change_rows = [
        (1, "1", "ignored", 6, 3),
        (1, "5", "e" * 600, 7, 1),
        (1, "5", "e" * 600, 7, 1),
        (1, "9", "ignored", 7, 2),
        (1, "8", None, None, 9),
        (2, "9", None, 4, 1),
        (3, "9", None, 9, 1),
    ]
    changes = create_df(
        spark, "seq_no status error_msg changed_at change_no", *change_rows
    )
    assert collect_sorted_tuples(apply_changes(queue, changes)) == [
        (1, "9", "e" * 500, 7, 3)
    ]


def test_key_normalization_ignores_only_case_latin_accents_and_trailing_spaces(spark):
    expected_keys = {
        "A/É  ": "a/e",
        "a/é": "a/e",
        " a\t": " a\t",
        "Й%41#가": "й%41#가",
    }
    urls = create_df(spark, "url", *zip(expected_keys))
    assert dict(urls.select("url", blind_key("url")).collect()) == expected_keys
