"""Tests that evaluate the models on held-out rows or on synthetic data with known structure."""

import re
from collections import Counter, defaultdict
from datetime import date
from random import Random
from statistics import mean

import numpy as np
import pytest

from gleanhouse.jobs import sentiment as jobs
from gleanhouse.models import sentiment, themes
from gleanhouse.models.districts import cluster_districts
from gleanhouse.models.forecast import forecast_year
from gleanhouse.queries import studies
from gleanhouse.queries.stores import STORE_FACT_BUILD_SQL
from gleanhouse.schemas import TOPIC_MOOD
from gleanhouse.sources.store import TableStore
from tests.support.tables import (
    Tables,
    assert_same_rows,
    collect_dicts,
    create_df,
    run_sql,
    collect_sorted_tuples,
    write_inputs,
)


def test_sentiment_is_accurate_on_held_out_comments_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    store = TableStore(spark, str(tmp_path), sample_dir)
    scored_df, counts = jobs.train_model(store)
    rows = collect_dicts(scored_df)
    held_out = [
        row for row in Tables(sample_dir).comment_labels if row["comment_id"] % 5 == 0
    ]
    assert_same_rows(scored_df.drop("score", "predicted"), held_out)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    accuracy = mean(
        row["predicted"] == row["sentiment"]
        for row in rows
        if row["sentiment"] is not None
    )
    assert counts["accuracy"] == pytest.approx(accuracy) and accuracy >= 0.85

    text = next(
        row["comment_text"]
        for row in rows
        if re.search("[a-z]", row["comment_text"] or "")
    )
    variants_df = create_df(
        spark, "comment_text", (text,), (f"\t{text.upper()} ",), ("",), (None,)
    )
    scores = dict(
        collect_sorted_tuples(
            sentiment.score(jobs.load_saved_model(store.reopen()), variants_df),
            "comment_text",
            "score",
        )
    )
    assert (
        scores[text] == scores[f"\t{text.upper()} "] in {row["score"] for row in rows}
    )
    assert scores[""] == scores[None]


def test_held_out_labels_do_not_leak_into_training(spark, awkward_dir, tmp_path):
    labels = Tables(awkward_dir).comment_labels
    altered_labels = [
        dict(row, sentiment=1) if row["comment_id"] % 5 == 0 else row for row in labels
    ]
    scored_df = studies.comment_sentiment_model(
        spark, write_inputs(tmp_path, comment_labels=altered_labels)
    )
    assert_same_rows(
        scored_df.drop("sentiment"),
        collect_dicts(studies.comment_sentiment_model(spark, awkward_dir)),
    )


def test_every_stored_comment_is_scored(spark, data_dir, tmp_path):
    store = TableStore(spark, str(tmp_path), data_dir)
    tables = Tables(data_dir)
    scored_df = jobs.score_comments(store).rows
    expected_comments = [
        {"seq_no": row["seq_no"], "pos": pos, "comment_text": text.strip()}
        for row in tables.topic_master
        for pos, text in enumerate(f"\n{row['news_comments']}".split("\n- ")[1:])
    ]
    assert_same_rows(scored_df.drop("score", "predicted"), expected_comments)

    predictions_by_topic = defaultdict(list)
    predictions_by_text = defaultdict(list)
    for row in collect_dicts(scored_df):
        predictions_by_topic[row["seq_no"]].append(row["predicted"])
        predictions_by_text[row["comment_text"]].append(row["predicted"])
    expected_topic_sentiment = [
        dict(
            row,
            comments=len(predictions := predictions_by_topic[row["seq_no"]]),
            positive_share=mean(predictions) if predictions else None,
        )
        for row in tables.topic_master
    ]
    assert_same_rows(store.read(TOPIC_MOOD), expected_topic_sentiment)
    labels = [row for row in tables.comment_labels if row["sentiment"] in (0, 1)]
    if len(labels) >= 500:
        matches = [
            p == row["sentiment"]
            for row in labels
            for p in predictions_by_text[row["comment_text"]]
        ]
        assert mean(matches) >= 0.85


def test_forecast_beats_mean_baseline_on_held_out_year(spark, sample_dir):
    totals = defaultdict(Counter)
    for row in Tables(sample_dir).subway_rides:
        if None not in row.values():
            totals[row["t_type"]][row["t_date"]] += row["t_count"]
    history = {
        line: [n for day, n in months.items() if day.year < 2019]
        for line, months in totals.items()
    }
    rows = studies.subway_ridership_forecast(spark, sample_dir).collect()
    eligible_lines = [line for line, series in history.items() if len(series) >= 24]
    assert Counter(row.t_type for row in rows) == dict.fromkeys(eligible_lines, 12)
    assert all(row.actual == totals[row.t_type].get(row.month_start) for row in rows)
    observed_rows = [row for row in rows if row.actual is not None]
    baseline_error = sum(
        abs(mean(history[row.t_type]) - row.actual) for row in observed_rows
    )
    assert (
        sum(abs(row.forecast - row.actual) for row in observed_rows)
        <= 0.5 * baseline_error
    )


def test_forecast_fits_trend_and_seasonality_despite_outlier_without_leakage(spark):
    def simulate_ridership(n):
        return 1000 + 10 * n + 50 * (n % 12 == 6)

    months = [(n, date(2015 + n // 12, n % 12 + 1, 1)) for n in range(60)]
    rides = [
        ("up", day, 0 if n == 20 or n >= 48 else simulate_ridership(n))
        for n, day in months
        if n != 3
    ]
    rides += [("down", day, 480 - 10 * n) for n, day in months[:48] if n % 12]
    rides += [("young", day, 5) for _, day in months[25:]]
    forecast_df = forecast_year(create_df(spark, "t_type t_date t_count", *rides), 2019)
    expected = [
        dict(t_type="up", month_start=day, actual=0, forecast=simulate_ridership(n))
        for n, day in months[48:]
    ]
    expected += [
        dict(t_type="down", month_start=day, actual=None, forecast=0)
        for _, day in months[48:]
    ]
    assert_same_rows(forecast_df, expected)


def test_districts_are_assigned_to_nearest_centroid(spark, sample_dir):
    districts = defaultdict(Counter)
    for row in run_sql(sample_dir, STORE_FACT_BUILD_SQL):
        districts[row["addr1"], row["addr2"], row["addr3"]][row["cate3_nm"]] += 1
    rows = studies.district_profile_clusters(spark, sample_dir).collect()
    assert {row[:3]: row.store_count for row in rows} == {
        address: counts.total()
        for address, counts in districts.items()
        if counts.total() >= 10
    }
    categories = set().union(*districts.values())
    profiles = np.array(
        [
            [districts[row[:3]][name] / row.store_count for name in categories]
            for row in rows
        ]
    )
    cluster_labels = np.array([row.cluster_no for row in rows])
    assert set(cluster_labels) == set(range(6))
    centroids = np.array(
        [profiles[cluster_labels == label].mean(axis=0) for label in range(6)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), cluster_labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances.tolist())
    assert (distances.argmin(axis=1) == cluster_labels).all()
    assert (
        assigned_distances.sum()
        <= 0.85 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark):
    stores = {"a": "xy", "b": "xxyy", "c": "x"}
    rows = [
        ("p", "q", district, category)
        for district in stores
        for category in stores[district]
    ]
    clusters_df = cluster_districts(
        create_df(spark, "addr1 addr2 addr3 cate3_nm", *rows), min_stores=1
    )
    actual = collect_sorted_tuples(clusters_df, "addr3", "cluster_no", "distance")
    assert actual == [("a", 0, 0), ("b", 0, 0), ("c", 1, 0)]


def test_recovers_synthetic_themes(spark):
    sample_terms = Random(0).choices

    def make_article(n):
        words = sample_terms(
            [f"theme{n % 3}word{k}" for k in range(8)], k=20
        ) + sample_terms(["the", "and"], k=30)
        return n, f"url {n}", None, " ".join(words), f"2025-08-{n % 14 + 4:02}"

    null_text_row = (90, None, None, None, None)
    duplicate_url_row = (91, "url 0", "again", None, None)
    rows = [*map(make_article, range(90)), null_text_row, duplicate_url_row]
    master_df = create_df(
        spark, "seq_no news_url news_title news_desc news_pub_date", *rows
    )
    assignments = themes.assign_article_themes(master_df, themes=3).collect()
    assert sorted(row.seq_no for row in assignments) == list(range(90))
    assert len({(row.seq_no % 3, row.theme_no) for row in assignments}) == 3
    assert all(
        term.startswith(f"theme{row.seq_no % 3}")
        for row in assignments
        for term in row.leading_terms.split()
    )


def create_news_master_df(spark, texts):
    rows = [(n, f"url {n}", "", text, "2025-08-04") for n, text in enumerate(texts)]
    return create_df(spark, "seq_no news_url news_title news_desc news_pub_date", *rows)


@pytest.mark.parametrize(("distinct", "copies"), [(20, 0), (80, 40)])
def test_themes_converge_with_few_articles_or_many_duplicates(spark, distinct, copies):
    texts = [f"kind{n % 4} word{n} news" for n in range(distinct)] + ["news"] * copies
    assignments = themes.assign_article_themes(
        create_news_master_df(spark, texts), themes=4
    ).collect()
    assert len(assignments) == len(texts) and all(
        row.converged and row.leading_terms for row in assignments
    )


def test_recovers_small_theme_of_rare_terms_in_large_vocabulary(spark):
    sample_terms = Random(0).choices
    large_vocabs = [
        [f"large{theme}term{k}" for k in range(20_000)] for theme in range(2)
    ]
    small_vocab = [f"small{k}" for k in range(300)]
    texts = [sample_terms(large_vocabs[n % 2], k=3_000) for n in range(160)]
    texts += [sample_terms(small_vocab, k=30) for _ in range(40)]
    assignments = themes.assign_article_themes(
        create_news_master_df(spark, map(" ".join, texts)), themes=3
    ).collect()
    assert {row.theme_no for row in assignments if row.seq_no >= 160} == {3}
    assert all(
        row.leading_terms.startswith("small") == (row.seq_no >= 160)
        for row in assignments
    )


def test_identical_articles_share_one_theme(spark):
    rows = [(n, f"url {n}", "same words", "", "2025-08-04") for n in range(3)]
    master_df = create_df(
        spark, "seq_no news_url news_title news_desc news_pub_date", *rows
    )
    assert (
        collect_sorted_tuples(themes.assign_article_themes(master_df), "theme_no")
        == [(1,)] * 3
    )


def test_weekly_theme_shares_sum_to_one(spark, data_dir):
    shares = Counter()
    for row in studies.news_theme_discovery(spark, data_dir).collect():
        shares[row.week_start] += row.share
    assert shares and list(shares.values()) == pytest.approx([1] * len(shares))


def test_sample_themes_are_distinct_and_meet_minimum_size(spark, sample_dir):
    sizes = Counter()
    for row in studies.news_theme_discovery(spark, sample_dir).collect():
        sizes[row.leading_terms] += row.articles
    assert len({term for terms in sizes for term in terms.split()[:3]}) == 8 * 3
    assert min(sizes.values()) >= 0.03 * sizes.total()
