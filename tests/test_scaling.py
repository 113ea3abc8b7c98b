"""Tests for the physical plan properties required to run at scale."""

import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gleanhouse.jobs.warehouse import build_warehouse
from gleanhouse.operators import joins
from gleanhouse.plans import item_pages, topic_trends
from gleanhouse.plans.captures import extract_per_capture
from gleanhouse.plans.news import extract_articles
from gleanhouse.plans.queue import get_next_batch, get_requested_captures
from gleanhouse.plans.store_reports import BoundingBox, find_stores
from gleanhouse.plans.stores import build_fact_table
from gleanhouse.plans.threads import simulate_retries
from gleanhouse.queries import forum, news, pages, ridership, stores
from gleanhouse.schemas import (
    NEWS_MASTER,
    NEWS_QUEUE,
    PAGE_CAPTURES,
    STORE_FACT,
    STORE_ODS,
    TOPIC_QUEUE,
)
from gleanhouse.sources.store import replace, upsert
from tests.support.tables import (
    assert_same_rows,
    create_df,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def list_plan_operators(plan):
    """Return the plan's operators with their details, children before parents."""
    return re.findall(r"^\(\d+\) (.*?)\n\n", plan, re.DOTALL | re.MULTILINE)


def test_year_and_line_filters_are_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(ridership.subway_year_total(spark, sample_dir))
    pushed_filters = re.search("PushedFilters: .*", plan)[0]
    assert (
        "GreaterThanOrEqual(t_date,2018-01-01)" in pushed_filters
        and "EqualTo(t_type,1호선)" in pushed_filters
    )


def test_store_report_prunes_unused_columns(spark, sample_dir, plan_of):
    read_schema = re.search(
        "ReadSchema: .*", plan_of(stores.store_category_counts(spark, sample_dir))
    )[0]
    assert re.findall(r"col\d+", read_schema) == ["col1", "col9", "col17"]


@pytest.mark.parametrize(
    "query",
    [pages.latest_topic_links, pages.thread_comment_rows, forum.topic_vote_trend],
)
def test_filtering_on_extracted_values_does_not_parse_twice(
    spark, sample_dir, plan_of, query
):
    operators = list_plan_operators(plan_of(query(spark, sample_dir)))
    assert sum(op.startswith("ArrowEvalPython") for op in operators) == 1


def test_extraction_from_many_files_never_shuffles_html(
    spark, store, tmp_path, plan_of
):
    folder = str(tmp_path / "captures")
    parallelism = spark.sparkContext.defaultParallelism
    store.read(PAGE_CAPTURES).repartition(parallelism).write.parquet(folder)
    operators = list_plan_operators(
        plan_of(
            extract_per_capture(spark.read.parquet(folder), item_pages.with_article)
        )
    )
    (shuffle,) = (op for op in operators if op.startswith("Exchange"))
    assert "html" not in shuffle


def test_capture_filter_broadcasts_only_small_batches(
    store, plan_of, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    batch_df = get_next_batch(store.read(TOPIC_QUEUE), size=10)
    captures_df = store.read(PAGE_CAPTURES)
    broadcast_join_df = get_requested_captures(batch_df, captures_df)
    operators = list_plan_operators(plan_of(broadcast_join_df))
    join_index = next(n for n, op in enumerate(operators) if "LeftSemi" in op)
    assert operators[join_index].startswith("BroadcastHashJoin")
    assert join_index < next(
        n for n, op in enumerate(operators) if "partial_max_by" in op
    )

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    shuffle_join_df = get_requested_captures(batch_df, captures_df)
    assert "Broadcast" not in plan_of(shuffle_join_df)
    assert collect_sorted_tuples(shuffle_join_df) == collect_sorted_tuples(
        broadcast_join_df
    )


def test_html_is_skipped_for_capture_selection_and_stored_urls(
    store, plan_of, monkeypatch
):
    batch_df = get_next_batch(store.read(NEWS_QUEUE))
    master_df = store.read(NEWS_MASTER)
    captures_df = store.read(PAGE_CAPTURES)
    assert "html" not in plan_of(
        get_requested_captures(batch_df, captures_df, master_df)
    )

    parser_inputs = []
    monkeypatch.setattr(
        "gleanhouse.plans.news.with_article",
        lambda df: parser_inputs.append(df) or item_pages.with_article(df),
    )
    assert "Sort" not in plan_of(extract_articles(batch_df, master_df, captures_df))
    stored_url_html = collect_sorted_tuples(
        parser_inputs[0].where("target_seq_no IS NOT NULL"), "html"
    )
    assert set(stored_url_html) == {(None,)}


def test_thread_retries_do_not_sort_html(store, plan_of):
    plan = plan_of(simulate_retries(store.read(TOPIC_QUEUE), store.read(PAGE_CAPTURES)))
    assert "html" in plan
    assert not any(
        op.startswith("Sort") and "html" in op for op in list_plan_operators(plan)
    )


@pytest.mark.parametrize("layers", [["FACT", "MART"], ["MART"]])
def test_derived_tables_share_one_fact_table_scan(store, monkeypatch, layers):
    store.commit(replace(STORE_FACT, build_fact_table(store.read(STORE_ODS))))
    fact_readers, original_prepare = [], store.prepare

    def spy_prepare(change):
        files = [] if change.folder else change.rows.inputFiles()
        if any(f"/{STORE_FACT.name}/" in file for file in files):
            fact_readers.append(change.table.name)
        return original_prepare(change)

    monkeypatch.setattr(store, "prepare", spy_prepare)
    assert build_warehouse(store, layers=layers).counts["districts"] > 0
    assert len(fact_readers) == 1


def test_fact_table_layout_enables_data_skipping(spark, store, plan_of, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    unclustered_df = spark.range(800).selectExpr(
        "id AS smb_id",
        "id % 2 AS addr1",
        "id % 8 AS addr2",
        "120 + id % 8 AS lon",
        "37 AS lat",
    )
    (fact_df,) = store.commit(replace(STORE_FACT, unclustered_df))
    files = [
        pq.read_table(file.removeprefix("file://")).to_pydict()
        for file in fact_df.inputFiles()
    ]
    assert len(files) >= 6
    assert sum(min(file["lon"]) <= 120 for file in files) <= 2
    assert sum(min(file["addr2"]) <= "0" for file in files) <= 2
    plan = plan_of(
        find_stores(fact_df, ("0", "0"), BoundingBox(*map(Decimal, (120, 121, 36, 38))))
    )
    assert "EqualTo(addr2,0)" in plan and "LessThan(lon,121" in plan


def test_year_filter_is_applied_before_line_name_normalization(
    spark, sample_dir, plan_of
):
    plan = plan_of(ridership.subway_peak_month_any_spelling(spark, sample_dir))
    assert "GreaterThanOrEqual(t_date,2018-01-01)" in plan


def test_key_prefilter_is_applied_before_merging_upserts(spark, store, plan_of):
    store.commit(upsert(TOPIC_QUEUE, store.read(TOPIC_QUEUE).where("status = '5'")))
    prefilter = joins.make_key_prefilter(
        create_df(spark, "source_url", ("wanted",)), ["source_url"]
    )
    plan = plan_of(prefilter(store.read(TOPIC_QUEUE)))
    assert re.findall(r"Join type: (\w+)", plan)[:2] == ["LeftSemi", "LeftAnti"]
    assert "GreaterThanOrEqual(source_url,wanted)" in plan


def test_skewed_join_key_is_split_across_tasks(spark, plan_of, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "sha(string(id)) AS load"
    )
    joined_df = joins.skew_safe_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    )
    assert joined_df.toArrow().num_rows == 30_000
    assert "skew=true" in plan_of(joined_df)


def test_weekly_top_terms_are_limited_before_shuffle(spark, sample_dir, plan_of):
    operators = list_plan_operators(
        plan_of(news.news_trending_terms(spark, sample_dir))
    )
    assert any(
        op.startswith("WindowGroupLimit") and "Partial" in op for op in operators
    )


def test_comment_growth_is_exact_when_topic_spans_range_partitions(
    store, awkward_dir, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    growth_df = topic_trends.compute_comment_growth(store.read(TOPIC_QUEUE))
    assert growth_df.agg(F.max("sightings")).first()[0] > 20
    assert_same_rows(growth_df, run_sql(awkward_dir, forum.TOPIC_COMMENT_GROWTH_SQL))
