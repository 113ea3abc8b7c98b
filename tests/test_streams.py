"""Each stream matches its batch equivalent, even with newest-first input and two restarts."""

import json
import shutil
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from gleanhouse import schemas
from gleanhouse.operators import joins
from gleanhouse.plans.discovery import build_forum_flow
from gleanhouse.queries import streams
from gleanhouse.queries.stores import STORE_FACT_BUILD_SQL
from gleanhouse.queries.weather import WEATHER_FEED_LOAD_SQL
from gleanhouse.sources.store import TableStore, append
from gleanhouse.streaming import ingest, warehouse, weather
from gleanhouse.streaming.discovery import stream_links
from gleanhouse.streaming.runner import (
    read_parquet_stream,
    replay_as_stream,
    start_stream,
)
from tests.support import row_by_row
from tests.support.row_by_row import NOW
from tests.support.stops import stop_at_commit
from tests.support.tables import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
    write_inputs,
    write_rows,
)

BATCH_SIZES_TABLE = schemas.Table("batch_sizes", {"count": "bigint"})


@pytest.fixture
def run_with_stops(spark, store, expected, tmp_path):
    """Stream a table in two overlapping batches, failing after one commit and before another."""

    def run(start, table, sort_column):
        rows = sorted(
            getattr(expected, table.name),
            key=lambda row: row[sort_column],
            reverse=True,
        )
        input_dir = tmp_path / "arrivals"
        midpoint = len(rows) // 2

        def run_stream():
            start(
                store, read_parquet_stream(spark, str(input_dir), table, 1)
            ).awaitTermination()

        def run_until_failure(published):
            with stop_at_commit(1, published), pytest.raises(
                StreamingQueryException
            ) as exc_info:
                run_stream()
            assert "stopped on purpose" in str(exc_info.value)

        write_rows(input_dir / "1.parquet", table, rows[:midpoint])
        run_until_failure(published=True)
        write_rows(input_dir / "2.parquet", table, rows[midpoint - 5 :])
        run_until_failure(published=False)
        run_stream()
        return store.reopen()

    return run


@pytest.mark.parametrize(
    ("query", "enqueue"),
    [
        (streams.stream_news_discover, row_by_row.news_list_enqueue),
        (streams.stream_forum_requeue, row_by_row.forum_list_enqueue),
    ],
)
def test_polling_enqueues_same_rows_as_backfill(
    spark, awkward_dir, expected, query, enqueue
):
    expected_rows = enqueue(expected, limit=None)
    result = query(spark, awkward_dir).toArrow()
    assert_same_rows(result.drop_columns("seq_no"), expected_rows)
    assert_same_rows(result.select(["seq_no"]), expected_rows)


def test_polling_deduplicates_links_across_restarts(run_with_stops, expected):
    start = partial(stream_links, flow=build_forum_flow(), clock=lambda: NOW)
    queue = run_with_stops(start, schemas.LIST_CAPTURES, "fetched_at").read(
        schemas.TOPIC_QUEUE
    )
    row_by_row.forum_list_enqueue(expected, limit=None)
    assert_same_rows(queue.drop("seq_no"), expected.topic_queue)
    assert_same_rows(queue.select("seq_no"), expected.topic_queue)


@pytest.mark.parametrize(
    ("start", "by_rows", "queue", "master"),
    [
        (
            partial(ingest.stream_articles, clock=lambda: NOW),
            row_by_row.stream_news_ingest,
            schemas.NEWS_QUEUE,
            schemas.NEWS_MASTER,
        ),
        (
            ingest.stream_threads,
            row_by_row.stream_thread_ingest,
            schemas.TOPIC_QUEUE,
            schemas.TOPIC_MASTER,
        ),
        (
            ingest.stream_topics,
            row_by_row.stream_topic_upsert,
            schemas.TOPIC_QUEUE,
            schemas.TOPIC_MASTER,
        ),
    ],
    ids=["articles", "threads", "topics"],
)
def test_page_streams(run_with_stops, expected, start, by_rows, queue, master):
    store = run_with_stops(start, schemas.PAGE_CAPTURES, "fetched_at")
    by_rows(expected)
    assert_same_rows(store.read(queue).drop("update_dt"), getattr(expected, queue.name))
    # ID assignment depends on batch boundaries, but the set of IDs does not.
    rows = store.read(master).toArrow()
    assert_same_rows(rows.drop_columns("seq_no"), getattr(expected, master.name))
    assert_same_rows(rows.select(["seq_no"]), getattr(expected, master.name))


def test_hourly_weather_stream(run_with_stops, awkward_dir):
    store = run_with_stops(
        weather.stream_hourly, schemas.WEATHER_PAYLOADS, "received_at"
    )
    readings = store.read(schemas.WEATHER_READINGS).drop(
        "received_at", "pos", "obs_day"
    )
    assert_same_rows(readings, run_sql(awkward_dir, WEATHER_FEED_LOAD_SQL))
    assert_same_rows(
        store.read(schemas.WEATHER_HOURLY),
        run_sql(awkward_dir, streams.STREAM_WEATHER_HOURLY_SQL),
    )
    batch_log = collect_dicts(store.read(schemas.WEATHER_BATCHES))
    assert len(batch_log) == 2 and all(
        batch["unusable_payloads"] for batch in batch_log
    )


def test_current_conditions_stream(run_with_stops, awkward_dir):
    store = run_with_stops(
        weather.stream_conditions, schemas.WEATHER_PAYLOADS, "received_at"
    )
    latest_readings = run_sql(awkward_dir, streams.STREAM_WEATHER_LATEST_SQL)
    assert_same_rows(store.read(schemas.WEATHER_CONDITIONS), latest_readings)


def test_store_stream(run_with_stops, awkward_dir):
    store = run_with_stops(warehouse.stream_stores, schemas.STORE_ODS, "rec_no")
    fact = store.read(schemas.STORE_FACT)
    mart = store.read(schemas.STORE_MART)
    assert_same_rows(fact.drop("rec_no"), run_sql(awkward_dir, STORE_FACT_BUILD_SQL))
    assert_same_rows(
        mart.drop("rn"), run_sql(awkward_dir, streams.STREAM_STORE_MART_SQL)
    )
    assert collect_sorted_tuples(
        store.read(schemas.STORE_BATCHES), "batch_id", "records"
    ) == [(0, 300), (1, 305)]


def test_batch_is_retried_on_commit_conflict(spark, store, awkward_dir):
    batch_ids = []

    def process_batch(table_store, batch_df, batch_id):
        batch_ids.append(batch_id)
        if batch_ids == [0, 1]:
            table_store.reopen().commit(progress={"other job": "done"})
        return [append(BATCH_SIZES_TABLE, batch_df.groupBy().count())]

    stream_df = replay_as_stream(spark, awkward_dir, schemas.STORE_ODS)
    start_stream("sizes", store, stream_df, process_batch).awaitTermination()
    assert batch_ids == [0, 1, 1, 2]
    assert collect_sorted_tuples(store.reopen().read(BATCH_SIZES_TABLE)) == [(200,)] * 3
    assert store.reopen().progress["other job"] == "done"


def test_store_copied_without_checkpoint_ingests_new_files(
    spark, store, awkward_dir, tmp_path
):
    def process_batch(table_store, batch_df, batch_id):
        return [append(BATCH_SIZES_TABLE, batch_df.groupBy().count())]

    def run_stream(target_store):
        stream_df = replay_as_stream(spark, awkward_dir, schemas.STORE_ODS, batches=2)
        start_stream("sizes", target_store, stream_df, process_batch).awaitTermination()
        return collect_sorted_tuples(target_store.reopen().read(BATCH_SIZES_TABLE))

    assert run_stream(store) == [(300,)] * 2
    shutil.copytree(
        store.location, tmp_path / "copy", ignore=shutil.ignore_patterns("_streams")
    )
    assert run_stream(TableStore(spark, str(tmp_path / "copy"))) == [(300,)] * 4


def test_weather_batch_writes_only_affected_hours_regardless_of_size(
    spark, store, tmp_path, monkeypatch
):
    def ingest_and_count_hours(payload_id, hours):
        body = json.dumps(
            {"status": "OK", "rows": [{"tm": f"20250801{h:02}00"} for h in hours]}
        )
        payload = dict(payload_id=payload_id, station_id=1, received_at=NOW, body=body)
        write_rows(
            tmp_path / "in" / f"{payload_id}.parquet",
            schemas.WEATHER_PAYLOADS,
            [payload],
        )
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "in"), schemas.WEATHER_PAYLOADS
        )
        weather.stream_hourly(store, stream_df).awaitTermination()
        return spark.read.parquet(
            str(max(tmp_path.glob("store/weather_hourly/*")))
        ).count()

    assert [
        ingest_and_count_hours(1, range(24)),
        ingest_and_count_hours(2, [3, 5]),
    ] == [24, 2]
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert ingest_and_count_hours(3, [3, 5]) == 2


def test_page_batch_materializes_only_affected_queue_rows(spark, tmp_path, monkeypatch):
    def make_queue_row(seq_no, url):
        return dict(seq_no=seq_no, source_type="0", source_url=url, status="0")

    def ingest_capture(capture_id):
        capture = dict(capture_id=capture_id, url=f"url {capture_id}", fetched_at=NOW)
        write_rows(
            tmp_path / "in" / f"{capture_id}.parquet", schemas.PAGE_CAPTURES, [capture]
        )
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "in"), schemas.PAGE_CAPTURES
        )
        ingest.stream_articles(store, stream_df).awaitTermination()

    def spy_materialize(df, materialize=ingest.materialize):
        row_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    backlog = [make_queue_row(n, f"url {n}") for n in range(2_000)]
    master = [dict(seq_no=1, news_url="url 0")]
    input_dir = write_inputs(
        tmp_path / "inputs", news_queue=backlog, news_master=master
    )
    store = TableStore(spark, str(tmp_path / "store"), input_dir)
    row_counts = []
    monkeypatch.setattr(ingest, "materialize", spy_materialize)
    ingest_capture(1)
    requeued_df = schemas.NEWS_QUEUE.rows(spark, make_queue_row(2_000, "url 0"))
    store.reopen().commit(append(schemas.NEWS_QUEUE, requeued_df))
    ingest_capture(2)
    processed_df = store.reopen().read(schemas.NEWS_QUEUE).where("status <> '0'")
    assert collect_sorted_tuples(processed_df, "seq_no", "status") == [
        (0, "8"),
        (1, "5"),
        (2, "5"),
        (2_000, "8"),
    ]
    assert max(row_counts) == 2
