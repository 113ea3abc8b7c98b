"""Test that the CLI forwards its options and reports results."""

import inspect
import json

import pytest

from gleanhouse import cli
from gleanhouse.schemas import NEWS_QUEUE, WEATHER_CONDITIONS
from tests.support import row_by_row
from tests.support.tables import assert_same_tables, run_sql


def test_job_accepts_options_and_prints_counts(spark, store, expected, capsys):
    path_args = ["--store", store.location, "--input", store.inputs]
    job_args = ["--flow", "news", "--run-time", "2025-09-01", "--duplicate-limit", "4"]
    cli.main(["enqueue", *path_args, *job_args], spark)
    enqueued = row_by_row.news_list_enqueue(expected, limit=4)
    assert json.loads(capsys.readouterr().out)["saved"] == len(enqueued)
    assert_same_tables(store, expected, NEWS_QUEUE)


def test_sql_reads_committed_job_output(spark, store, expected, tmp_path):
    path_args = ["--store", store.location, "--input", store.inputs]
    output = str(tmp_path / "result")
    cli.main(["retry-failed", *path_args], spark)
    statement = """
        SELECT row_count FROM queue_status_view WHERE status = '5'
        UNION ALL SELECT count(*) FROM topic_queue WHERE status = '5'
    """
    cli.main(["sql", *path_args, "--statement", statement, "--output", output], spark)
    exhausted = sum(
        row["status"] == "5" and row["retry_count"] > 2 for row in expected.topic_queue
    )
    assert spark.read.parquet(output).collect() == [(exhausted,)] * 2


def test_stream_processes_all_available_input(spark, store):
    source_glob = f"{store.inputs}/weather_payloads.*"
    cli.main(
        ["stream-conditions", "--store", store.location, "--arrivals", source_glob],
        spark,
    )
    assert store.reopen().read(WEATHER_CONDITIONS).count() == 4


@pytest.mark.parametrize("name", cli.JOBS)
def test_every_job_parameter_has_cli_option(name):
    assert set(inspect.signature(cli.JOBS[name]).parameters) - set(cli.OPTIONS) == {
        "store"
    }


def test_missing_required_option_is_reported_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main(["purge", "--store", "anywhere"])
    assert "--before" in capsys.readouterr().err
