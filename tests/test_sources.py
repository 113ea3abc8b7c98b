"""Tests for file round trips, catalog setup and scratch storage."""

from datetime import datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from gleanhouse.jobs import setup
from gleanhouse.schemas import NEWS_QUEUE, TOPIC_QUEUE, Table
from gleanhouse.session import run_concurrently
from gleanhouse.sources import csv_files
from gleanhouse.sources.catalog import Namespace
from gleanhouse.sources.filesystem import Folder
from gleanhouse.sources.html_files import read_html_folder, write_html_folder
from gleanhouse.sources.scratch import materialize, scratch_scope, get_shared_folder
from tests.support.tables import create_df, collect_sorted_tuples


def test_records_are_numbered_by_file_and_line_regardless_of_splits(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "257",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    expected = []
    for name in ("a b.csv", "a!.csv", "a+b.csv", "a.csv"):
        lines = [
            "﻿header",
            *(f'"{name}, ""x""",{n},surplus' if n % 9 else "" for n in range(60)),
        ]
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
        expected += [(f'{name}, "x"', str(n)) for n in range(60) if n % 9]
    records_df = csv_files.read_numbered_csv(spark, str(tmp_path), ["name", "n"])
    assert collect_sorted_tuples(records_df) == [
        (seq_no, *row) for seq_no, row in enumerate(expected, 1)
    ]


def test_write_csv_lines_splits_long_file_into_parts_with_header_lines(spark, tmp_path):
    lines_df = create_df(
        spark,
        "file_name line_no raw_line",
        *(("f", n, f"line {n}") for n in range(1, 6)),
    )
    csv_files.write_csv_lines(lines_df, str(tmp_path / "csv"), lines_per_file=4)
    assert [file.read_bytes() for file in sorted(tmp_path.rglob("part-*"))] == [
        b"line 1\r\nline 2\r\nline 3\r\n",
        b"\r\nline 4\r\nline 5\r\n",
    ]


@pytest.mark.parametrize("multi_line", [False, True])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, multi_line):
    characters = 'a\0"\\, ' + "\r\n" * multi_line
    values = [
        "".join(chars)
        for length in range(5)
        for chars in product(characters, repeat=length)
    ]
    rows = [(row_id, value, value) for row_id, value in enumerate(values)]
    table = Table("pairs", {"id": "bigint", "a": "string", "b": "string"})
    csv_files.write_csv_table(create_df(spark, "id a b", *rows), str(tmp_path / "csv"))
    assert (
        collect_sorted_tuples(
            csv_files.read_csv_table(spark, str(tmp_path / "csv"), table, multi_line)
        )
        == rows
    )


def test_html_files_are_named_by_id_and_round_trip_exactly(spark, tmp_path):
    html = "﻿ <p>말\r\n🙂\r\n\n"
    folder = tmp_path / "saved pages"
    rows = [
        (-1, "u", html),
        (-1, "u", html),
        (2**40, "v", " "),
        (3, "w", ""),
        (4, "w", None),
    ]
    captures_df = create_df(spark, "capture_id url html", *rows)
    write_html_folder(captures_df, str(folder))
    assert sorted(file.name for file in folder.iterdir()) == [
        "-1.html",
        f"{2**40}.html",
    ]
    assert (
        collect_sorted_tuples(read_html_folder(spark, str(folder), captures_df))
        == rows[1:3]
    )
    with pytest.raises(FileExistsError):
        write_html_folder(captures_df, str(folder))


def test_catalog_setup_creates_defaults_and_views_and_is_idempotent(spark, store):
    catalog_objects = collect_sorted_tuples(
        setup.set_up_catalog(store, "setup_test").rows
    )
    catalog = Namespace(spark, "setup_test", store.location)
    catalog.append(
        TOPIC_QUEUE,
        create_df(spark, "status seq_no create_dt", ("Z", 1, datetime(2025, 1, 1))),
    )
    appended_df = spark.sql("SELECT * FROM setup_test.topic_queue WHERE status = 'Z'")
    assert collect_sorted_tuples(appended_df) == [
        (1, "1", None, "Z", 0, None, datetime(2025, 1, 1), None, None)
    ]
    assert spark.table("setup_test.queue_status_view").collect()[-1] == ("Z", "기타", 1)
    assert (
        collect_sorted_tuples(setup.set_up_catalog(store, "setup_test").rows)
        == catalog_objects
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope():
        assert materialize(outer_df).count() == 3
    assert set(checkpoint_dir.iterdir()) == paths_before and outer_df.count() == 3


def test_concurrent_steps_share_scratch_scope(spark):
    with scratch_scope():
        df, count = run_concurrently(
            spark, lambda: materialize(spark.range(3)), spark.range(5).count
        )
        folder = Folder(spark, df.inputFiles()[0].rpartition("/")[0])
        assert (df.count(), count, folder.exists()) == (3, 5, True)
    assert not folder.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
