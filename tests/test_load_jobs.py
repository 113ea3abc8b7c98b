"""Tests for the output, counters and idempotency of the ridership, warehouse and weather loads."""

import csv
import gzip
import json
from datetime import datetime

import pytest

from gleanhouse.jobs import ridership, warehouse
from gleanhouse.jobs.weather import load_weather
from gleanhouse.plans.ridership import find_peak_months
from gleanhouse.plans.store_reports import build_quality_report
from gleanhouse.plans.stores import (
    ADDRESS,
    count_stores_by_category,
    build_fact_table,
    find_top_categories,
)
from gleanhouse.queries import stores
from gleanhouse.schemas import (
    DISTRICT_MART,
    STORE_FACT,
    STORE_MART,
    STORE_ODS,
    STORE_QUALITY,
    SUBWAY_RIDES,
    WEATHER_READINGS,
)
from gleanhouse.sources.csv_files import read_csv_table
from gleanhouse.sources.store import TableStore, replace
from tests.support.reads import counting_reads
from tests.support.stops import Stopped, stop_at_commit
from tests.support.tables import (
    assert_same_rows,
    run_sql,
    collect_sorted_tuples,
    write_inputs,
)

RIDERSHIP_CSV = '''no,line,ym,count
1,1호선,201801,1000
2,1호선,201801,500
3,1호선,201802,1500
4,1호선,201803,200
5,1호선,201712,9999
6,"경의선, ""A""",201805,1234567
7,"경의선, ""A""",201806,-
8,,201801,5
9,1호선,201813,5
'''


def test_ridership_load_and_report_end_to_end(store, tmp_path):
    (folder := tmp_path / "csv").mkdir()
    (folder / "rides.csv").write_bytes(RIDERSHIP_CSV.replace("\n", "\r\n").encode())
    ridership.load_rides(store, str(folder))
    report_df, counts = ridership.report_year(store, str(folder), 2018, "1호선")
    assert counts == {"loaded": 9}
    assert collect_sorted_tuples(report_df) == [
        ("peak", None, 1, "5"),
        ("peak", "1호선", 1, "1,500"),
        ("peak", "1호선", 2, "1,500"),
        ("peak", '경의선, "A"', 5, "1,234,567"),
        ("total", "1호선", None, "3,200"),
        ("trough", None, 1, "5"),
        ("trough", "1호선", 3, "200"),
        ("trough", '경의선, "A"', 6, None),
    ]
    line_order = [
        row.t_type for row in find_peak_months(store.read(SUBWAY_RIDES), 2018).collect()
    ]
    assert line_order == [None, "1호선", "1호선", '경의선, "A"']


def test_load_rides_handles_blank_header_and_mixed_line_endings(store, tmp_path):
    (folder := tmp_path / "csv").mkdir()
    (folder / "a.csv").write_bytes(b"\r\n1,a,201801,1\r\n\r\n2,a,201801,2\r\n")
    (folder / "b.csv").write_bytes(
        b"header\n3,b,201801,3\n4,b,201801,4\r\n5,b,201801,5"
    )
    (folder / "c.csv").write_bytes(b"\n\n")
    rides_df = ridership.load_rides(store, str(folder)).rows
    assert collect_sorted_tuples(rides_df, "seq_no", "t_count") == [
        (n, n) for n in range(1, 6)
    ]


@pytest.mark.parametrize("multi_line", [False, True])
def test_load_ods_detects_line_endings_per_file(store, tmp_path, multi_line):
    (folder := tmp_path / "csv").mkdir()
    empty_fields = b"," * 38
    (folder / "a.csv").write_bytes(b'header\n1,d,"a\0""b"' + empty_fields + b"37.5\n")
    (folder / "b.csv").write_bytes(
        b"header\r\n2,d,x" + empty_fields + b"37.5\r\n\r\n3,d,short\r\n,,\r\n"
    )
    ods_df = warehouse.load_ods(store, str(folder), multi_line).rows
    assert collect_sorted_tuples(ods_df, "rec_no", "col1", "col39") == [
        (None, "", ""),
        (1, 'a\0"b', "37.5"),
        (2, "x", "37.5"),
        (3, "short", ""),
    ]


def test_load_ods_detects_line_endings_in_edge_case_files(store, tmp_path):
    # Synthetic cases: special characters in names, gzip, and missing, long or undecodable headers.
    files = {
        "a b+%41 말.csv": b"\xef\xbb\xbfheader\r\n1,d,x\r\n1,d,x\r\n",
        "packed.csv.gz": gzip.compress(b"header\r\n2,d,x\r\n"),
        "long.csv": b"\xff" * 100_000 + b"\r\n,d,x\r\n",
        "inner.csv": b'he\rader\n3,d,"x\r\ny\r"\n',
        "bare.csv": b"header",
        "empty.csv": b"",
    }
    (folder := tmp_path / "new csv").mkdir()
    assert warehouse.load_ods(store, str(folder), multi_line=True).counts == {
        "loaded": 0
    }
    for name, content in files.items():
        (folder / name).write_bytes(content)
    ods_df, counts = warehouse.load_ods(store, str(folder), multi_line=True)
    expected_rows = [(None, "x"), (1, "x"), (1, "x"), (2, "x"), (3, "x\r\ny\r")]
    assert (collect_sorted_tuples(ods_df, "rec_no", "col1"), counts) == (
        expected_rows,
        {"loaded": 5},
    )


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_multi_line_csv_is_scanned_once(spark, tmp_path, end):
    lines = ["header", *(f'{n},d,"two\nlines",x' for n in range(100)), ""]
    (tmp_path / "all.csv").write_bytes(end.join(lines).encode())
    with counting_reads(spark) as read_metrics:
        records = read_csv_table(
            spark, str(tmp_path), STORE_ODS, multi_line=True
        ).collect()
    assert read_metrics.rows == len(records) == 100


def test_load_ods_splits_large_file_across_tasks(store, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    (folder := tmp_path / "csv").mkdir()
    (folder / "all.csv").write_text(
        "header\n" + "".join(f'{n},d,"x,{n}"\n' for n in range(1_000))
    )
    ods_df = warehouse.load_ods(store, str(folder)).rows
    assert collect_sorted_tuples(ods_df, "rec_no", "col1") == [
        (n, f"x,{n}") for n in range(1_000)
    ]
    assert len(ods_df.inputFiles()) > 2


def test_warehouse_build_resumes_from_last_committed_layer(
    store, expected, awkward_dir, tmp_path
):
    (folder := tmp_path / "csv").mkdir()
    with open(folder / "register.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, STORE_ODS.columns)
        writer.writeheader()
        writer.writerows(expected.store_ods)

    with stop_at_commit(2), pytest.raises(Stopped):
        warehouse.build_warehouse(store, str(folder), multi_line=True)
    store = store.reopen()
    assert store.read(STORE_FACT).count() == 0
    layers_df, counts = warehouse.build_warehouse(store, layers=["FACT", "MART"])

    assert_same_rows(layers_df, run_sql(awkward_dir, stores.STORE_WAREHOUSE_BUILD_SQL))
    assert_same_rows(
        store.read(STORE_ODS), run_sql(awkward_dir, stores.STORE_ODS_LOAD_SQL)
    )
    assert_same_rows(
        store.read(STORE_QUALITY), run_sql(awkward_dir, stores.STORE_QUALITY_REPORT_SQL)
    )
    assert_same_rows(
        store.read(STORE_MART).drop("rn"),
        run_sql(awkward_dir, stores.DISTRICT_LEADERS_SQL),
    )
    delivery_counts = run_sql(awkward_dir, stores.STORE_LOAD_COUNTERS_SQL)
    assert counts["inserted"] == sum(row["inserted"] for row in delivery_counts)
    assert counts["skipped"] == sum(row["skipped"] for row in delivery_counts)
    assert counts["errors"] == sum(
        row["no_id"] + row["long_id"] for row in delivery_counts
    )


@pytest.mark.parametrize(
    ("records", "sizes", "skipped", "errors"),
    [
        ([], [0, 0, 0], 0, 0),
        (["1,d,", "2,d, ", "3,d," + "x" * 21], [0, 0, 3], 0, 3),
        (["1,d,a", "1,d,a", "2,d, a ", ",,b", "3,d,"], [2, 2, 5], 2, 1),
    ],
)
def test_reported_counts_match_stored_layers(
    store, tmp_path, records, sizes, skipped, errors
):
    (folder := tmp_path / "csv").mkdir()
    (folder / "all.csv").write_text("\n".join(["header", *records]))
    for layers in (["ODS"], ["ODS", "FACT", "MART"]):
        report_df, counts = warehouse.build_warehouse(
            store, str(folder), layers, multi_line=True
        )
        stored_counts = [
            (name, store.read(table).count())
            for name, table in warehouse.LAYERS.items()
        ]
        assert report_df.collect() == stored_counts
        assert report_df.dtypes == [("layer", "string"), ("records", "bigint")]
    assert collect_sorted_tuples(report_df) == list(zip(["FACT", "MART", "ODS"], sizes))
    assert (counts["inserted"], counts["skipped"], counts["errors"]) == (
        sizes[0],
        skipped,
        errors,
    )


def test_built_layers_are_not_rescanned_for_row_counts(spark, store, tmp_path):
    (folder := tmp_path / "csv").mkdir()
    (folder / "all.csv").write_text(
        "header\n" + "".join(f"{n},d,id{n}\n" for n in range(1_000))
    )
    with counting_reads(spark) as read_metrics:
        warehouse.build_warehouse(store, str(folder), multi_line=True).rows.collect()
    # Five scans: the CSV files, the ODS three times (row count, errors, stores) and the fact table.
    assert read_metrics.rows // 1_000 == 5


def test_append_delivery_continues_record_numbers_and_is_idempotent(
    store, expected, tmp_path
):
    (folder := tmp_path / "csv").mkdir()
    (folder / "b.csv").write_bytes(b"id,name\r\nthird,x" + b"," * 37 + b"37.5\r\n\r\n")
    (folder / "a.csv").write_bytes(b'id,name\r\nfirst,"two\nlines"\r\nsecond,""\r\n')
    with pytest.raises(Exception, match="a.csv spans lines"):
        warehouse.append_delivery(store, str(folder), "202509")
    load_counts = [
        warehouse.append_delivery(store, str(folder), "202509", True).counts
        for _ in range(2)
    ]
    assert load_counts == [{"loaded": 3}, {"loaded": 0}]

    max_rec_no = max(row["rec_no"] for row in expected.store_ods)
    appended_df = store.read(STORE_ODS).where("delivery = '202509'")
    assert collect_sorted_tuples(appended_df, "rec_no", "col1", "col2", "col39") == [
        (max_rec_no + 1, "first", "two\nlines", ""),
        (max_rec_no + 2, "second", "", ""),
        (max_rec_no + 3, "third", "x", "37.5"),
    ]


def test_merge_delivery_matches_mart_rebuild_and_is_idempotent(store):
    original_rows = collect_sorted_tuples(
        warehouse.build_fact(store, before_delivery="202506").rows
    )
    with stop_at_commit(1), pytest.raises(Stopped):
        warehouse.merge_delivery(store, "202506")
    assert collect_sorted_tuples(store.reopen().read(STORE_FACT)) == original_rows

    first_counts = warehouse.merge_delivery(store, "202506").counts
    merged_rows = collect_sorted_tuples(store.read(STORE_FACT))
    second_counts = warehouse.merge_delivery(store, "202506").counts
    assert second_counts == {
        "inserted": 0,
        "updated": 0,
        "unchanged": sum(first_counts.values()),
    }
    assert collect_sorted_tuples(store.read(STORE_FACT)) == merged_rows != original_rows
    rebuilt_df = find_top_categories(
        count_stores_by_category(store.read(STORE_FACT)), ADDRESS
    )
    assert collect_sorted_tuples(store.read(DISTRICT_MART)) == collect_sorted_tuples(
        rebuilt_df
    )
    assert collect_sorted_tuples(store.read(STORE_QUALITY)) == collect_sorted_tuples(
        build_quality_report(store.read(STORE_FACT))
    )


def test_build_marts_requires_only_imported_fact_table(store, awkward_dir):
    store.commit(replace(STORE_FACT, build_fact_table(store.read(STORE_ODS))))
    mart_df = warehouse.build_marts(store).rows
    assert_same_rows(
        mart_df.drop("rn"), run_sql(awkward_dir, stores.DISTRICT_LEADERS_SQL)
    )


def test_load_weather_applies_corrections_and_ignores_stale_payloads(spark, tmp_path):
    def make_payload(payload_id, day, *entries):
        body = (
            json.dumps({"status": "OK", "rows": entries})
            if entries
            else '{"status": "OK", "ro'
        )
        return dict(
            payload_id=payload_id,
            station_id=1,
            received_at=datetime(2025, 8, day),
            body=body,
        )

    def run_load(name, *payloads):
        inputs = write_inputs(tmp_path / name, weather_payloads=payloads)
        store = TableStore(spark, str(tmp_path / "store"), inputs)
        counts = load_weather(store).counts
        return counts, collect_sorted_tuples(
            store.read(WEATHER_READINGS), "payload_id", "temp_c", "wind"
        )

    first_entry = {"tm": "202507312359"}
    second_entry = {"tm": "202508010000"}
    initial_payloads = [
        make_payload(
            1,
            5,
            first_entry | {"temp": 1, "wind": 2},
            second_entry | {"temp": 3},
            {"tm": "x"},
        ),
        make_payload(2, 5),
    ]
    expected_rows = [(1, 1.0, 2.0), (1, 3.0, None)]
    assert run_load("new", *initial_payloads) == (
        dict(stored=2, skipped=0, errors=1, bad_entries=1),
        expected_rows,
    )
    assert run_load("same", *initial_payloads) == (
        dict(stored=0, skipped=2, errors=1, bad_entries=1),
        expected_rows,
    )
    _, readings = run_load(
        "later",
        make_payload(3, 6, first_entry | {"temp": 9}),
        make_payload(4, 4, second_entry | {"temp": 0}),
    )
    assert readings == [(1, 3.0, None), (3, 9.0, None)]
