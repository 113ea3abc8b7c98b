"""Helpers for small test tables held as lists of dicts, and order-independent assertions."""

from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gleanhouse import schemas

INPUT_TABLES = (
    schemas.LIST_CAPTURES,
    schemas.PAGE_CAPTURES,
    schemas.PAGES,
    schemas.NEWS_QUEUE,
    schemas.NEWS_MASTER,
    schemas.TOPIC_QUEUE,
    schemas.TOPIC_MASTER,
    schemas.COMMENT_LABELS,
    schemas.SUBWAY_CSV,
    schemas.SUBWAY_RIDES,
    schemas.STORE_ODS,
    schemas.WEATHER_PAYLOADS,
    schemas.WEATHER_STATIONS,
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path, table, rows):
    """Write dicts to one Parquet file with the table's schema; omitted columns are null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_inputs(folder, **rows):
    """Write every input table to a folder; unspecified tables are empty."""
    for table in INPUT_TABLES:
        write_rows(
            Path(folder, f"{table.name}.parquet"), table, rows.pop(table.name, [])
        )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


class Tables:
    """A folder's tables as attributes, lazily loaded as lists of dicts and cached per instance."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        setattr(self, name, rows)
        return rows


def run_sql(folder, sql):
    """Run DuckDB SQL over a folder's tables."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                table.name
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def create_df(spark, columns, *rows):
    """Create a DataFrame from space-separated column names and row tuples."""
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=columns.split())
    )


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = df.select(*columns or df.columns).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(result, expected):
    """Assert that a DataFrame or Arrow table has exactly the expected rows, in any order.

    Only the columns of ``result`` are compared, and doubles are compared with a tolerance.
    """
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = table.column_names
    actual = table.to_pylist()
    float_columns = [field.name for field in table.schema if field.type == pa.float64()]

    def row_key(row):
        values = (row[name] for name in columns if name not in float_columns)
        return repr(
            [
                value.normalize() if isinstance(value, Decimal) else value
                for value in values
            ]
        )

    actual_keys = Counter(map(row_key, actual))
    expected_keys = Counter(map(row_key, expected))
    assert (
        actual_keys == expected_keys
    ), f"{columns}\nunexpected: {list(actual_keys - expected_keys)[:3]}\nmissing: {list(expected_keys - actual_keys)[:3]}"
    for actual_row, expected_row in zip(
        sorted(actual, key=row_key), sorted(expected, key=row_key)
    ):
        for name in float_columns:
            expected_value = (
                None
                if expected_row[name] is None
                else pytest.approx(expected_row[name], rel=1e-9, abs=1e-9)
            )
            assert actual_row[name] == expected_value, (name, actual_row)


def assert_same_tables(store, expected, *tables):
    """Assert that the committed rows of each table match ``expected`` in every column."""
    for table in tables:
        assert_same_rows(store.reopen().read(table), getattr(expected, table.name))
