"""Compare every exact query against a SQL or row-by-row reference implementation."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from gleanhouse.queries.directory import QUERIES
from tests.support import row_by_row
from tests.support.tables import Tables, assert_same_rows, run_sql

SQL_REFERENCES = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
ROW_BY_ROW_REFERENCES = {
    name: getattr(row_by_row, name) for name in QUERIES if hasattr(row_by_row, name)
}


@pytest.fixture(scope="module")
def generated_code(spark, data_dir, sample_dir):
    """Enable code generation for the sample tables, as in production."""
    codegen_conf = {
        "spark.sql.codegen.wholeStage": "true",
        "spark.sql.codegen.factoryMode": "FALLBACK",
    }
    original_conf = {name: spark.conf.get(name) for name in codegen_conf}
    for name, value in (
        codegen_conf if data_dir == sample_dir else original_conf
    ).items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="module")
def running(request, spark, data_dir, generated_code):
    """Run the selected queries concurrently, since each leaves most cores idle on small tables."""
    selected = [item for item in request.session.items if item.module is request.module]
    names = dict.fromkeys(item.callspec.params["name"] for item in selected)
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(_run_query, QUERIES[name], spark, data_dir)
            for name in names
        }
        pool.shutdown(cancel_futures=True)


def _run_query(query, spark, data_dir):
    return query(spark, data_dir).toArrow()


@pytest.mark.parametrize("name", SQL_REFERENCES)
def test_query_matches_sql_reference(running, data_dir, name):
    result = running[name].result()
    expected = run_sql(data_dir, SQL_REFERENCES[name])
    assert all(list(row) == result.column_names for row in expected[:1])
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", ROW_BY_ROW_REFERENCES)
def test_query_matches_row_by_row_reference(running, data_dir, name):
    assert_same_rows(
        running[name].result(), ROW_BY_ROW_REFERENCES[name](Tables(data_dir))
    )
