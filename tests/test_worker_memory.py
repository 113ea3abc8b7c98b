"""Test that a Python worker holds only a few pages in memory, using synthetic padded pages."""

import sys
import tracemalloc
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from gleanhouse.operators import extract
from gleanhouse.operators.markup import Page
from gleanhouse.queries import forum, pages
from tests.support.tables import create_df, collect_sorted_tuples, write_inputs

ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
PAGE_NUMBERS = range(1, 801)
PADDING = f"<!{'x' * 100_000}>"
TOPIC_URL = "https://forum.example/topic?id="


@pytest.fixture
def small_workers(spark, monkeypatch):
    """Restore Spark's default batch limit and fail tasks holding over 24 MiB of Arrow memory."""

    def parse_with_memory_check(html):
        if (allocated_bytes := pa.total_allocated_bytes()) > 24 * 2**20:
            raise MemoryError(f"The worker holds {allocated_bytes} bytes.")
        return Page(html)

    spark.conf.unset(ARROW_MAX_BYTES_CONF)
    monkeypatch.setattr(extract, "Page", parse_with_memory_check)


def make_captures(html_template, **columns):
    """Build 80 MB of distinct captures by substituting each page number into the template."""
    return [
        {
            "capture_id": n,
            "url": f"{TOPIC_URL}{n}",
            "html": PADDING + html_template.format(n=n),
            "fetched_at": datetime(2025, 8, 1),
            **columns,
        }
        for n in PAGE_NUMBERS
    ]


def make_forum_list_captures():
    row_html = '<div class=topic_row><div class=topicdesc><a href="topic?id={n}">'
    return make_captures(
        f"<article><div>{row_html}", kind="forum_list", sweep_id=1, page_no=1
    )


def make_thread_captures():
    title_html = '<div class="topictitle link"><a><h1>title {n}</h1></a></div>'
    return make_captures(
        title_html + "<div id=topic_contents>body {n}</div>", site="forum"
    )


def extract_fields_with_gauge(spark, html_expr, num_pages, gauge_fn, **fields):
    """Extract fields in a single task, recording ``gauge_fn()`` as ``gauge`` on each parse."""
    pages_df = spark.range(num_pages, numPartitions=1).withColumn(
        "html", F.expr(html_expr)
    )
    gauge_field = extract.Field(LongType(), lambda page, element: gauge_fn())
    return extract.extract_fields(pages_df, {"gauge": gauge_field, **fields})


def test_extraction_preserves_configured_batch_limit(spark, configure):
    configure({ARROW_MAX_BYTES_CONF: "7m"})
    titles = extract.extract_fields(
        create_df(spark, "html", ("<h1>a",)), {"h": extract.first("h1")}
    )
    assert collect_sorted_tuples(titles, "h") == [("a",)]
    assert spark.conf.get(ARROW_MAX_BYTES_CONF) == "7m"


def test_thread_extraction_handles_input_larger_than_worker_memory(
    spark, tmp_path, small_workers
):
    input_dir = write_inputs(tmp_path, page_captures=make_thread_captures())
    fields_df = pages.topic_thread_fields(spark, input_dir).select(
        "capture_id", "news_title", "news_desc"
    )
    assert sorted(fields_df.collect()) == [
        (n, f"title {n}", f"body {n}") for n in PAGE_NUMBERS
    ]


def test_thread_crawl_handles_input_larger_than_worker_memory(
    spark, tmp_path, small_workers
):
    input_dir = write_inputs(
        tmp_path,
        list_captures=make_forum_list_captures(),
        page_captures=make_thread_captures(),
    )
    queue = forum.forum_thread_crawl_end_to_end(spark, input_dir)
    processed_df = queue.select("seq_no", "source_url", "status", "master_seq_no")
    assert sorted(processed_df.collect()) == [
        (n, f"{TOPIC_URL}{n}", "9", n) for n in PAGE_NUMBERS
    ]


def test_worker_does_not_copy_large_batch(spark, configure):
    configure({ARROW_MAX_BYTES_CONF: "64m"})
    html_expr = "concat('<!', repeat('x', 100000), '><h1>', id)"
    fields_df = extract_fields_with_gauge(
        spark, html_expr, 200, lambda: pa.total_allocated_bytes()
    )
    assert fields_df.agg(F.max("gauge")).first()[0] < 4 * 2**20


def test_batch_values_do_not_accumulate_as_python_objects(spark, configure):
    configure({ARROW_MAX_BYTES_CONF: "64m"})
    html_expr = "repeat(concat('<p>comment on thread ', id, '</p>'), 500)"

    def count_allocated_blocks():
        # Trigger Arrow's lazy imports first so they do not count as memory growth.
        pa.array([""])
        return sys.getallocatedblocks()

    fields_df = extract_fields_with_gauge(
        spark, html_expr, 200, count_allocated_blocks, said=extract.every("p")
    )
    block_growth, comment_count = fields_df.selectExpr(
        "max(gauge) - min(gauge)", "sum(size(said))"
    ).first()
    assert comment_count == 100_000
    assert block_growth < 30_000


def test_nonadjacent_duplicate_pages_in_batch_are_parsed_once(spark, configure):
    configure({ARROW_MAX_BYTES_CONF: "64m"})
    html_expr = "concat('<!', repeat('x', 100000), '><h1>', nullif(id % 8, 7))"
    parse_counter = iter(range(24))
    fields_df = extract_fields_with_gauge(
        spark, html_expr, 24, lambda: next(parse_counter), title=extract.first("h1")
    )
    distinct_rows = [*((n, str(n)) for n in range(7)), (None, None)]
    assert fields_df.select("gauge", "title").collect() == distinct_rows * 3


def test_links_from_previous_pages_are_not_retained_in_memory():
    attributes = " ".join(f"data-field{k}=value{k}" for k in range(12))
    tracemalloc.start()
    try:
        for n in range(150):
            page = Page(
                "".join(
                    f'<a href="topic?id={n}-{k}" {attributes}></a>' for k in range(40)
                )
            )
            assert page.attribute(0, "href") == f"topic?id={n}-0"
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * 2**20
