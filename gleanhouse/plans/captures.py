"""Page capture deduplication. A capture may be redelivered, and a URL may have many captures."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanhouse.operators.dedup import last_per_key
from gleanhouse.operators.extract import repartition_if_small
from gleanhouse.operators.joins import make_key_prefilter
from gleanhouse.sources.scratch import materialize

CAPTURE_ORDER = ("fetched_at", "capture_id")


def extract_per_capture(
    captures: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one row per capture with the columns that ``parse`` extracts, dropping the HTML.

    Deduplication runs after extraction, so only the extracted values are shuffled, not the HTML.
    """
    return (
        parse(repartition_if_small(captures))
        .drop("html")
        .dropDuplicates(["capture_id"])
    )


def get_latest_captures(captures: DataFrame) -> DataFrame:
    """Return the latest capture per URL, even if it failed to load and an older one succeeded.

    All input columns are sorted and shuffled, so omit the HTML and add it afterwards using
    ``with_page_content``.
    """
    return last_per_key(captures, ["url"], CAPTURE_ORDER)


def get_latest_capture_ids(captures: DataFrame) -> DataFrame:
    """Return each ``url`` with the ``capture_id`` of its latest capture."""
    return get_latest_captures(captures.select("url", *CAPTURE_ORDER)).drop(
        "fetched_at"
    )


def with_page_content(rows: DataFrame, captures: DataFrame) -> DataFrame:
    """Add ``html`` and ``load_error`` to distinct rows by ``capture_id``; null if the id is null.

    The join and the deduplication are both hash-based, so the pages are never sorted.
    """
    rows = materialize(rows)
    pages = make_key_prefilter(rows, ["capture_id"])(
        captures.select("capture_id", "html", "load_error")
    )
    matched = pages.distinct().join(rows.hint("shuffle_hash"), "capture_id")
    return matched.unionByName(
        rows.where(F.isnull("capture_id")), allowMissingColumns=True
    )
