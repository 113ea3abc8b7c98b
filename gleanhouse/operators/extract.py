"""Extract typed columns from an HTML column.

A field specifies which elements to select and what to read from them. Fields can be nested::

    extract_fields(pages, {
        "title": first("title"),
        "links": every("nav>ul>li", first("a", record(href=HREF, label=GLUED_TEXT))),
    })

This is the only step that runs Python on every page. It returns raw strings, arrays and structs;
downstream plans handle selection, cleansing and validation with column expressions.
"""

from collections.abc import Callable, Mapping
from hashlib import sha256
from math import ceil
from typing import Any, NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from gleanhouse.functions.text import WHITE_SPACE
from gleanhouse.operators import markup
from gleanhouse.operators.markup import ROOT, Page, compile_selector
from gleanhouse.sources.filesystem import Folder

# Pickle the markup module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(markup)

# A Python worker holds a whole batch and its results in memory; Spark's default limit is 64 MiB.
BATCH_BYTES = 5 * 2**20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
# Python objects use far more memory, so flush results to Arrow after this many bytes of HTML.
_PACK_BYTES = 2**18


class Field(NamedTuple):
    """A Spark data type and a function that extracts the value from a page element."""

    data_type: DataType
    read: Callable[[Page, int], Any]


def _text_field(join: Callable[[list[str]], str]) -> Field:
    return Field(StringType(), lambda page, element: join(page.text_nodes(element)))


# For 'a <b>b</b>c' these three return 'a bc', 'abc' and 'a  b c', respectively.
OUTER_TEXT = _text_field(lambda nodes: "".join(nodes).strip(WHITE_SPACE))
GLUED_TEXT = _text_field(
    lambda nodes: "".join([node.strip(WHITE_SPACE) for node in nodes])
)
SPACED_TEXT = _text_field(" ".join)
PRESENT = Field(BooleanType(), lambda page, element: True)


def attribute(name: str) -> Field:
    """Extract an attribute's value with entities decoded, or null if the attribute is missing."""
    name = name.lower()
    return Field(StringType(), lambda page, element: page.attribute(element, name))


HREF = attribute("href")


def first(css: str, field: Field = OUTER_TEXT) -> Field:
    """Extract ``field`` from the first element matching a CSS selector, or null if none match."""
    selector, read = compile_selector(css), field.read

    def read_first(page: Page, scope: int) -> Any:
        matches = page.select(selector, scope)
        return read(page, matches[0]) if matches else None

    return Field(field.data_type, read_first)


def every(css: str, field: Field = OUTER_TEXT, limit: int | None = None) -> Field:
    """Extract ``field`` from each match, up to ``limit``, as an array in document order."""
    selector, read = compile_selector(css), field.read
    return Field(
        ArrayType(field.data_type),
        lambda page, scope: [
            read(page, match) for match in page.select(selector, scope)[:limit]
        ],
    )


def of_parent(field: Field) -> Field:
    """Extract ``field`` from the element's parent."""
    read = field.read
    return Field(
        field.data_type,
        lambda page, element: read(page, page.parents.get(element, ROOT)),
    )


def record(**fields: Field) -> Field:
    """Extract several fields from the same element into a struct."""
    readers = [field.read for field in fields.values()]
    return Field(
        StructType(
            [StructField(name, field.data_type) for name, field in fields.items()]
        ),
        lambda page, element: tuple([read(page, element) for read in readers]),
    )


def extract_fields(
    pages: DataFrame, fields: Mapping[str, Field], html: str = "html"
) -> DataFrame:
    """Add one column per field, parsing each page once. Null HTML yields null for every field.

    Only the HTML column is sent to Python, in Arrow batches, and there is no shuffle. Bad pages
    never fail the job: malformed markup is parsed best-effort, and invalid bytes become U+FFFD.

    A batch ends with the page that reaches ``BATCH_BYTES``, so worker memory is independent of
    partition size. Spark only supports this limit per session, so it applies to all Arrow batches.
    An existing ``spark.sql.execution.arrow.maxBytesPerBatch`` setting is not overridden.
    """
    conf = pages.sparkSession.conf
    if conf.get(_BATCH_LIMIT, None) is None:
        conf.set(_BATCH_LIMIT, BATCH_BYTES)
    root_field = record(**fields)
    extract_udf = F.arrow_udf(_make_batch_extractor(root_field), root_field.data_type)
    # Spark would inline a deterministic UDF into each downstream filter and reparse the page.
    parsed = extract_udf.asNondeterministic()(F.col(html).cast("binary"))
    passthrough_cols = [name for name in pages.columns if name not in fields]
    return pages.withColumn("_fields", parsed).select(*passthrough_cols, "_fields.*")


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a micro-batch or small table across all cores before expensive per-row work.

    A table with at least one file or one full split per core is returned unchanged.
    """
    spark = rows.sparkSession
    files = rows.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if len(files) >= num_cores:
        return rows
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    num_splits = sum(
        ceil(Folder(spark, unquote(file)).size() / split_bytes) for file in files
    )
    return rows.repartition(num_cores) if num_splits < num_cores else rows


def _make_batch_extractor(field: Field) -> Callable[[pa.Array], pa.Array]:
    """Return a function that extracts ``field`` from a batch, copying one page at a time."""
    read = field.read
    arrow_type = to_arrow_type(field.data_type)

    def read_pages(batch: pa.Array) -> pa.Array:
        index_by_digest = {}
        indices = []
        chunks = []
        values = []
        pending_bytes = 0
        for cell in batch:
            if (html_bytes := cell.as_py()) is None:
                indices.append(None)
                continue
            # Duplicates can make up much of a table, so parse each distinct page once per batch.
            if (digest := sha256(html_bytes).digest()) not in index_by_digest:
                index_by_digest[digest] = len(index_by_digest)
                values.append(read(Page(html_bytes.decode(errors="replace")), ROOT))
                pending_bytes += len(html_bytes)
            indices.append(index_by_digest[digest])
            if pending_bytes >= _PACK_BYTES:
                chunks.append(pa.array(values, arrow_type))
                values, pending_bytes = [], 0
        distinct_results = pa.concat_arrays([*chunks, pa.array(values, arrow_type)])
        chunks.clear()
        return distinct_results.take(pa.array(indices, pa.int32()))

    return read_pages
