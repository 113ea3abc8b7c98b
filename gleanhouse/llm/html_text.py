"""Main-text extraction from web pages, using wrapper induction over all of a host's pages.

Learning does not shuffle any HTML. Each task pre-aggregates its pages by shape, and a host's shapes
are aligned by tree aggregation, so even a host with a third of the pages does not cause skew.
Extraction aligns each page with its host's wrapper, and also works on unseen pages.
A wrapper retains every shape of its host. Large wrappers are pruned per layout (the set of labels in
a page), so each page is joined only with the terms it can match, along with their host-wide evidence.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice
from operator import itemgetter
from zlib import crc32

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanhouse.llm.frames import null_to_empty, stage
from gleanhouse.llm.main_slots import find_main_slots
from gleanhouse.llm.page_tokens import CLOSE, Block, tokenize_page
from gleanhouse.llm.wrappers import (
    Evidence,
    Wrapper,
    align,
    dumps,
    from_shape,
    loads,
    make_wrapper_filter,
)
from gleanhouse.operators.joins import MAX_BROADCAST_BYTES, skew_safe_join

# Wrappers up to this size are joined to each page in full; larger ones are pruned per layout.
_SMALL_WRAPPER_BYTES = 2**17
# Number of groups per host at each level of the tree aggregation.
_MERGE_TREE = (1024, 32, 1)
_SHAPES_IN_MEMORY = 5_000


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Replace ``html`` with ``text``, which holds the article's blocks in page order, one per line.

    Character references are decoded and whitespace within a block is collapsed to a single space.
    Null HTML and pages without an article yield an empty string. URLs that are null or have no host
    share one wrapper. All rows and other columns are preserved; an existing ``text`` column is
    overwritten. By default, the wrappers are learned from ``pages``.
    """
    wrappers = stage(learn_wrappers(pages)) if wrappers is None else wrappers

    @F.arrow_udf("string")
    def extract_text_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        parse_wrapper = lru_cache(maxsize=256)(loads)

        def extract_page_text(html: bytes, wrapper: str | None) -> str:
            shape, slots = tokenize_page(html.decode(errors="replace"))
            page_wrapper = from_shape(shape, _build_slot_evidence(slots), numbered=True)
            main_slot_ids = find_main_slots(
                align(parse_wrapper(wrapper or "[]"), page_wrapper)
            )
            return "\n".join(
                text
                for _, text, _ in sorted(
                    block for slot_id in main_slot_ids for block in slots[slot_id]
                )
            )

        for html_batch, wrapper_batch in batches:
            texts = [
                extract_page_text(html.as_py(), wrapper.as_py())
                for html, wrapper in zip(html_batch, wrapper_batch)
            ]
            yield pa.array(texts, pa.string())

    rows = _with_wrappers(
        pages.select(_extract_host(), F.struct("*").alias("row")), wrappers
    )
    text = extract_text_udf.asNondeterministic()(
        null_to_empty("row.html").cast("binary"), "wrapper"
    )
    passthrough_fields = F.col("row").dropFields("html", "text").alias("row")
    return rows.select(passthrough_fields, text.alias("text")).select("row.*", "text")


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """Learn one ``wrapper`` per ``host``. The result does not depend on the input partitioning."""
    host_html = pages.select(
        _extract_host(), null_to_empty("html").cast("binary").alias("html")
    )
    schema = "host string, part long, wrapper string"
    partial_wrappers = host_html.mapInArrow(_aggregate_by_shape, schema)
    for num_groups in _MERGE_TREE:
        grouped = partial_wrappers.withColumn(
            "group", F.col("part") % num_groups
        ).repartition("host", "group")
        partial_wrappers = grouped.sortWithinPartitions(
            "host", "group", "part"
        ).mapInArrow(_merge, schema)
    return partial_wrappers.drop("part")


def _with_wrappers(rows: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Join each ``row`` to its host's ``wrapper``, pruning large wrappers to the page's layout."""
    is_large = F.octet_length("wrapper") > _SMALL_WRAPPER_BYTES
    if wrappers.where(is_large).isEmpty():
        return skew_safe_join(rows, _broadcast_if_small(wrappers), ["host"])

    @F.arrow_udf("string")
    def extract_layout_udf(html_batch: pa.Array) -> pa.Array:
        shapes = (
            tokenize_page(html.as_py().decode(errors="replace"))[0]
            for html in html_batch
        )
        labels = (sorted(set(shape.split()) - {CLOSE}) for shape in shapes)
        return pa.array(map(" ".join, labels), pa.string())

    large_wrapper_hosts = _broadcast_if_small(wrappers.where(is_large).select("host"))
    layout = extract_layout_udf.asNondeterministic()(
        null_to_empty("row.html").cast("binary")
    )
    large_wrapper_pages = rows.join(
        large_wrapper_hosts, "host", "left_semi"
    ).withColumn("layout", layout)
    layout_wrappers = stage(
        large_wrapper_pages.select("host", "layout")
        .distinct()
        .unionByName(wrappers.where(is_large), allowMissingColumns=True)
        .repartition("host")
        .sortWithinPartitions("host", F.asc_nulls_first("layout"))
        .mapInArrow(
            _narrow_wrappers_to_layouts, "host string, layout string, wrapper string"
        )
    )
    remaining_pages = rows.join(large_wrapper_hosts, "host", "left_anti")
    joined_by_host = skew_safe_join(
        remaining_pages, _broadcast_if_small(wrappers.where(~is_large)), ["host"]
    )
    joined_by_layout = skew_safe_join(
        large_wrapper_pages, _broadcast_if_small(layout_wrappers), ["host", "layout"]
    )
    return joined_by_host.unionByName(joined_by_layout.drop("layout"))


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    estimated_bytes = (
        df.agg(F.sum(F.octet_length(F.concat(*df.columns)) + 64)).first()[0] or 0
    )
    return F.broadcast(df) if estimated_bytes <= MAX_BROADCAST_BYTES else df


def _narrow_wrappers_to_layouts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Prune each host's wrapper to each of its layouts. The wrapper row must precede the layout rows."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, host_rows in groupby(rows, itemgetter("host")):
        prune_wrapper = make_wrapper_filter(loads(next(host_rows)["wrapper"]))
        layout_wrappers = (
            row | {"wrapper": dumps(prune_wrapper(set(row["layout"].split())))}
            for row in host_rows
        )
        while batch := list(islice(layout_wrappers, 256)):
            yield pa.RecordBatch.from_pylist(batch)


def _extract_host() -> Column:
    raw_host = F.regexp_extract("url", r"^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)", 1)
    return F.make_valid_utf8(F.lower(null_to_empty(raw_host))).alias("host")


def _build_slot_evidence(slots: list[list[Block]]) -> list[Evidence]:
    texts = ["\n".join([text for _, text, _ in blocks]) for blocks in slots]
    checksums = [crc32(text.encode()) for text in texts]
    page_checksum = sum(checksums)
    return [
        Evidence(
            1,
            len(text),
            sum([link_length for *_, link_length in blocks]),
            checksum,
            checksum,
            page_checksum,
            page_checksum,
        )
        for blocks, text, checksum in zip(slots, texts, checksums)
    ]


def _aggregate_by_shape(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate the evidence from a task's pages into one wrapper per host and shape."""
    evidence_by_shape: dict[tuple[str, str], list[Evidence]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        yield from _to_record_batches(
            (
                host,
                xxhash.xxh3_64_intdigest(shape.encode()) >> 1,
                from_shape(shape, evidence),
            )
            for (host, shape), evidence in evidence_by_shape.items()
        )
        evidence_by_shape.clear()

    for batch in batches:
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            shape, slots = tokenize_page(html.as_py().decode(errors="replace"))
            evidence, accumulated = _build_slot_evidence(slots), evidence_by_shape.get(
                (host, shape)
            )
            evidence_by_shape[host, shape] = (
                [*map(Evidence.plus, accumulated, evidence)]
                if accumulated
                else evidence
            )
            if len(evidence_by_shape) == _SHAPES_IN_MEMORY:
                yield from flush()
    yield from flush()


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the wrappers of each host and group by aligning them in a single streaming pass."""

    def merge_group(rows: Iterable[dict]) -> Wrapper:
        merged = ()
        for _, part_rows in groupby(rows, itemgetter("part")):
            part_wrapper = reduce(align, (loads(row["wrapper"]) for row in part_rows))
            merged = align(merged, part_wrapper) if merged else part_wrapper
        return merged

    rows = (row for batch in batches for row in batch.to_pylist())
    groups = groupby(rows, itemgetter("host", "group"))
    yield from _to_record_batches(
        (host, group, merge_group(group_rows)) for (host, group), group_rows in groups
    )


def _to_record_batches(
    wrappers: Iterator[tuple[str, int, Wrapper]],
) -> Iterator[pa.RecordBatch]:
    rows = (
        dict(host=host, part=part, wrapper=dumps(wrapper))
        for host, part, wrapper in wrappers
    )
    while batch := list(islice(rows, 256)):
        yield pa.RecordBatch.from_pylist(batch)
