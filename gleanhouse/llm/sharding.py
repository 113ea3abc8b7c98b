"""Split a corpus into shards of near-equal byte size using histogram sort.

Sampling is unreliable on a skewed corpus, where a few documents or one group of duplicates hold
many of the bytes. Instead, the bytes between candidate boundaries are counted exactly, on a narrow
table of keys and sizes. Only buckets that contain a target boundary are refined, until every
boundary is within tolerance. The documents themselves are then shuffled once.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanhouse.llm.frames import (
    search_sorted,
    array_literal,
    null_to_empty,
    get_shuffle_partitions,
    stage,
)
from gleanhouse.sources.scratch import scratch_scope

# Sort each shard in ranges of at most about this size to keep parallelism high with few shards.
RANGE_BYTES = 256 * 2**20
_PROBES_PER_BUCKET = 64

# A composite sort key: the key, then a hash of the id as a tiebreaker.
Point = tuple[int, int]


class _HistogramBucket(NamedTuple):
    """Statistics for the rows between two adjacent probes."""

    low_key: int
    low_tie: int
    high_key: int
    high_tie: int
    size: int
    rows: int
    largest: int

    @property
    def start(self) -> Point:
        return self.low_key, self.low_tie

    def probes(self, count: int) -> set[Point]:
        """Return evenly spaced split points by key, or by tiebreaker if the bucket has one key."""

        def split_range(low: int, high: int) -> set[int]:
            return {high - (high - low) * step // count for step in range(count)}

        if self.low_key < self.high_key:
            return {
                (key, self.low_tie) for key in split_range(self.low_key, self.high_key)
            }
        return {(self.low_key, tie) for tie in split_range(self.low_tie, self.high_tie)}


def stored_bytes(text: Column | str = "text") -> Column:
    """Return the text's UTF-8 byte length plus one separator byte. Null text counts as empty."""
    return F.octet_length(null_to_empty(text)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: Column | None = None,
    size: Column | None = None,
    tolerance: float = 0.002,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns in key order, with contiguous slots per shard.

    ``key`` is an integer, sorted nulls first. It defaults to a hash of the text, which randomizes
    the order and keeps duplicates adjacent. ``size`` is a row's size in bytes, at least 1, and
    defaults to ``stored_bytes``. Each boundary deviates from its ideal position by at most
    ``tolerance`` times the shard size or the largest document's size, whichever is greater. Equal
    keys share a shard unless that would violate this bound; rows with the same key and ``doc_id``
    always do.

    Every input row is returned once, including duplicates and rows with null ids or texts. Existing
    ``shard`` and ``slot`` columns are replaced. With fewer rows than shards, some shards are empty.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    key = F.xxhash64(null_to_empty("text")) if key is None else key.cast("long")
    size = stored_bytes() if size is None else F.greatest(size.cast("long"), F.lit(1))
    sort_key = F.struct(
        F.coalesce(key, F.lit(-(2**63))).alias("key"), F.xxhash64("doc_id").alias("tie")
    ).alias("point")
    with scratch_scope():
        sizes = stage(docs.select(sort_key, size.alias("size")))
        splitters, row_offsets = _find_splitters(sizes, shards, tolerance)

    ranges_per_shard = len(row_offsets) // shards
    slot_offsets = [
        offset - row_offsets[i - i % ranges_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    index_in_range = (
        F.row_number().over(Window.partitionBy("range").orderBy("point")) - 1
    )
    return (
        docs.select(sort_key, F.struct("*").dropFields("shard", "slot").alias("row"))
        .withColumn("range", _bucket_index(splitters))
        .repartitionById(len(row_offsets), "range")
        .select(
            "row.*",
            F.floor(F.col("range") / ranges_per_shard).cast("int").alias("shard"),
            (
                F.get(array_literal(slot_offsets, "long"), "range") + index_in_range
            ).alias("slot"),
        )
    )


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write the documents to a new Parquet directory, partitioned by shard and sorted by slot."""
    sharded_df = assign_shards(docs, shards).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(path)


def _find_splitters(
    sizes: DataFrame, shards: int, tolerance: float
) -> tuple[list[Point], list[int]]:
    """Return the range boundaries and the starting row offset of each range."""
    buckets = _compute_histogram(sizes, [])
    if not buckets:
        return [], [0] * shards
    total_bytes = buckets[0].size
    max_row_bytes = buckets[0].largest
    ranges_per_shard = ceil(
        max(get_shuffle_partitions(sizes.sparkSession), total_bytes / RANGE_BYTES)
        / shards
    )
    n_ranges = shards * ranges_per_shard
    while True:
        byte_offsets = [0, *accumulate(bucket.size for bucket in buckets)]
        splits, buckets_to_refine = [], Counter()
        for boundary in range(1, n_ranges):
            target = total_bytes * boundary // n_ranges
            i = bisect_right(byte_offsets, target) - 1
            error, split = min(
                (target - byte_offsets[i], i), (byte_offsets[i + 1] - target, i + 1)
            )
            splits.append(split)
            # Boundaries within a shard only balance tasks, so they can be approximate.
            max_error = (
                total_bytes / n_ranges / 4
                if boundary % ranges_per_shard
                else tolerance * total_bytes / shards
            )
            bucket = buckets[i]
            should_split_ties = (
                bucket.low_tie < bucket.high_tie and error > max_row_bytes
            )
            if error > max_error and (
                bucket.low_key < bucket.high_key or should_split_ties
            ):
                buckets_to_refine[bucket] += 1
        if not buckets_to_refine:
            row_offsets = [0, *accumulate(bucket.rows for bucket in buckets)]
            splitters = [
                buckets[split].start for split in splits if split < len(buckets)
            ]
            return splitters, [row_offsets[split] for split in [0, *splits]]
        probes = {bucket.start for bucket in buckets}
        for bucket, n_targets in buckets_to_refine.items():
            probes |= bucket.probes(max(_PROBES_PER_BUCKET, 3 * n_targets))
        buckets = _compute_histogram(sizes, sorted(probes))


def _compute_histogram(
    sizes: DataFrame, probes: Sequence[Point]
) -> list[_HistogramBucket]:
    """Return the non-empty buckets in order. Each task shuffles at most one row per bucket."""
    buckets = sizes.groupBy(_bucket_index(probes).alias("cell")).agg(
        F.min("point.key"),
        F.min("point.tie"),
        F.max("point.key"),
        F.max("point.tie"),
        F.sum("size"),
        F.count("*"),
        F.max("size"),
    )
    return sorted(_HistogramBucket(*row) for row in buckets.drop("cell").collect())


def _bucket_index(probes: Sequence[Point]) -> Column:
    bounds = [{"key": key, "tie": tie} for key, tie in probes]
    return search_sorted(F.col("point"), bounds, "struct<key: long, tie: long>")
