"""Approximate aggregations. Each task shuffles one fixed-size sketch per group instead of rows."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanhouse.sources.scratch import materialize

# 2^14 HyperLogLog registers take at most 16 kB and have a standard error of 0.8%.
_REGISTER_BITS = 14
# A frequent-items sketch with n counters has a maximum error of 3.5 / n times the total count.
_FREQUENT_ITEMS_ERROR = 3.5
# Partial sketches are merged in this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def estimate_distinct_count(column: Column | str) -> Column:
    """Return an aggregate expression that estimates the number of distinct non-null values."""
    # Hash first so that the sketch doesn't have to decode and copy every string.
    hashed = F.when(F.isnotnull(column), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _REGISTER_BITS))


def find_frequent_items(
    items: DataFrame, column: str, share: float, tolerance: float
) -> DataFrame:
    """Return ``(column, occurrences, total)`` for values in at least ``share`` of the rows.

    No value with a frequency below ``share - tolerance`` is returned, and the error of each
    estimated count is less than ``tolerance`` times the exact ``total``. Nulls are ignored.
    """
    # A group's sketch and its top-k truncation each add up to a quarter of the tolerated error.
    top_k = ceil(4 / tolerance)
    max_items_tracked = ceil(_FREQUENT_ITEMS_ERROR * top_k)
    summaries = materialize(
        items.where(F.col(column).isNotNull())
        .groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .agg(
            F.expr(f"approx_top_k({column}, {top_k}, {max_items_tracked})").alias(
                "leading"
            ),
            F.count("*").alias("size"),
        )
    )
    total = summaries.agg(F.sum("size")).first()[0] or 0
    return (
        summaries.select(F.inline("leading"))
        .groupBy(F.col("item").alias(column))
        .agg(
            F.sum("count").alias("occurrences"),
            F.lit(total).cast("bigint").alias("total"),
        )
        .where(F.col("occurrences") >= (share - tolerance / 2) * total)
    )
