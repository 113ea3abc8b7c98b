"""Joins optimized for skewed keys and for inputs of very different sizes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 * 2**20
# Per-entry overhead in a broadcast hash table, excluding the key itself.
_BYTES_PER_ENTRY = 64


def skew_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to a ``table`` with one row per key.

    Adaptive query execution splits a skewed partition only if both join inputs come directly from
    a shuffle. A table just aggregated by the join key doesn't, so the hot key would end up in a
    single task. Adding the key's hash to the join keys forces a separate shuffle of the table.
    It also speeds up the sort, since URLs share a common prefix.
    """
    if rows.select(*keys).dtypes != table.select(*keys).dtypes:
        raise TypeError(f"The keys {list(keys)} need the same types on both sides.")
    digest = F.xxhash64(*keys)
    hashed = table.withColumn("_digest", digest)
    return (
        rows.withColumn("_digest", digest)
        .join(hashed, ["_digest", *keys], how)
        .drop("_digest")
    )


def semi_join(rows: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is in ``other_df``. Either side may be skewed."""
    return skew_safe_join(rows, other_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is not in ``other_df``. Either side may be skewed."""
    return skew_safe_join(rows, other_df.select(*keys).distinct(), keys, "left_anti")


def make_key_prefilter(
    batch: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that prefilters a large table by a materialized batch's join keys.

    An outer or anti join from the batch would shuffle the whole table, because Spark can't
    broadcast the preserved side. If the batch's keys fit within ``MAX_BROADCAST_BYTES``,
    they are broadcast and the table is filtered at the scan; otherwise the join shuffles it.
    Either way, Parquet skips the row groups outside the batch's range of the first key.
    """
    predicate, _ = _build_key_predicate(batch, keys)
    return lambda table: table.where(predicate)


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows of a large table whose key is in a materialized batch.

    The batch's measured size only determines the join strategy: broadcast or shuffle.
    """
    predicate, is_exact = _build_key_predicate(batch, keys)
    return (
        table.where(predicate)
        if is_exact
        else semi_join(table.where(predicate), batch, keys)
    )


def _build_key_predicate(batch: DataFrame, keys: Sequence[str]) -> tuple[Column, bool]:
    """Return a predicate matching all batch keys, and whether it is exact (no false positives)."""
    keys_df = batch.select(*keys)
    entry_size = F.octet_length(F.concat_ws("", *keys)) + _BYTES_PER_ENTRY
    size, min_key, max_key = keys_df.agg(
        F.sum(entry_size), F.min(keys[0]), F.max(keys[0])
    ).first()
    in_range = F.col(keys[0]).between(min_key, max_key)
    if size and size <= MAX_BROADCAST_BYTES:
        # Unlike a semi join, a subquery is pushed down below any joins in the table's plan.
        return in_range & F.struct(*keys).isin(F.broadcast(keys_df)), True
    return in_range, not size
