"""Deduplicate rows by key using an explicit ordering.

Uses aggregates rather than window functions: partial aggregation reduces each task's rows to one
per key before the shuffle, so even a heavily skewed key costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key by ``order``, whose values must be non-null."""
    return _select_per_key(df, keys, order, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key by ``order``, whose values must be non-null."""
    return _select_per_key(df, keys, order, F.max_by)


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_fn: Callable[[Column, Column | str], Column],
) -> DataFrame:
    columns, grouped = df.columns, df.groupBy(*keys)
    value_cols = [c for c in columns if c not in keys]
    if len(order) == 1:
        # One aggregate per column lets Spark push column pruning down to the scan.
        return grouped.agg(*(agg_fn(c, order[0]).alias(c) for c in value_cols)).select(
            *columns
        )
    # A composite sort key is too expensive to buffer and compare once per column.
    deduped_df = grouped.agg(
        agg_fn(F.struct(*value_cols), F.struct(*order)).alias("_row")
    )
    return deduped_df.select(*(c if c in keys else f"_row.{c}" for c in columns))
