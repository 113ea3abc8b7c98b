"""Row numbering and ranking without moving a whole table into a single partition."""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanhouse.operators.joins import skew_safe_join
from gleanhouse.session import run_concurrently
from gleanhouse.sources.scratch import materialize

# Spark collects the rows of a LIMIT in one task. Larger slices use row numbering instead.
MAX_TOP_ROWS = 1_000


def largest_id(rows: DataFrame, name: str = "seq_no") -> int:
    """Return the maximum existing id, or 0 if the table is empty."""
    return rows.agg(F.max(name)).first()[0] or 0


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], name: str = "seq_no", after: int = 0
) -> DataFrame:
    """Number rows ``after + 1``, ``after + 2``, ... without gaps, like an auto-increment key.

    The rows are range-partitioned and sorted, and each partition is numbered by its own task.
    ``order`` must have no ties, so that the numbers are deterministic across task retries.
    """
    sorted_rows = rows.orderBy(*order).withColumn("_range", F.spark_partition_id())
    return number_presorted_rows(sorted_rows, ["_range"], name, after).drop("_range")


def assign_next_seq_no(
    target: DataFrame, rows: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Assign ``seq_no`` values to new rows, continuing from the target table's maximum."""
    jobs = partial(number_rows, rows, order), partial(largest_id, target)
    numbered, max_seq_no = run_concurrently(rows.sparkSession, *jobs)
    return numbered.withColumn("seq_no", F.col("seq_no") + max_seq_no)


def number_presorted_rows(
    rows: DataFrame,
    run_keys: Sequence[str],
    name: str = "seq_no",
    after: int = 0,
    counted: Column | None = None,
    has_header: Column | None = None,
) -> DataFrame:
    """Number rows that are already sorted, without shuffling them.

    Rows with the same ``run_keys`` form a sorted run (a range partition or file split) and must
    be contiguous within one partition. Runs are ordered by those keys. Rows that don't satisfy
    ``counted`` are dropped, as is the first input row of any run where ``has_header`` is true.
    Only one summary row per run is collected to the driver.
    """
    # Each of the two counters increments only on the rows where it is evaluated.
    line_id = F.monotonically_increasing_id()
    record_id = F.monotonically_increasing_id()
    counters = {"_slot": record_id if counted is None else F.when(counted, record_id)}
    header_offset = F.lit(0)
    if has_header is not None:
        counters["_line"] = line_id
        header_offset = (
            F.max(has_header) & F.min_by("_slot", "_line").isNotNull()
        ).cast("int")
    indexed = materialize(rows.withColumns(counters))
    summaries = indexed.groupBy(*run_keys).agg(
        (F.min("_slot") + header_offset).alias("_first_slot"),
        (F.count("_slot") - header_offset).alias("_size"),
    )
    runs = summaries.toArrow().sort_by([(column, "ascending") for column in run_keys])
    sizes = runs["_size"].to_numpy()
    runs = runs.append_column(
        "_first_number", pa.array(after + 1 + sizes.cumsum() - sizes)
    )
    index_in_run = F.col("_slot") - F.col("_first_slot")
    return (
        indexed.join(rows.sparkSession.createDataFrame(runs), list(run_keys))
        .where(index_in_run >= 0)
        .withColumn(name, F.col("_first_number") + index_in_run)
        .drop("_line", "_slot", "_first_slot", "_size", "_first_number")
    )


def slice_rows(
    rows: DataFrame, order: str, offset: int = 0, limit: int | None = None
) -> DataFrame:
    """Skip ``offset`` rows and return the next ``limit``, or all. ``order`` must be unique."""
    if limit is None and offset == 0:
        return rows
    if limit is not None and offset + limit <= MAX_TOP_ROWS:
        return rows.orderBy(order).offset(offset).limit(limit)
    numbered = number_rows(rows, [order], "_place").where(F.col("_place") > offset)
    if limit is not None:
        numbered = numbered.where(F.col("_place") <= offset + limit)
    return numbered.select(*rows.columns)


def top_rows(rows: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based rank in ``place``. Each task keeps only ``n``."""
    rank = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(n).select(rank.alias("place"), "*")


def top_per_group(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[Column | str],
    n: int = 1,
    ties: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows per group with a 1-based rank in ``place``.

    With ``ties``, tied rows share a rank. Spark applies the window group limit in every task
    before the shuffle, so large groups stay cheap.
    """
    rank_function = F.rank() if ties else F.row_number()
    rank = rank_function.over(Window.partitionBy(*group_keys).orderBy(*order))
    return rows.withColumn("place", rank).where(F.col("place") <= n)


def rank_by_count(rows: DataFrame, score_col: str) -> DataFrame:
    """Add a rank as ``place``: one plus the number of rows with a higher integer score.

    Only the score histogram is ranked in a single task. It stays small even for large tables,
    because the absolute values of n distinct integer scores sum to at least about n^2 / 4.
    """
    rows = materialize(rows)
    higher_scores = Window.orderBy(F.desc(score_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.coalesce(F.sum("count").over(higher_scores), F.lit(0)) + 1
    ranks = (
        rows.groupBy(score_col)
        .count()
        .select(score_col, rank.cast("int").alias("place"))
    )
    return skew_safe_join(rows, ranks, [score_col]).select(*rows.columns, "place")
