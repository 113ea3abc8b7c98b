"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanhouse.sources.scratch import create_scratch_folder, scratch_scope

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact beyond the 53-bit precision of a double."""
    return F.call_function("div", dividend, F.lit(divisor))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stage(
    df: DataFrame, location: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a new Parquet table, by default in the shared scratch folder, and read it back.

    This truncates the lineage: losing an executor no longer triggers upstream recomputation, so the
    upstream shuffle files are cleaned up.
    """
    spark = df.sparkSession
    location = location or f"{create_scratch_folder(spark, 'step')}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.partitionBy(*by).parquet(location)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(location)


def stage_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the DataFrame returned by ``build`` and delete its intermediate staging tables."""
    location = f"{create_scratch_folder(spark, 'result')}/rows"
    with scratch_scope():
        return stage(build(), location)


def row_key(*content_cols: Column | str) -> Column:
    """Build a composite key from ``doc_id`` and a content hash to disambiguate null or duplicate ids."""
    return F.struct(F.col("doc_id"), F.xxhash64(*content_cols).alias("content")).alias(
        "row_key"
    )


def fetch_rows(
    docs: DataFrame, key: Column, keys_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join ``keys_df`` to one document per ``row_key``, adding its columns as the ``row`` struct.

    If both inputs are already partitioned by the ``by`` columns, rows are matched within those
    partitions.
    """
    keyed_docs = docs.select(*by, key, F.struct("*").alias("row"))
    join_keys = [*by, "row_key"]
    return keyed_docs.dropDuplicates(join_keys).join(keys_df, join_keys)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def search_sorted(
    value: Column, bounds: Sequence, element_type: str = "long"
) -> Column:
    """Count the ascending ``bounds`` that are less than or equal to ``value``, using binary search."""
    bounds_array = array_literal(bounds, element_type)
    strides = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    return F.aggregate(array_literal(strides, "int"), F.lit(0), advance)
