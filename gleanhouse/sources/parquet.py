"""Read input tables stored as Parquet files or folders named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from gleanhouse.schemas import Table


def file_name(table: Table) -> str:
    return f"{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table from a folder using its declared schema."""
    return spark.read.schema(table.schema).parquet(f"{folder}/{file_name(table)}")


def read_tables(
    spark: SparkSession, folder: str, *tables: Table
) -> dict[str, DataFrame]:
    """Read tables from a folder into a dict keyed by table name."""
    return {table.name: read_table(spark, folder, table) for table in tables}
