"""Catalog tables and views that expose the data to SQL users."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gleanhouse.schemas import Table
from gleanhouse.sources.filesystem import Folder


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Create or replace a session-scoped temporary view and return it as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


class Namespace:
    """A catalog namespace, created if missing, whose tables are stored under ``location``."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        if not name.isidentifier():
            raise ValueError(f"Not a plain SQL name: {name!r}")
        self.spark, self.name = spark, name
        self._location = Folder(spark, location).location.replace("'", r"\'")
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION '{self._location}'")

    def qualify(self, name: str) -> str:
        return f"{self.name}.{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualify(name))

    def recreate_table(self, table: Table) -> None:
        """Drop the table and recreate it empty with its declared types and defaults.

        The table is external and gets a unique location each time, so dropping it deletes no
        files and leftover data from an interrupted run cannot leak into the next one.
        """
        default_clauses = {
            name: f"DEFAULT {value}" for name, value in table.defaults.items()
        }
        columns_ddl = ", ".join(
            f"{name} {dtype} {default_clauses.get(name, '')}"
            for name, dtype in table.columns.items()
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualify(table.name)}")
        self.spark.sql(
            f"CREATE TABLE {self.qualify(table.name)} ({columns_ddl}) USING parquet "
            f"LOCATION '{self._location}/{table.name}-{uuid4().hex[:12]}'"
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Insert rows by column name. Missing columns get their default, or null if there is none."""
        self.spark.sql(
            f"INSERT INTO {self.qualify(table.name)} BY NAME TABLE {{rows}}", rows=df
        )

    def drop_view(self, name: str) -> None:
        self.spark.sql(f"DROP VIEW IF EXISTS {self.qualify(name)}")

    def create_view(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualify(name)} AS {query}")
