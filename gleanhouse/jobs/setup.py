"""Jobs that register the tables and monitoring views with Spark SQL."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanhouse import schemas
from gleanhouse.jobs.report import JobReport, log_job_report
from gleanhouse.plans import views
from gleanhouse.schemas import (
    NEWS_MASTER,
    NEWS_QUEUE,
    SUBWAY_RIDES,
    TOPIC_MASTER,
    TOPIC_QUEUE,
)
from gleanhouse.session import map_concurrently
from gleanhouse.sources.catalog import Namespace, publish_view
from gleanhouse.sources.store import TableStore

TABLES = (NEWS_QUEUE, NEWS_MASTER, TOPIC_QUEUE, TOPIC_MASTER, SUBWAY_RIDES)
VIEWS = {
    views.STATUS_VIEW: views.STATUS_VIEW_QUERY,
    views.RECENT_VIEW: views.RECENT_VIEW_QUERY,
}


def set_up_catalog(store: TableStore, namespace: str = "crawl") -> JobReport:
    """Recreate the five tables and two views in a namespace, and load the store's rows.

    Returns each object's kind, column count and row count, read back through the catalog.
    """
    catalog = Namespace(store.spark, namespace, f"{store.location}/catalog/{namespace}")
    for name in VIEWS:
        catalog.drop_view(name)
    for table in TABLES:
        catalog.recreate_table(table)
    queue_table = catalog.qualify(TOPIC_QUEUE.name)
    master_table = catalog.qualify(TOPIC_MASTER.name)
    for name, query in VIEWS.items():
        catalog.create_view(name, query.format(queue=queue_table, master=master_table))
    map_concurrently(
        store.spark, lambda table: catalog.append(table, store.read(table)), TABLES
    )

    object_kinds = {table.name: "table" for table in TABLES} | dict.fromkeys(
        VIEWS, "view"
    )
    summaries = (
        _summarize_object(catalog.read(name), name, kind)
        for name, kind in object_kinds.items()
    )
    summary_df = reduce(DataFrame.union, summaries)
    return log_job_report(
        "set_up_catalog", summary_df, tables=len(TABLES), views=len(VIEWS)
    )


def run_sql(store: TableStore, statement: str) -> JobReport:
    """Run Spark SQL over the store's current tables and monitoring views without copying data."""
    table_dfs = {
        name: publish_view(name, store.read(table))
        for name, table in schemas.TABLES.items()
    }
    queue_df = table_dfs[TOPIC_QUEUE.name]
    master_df = table_dfs[TOPIC_MASTER.name]
    publish_view(views.STATUS_VIEW, views.count_queue_by_status(queue_df))
    publish_view(views.RECENT_VIEW, views.get_recent_topics(master_df, queue_df))
    return JobReport(store.spark.sql(statement), {})


def _summarize_object(df: DataFrame, name: str, kind: str) -> DataFrame:
    return df.agg(
        F.lit(name).alias("object_name"),
        F.lit(kind).alias("object_kind"),
        F.lit(len(df.columns)).alias("column_count"),
        F.count("*").alias("row_count"),
    )
