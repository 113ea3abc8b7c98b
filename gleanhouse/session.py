"""SparkSession setup and concurrency helpers. The library also works with your own session."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from operator import call

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    # Split skewed join partitions even when that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run many short stages, so share the codegen cache to avoid recompilation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("gleanhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run an independent Spark action per item in a thread pool and return the results in order."""

    def submit_action(item: object) -> Future:
        """Submit the action with a copy of the caller's local properties and scratch scope."""
        return pool.submit(
            copy_context().run, inheritable_thread_target(spark)(action), item
        )

    with ThreadPoolExecutor() as pool:
        futures = [submit_action(item) for item in items]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, call, steps)
