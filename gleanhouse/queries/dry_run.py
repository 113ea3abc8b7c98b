"""Helpers for running a job without persisting its changes."""

from datetime import datetime

from pyspark.sql import SparkSession

from gleanhouse.sources.scratch import create_scratch_folder
from gleanhouse.sources.store import TableStore

# Dry runs use a fixed timestamp so that their results are deterministic.
RUN_TIME = datetime(2025, 9, 1)


def create_scratch_store(spark: SparkSession, data_dir: str) -> TableStore:
    """Create a session-scoped store seeded with the tables in ``data_dir``."""
    return TableStore(spark, create_scratch_folder(spark, "store"), inputs=data_dir)
