"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gleanhouse.sources.filesystem import TemporaryFolder

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs in one process may leave it unset. The system's temporary folder then
    serves, and the session's settings stay as they are.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared storage, deleted when its scope or the application exits."""
    folder = TemporaryFolder(spark, get_shared_folder(spark), prefix)
    if scope := _SCOPE.get():
        scope.callback(folder.remove)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created within a block or decorated function when it exits.

    Use this for a micro-batch, or for a job whose result reads only committed tables.
    """
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame so that a plan can reuse it without recomputation.

    Writing Parquet instead of caching or checkpointing allows column pruning in downstream
    reads and lets Spark choose join strategies from the actual data size.
    """
    spark = rows.sparkSession
    location = f"{create_scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)
