"""Read incoming files as a stream and commit each micro-batch exactly once."""

import json
import logging
from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gleanhouse.schemas import Table
from gleanhouse.sources.filesystem import Folder
from gleanhouse.sources.parquet import file_name, read_table
from gleanhouse.sources.scratch import create_scratch_folder, scratch_scope
from gleanhouse.sources.store import Change, ConcurrentCommitError, TableStore

_LOG = logging.getLogger("gleanhouse")

# Takes the current store snapshot, a micro-batch and its number, and returns the changes to commit.
Step = Callable[[TableStore, DataFrame, int], Sequence[Change]]


def read_parquet_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files from a folder using the table's schema."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_as_stream(
    spark: SparkSession, input_folder: str, table: Table, batches: int = 3
) -> DataFrame:
    """Replay an archived input table in approximately ``batches`` micro-batches for a backfill.

    A micro-batch reads whole files, so a table with too few files is split into more first.
    """
    df = read_table(spark, input_folder, table)
    folder = f"{input_folder}/{file_name(table)}"
    if len(df.inputFiles()) < max(batches, 2):
        folder = f"{create_scratch_folder(spark, 'replay')}/{file_name(table)}"
        df.write.option("maxRecordsPerFile", ceil(df.count() / batches)).parquet(folder)
        df = spark.read.schema(table.schema).parquet(folder)
    return read_parquet_stream(
        spark, folder, table, ceil(len(df.inputFiles()) / batches)
    )


def get_max_seq_no(store: TableStore, table: Table, progress_key: str) -> int:
    """Return a growing table's maximum ``seq_no``. The next commit saves it under ``progress_key``.

    Filtering on the previous high-water mark lets Parquet predicate pushdown skip older rows.
    """
    high_water_mark = store.progress.get(progress_key)
    df = store.read(table)
    if high_water_mark is not None:
        df = df.where(F.col("seq_no") > high_water_mark)
    (max_seq_no,) = df.agg(F.greatest(F.max("seq_no"), F.lit(high_water_mark))).first()
    store.note(progress_key, max_seq_no)
    return max_seq_no or 0


def start_stream(
    name: str,
    store: TableStore,
    stream_df: DataFrame,
    build_changes: Step,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Commit each micro-batch's changes, at ``trigger_interval`` if set, else until input runs out.

    The batch ID is committed with the changes. Spark may replay the last batch after a restart,
    and the ID shows whether it was already applied. Batch IDs are scoped to a checkpoint, so a
    stream that loses its checkpoint reprocesses all of its files.
    """
    progress_key = f"streams/{name}"
    checkpoint = Folder(store.spark, f"{store.location}/_streams/{name}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(checkpoint.read_text("metadata"))["id"]
        while True:
            snapshot = store.reopen()
            last_progress = snapshot.progress.get(
                progress_key, {"query": None, "number": -1}
            )
            if (
                last_progress["query"] == query_id
                and last_progress["batch"] >= batch_id
            ):
                # A stateful query commits its state only when the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            progress = {
                "query": query_id,
                "batch": batch_id,
                "number": last_progress["number"] + 1,
            }
            try:
                with scratch_scope():
                    snapshot.commit(
                        *build_changes(snapshot, batch_df, progress["number"]),
                        progress={progress_key: progress},
                    )
                _LOG.info("%s: committed batch %d", name, progress["number"])
                return
            except ConcurrentCommitError:
                _LOG.info("%s: another job committed first; redoing the batch", name)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint.location)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
