"""Incrementally load the store warehouse from a stream of raw records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gleanhouse.jobs.warehouse import count_records, build_merge_changes
from gleanhouse.operators.joins import make_key_prefilter
from gleanhouse.plans import stores
from gleanhouse.schemas import STORE_BATCHES, STORE_FACT
from gleanhouse.sources.scratch import materialize
from gleanhouse.sources.store import Change, TableStore, append
from gleanhouse.streaming.runner import start_stream


def stream_stores(
    store: TableStore, ods: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update the fact table and data marts, ignoring records older than the stored version."""

    def build_changes(
        snapshot: TableStore, batch_df: DataFrame, batch_id: int
    ) -> list[Change]:
        latest_df = materialize(stores.get_latest_store_records(batch_df))
        stored_df = make_key_prefilter(latest_df, STORE_FACT.key)(
            snapshot.read(STORE_FACT)
        )
        classified_df = stores.classify_store_changes(latest_df, stored_df)
        upserts_df = classified_df.where(
            F.isnull("stored") | (F.col("rec_no") > F.col("stored.rec_no"))
        )
        counts_df = STORE_BATCHES.rows(
            snapshot.spark, {"batch_id": batch_id, **count_records(batch_df)}
        )
        return [
            *build_merge_changes(snapshot, materialize(upserts_df)),
            append(STORE_BATCHES, counts_df),
        ]

    return start_stream(
        "stores", store, stores.parse_ods_records(ods), build_changes, every
    )
