"""Streaming link discovery from list page captures."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gleanhouse.plans.discovery import (
    ListFlow,
    deduplicate_links,
    build_queue_rows,
    filter_new_links,
)
from gleanhouse.plans.list_pages import explode_links
from gleanhouse.sources.scratch import materialize
from gleanhouse.sources.store import Change, TableStore, append
from gleanhouse.streaming.runner import start_stream


def stream_links(
    store: TableStore,
    captures: DataFrame,
    flow: ListFlow,
    every: str | None = None,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Enqueue new links found on incoming list pages.

    Links are deduplicated against the queue table. Unlike watermarked state, it never expires,
    so a link that reappears months later is still recognized as a duplicate.
    """

    def build_changes(
        snapshot: TableStore, batch_df: DataFrame, _: int
    ) -> list[Change]:
        queue_df = snapshot.read(flow.queue)
        links_df = materialize(
            deduplicate_links(explode_links(flow.read_pages(batch_df)), flow.identity)
        )
        new_links_df = filter_new_links(links_df, flow.known_links(queue_df))
        return [
            append(
                flow.queue,
                build_queue_rows(new_links_df, queue_df, flow.source_type, clock()),
            )
        ]

    return start_stream(flow.name, store, captures, build_changes, every)
