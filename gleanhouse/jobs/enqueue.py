"""Link discovery jobs that enqueue pending rows from captured list pages."""

from datetime import datetime
from functools import partial

from pyspark.sql import functions as F

from gleanhouse.functions.text import blind_key
from gleanhouse.functions.urls import is_topic_url
from gleanhouse.jobs.report import JobReport, log_job_report
from gleanhouse.operators.quality import totals
from gleanhouse.plans import discovery
from gleanhouse.plans.discovery import DUPLICATE_LIMIT, ListFlow
from gleanhouse.plans.list_pages import explode_links
from gleanhouse.plans.queue import METADATA_FLOW
from gleanhouse.plans.sites import DEFAULT_FORUM, Forum
from gleanhouse.schemas import LIST_CAPTURES, TOPIC_QUEUE
from gleanhouse.session import run_concurrently
from gleanhouse.sources.scratch import materialize, scratch_scope
from gleanhouse.sources.store import TableStore, append


@scratch_scope()
def enqueue_sweeps(
    store: TableStore,
    flow: ListFlow,
    run_time: datetime,
    duplicate_limit: int = DUPLICATE_LIMIT,
) -> JobReport:
    """Enqueue new links from each sweep of the list pages, stopping at the duplicate limit.

    Returns the new queue rows. Of the remaining links, ``skipped`` counts duplicates and
    ``ignored`` counts those after a sweep's cutoff.
    """
    queue_df = store.read(flow.queue)
    pages_df = materialize(flow.read_pages(store.read(LIST_CAPTURES)))
    classified_df = materialize(
        discovery.classify_sweep_links(
            pages_df, flow.known_links(queue_df), duplicate_limit
        )
    )
    links_df = discovery.deduplicate_links(explode_links(classified_df), flow.identity)
    new_rows_df = discovery.build_queue_rows(
        links_df, queue_df, flow.source_type, run_time
    )
    (inserted_df,) = store.commit(
        append(flow.queue, new_rows_df), progress={flow.name: run_time.isoformat()}
    )

    metrics = {
        "reached": F.array_size("links") + F.col("skipped"),
        "ignored": "ignored",
    }
    link_counts, saved_count = run_concurrently(
        store.spark, partial(totals, classified_df, **metrics), inserted_df.count
    )
    skipped_count = link_counts["reached"] - saved_count
    return log_job_report(
        flow.name,
        inserted_df,
        saved=saved_count,
        skipped=skipped_count,
        ignored=link_counts["ignored"],
    )


def has_enqueued(store: TableStore, flow: ListFlow, run_time: datetime) -> bool:
    """Check whether ``enqueue_sweeps`` has already committed for this ``run_time``."""
    return store.progress.get(flow.name) == run_time.isoformat()


def enqueue_backfill(
    store: TableStore, flow: ListFlow, run_time: datetime
) -> JobReport:
    """Enqueue new links from all captured list pages, with no duplicate limit.

    Returns the new queue rows with their first-seen position and occurrence count (``sightings``).
    """
    queue_df = store.read(flow.queue)
    links_df = explode_links(flow.read_pages(store.read(LIST_CAPTURES)))
    deduplicated_df = materialize(discovery.deduplicate_links(links_df, flow.identity))
    new_links_df = discovery.filter_new_links(
        deduplicated_df, flow.known_links(queue_df)
    )
    new_rows_df = discovery.build_queue_rows(
        new_links_df, queue_df, flow.source_type, run_time
    )
    (inserted_df,) = store.commit(append(flow.queue, new_rows_df))

    link_count = totals(deduplicated_df, links="sightings")["links"]
    saved_count = inserted_df.count()
    return log_job_report(
        f"{flow.name}_backfill",
        new_rows_df,
        saved=saved_count,
        skipped=link_count - saved_count,
    )


@scratch_scope()
def discover_topics(
    store: TableStore,
    run_time: datetime,
    forum: Forum = DEFAULT_FORUM,
    case_blind: bool = False,
) -> JobReport:
    """Enqueue topic URLs from the latest list and the comment feed that are not already queued.

    Returns the new queue rows. Links that aren't this forum's topics count as ``invalid``.
    """
    queue_df = store.read(TOPIC_QUEUE)
    candidates_df = discovery.extract_topic_candidates(store.read(LIST_CAPTURES), forum)
    candidates_df = candidates_df.withColumn(
        "valid", is_topic_url(F.col("url"), forum.base_url)
    )
    known_urls_df = queue_df.selectExpr("source_url AS url")
    is_valid = F.col("valid")
    if case_blind:
        candidates_df = candidates_df.withColumns(
            {"spelling": F.col("url"), "url": blind_key("url")}
        )
        known_urls_df = known_urls_df.withColumn("url", blind_key("url"))
    deduplicated_df = materialize(
        discovery.deduplicate_links(candidates_df, ["url", "valid"])
    )
    new_links_df = discovery.filter_new_links(
        deduplicated_df.where(is_valid), known_urls_df
    )
    new_rows_df = discovery.build_queue_rows(
        new_links_df, queue_df, METADATA_FLOW, run_time
    )
    (inserted_df,) = store.commit(append(TOPIC_QUEUE, new_rows_df))

    occurrences = F.col("sightings")
    metrics = {
        "valid": F.when(is_valid, occurrences),
        "invalid": F.when(~is_valid, occurrences),
    }
    link_counts, saved_count = run_concurrently(
        store.spark, partial(totals, deduplicated_df, **metrics), inserted_df.count
    )
    skipped_count = link_counts["valid"] - saved_count
    return log_job_report(
        "discover_topics",
        inserted_df,
        saved=saved_count,
        skipped=skipped_count,
        invalid=link_counts["invalid"],
    )
