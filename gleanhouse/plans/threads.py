"""Forum thread ingestion: insert new threads in full and update the comments of existing ones."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanhouse.functions.times import timestamp_ntz_literal
from gleanhouse.operators.joins import semi_join, make_key_prefilter
from gleanhouse.operators.merge import update_rows
from gleanhouse.operators.ordering import assign_next_seq_no, top_per_group
from gleanhouse.plans.captures import CAPTURE_ORDER, with_page_content
from gleanhouse.plans.item_pages import (
    NOT_LOADED,
    THREAD_SELECTORS,
    with_thread,
    with_verdict,
)
from gleanhouse.plans.queue import (
    DONE,
    FAILED,
    RETRY_LIMIT,
    THREAD_FLOW,
    status_from_error,
    load_error_message,
    get_requested_captures,
    join_on_url,
)


def extract_threads(
    batch: DataFrame, master: DataFrame, captures: DataFrame
) -> DataFrame:
    """Extract the thread and routing columns per batch URL. Only new threads keep their HTML."""
    threads = with_thread(
        with_page_content(get_requested_captures(batch, captures, master), captures)
    )
    is_new = F.isnull("target_seq_no") & F.isnull("fail_reason")
    error = F.when(F.isnull("html"), load_error_message()).otherwise(
        F.col("fail_reason")
    )
    extracted = threads.withColumns(
        {"full_contents": F.when(is_new, F.col("html")), "error": error}
    )
    return extracted.drop("html", "load_error")


def resolve_queue_outcomes(batch: DataFrame, threads: DataFrame) -> DataFrame:
    """Add ``route``, ``target_seq_no``, ``fail_reason`` and the final status to the queue batch."""
    outcomes = threads.select(
        "url", "first_seq_no", "target_seq_no", "fail_reason", "error"
    )
    just_inserted = F.isnull("fail_reason") & (F.col("seq_no") > F.col("first_seq_no"))
    route = F.when(
        F.col("target_seq_no").isNotNull() | just_inserted, "update"
    ).otherwise("insert")
    return join_on_url(batch, outcomes).withColumns(
        {"route": route, "status": status_from_error("fail_reason")}
    )


def build_thread_inserts(
    threads: DataFrame, master: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the master rows to insert from ``extract_threads`` output, numbered in queue order."""
    new_threads = threads.where(F.isnull("fail_reason") & F.isnull("target_seq_no"))
    ids = assign_next_seq_no(
        master, new_threads.select("first_seq_no"), ["first_seq_no"]
    )
    return new_threads.join(ids.hint("shuffle_hash"), "first_seq_no").withColumns(
        {"news_url": F.col("url"), "news_update": timestamp_ntz_literal(run_time)}
    )


def build_thread_updates(
    threads: DataFrame, master: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the master rows with updated comments from materialized ``extract_threads`` output."""
    existing_threads = threads.where(
        F.isnull("fail_reason") & F.col("target_seq_no").isNotNull()
    )
    comments = existing_threads.select(
        F.col("target_seq_no").alias("seq_no"),
        "news_comments",
        timestamp_ntz_literal(run_time).alias("news_update"),
    )
    return update_rows(
        make_key_prefilter(comments, ["seq_no"])(master), comments, "seq_no"
    )


def simulate_retries(
    queue: DataFrame, captures: DataFrame, retry_limit: int = RETRY_LIMIT
) -> DataFrame:
    """Simulate retries of failed thread rows, using each URL's k-th capture for the k-th retry.

    Adds ``attempts``, the successful ``capture_id`` and the last ``fail_reason``. No loop is
    needed: a row succeeds exactly when its URL's first valid capture is within its retries left.
    """
    failed = queue.where(
        (F.col("source_type") == THREAD_FLOW) & (F.col("status") == FAILED)
    )
    retries_left = F.greatest(retry_limit - F.col("retry_count"), F.lit(0))
    max_retries_left = failed.agg(F.max(retries_left)).first()[0] or 0
    urls = failed.where(retries_left > 0).select(F.col("source_url").alias("url"))
    joined = join_on_url(
        failed, _validate_first_captures(urls, captures, max_retries_left)
    )

    allowed_attempts = F.slice("tries", 1, retries_left)
    first_success = F.get(
        F.filter(allowed_attempts, lambda attempt: attempt["fail_reason"].isNull()), 0
    )
    last_reason = F.coalesce(
        F.get("tries", retries_left - 1)["fail_reason"], F.lit(NOT_LOADED)
    )
    attempts = F.coalesce(first_success["place"], retries_left)
    return joined.withColumns(
        {
            "status": F.when(first_success.isNull(), FAILED).otherwise(DONE),
            "retry_count": F.col("retry_count") + attempts,
            "attempts": attempts,
            "capture_id": first_success["capture_id"],
            "fail_reason": F.when(
                first_success.isNull() & (retries_left > 0), last_reason
            ),
        }
    ).drop("tries")


def _validate_first_captures(
    urls: DataFrame, captures: DataFrame, limit: int
) -> DataFrame:
    """Parse and validate only each URL's first ``limit`` captures; collect results in ``tries``."""
    candidates = semi_join(
        captures.select("url", *CAPTURE_ORDER).distinct(), urls, ["url"]
    )
    earliest = top_per_group(candidates, ["url"], CAPTURE_ORDER, limit)
    validated = with_verdict(with_page_content(earliest, captures), THREAD_SELECTORS)
    attempts = F.sort_array(
        F.collect_list(F.struct("place", "capture_id", "fail_reason"))
    )
    return validated.groupBy("url").agg(attempts.alias("tries"))
