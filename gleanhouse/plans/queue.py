"""Status codes and state transitions for URL queues.

Functions that update rows return only the affected rows, with all their columns.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanhouse.functions.times import timestamp_ntz_literal
from gleanhouse.operators.joins import skew_safe_join, make_key_prefilter
from gleanhouse.operators.ordering import slice_rows
from gleanhouse.plans.captures import (
    CAPTURE_ORDER,
    get_latest_capture_ids,
    get_latest_captures,
)
from gleanhouse.sources.scratch import materialize

# Status codes. '6' and '7' mark manually cancelled rows and are never set by a job.
PENDING = "0"
CLAIMED = "1"
COLLECTING = "2"
FAILED = "5"
DUPLICATE = "8"
DONE = "9"
STATUS_CODES = (PENDING, CLAIMED, COLLECTING, FAILED, "6", "7", DUPLICATE, DONE)

# Source types identify which flow a row in the news queue or topic queue belongs to.
NEWS_FLOW = "0"
THREAD_FLOW, METADATA_FLOW = "0", "1"

NO_PAGE = "no page"
MAX_ERROR_LENGTH = 500
RETRY_LIMIT = 3
STALE_CLAIM_TIMEOUT = timedelta(hours=1)


def pending(
    queue: DataFrame, source_type: str | None = None, status: str = PENDING
) -> DataFrame:
    """Filter the queue by status and, optionally, by source type."""
    filtered = queue.where(F.col("status") == status)
    return (
        filtered
        if source_type is None
        else filtered.where(F.col("source_type") == source_type)
    )


def get_next_batch(
    queue: DataFrame,
    source_type: str | None = None,
    offset: int = 0,
    size: int | None = None,
    status: str = PENDING,
) -> DataFrame:
    """Return the oldest ``size`` matching rows (all by default) after skipping ``offset`` rows."""
    return slice_rows(pending(queue, source_type, status), "seq_no", offset, size)


def with_status(df: DataFrame, status: Column | str, run_time: datetime) -> DataFrame:
    """Set ``status`` to a literal code or column expression, and ``update_dt`` to ``run_time``."""
    return df.withColumns(
        {"status": F.lit(status), "update_dt": timestamp_ntz_literal(run_time)}
    )


def with_outcome(df: DataFrame, error: Column, run_time: datetime) -> DataFrame:
    """Mark topic rows as done if ``error`` is null, otherwise as failed with a truncated error."""
    message = F.coalesce(F.substring(error, 1, MAX_ERROR_LENGTH), "error_msg")
    finalized = with_status(df, status_from_error(error), run_time)
    return finalized.withColumn("error_msg", message)


def status_from_error(error: Column | str) -> Column:
    """Return ``DONE`` if the error is null, otherwise ``FAILED``."""
    return F.when(F.isnull(error), DONE).otherwise(FAILED)


def load_error_message() -> Column:
    """Return the error message for a URL with no capture, or whose latest capture has no HTML."""
    return F.coalesce("load_error", F.lit(NO_PAGE))


def apply_changes(queue: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply status changes and return the updated rows, with a change count in ``applied``.

    Changes are deduplicated and applied in ``(changed_at, change_no)`` order. Those with a null
    timestamp or older than the row's last update are ignored. Failures also set ``error_msg``.
    """
    update_times = queue.select("seq_no", "update_dt")
    is_current = F.col("changed_at") >= F.coalesce("update_dt", "changed_at")
    valid_changes = skew_safe_join(
        changes.distinct(), update_times, ["seq_no"], "inner"
    ).where(is_current)
    sort_key = F.struct("changed_at", "change_no")
    error = F.struct(F.substring("error_msg", 1, MAX_ERROR_LENGTH).alias("text"))
    latest_changes = valid_changes.groupBy("seq_no").agg(
        F.max_by(F.struct("status", "changed_at"), sort_key).alias("last"),
        F.max_by(error, F.when(F.col("status") == FAILED, sort_key)).alias("failure"),
        F.count("*").alias("applied"),
    )
    column_updates = {
        "status": F.col("last.status"),
        "update_dt": F.col("last.changed_at"),
    }
    joined = queue.join(latest_changes, "seq_no").withColumns(column_updates)
    updated = _with_error(joined, F.isnotnull("failure"), F.col("failure.text"))
    return updated.select(*queue.columns, "applied")


def apply_fetch_results(queue: DataFrame, captures: DataFrame) -> DataFrame:
    """Mark rows fetched since their claim as collecting if the page loaded, otherwise as failed.

    The latest fetch determines the status, and ``update_dt`` is set to its timestamp.
    """
    claimed = pending(queue, status=CLAIMED)
    changes = join_on_url(claimed, _get_latest_load_results(captures), "inner").select(
        "seq_no",
        F.when(F.col("loaded"), COLLECTING).otherwise(FAILED).alias("status"),
        load_error_message().alias("error_msg"),
        F.col("fetched_at").alias("changed_at"),
        F.col("capture_id").alias("change_no"),
    )
    return apply_changes(claimed, changes).drop("applied")


def resolve_claimed_rows(
    claimed: DataFrame,
    captures: DataFrame,
    run_time: datetime,
    master: DataFrame | None = None,
) -> DataFrame:
    """After fetching, mark claimed rows as collecting if their page loaded, otherwise as failed.

    If an insert-only ``master`` is given, rows whose URL it contains are marked duplicate instead.
    """
    prefilter = make_key_prefilter(get_requested_urls(claimed), ["url"])
    joined = join_on_url(claimed, _get_latest_load_results(prefilter(captures)))
    status = F.when(F.col("loaded"), COLLECTING).otherwise(FAILED)
    if master is not None:
        joined = join_on_url(joined, get_stored_urls(master, prefilter))
        status = F.when(F.isnull("target_seq_no"), status).otherwise(DUPLICATE)
    updated = with_status(joined, status, run_time)
    error = F.substring(load_error_message(), 1, MAX_ERROR_LENGTH)
    return _with_error(updated, F.col("status") == FAILED, error).select(
        *claimed.columns
    )


def _get_latest_load_results(captures: DataFrame) -> DataFrame:
    is_loaded = F.col("html").isNotNull().alias("loaded")
    return get_latest_captures(
        captures.select("url", *CAPTURE_ORDER, is_loaded, "load_error")
    )


def _with_error(df: DataFrame, is_failed: Column, error: Column) -> DataFrame:
    """Set ``error_msg`` on failed rows if the queue has that column."""
    if "error_msg" not in df.columns:
        return df
    return df.withColumn(
        "error_msg", F.when(is_failed, error).otherwise(F.col("error_msg"))
    )


def retry_failed(
    queue: DataFrame, run_time: datetime, max_retries: int = RETRY_LIMIT
) -> DataFrame:
    """Reset failed rows below the retry limit to pending and increment ``retry_count``."""
    retryable = queue.where(
        (F.col("status") == FAILED) & (F.col("retry_count") < max_retries)
    )
    incremented = retryable.withColumn("retry_count", F.col("retry_count") + 1)
    return with_status(incremented, PENDING, run_time)


def release_stale_claims(
    queue: DataFrame,
    run_time: datetime,
    timeout: timedelta = STALE_CLAIM_TIMEOUT,
    master: DataFrame | None = None,
) -> DataFrame:
    """Reset stale rows left claimed or collecting by a crash to pending, recording ``old_status``.

    If an insert-only ``master`` is given, rows whose URL it contains are marked done instead.
    """
    is_stale = F.isnull("update_dt") | (
        F.col("update_dt") < timestamp_ntz_literal(run_time - timeout)
    )
    stale_claims = queue.where(F.col("status").isin(CLAIMED, COLLECTING) & is_stale)
    stale_claims = stale_claims.withColumn("old_status", F.col("status"))
    if master is None:
        return with_status(stale_claims, PENDING, run_time)
    status = F.when(F.isnull("target_seq_no"), PENDING).otherwise(DONE)
    stored_urls = get_stored_urls(
        master, make_key_prefilter(get_requested_urls(stale_claims), ["url"])
    )
    return with_status(join_on_url(stale_claims, stored_urls), status, run_time).drop(
        "target_seq_no"
    )


def get_stored_urls(
    master: DataFrame, prefilter: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the prefiltered master URLs, each with its lowest ``seq_no`` as ``target_seq_no``."""
    filtered = prefilter(master.select(F.col("news_url").alias("url"), "seq_no"))
    return filtered.groupBy("url").agg(F.min("seq_no").alias("target_seq_no"))


def get_requested_urls(batch: DataFrame) -> DataFrame:
    """Materialize one row per ``url`` in the batch, with its lowest ``seq_no`` as ``first_seq_no``.

    A URL may be queued millions of times, so jobs process it once rather than once per row.
    """
    grouped = batch.groupBy(F.col("source_url").alias("url"))
    return materialize(grouped.agg(F.min("seq_no").alias("first_seq_no")))


def get_requested_captures(
    batch: DataFrame, captures: DataFrame, master: DataFrame | None = None
) -> DataFrame:
    """Return each batch URL's latest ``capture_id`` and, given ``master``, ``target_seq_no``."""
    urls = get_requested_urls(batch)
    prefilter = make_key_prefilter(urls, ["url"])
    requested = urls.join(get_latest_capture_ids(prefilter(captures)), "url", "left")
    return (
        requested
        if master is None
        else requested.join(get_stored_urls(master, prefilter), "url", "left")
    )


def join_on_url(df: DataFrame, url_lookup: DataFrame, how: str = "left") -> DataFrame:
    """Join queue rows on ``source_url`` to a lookup table with one row per ``url``."""
    return skew_safe_join(
        df, url_lookup.withColumnRenamed("url", "source_url"), ["source_url"], how
    )
