"""Ingestion of weather service responses into the per-minute readings table."""

from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanhouse.jobs.report import JobReport, log_job_report
from gleanhouse.operators.joins import filter_by_batch_keys
from gleanhouse.plans import weather
from gleanhouse.schemas import WEATHER_PAYLOADS, WEATHER_READINGS
from gleanhouse.session import map_concurrently
from gleanhouse.sources.scratch import materialize, scratch_scope
from gleanhouse.sources.store import Change, TableStore, append, upsert

# Maximum number of days in a partition filter. Batches with more days skip partition pruning.
_MAX_DAYS_IN_FILTER = 1_000


class ReadingChangeSet(NamedTuple):
    """The prepared ``changes`` and input ``counts`` for a batch of payloads.

    ``stored`` holds the existing readings for exactly the station-hour keys in the batch.
    """

    changes: list[Change]
    stored: DataFrame
    counts: dict[str, int]

    @property
    def newer(self) -> DataFrame:
        """The new or updated readings."""
        return reduce(DataFrame.union, (change.rows for change in self.changes))


def compare_with_stored(store: TableStore, entries_df: DataFrame) -> ReadingChangeSet:
    """Compare ``explode_payload_entries`` output with the matching stored readings.

    The entries are materialized so that payloads are parsed only once.
    """
    entries_df = materialize(entries_df)
    summary_df = entries_df.agg(
        F.count("observed_at").alias("readings"),
        F.count_if(F.isnull("observed_at") & F.col("pos").isNotNull()).alias(
            "bad_entries"
        ),
        F.count_if(~F.col("usable")).alias("unusable_payloads"),
        F.slice(F.collect_set("obs_day"), 1, _MAX_DAYS_IN_FILTER + 1).alias("days"),
    )
    counts = summary_df.first().asDict()
    valid_df = weather.filter_valid_readings(entries_df)
    batch_keys_df = (
        weather.with_hour(valid_df).select(*weather.STATION_HOUR_KEY).distinct()
    )
    pruned_df = weather.with_hour(_load_readings_for_days(store, counts.pop("days")))
    stored_df = filter_by_batch_keys(
        pruned_df, batch_keys_df, weather.STATION_HOUR_KEY
    ).drop("hour_start")

    # Append new readings so that only corrections have to be merged on read.
    changed_df = weather.filter_new_or_updated_readings(
        weather.deduplicate_readings(valid_df), stored_df
    )
    changes = [append(WEATHER_READINGS, changed_df.where("is_new"))]
    if pruned_df.inputFiles():
        changes.append(upsert(WEATHER_READINGS, changed_df.where("NOT is_new")))
    return ReadingChangeSet(
        map_concurrently(store.spark, store.prepare, changes), stored_df, counts
    )


def _load_readings_for_days(store: TableStore, days: list[date]) -> DataFrame:
    """Load the stored readings for the given days. The result may include other days."""
    if not 0 < len(days) <= _MAX_DAYS_IN_FILTER:
        return store.read(WEATHER_READINGS)
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    readings_df = store.read(WEATHER_READINGS, {f"obs_day={day}" for day in days})
    return readings_df.where(f"obs_day IN ({date_literals})")


@scratch_scope()
def load_weather(store: TableStore) -> JobReport:
    """Upsert new and corrected readings and return them.

    ``skipped`` counts duplicate or superseded readings. ``errors`` counts unusable payloads, and
    ``bad_entries`` counts entries without a valid timestamp; neither fails the load.
    """
    change_set = compare_with_stored(
        store, weather.explode_payload_entries(store.read(WEATHER_PAYLOADS))
    )
    store.commit(*change_set.changes)
    written_count = change_set.newer.count()
    return log_job_report(
        "load_weather",
        change_set.newer,
        stored=written_count,
        skipped=change_set.counts["readings"] - written_count,
        errors=change_set.counts["unusable_payloads"],
        bad_entries=change_set.counts["bad_entries"],
    )
