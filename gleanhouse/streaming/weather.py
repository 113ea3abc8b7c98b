"""Streaming weather queries. No watermark is set, so corrections apply even when days late."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gleanhouse.jobs.weather import compare_with_stored
from gleanhouse.plans import weather
from gleanhouse.schemas import (
    WEATHER_BATCHES,
    WEATHER_CONDITIONS,
    WEATHER_HOURLY,
    WEATHER_STATIONS,
)
from gleanhouse.sources.store import Change, TableStore, append, upsert
from gleanhouse.streaming.runner import start_stream


def stream_hourly(
    store: TableStore, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the per-minute table and the hourly aggregates.

    A corrected reading can lower an hour's maximum, so aggregates can't be updated incrementally.
    Each micro-batch recomputes only the affected hours, from at most 60 readings each.
    """

    def process_batch(
        tables: TableStore, entries: DataFrame, batch_id: int
    ) -> list[Change]:
        comparison = compare_with_stored(tables, entries)
        hourly = weather.aggregate_hourly(
            weather.deduplicate_readings(comparison.newer.union(comparison.stored))
        )
        counts = WEATHER_BATCHES.rows(
            tables.spark, {"batch_id": batch_id, **comparison.counts}
        )
        return [
            *comparison.changes,
            upsert(WEATHER_HOURLY, hourly),
            append(WEATHER_BATCHES, counts),
        ]

    entries = weather.explode_payload_entries(payloads)
    return start_stream(WEATHER_HOURLY.name, store, entries, process_batch, every)


def stream_conditions(
    store: TableStore, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each station's latest reading. Spark's state store holds one row per station."""

    def process_batch(tables: TableStore, latest: DataFrame, _: int) -> list[Change]:
        # The state starts empty with a new checkpoint, while the table may hold newer readings.
        stored = tables.read(WEATHER_CONDITIONS).selectExpr(
            "station_id", "observed_at AS stored"
        )
        joined = latest.join(stored, "station_id", "left")
        updates = joined.where("stored IS NULL OR observed_at >= stored")
        enriched = weather.with_station(updates, tables.read(WEATHER_STATIONS))
        return [upsert(WEATHER_CONDITIONS, enriched)]

    conditions = weather.get_latest_readings(
        weather.filter_valid_readings(weather.explode_payload_entries(payloads))
    )
    return start_stream(
        WEATHER_CONDITIONS.name, store, conditions, process_batch, every
    )
