"""Parse the weather feed's JSON responses into one reading per station and minute."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanhouse.functions.text import full_match_or_null
from gleanhouse.functions.times import hour_start, minutes_interval, seconds_between
from gleanhouse.operators.dedup import last_per_key
from gleanhouse.schemas import WEATHER_READINGS

# Schemas of the API response and its per-minute entries. Type mismatches are parsed as null.
# The timestamp is a variant because a string type cannot distinguish JSON strings from numbers.
RESPONSE_SCHEMA = "struct<status string, rows array<{entry}>>"
ENTRY_SCHEMA = (
    "struct<tm variant, temp double, humidity double, wind double, rain double>"
)
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# (position, length) of the year, month, day, hour and minute in a quoted timestamp.
_TIMESTAMP_PARTS = ((2, 4), (6, 2), (8, 2), (10, 2), (12, 2))

# Each measure's column name and JSON key, and the API's sentinel for "not measured".
MEASURES = {"temp_c": "temp", "humidity": "humidity", "wind": "wind", "rain": "rain"}
MISSING_VALUE_SENTINEL = -99.9
# Deduplication keeps the last reading in this order for each station and minute.
CORRECTION_ORDER = ("received_at", "payload_id", "pos")
STATION_HOUR_KEY = ("station_id", "hour_start")


def explode_payload_entries(payloads: DataFrame) -> DataFrame:
    """Explode payloads into one row per entry, keeping one row for a payload with no entries.

    A payload is ``usable`` if its body is a single complete response with status 'OK' and a
    ``rows`` array. ``observed_at`` is null unless the row is a valid reading.
    """
    # A non-object entry nulls the whole typed array. Only then fall back to per-entry parsing.
    fallback_entries = F.transform(
        _parse_entries("string"),
        lambda entry: F.from_json(entry, ENTRY_SCHEMA, _JSON_OPTIONS),
    )
    parsed = payloads.withColumn(
        "entries", F.coalesce(_parse_entries(ENTRY_SCHEMA), fallback_entries)
    )
    parsed = parsed.withColumn("usable", F.col("entries").isNotNull())
    entries = parsed.select("*", F.posexplode_outer("entries").alias("pos", "entry"))
    entries = entries.withColumn(
        "stamp", full_match_or_null(F.to_json("entry.tm"), '"(?!0000)[0-9]{12}"')
    )
    parts = (F.substring("stamp", *span).cast("int") for span in _TIMESTAMP_PARTS)
    entries = entries.withColumn(
        "observed_at", F.try_make_timestamp_ntz(*parts, F.lit(0))
    )
    measure_cols = {
        name: F.nullif(f"entry.{key}", F.lit(MISSING_VALUE_SENTINEL))
        for name, key in MEASURES.items()
    }
    date_cols = {"obs_day": F.col("observed_at").cast("date")}
    return entries.withColumns(measure_cols | date_cols).drop(
        "body", "entries", "entry", "stamp"
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the most recently received row for each station and minute."""
    return last_per_key(readings, WEATHER_READINGS.key, CORRECTION_ORDER)


def filter_valid_readings(entries: DataFrame) -> DataFrame:
    """Keep the entries with a valid timestamp, including corrections and duplicates."""
    return entries.where(F.col("observed_at").isNotNull()).select(
        *WEATHER_READINGS.columns
    )


def build_minute_readings(payloads: DataFrame) -> DataFrame:
    """Build a deduplicated per-minute time series from the payloads."""
    return deduplicate_readings(
        filter_valid_readings(explode_payload_entries(payloads))
    )


def filter_new_or_updated_readings(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep readings that are not yet stored (flagged ``is_new``) or supersede a stored reading."""
    key_cols = list(WEATHER_READINGS.key)
    version = F.struct(*CORRECTION_ORDER)
    joined = readings.join(
        stored.select(*key_cols, version.alias("stored")), key_cols, "left"
    )
    changes = joined.where(F.isnull("stored") | (version > F.col("stored")))
    return changes.withColumn("is_new", F.isnull("stored")).drop("stored")


def with_hour(readings: DataFrame) -> DataFrame:
    """Add the ``hour_start`` of each reading."""
    return readings.withColumn("hour_start", hour_start(F.col("observed_at")))


def aggregate_hourly(readings: DataFrame) -> DataFrame:
    """Compute the reading count, mean temperature, max wind and total rain per station and hour."""
    hourly_groups = with_hour(readings).groupBy(*STATION_HOUR_KEY)
    return hourly_groups.agg(
        F.count("*").alias("readings"),
        F.avg("temp_c").alias("mean_temp"),
        F.max("wind").alias("max_wind"),
        F.sum("rain").alias("rain_sum"),
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return each station's latest reading. Supports streaming, with one state row per station."""
    return last_per_key(readings, ["station_id"], ["observed_at", *CORRECTION_ORDER])


def with_station(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``station_name`` and ``province``; both are null for unknown stations."""
    details = stations.select("station_id", "station_name", "province")
    return df.join(details, "station_id", "left")


def build_daily_summary(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Summarize daily weather per province. All readings are weighted equally in the mean."""
    station_days = readings.groupBy("station_id", "obs_day").agg(
        F.count("*").alias("readings"),
        F.min("temp_c").alias("min_temp"),
        F.max("temp_c").alias("max_temp"),
        F.sum("temp_c").alias("temp_sum"),
        F.count("temp_c").alias("temp_count"),
        F.max("wind").alias("max_wind"),
        F.sum("rain").alias("rain_sum"),
    )
    return (
        with_station(station_days, stations)
        .groupBy("province", "obs_day")
        .agg(
            F.count("*").alias("stations"),
            F.sum("readings").alias("readings"),
            F.min("min_temp").alias("min_temp"),
            F.max("max_temp").alias("max_temp"),
            F.try_divide(F.sum("temp_sum"), F.sum("temp_count")).alias("mean_temp"),
            F.max("max_wind").alias("max_wind"),
            F.max("rain_sum").alias("max_station_rain"),
        )
    )


def find_feed_gaps(readings: DataFrame) -> DataFrame:
    """Find runs of missing minutes between each station's first and last reading.

    The input may contain duplicates. Gaps are first found within each station-day, so the
    per-station window that finds gaps across midnight only sorts one row per day.
    """
    station_days = readings.groupBy("station_id", "obs_day").agg(
        F.sort_array(F.collect_set("observed_at")).alias("present")
    )
    timestamps = F.col("present")

    def pair_with_next(timestamp: Column, index: Column) -> Column:
        return F.struct(
            timestamp.alias("before"), F.get(timestamps, index + 1).alias("after")
        )

    within_days = station_days.select(
        "station_id", F.inline(F.transform(timestamps, pair_with_next))
    )
    station_window = Window.partitionBy("station_id").orderBy("obs_day")
    between_days = station_days.select(
        "station_id",
        F.array_max(timestamps),
        F.lead(F.array_min(timestamps)).over(station_window),
    )
    before, after = F.col("before"), F.col("after")
    gaps = within_days.union(between_days).select(
        "station_id",
        (before + minutes_interval(1)).alias("gap_start"),
        (after - minutes_interval(1)).alias("gap_end"),
        (F.floor(seconds_between(before, after) / 60) - 1).alias("missing_minutes"),
    )
    return gaps.where(F.col("missing_minutes") > 0)


def _parse_entries(entry_type: str) -> Column:
    """Parse the rows in ``body`` as an array of ``entry_type``; null if the payload is unusable."""
    # Spark ignores trailing content after a JSON value. To detect it, wrap the body in an array and
    # append its checksum as a sentinel, which a body that closes the array early cannot forge.
    checksum = F.md5("body")
    wrapped = F.concat(
        F.lit("["), "body", F.lit(', {"status": "'), checksum, F.lit('"}]')
    )
    parsed = F.from_json(
        wrapped, f"array<{RESPONSE_SCHEMA.format(entry=entry_type)}>", _JSON_OPTIONS
    )

    def extract_rows(items: Column) -> Column:
        response = F.get(items, 0)
        sentinel = F.get(items, 1)
        return F.when(
            (response["status"] == "OK") & (sentinel["status"] == checksum),
            response["rows"],
        )

    return F.transform(F.array(parsed), extract_rows)[0]
