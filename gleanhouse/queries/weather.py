"""Weather feed queries: time series ingestion, daily summaries and gap detection."""

from pyspark.sql import DataFrame, SparkSession

from gleanhouse.jobs.weather import load_weather
from gleanhouse.plans import weather
from gleanhouse.queries.dry_run import create_scratch_store
from gleanhouse.schemas import WEATHER_PAYLOADS, WEATHER_READINGS, WEATHER_STATIONS
from gleanhouse.sources.parquet import read_table


def weather_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payloads and return one reading per station and minute."""
    store = create_scratch_store(spark, data_dir)
    load_weather(store)
    readings = store.read(WEATHER_READINGS)
    return readings.select("station_id", "observed_at", *weather.MEASURES, "payload_id")


WEATHER_FEED_LOAD_SQL = r"""
WITH answers AS (
    SELECT *, TRY_CAST(body AS JSON) AS answer FROM weather_payloads
), entries AS (
    SELECT *, unnest(answer -> '$.rows[*]') AS entry,
           generate_subscripts(answer -> '$.rows[*]', 1) AS pos
    FROM answers WHERE (answer ->> 'status') = 'OK'
), readings AS (
    SELECT *, try_strptime(entry ->> 'tm', '%Y%m%d%H%M') AS observed_at,
           [nullif(TRY_CAST(raw::VARCHAR AS DOUBLE), -99.9)
            FOR raw IN json_extract(entry, ['temp', 'humidity', 'wind', 'rain'])] AS measured
    FROM entries WHERE regexp_full_match((entry -> 'tm')::VARCHAR, '"\d{12}"')
)
SELECT station_id, observed_at, measured[1] AS temp_c, measured[2] AS humidity,
       measured[3] AS wind, measured[4] AS rain, payload_id
FROM readings WHERE observed_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, observed_at ORDER BY received_at DESC, payload_id DESC, pos DESC) = 1
"""


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature, wind and rain by province and day."""
    readings = weather.build_minute_readings(
        read_table(spark, data_dir, WEATHER_PAYLOADS)
    )
    return weather.build_daily_summary(
        readings, read_table(spark, data_dir, WEATHER_STATIONS)
    )


WEATHER_DAILY_SUMMARY_SQL = f"""
WITH readings AS (
    SELECT *, observed_at::DATE AS obs_day,
           sum(rain) OVER (PARTITION BY station_id, observed_at::DATE) AS day_rain
    FROM ({WEATHER_FEED_LOAD_SQL})
)
SELECT province, obs_day, count(DISTINCT station_id) AS stations, count(*) AS readings,
       min(temp_c) AS min_temp, max(temp_c) AS max_temp, avg(temp_c) AS mean_temp,
       max(wind) AS max_wind, max(day_rain) AS max_station_rain
FROM readings LEFT JOIN weather_stations USING (station_id) GROUP BY ALL
"""


def weather_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing minutes that the collector should backfill."""
    entries = weather.explode_payload_entries(
        read_table(spark, data_dir, WEATHER_PAYLOADS)
    )
    return weather.find_feed_gaps(weather.filter_valid_readings(entries))


WEATHER_FEED_GAPS_SQL = f"""
SELECT station_id, observed_at + INTERVAL 1 MINUTE AS gap_start,
       lead(observed_at) OVER w - INTERVAL 1 MINUTE AS gap_end,
       date_diff('minute', observed_at, lead(observed_at) OVER w) - 1 AS missing_minutes
FROM ({WEATHER_FEED_LOAD_SQL})
WINDOW w AS (PARTITION BY station_id ORDER BY observed_at) QUALIFY missing_minutes > 0
"""
