"""Table definitions. Every read and write uses one of these; no job infers a schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns with their SQL types, key and SQL default values."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Cast rows to this table's schema, filling missing columns with their default or null."""
        column_exprs = {**self.defaults, **{name: name for name in rows.columns}}
        return rows.selectExpr(
            *(
                f"CAST({column_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )

    def rows(self, spark: SparkSession, *values: Mapping[str, Any]) -> DataFrame:
        """Create a small DataFrame with this schema from row mappings, e.g. for a log entry."""
        if not values:
            return self.conform(spark.range(1).limit(0))
        return self.conform(spark.createDataFrame(pa.Table.from_pylist(list(values))))


LIST_CAPTURES = Table(
    "list_captures",
    {
        "capture_id": "bigint",
        "sweep_id": "bigint",
        "kind": "string",
        "page_no": "int",
        "url": "string",
        "html": "string",
        "fetched_at": "timestamp_ntz",
    },
)

PAGE_CAPTURES = Table(
    "page_captures",
    {
        "capture_id": "bigint",
        "site": "string",
        "url": "string",
        "html": "string",
        "load_error": "string",
        "fetched_at": "timestamp_ntz",
    },
)

PAGES = Table(
    "pages", {"page_id": "bigint", "url": "string", "html": "string"}, key=("page_id",)
)

NEWS_QUEUE = Table(
    "news_queue",
    {
        "seq_no": "bigint",
        "source_type": "string",
        "source_url": "string",
        "status": "string",
        "create_dt": "timestamp_ntz",
        "update_dt": "timestamp_ntz",
    },
    key=("seq_no",),
    defaults={"source_type": "'0'", "status": "'0'"},
)

NEWS_MASTER = Table(
    "news_master",
    {
        "seq_no": "bigint",
        "news_title": "string",
        "news_desc": "string",
        "news_category": "string",
        "news_author": "string",
        "publisher": "string",
        "news_pub_date": "string",
        "news_url": "string",
        "news_update": "timestamp_ntz",
    },
    key=("seq_no",),
)

# One row per committed batch of the latest drain of the news queue.
DRAIN_LOG = Table(
    "news_drain_log",
    {
        "round_no": "int",
        "first_seq_no": "bigint",
        "last_seq_no": "bigint",
        "stored": "bigint",
        "duplicates": "bigint",
        "failed": "bigint",
        "pending_left": "bigint",
        "master_rows": "bigint",
    },
    key=("round_no",),
)

TOPIC_QUEUE = Table(
    "topic_queue",
    {
        "seq_no": "bigint",
        "source_type": "string",
        "source_url": "string",
        "status": "string",
        "retry_count": "int",
        "error_msg": "string",
        "create_dt": "timestamp_ntz",
        "update_dt": "timestamp_ntz",
        "comment_cnt": "int",
    },
    key=("seq_no",),
    defaults={"source_type": "'1'", "status": "'0'", "retry_count": "0"},
)

# Status updates from fetchers for the queue row seq_no. change_no breaks ties on changed_at.
STATUS_CHANGES = Table(
    "status_changes",
    {
        "seq_no": "bigint",
        "status": "string",
        "error_msg": "string",
        "changed_at": "timestamp_ntz",
        "change_no": "bigint",
    },
)

TOPIC_MASTER = Table(
    "topic_master",
    {
        "seq_no": "bigint",
        "ready_seq_no": "bigint",
        "topic_id": "string",
        "news_url": "string",
        "external_url": "string",
        "news_title": "string",
        "news_desc": "string",
        "topic_info": "string",
        "author": "string",
        "vote_count": "int",
        "comment_count": "int",
        "view_count": "int",
        "news_comments": "string",
        "full_contents": "string",
        "news_pub_date": "string",
        "news_update": "timestamp_ntz",
        "crawl_dt": "timestamp_ntz",
    },
    key=("seq_no",),
    defaults={"vote_count": "0", "comment_count": "0", "view_count": "0"},
)

COMMENT_LABELS = Table(
    "comment_labels",
    {"comment_id": "bigint", "comment_text": "string", "sentiment": "int"},
    key=("comment_id",),
)

SCORED_COMMENTS = Table(
    "comment_sentiment",
    {
        "seq_no": "bigint",
        "pos": "int",
        "comment_text": "string",
        "score": "double",
        "predicted": "int",
    },
    key=("seq_no", "pos"),
)

TOPIC_MOOD = Table(
    "topic_mood",
    {"seq_no": "bigint", "comments": "bigint", "positive_share": "double"},
    key=("seq_no",),
)

SUBWAY_CSV = Table(
    "subway_csv",
    {"file_name": "string", "line_no": "bigint", "raw_line": "string"},
    key=("file_name", "line_no"),
)

SUBWAY_RIDES = Table(
    "subway_rides",
    {"seq_no": "bigint", "t_type": "string", "t_date": "date", "t_count": "int"},
    key=("seq_no",),
    defaults={"t_count": "0"},
)

RAW_STORE_COLUMNS = tuple(f"col{number}" for number in range(1, 40))

# The store register's source schema, and the ODS layer, which adds load order and delivery quarter.
STORE_DELIVERY = Table("store_delivery", dict.fromkeys(RAW_STORE_COLUMNS, "string"))
STORE_ODS = Table(
    "store_ods",
    {"rec_no": "bigint", "delivery": "string", **STORE_DELIVERY.columns},
    key=("rec_no",),
)

# rec_no references the source ODS record. Rows are sorted by province, 0.1-degree grid cell and
# address, so Parquet statistics allow data skipping for both address and bounding box lookups.
STORE_FACT = Table(
    "store_fact",
    {
        "smb_id": "string",
        "smb_name": "string",
        "cate3_cd": "string",
        "cate3_nm": "string",
        "addr1": "string",
        "addr2": "string",
        "addr3": "string",
        "lon": "decimal(16,12)",
        "lat": "decimal(16,12)",
        "rec_no": "bigint",
    },
    key=("smb_id",),
    sort_by=(
        "addr1",
        "floor(lon * 10)",
        "floor(lat * 10)",
        "addr2",
        "addr3",
        "cate3_cd",
    ),
)

STORE_WEATHER = Table(
    "store_weather",
    {
        "smb_id": "string",
        "station_id": "bigint",
        "distance_km": "double",
        "observed_at": "timestamp_ntz",
        "temp_c": "double",
        "rain": "double",
    },
    key=("smb_id",),
)

_DISTRICT = {"addr1": "string", "addr2": "string", "addr3": "string"}
_LEADER = {"cate3_nm": "string", "store_count": "bigint", "district_stores": "bigint"}

# Always committed together with the fact table, so a merge can update the counts incrementally.
STORE_COUNTS = Table(
    "store_counts",
    {**_DISTRICT, "cate3_nm": "string", "store_count": "bigint", "located": "bigint"},
    key=(*_DISTRICT, "cate3_nm"),
)

# The top category per district name (rn is its rank) and per full district address.
STORE_MART = Table(
    "store_mart",
    {"addr3": "string", **_LEADER, "rn": "int"},
    key=("addr3",),
    defaults={"rn": "1"},
)
DISTRICT_MART = Table("district_mart", {**_DISTRICT, **_LEADER}, key=tuple(_DISTRICT))

STORE_QUALITY = Table(
    "store_quality", {"metric": "string", "metric_value": "string"}, key=("metric",)
)

STORE_BATCHES = Table(
    "store_batches",
    dict.fromkeys(("batch_id", "records", "invalid"), "bigint"),
    key=("batch_id",),
)

WEATHER_PAYLOADS = Table(
    "weather_payloads",
    {
        "payload_id": "bigint",
        "station_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
)

WEATHER_STATIONS = Table(
    "weather_stations",
    {
        "station_id": "bigint",
        "station_name": "string",
        "province": "string",
        "lon": "double",
        "lat": "double",
        "height_m": "double",
    },
    key=("station_id",),
)

_MEASURES = dict.fromkeys(("temp_c", "humidity", "wind", "rain"), "double")

# received_at, payload_id and pos record each reading's lineage, so a correction can be
# distinguished from a stale duplicate regardless of arrival order.
WEATHER_READINGS = Table(
    "weather_readings",
    {
        "station_id": "bigint",
        "observed_at": "timestamp_ntz",
        **_MEASURES,
        "payload_id": "bigint",
        "received_at": "timestamp_ntz",
        "pos": "int",
        "obs_day": "date",
    },
    key=("obs_day", "station_id", "observed_at"),
    partition_by=("obs_day",),
)

WEATHER_HOURLY = Table(
    "weather_hourly",
    {
        "station_id": "bigint",
        "hour_start": "timestamp_ntz",
        "readings": "bigint",
        "mean_temp": "double",
        "max_wind": "double",
        "rain_sum": "double",
    },
    key=("station_id", "hour_start"),
)

WEATHER_CONDITIONS = Table(
    "weather_conditions",
    {
        "station_id": "bigint",
        "station_name": "string",
        "province": "string",
        "observed_at": "timestamp_ntz",
        **_MEASURES,
    },
    key=("station_id",),
)

WEATHER_BATCHES = Table(
    "weather_batches",
    dict.fromkeys(
        ("batch_id", "readings", "bad_entries", "unusable_payloads"), "bigint"
    ),
    key=("batch_id",),
)

TABLES = {
    table.name: table for table in list(globals().values()) if isinstance(table, Table)
}
