"""Queries that build and report on the store warehouse's ODS, fact and mart layers."""

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanhouse.jobs import warehouse
from gleanhouse.jobs.weather import load_weather
from gleanhouse.plans import store_reports, stores
from gleanhouse.plans.store_reports import BoundingBox
from gleanhouse.queries.dry_run import create_scratch_store
from gleanhouse.queries.weather import WEATHER_FEED_LOAD_SQL
from gleanhouse.schemas import STORE_FACT, STORE_MART, STORE_ODS
from gleanhouse.sources.csv_files import write_csv_table
from gleanhouse.sources.parquet import read_table
from gleanhouse.sources.scratch import create_scratch_folder
from gleanhouse.sources.store import TableStore, replace

CITY_CENTRE = BoundingBox(*map(Decimal, ("126.9", "127.1", "37.4", "37.6")))
# Default filters for store_fact_lookups, keyed by lookup name.
LOOKUPS = {
    "county": {"address": ("킨종강시", "잉정쿤군")},
    "district_category": {"address": ("미러중시", "단눈퍼군", "촌퍼무동", "K30300")},
    "box": {
        "box": BoundingBox(*map(Decimal, ("126.995", "127.005", "37.495", "37.505")))
    },
}

_CLEANED = r"""cleaned AS (
    SELECT rec_no, delivery,
           nullif(regexp_replace(COLUMNS('^col(1|2|8|9|13|15|17|38|39)$'),
                                 '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
    FROM store_ods
)"""
_RECORDS = rf"""{_CLEANED}, records AS (
    SELECT col1 AS smb_id, coalesce(col2, 'UNKNOWN') AS smb_name,
           coalesce(col8, 'UNKNOWN') AS cate3_cd, coalesce(col9, 'UNKNOWN') AS cate3_nm,
           coalesce(col13, 'UNKNOWN') AS addr1, coalesce(col15, 'UNKNOWN') AS addr2,
           coalesce(col17, 'UNKNOWN') AS addr3,
           if(regexp_full_match(col38, '-?\d{{1,3}}(\.\d+)?'), col38, '0')::DECIMAL(16, 12) AS lon,
           if(regexp_full_match(col39, '-?\d{{1,3}}(\.\d+)?'), col39, '0')::DECIMAL(16, 12) AS lat,
           rec_no, delivery = (SELECT max(delivery) FROM store_ods) AS is_new
    FROM cleaned WHERE length(col1) <= 20
)"""
_NEWEST = "QUALIFY rec_no = max(rec_no) OVER (PARTITION BY smb_id)"
_FACT = (
    f"{_RECORDS}, fact AS (SELECT * EXCLUDE (rec_no, is_new) FROM records {_NEWEST})"
)
_DELIVERIES = f"""{_RECORDS},
stored AS (SELECT * EXCLUDE (rec_no, is_new) FROM records WHERE NOT is_new {_NEWEST}),
batch AS (SELECT * EXCLUDE (rec_no, is_new) FROM records WHERE is_new {_NEWEST}),
merged AS (FROM batch UNION ALL FROM stored ANTI JOIN batch USING (smb_id))"""

DISTRICT_LEADERS_SQL = f"""
WITH {_FACT}
SELECT addr3, cate3_nm, count(*) AS store_count,
       sum(count(*)) OVER (PARTITION BY addr3)::BIGINT AS district_stores
FROM fact GROUP BY addr3, cate3_nm
QUALIFY row_number() OVER (PARTITION BY addr3 ORDER BY count(*) DESC, cate3_nm) = 1
"""


def store_ods_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store register's CSV files into the ODS layer, preserving the raw values."""
    store = create_scratch_store(spark, data_dir)
    return warehouse.load_ods(
        store, _export_csv_delivery(spark, data_dir), multi_line=True
    ).rows


STORE_ODS_LOAD_SQL = (
    "SELECT rec_no, delivery, coalesce(COLUMNS('^col'), '') FROM store_ods"
)


def store_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from each store's latest valid record, typed and with blanks filled."""
    return warehouse.build_fact(create_scratch_store(spark, data_dir)).rows.drop(
        "rec_no"
    )


STORE_FACT_BUILD_SQL = f"WITH {_FACT} FROM fact"


def store_mart_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart holding the top category by store count for each district name."""
    (mart,) = create_scratch_store(spark, data_dir).commit(
        replace(STORE_MART, _find_top_categories(spark, data_dir))
    )
    return mart.select("addr3", "cate3_nm", "store_count", "rn")


STORE_MART_TOP_CATEGORY_SQL = f"""
SELECT addr3, cate3_nm, store_count, 1 AS rn FROM ({DISTRICT_LEADERS_SQL})
"""


def store_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ODS, fact and mart layers from CSV and return each layer's row count."""
    store = create_scratch_store(spark, data_dir)
    return warehouse.build_warehouse(
        store, _export_csv_delivery(spark, data_dir), multi_line=True
    ).rows


STORE_WAREHOUSE_BUILD_SQL = f"""
WITH {_FACT}
SELECT 'ODS' AS layer, count(*) AS records FROM store_ods
UNION ALL SELECT 'FACT', count(*) FROM fact
UNION ALL SELECT 'MART', count(DISTINCT addr3) FROM fact
"""


def store_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest delivery and return the fact table with each store's change type."""
    store, delivery = _build_store_before_latest_delivery(spark, data_dir)
    changes = warehouse.merge_delivery(store, delivery).rows.select(
        "smb_id", "change_kind"
    )
    fact = store.read(STORE_FACT).drop("rec_no")
    return fact.join(changes, "smb_id", "left").fillna({"change_kind": "kept"})


STORE_DELIVERY_MERGE_SQL = f"""
WITH {_DELIVERIES}
SELECT *, CASE WHEN smb_id NOT IN (SELECT smb_id FROM batch) THEN 'kept'
               WHEN smb_id NOT IN (SELECT smb_id FROM stored) THEN 'inserted'
               WHEN smb_id IN (SELECT smb_id FROM (FROM batch INTERSECT FROM stored))
                   THEN 'unchanged'
               ELSE 'updated' END AS change_kind
FROM merged
"""


def store_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return districts whose top category or its store count changed with the latest delivery."""
    return warehouse.refresh_marts(
        *_build_store_before_latest_delivery(spark, data_dir)
    ).rows


STORE_MART_REFRESH_SQL = f"""
WITH {_DELIVERIES}, counts AS (
    SELECT false AS is_new, addr1, addr2, addr3, cate3_nm, count(*) AS n FROM stored GROUP BY ALL
    UNION ALL SELECT true, addr1, addr2, addr3, cate3_nm, count(*) FROM merged GROUP BY ALL
)
SELECT addr1, addr2, addr3,
       first(cate3_nm ORDER BY n DESC, cate3_nm) FILTER (NOT is_new) AS old_category,
       max(n) FILTER (NOT is_new) AS old_count,
       first(cate3_nm ORDER BY n DESC, cate3_nm) FILTER (is_new) AS new_category,
       max(n) FILTER (is_new) AS new_count
FROM counts GROUP BY addr1, addr2, addr3
HAVING old_category IS DISTINCT FROM new_category OR old_count IS DISTINCT FROM new_count
"""


def store_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the store count and the percentage of stores with valid coordinates."""
    return store_reports.build_quality_report(_build_fact_table(spark, data_dir))


STORE_QUALITY_REPORT_SQL = f"""
WITH {_FACT}, counted AS (
    SELECT count(*) AS stores,
           (20000 * count(*) FILTER (lon <> 0) + stores) // nullif(2 * stores, 0) AS hundredths
    FROM fact
)
SELECT '전체 건수' AS metric, stores::VARCHAR AS metric_value FROM counted
UNION ALL SELECT '유효 좌표 비율', printf('%d.%02d%%', hundredths // 100, hundredths % 100) FROM counted
"""


def store_load_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, superseded and rejected raw records in each delivery."""
    return store_reports.compute_load_counters(read_table(spark, data_dir, STORE_ODS))


STORE_LOAD_COUNTERS_SQL = f"""
WITH {_CLEANED}, judged AS (
    SELECT *, rec_no = max(rec_no) OVER (PARTITION BY col1) AS won FROM cleaned
)
SELECT delivery, count(*) AS records,
       count(*) FILTER (length(col1) <= 20 AND won) AS inserted,
       count(*) FILTER (length(col1) <= 20 AND NOT won) AS skipped,
       count(*) FILTER (col1 IS NULL) AS no_id, count(*) FILTER (length(col1) > 20) AS long_id
FROM judged GROUP BY delivery
"""


def store_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stores by district name and category."""
    return stores.count_stores_by_category(
        _build_fact_table(spark, data_dir), ["addr3"]
    )


STORE_CATEGORY_COUNTS_SQL = f"""
WITH {_FACT} SELECT addr3, cate3_nm, count(*) AS store_count FROM fact GROUP BY ALL
"""


def store_category_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top categories by the number of districts in which they rank first."""
    return store_reports.rank_categories_by_districts_led(
        _find_top_categories(spark, data_dir)
    )


STORE_CATEGORY_WINS_SQL = f"""
SELECT cate3_nm, count(*) AS districts, rank() OVER (ORDER BY count(*) DESC)::INT AS place
FROM ({DISTRICT_LEADERS_SQL}) GROUP BY cate3_nm
"""


def store_busiest_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 districts by store count."""
    return store_reports.find_top_districts(_build_fact_table(spark, data_dir))


STORE_BUSIEST_DISTRICTS_SQL = f"""
WITH {_FACT}
SELECT row_number() OVER (ORDER BY count(*) DESC, addr1, addr2, addr3)::INT AS place,
       addr1, addr2, addr3, count(*) AS store_count, count(DISTINCT cate3_nm) AS categories
FROM fact WHERE addr3 <> 'UNKNOWN' GROUP BY addr1, addr2, addr3 QUALIFY place <= 20
"""


def store_regional_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each province's store category mix with the national mix."""
    return store_reports.compute_regional_mix(_build_fact_table(spark, data_dir))


STORE_REGIONAL_MIX_SQL = f"""
WITH {_FACT}, counts AS (SELECT addr1, cate3_nm, count(*) AS store_count FROM fact GROUP BY ALL)
SELECT *, store_count / sum(store_count) OVER (PARTITION BY addr1) AS share,
       share / (sum(store_count) OVER (PARTITION BY cate3_nm) / sum(store_count) OVER ())
           AS concentration
FROM counts
"""


def store_address_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up store counts and coordinate quality by district, county, province and nation."""
    return store_reports.build_address_rollup(_build_fact_table(spark, data_dir))


STORE_ADDRESS_ROLLUP_SQL = f"""
WITH {_FACT}
SELECT (3 - grouping(addr1) - grouping(addr2) - grouping(addr3))::INT AS depth, addr1, addr2, addr3,
       count(*) AS store_count, count(DISTINCT cate3_cd) AS categories,
       count(*) FILTER (lon <> 0) AS located
FROM fact GROUP BY ROLLUP (addr1, addr2, addr3) HAVING count(*) > 0
"""


def store_box_search(
    spark: SparkSession, data_dir: str, box: BoundingBox = CITY_CENTRE
) -> DataFrame:
    """Count stores by category within a longitude/latitude bounding box."""
    return store_reports.count_stores_in_box(_build_fact_table(spark, data_dir), box)


STORE_BOX_SEARCH_SQL = f"""
WITH {_FACT}
SELECT cate3_nm, count(*) AS store_count, count(DISTINCT (addr1, addr2, addr3)) AS districts
FROM fact WHERE lon >= 126.9 AND lon < 127.1 AND lat >= 37.4 AND lat < 37.6 GROUP BY cate3_nm
"""


def store_fact_lookups(
    spark: SparkSession, data_dir: str, lookups: dict = LOOKUPS
) -> DataFrame:
    """Look up stores in the committed fact table by address, category and bounding box."""
    (fact,) = create_scratch_store(spark, data_dir).commit(
        replace(STORE_FACT, _build_fact_table(spark, data_dir))
    )
    lookup_results = (
        store_reports.find_stores(fact, **filters).select(
            F.lit(name).alias("lookup_name"), "*"
        )
        for name, filters in lookups.items()
    )
    return reduce(DataFrame.union, lookup_results).drop("rec_no")


STORE_FACT_LOOKUPS_SQL = f"""
WITH {_FACT}
SELECT 'county' AS lookup_name, * FROM fact WHERE addr1 = '킨종강시' AND addr2 = '잉정쿤군'
UNION ALL
SELECT 'district_category', * FROM fact
WHERE addr1 = '미러중시' AND addr2 = '단눈퍼군' AND addr3 = '촌퍼무동' AND cate3_cd = 'K30300'
UNION ALL
SELECT 'box', * FROM fact WHERE lon >= 126.995 AND lon < 127.005 AND lat >= 37.495 AND lat < 37.505
"""


def store_local_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each store to the latest reading from its nearest reporting weather station."""
    store = create_scratch_store(spark, data_dir)
    store.commit(replace(STORE_FACT, _build_fact_table(spark, data_dir)))
    load_weather(store)
    return warehouse.attach_weather(store).rows


STORE_LOCAL_WEATHER_SQL = f"""
WITH {_FACT}, newest AS (
    FROM ({WEATHER_FEED_LOAD_SQL})
    QUALIFY observed_at = max(observed_at) OVER (PARTITION BY station_id)
), nearest AS (
    SELECT smb_id, station_id, 2 * 6371 * asin(least(1, sqrt(
               sin(radians(f.lat::DOUBLE - s.lat) / 2) ** 2 + cos(radians(f.lat::DOUBLE))
               * cos(radians(s.lat)) * sin(radians(f.lon::DOUBLE - s.lon) / 2) ** 2
           ))) AS distance_km, observed_at, temp_c, rain
    FROM weather_stations s JOIN newest USING (station_id), fact f
    WHERE f.lon <> 0 AND f.lat <> 0 AND abs(f.lon) <= 180 AND abs(f.lat) <= 90
      AND s.lon <> 0 AND s.lat <> 0 AND abs(s.lon) <= 180 AND abs(s.lat) <= 90
    QUALIFY row_number() OVER (PARTITION BY smb_id ORDER BY distance_km, station_id) = 1
)
SELECT smb_id, nearest.* EXCLUDE (smb_id) FROM fact LEFT JOIN nearest USING (smb_id)
"""


def _build_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return stores.build_fact_table(read_table(spark, data_dir, STORE_ODS))


def _find_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return stores.find_top_categories(store_category_counts(spark, data_dir), ["addr3"])


def _export_csv_delivery(spark: SparkSession, data_dir: str) -> str:
    """Export the store register as CSV files and return the folder path."""
    folder = f"{create_scratch_folder(spark, 'register')}/csv"
    write_csv_table(read_table(spark, data_dir, STORE_ODS), folder)
    return folder


def _build_store_before_latest_delivery(
    spark: SparkSession, data_dir: str
) -> tuple[TableStore, str]:
    """Return a TableStore whose fact table omits the latest delivery, and that delivery's name."""
    store = create_scratch_store(spark, data_dir)
    delivery = warehouse.get_latest_delivery(store)
    warehouse.build_fact(store, before_delivery=delivery)
    return store, delivery
