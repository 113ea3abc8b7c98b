"""Store register reports: data quality and the geographic distribution of business categories."""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanhouse.functions.numbers import format_percent, percentage
from gleanhouse.operators.cleansing import first_violation
from gleanhouse.operators.joins import skew_safe_join
from gleanhouse.operators.nearest import with_nearest_site
from gleanhouse.operators.ordering import rank_by_count, top_rows
from gleanhouse.operators.quality import compute_valid_ratio
from gleanhouse.plans.stores import (
    ADDRESS,
    UNKNOWN,
    count_stores_by_category,
    build_rejection_conditions,
    parse_ods_records,
)
from gleanhouse.sources.scratch import materialize

# Quality report metric names: row count and percentage of valid coordinates.
ROW_COUNT_METRIC = "전체 건수"
LOCATED_METRIC = "유효 좌표 비율"
_LOOKUP_COLUMNS = (*ADDRESS, "cate3_cd")


class BoundingBox(NamedTuple):
    """A bounding box in degrees. West and south are inclusive; east and north are exclusive."""

    west: Decimal
    east: Decimal
    south: Decimal
    north: Decimal


def build_quality_report(fact: DataFrame) -> DataFrame:
    """Return the store count and valid-longitude percentage as ``(metric, metric_value)`` rows."""
    return _unpivot_metrics(compute_valid_ratio(fact, F.col("lon") != 0))


def build_quality_report_from_counts(counts: DataFrame) -> DataFrame:
    """Compute the ``build_quality_report`` metrics from ``count_by_district_category`` output."""
    total, valid = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("store_count", "located")
    )
    return _unpivot_metrics(
        counts.agg(total.alias("total"), percentage(valid, total).alias("percent"))
    )


def get_reported_store_count(report: DataFrame) -> int:
    """Return the store count from ``build_quality_report`` output."""
    return int(dict(report.collect())[ROW_COUNT_METRIC])


def _unpivot_metrics(summary: DataFrame) -> DataFrame:
    metrics = summary.select(
        F.col("total").cast("string").alias(ROW_COUNT_METRIC),
        format_percent(F.col("percent")).alias(LOCATED_METRIC),
    )
    return metrics.unpivot([], None, "metric", "metric_value")


def compute_load_counters(ods: DataFrame) -> DataFrame:
    """Count the inserted, superseded and rejected raw records per delivery."""
    record_counts = parse_ods_records(ods).groupBy("smb_id", "delivery")
    record_counts = record_counts.agg(
        F.count("*").alias("copies"), F.max("rec_no").alias("last")
    )
    rejection_conditions = build_rejection_conditions()
    is_valid = first_violation(rejection_conditions).isNull()
    is_latest_valid = is_valid & (
        F.col("last") == F.max("last").over(Window.partitionBy("smb_id"))
    )

    def count_records_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    deliveries = record_counts.withColumn("wins", is_latest_valid).groupBy("delivery")
    return deliveries.agg(
        F.sum("copies").alias("records"),
        F.count_if("wins").alias("inserted"),
        (count_records_if(is_valid) - F.count_if("wins")).alias("skipped"),
        *(
            count_records_if(condition).alias(name)
            for name, condition in rejection_conditions.items()
        ),
    )


def rank_categories_by_districts_led(mart: DataFrame) -> DataFrame:
    """Rank categories by the number of districts in which they are the top category."""
    district_counts = mart.groupBy("cate3_nm").agg(F.count("*").alias("districts"))
    return rank_by_count(district_counts, "districts")


def find_top_districts(fact: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top districts by store count, with category counts, excluding ``UNKNOWN``."""
    districts = (
        count_stores_by_category(fact.where(F.col("addr3") != UNKNOWN))
        .groupBy(*ADDRESS)
        .agg(
            F.sum("store_count").alias("store_count"), F.count("*").alias("categories")
        )
    )
    return top_rows(districts, [F.desc("store_count"), *ADDRESS], top_n)


def compute_regional_mix(fact: DataFrame) -> DataFrame:
    """Compute each category's ``share`` per province and its ratio to the national share."""
    counts = materialize(count_stores_by_category(fact, ["addr1"]))
    province_totals = counts.groupBy("addr1").agg(
        F.sum("store_count").alias("in_province")
    )
    category_totals = counts.groupBy("cate3_nm").agg(
        F.sum("store_count").alias("in_category")
    )
    national_total = counts.agg(F.sum("store_count")).scalar()
    share = F.col("store_count") / F.col("in_province")
    return skew_safe_join(
        skew_safe_join(counts, province_totals, ["addr1"]),
        category_totals,
        ["cate3_nm"],
    ).select(
        "addr1",
        "cate3_nm",
        "store_count",
        share.alias("share"),
        (share / (F.col("in_category") / national_total)).alias("concentration"),
    )


def build_address_rollup(fact: DataFrame) -> DataFrame:
    """Roll up store, category and geocoded store counts by ``depth`` (0: nation, 3: district)."""
    counts = fact.groupBy(*ADDRESS, "cate3_cd").agg(
        F.count("*").alias("stores"), F.count_if(F.col("lon") != 0).alias("with_lon")
    )
    rollup = counts.rollup(*ADDRESS).agg(
        (len(ADDRESS) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("stores").alias("store_count"),
        F.count_distinct("cate3_cd").alias("categories"),
        F.sum("with_lon").alias("located"),
    )
    return rollup.select("depth", *ADDRESS, "store_count", "categories", "located")


def count_stores_in_box(fact: DataFrame, box: BoundingBox) -> DataFrame:
    """Count the stores in a bounding box, and their distinct districts, per category."""
    return (
        count_stores_by_category(find_stores(fact, box=box))
        .groupBy("cate3_nm")
        .agg(F.sum("store_count").alias("store_count"), F.count("*").alias("districts"))
    )


def find_stores(
    fact: DataFrame, address: Sequence[str] = (), box: BoundingBox | None = None
) -> DataFrame:
    """Filter stores by bounding box and/or a prefix of (province, county, district, category).

    The filters are simple comparisons, so Parquet predicate pushdown can skip non-matching data.
    """
    if len(address) > len(_LOOKUP_COLUMNS):
        raise ValueError(
            f"An address is a leading part of {', '.join(_LOOKUP_COLUMNS)}."
        )
    for name, value in zip(_LOOKUP_COLUMNS, address):
        fact = fact.where(F.col(name) == value)
    if box is None:
        return fact
    lon, lat = F.col("lon"), F.col("lat")
    return fact.where(
        (lon >= box.west) & (lon < box.east) & (lat >= box.south) & (lat < box.north)
    )


def with_local_weather(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Match each store to its nearest weather station. Expects one reading per station.

    Stores with null, zero or out-of-range coordinates get null weather columns.
    """
    lon, lat = (F.col(name).cast("double").alias(name) for name in ("lon", "lat"))
    has_valid_coords = (
        (lon != 0) & (lat != 0) & (F.abs(lon) <= 180) & (F.abs(lat) <= 90)
    )
    valid_stations = stations.where(has_valid_coords).select(
        "station_id", lon, lat, "observed_at", "temp_c", "rain"
    )
    stores = fact.select(
        "smb_id", F.when(has_valid_coords, F.struct(lon, lat)).alias("position")
    )
    return with_nearest_site(stores, F.col("position"), valid_stations).select(
        "smb_id", "distance_km", "site.*"
    )
