"""Store register layers: raw records (ODS), one row per store (FACT), top categories (MART)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanhouse.functions.numbers import parse_coordinate
from gleanhouse.operators.cleansing import (
    RawField,
    drop_invalid,
    fill_nulls,
    map_fields,
)
from gleanhouse.operators.dedup import last_per_key

ADDRESS = ("addr1", "addr2", "addr3")
_COUNT_GROUP_COLUMNS = (*ADDRESS, "cate3_nm")
UNKNOWN = "UNKNOWN"
MAX_ID_LENGTH = 20

# Maps each fact column to its source field in the register CSV.
FACT_MAPPING = {
    "smb_id": RawField("col1"),
    "smb_name": RawField("col2"),
    "cate3_cd": RawField("col8"),
    "cate3_nm": RawField("col9"),
    "addr1": RawField("col13"),
    "addr2": RawField("col15"),
    "addr3": RawField("col17"),
    "lon": RawField("col38", parse_coordinate),
    "lat": RawField("col39", parse_coordinate),
}
FACT_DEFAULTS = {
    **dict.fromkeys(("smb_name", "cate3_cd", "cate3_nm", *ADDRESS), UNKNOWN),
    **dict.fromkeys(("lon", "lat"), 0),
}


def build_rejection_conditions() -> dict[str, Column]:
    """Return the conditions for rejecting a parsed record, keyed by reason."""
    return {"no_id": F.isnull("smb_id"), "long_id": F.length("smb_id") > MAX_ID_LENGTH}


def parse_ods_records(ods: DataFrame) -> DataFrame:
    """Map all raw records to the fact table schema, filling missing values with defaults."""
    return fill_nulls(
        map_fields(ods, FACT_MAPPING, keep=("rec_no", "delivery")), FACT_DEFAULTS
    )


def get_latest_store_records(records: DataFrame) -> DataFrame:
    """Return the latest valid parsed record for each store, by load order."""
    valid_records = drop_invalid(records, build_rejection_conditions()).drop("delivery")
    return last_per_key(valid_records, ["smb_id"], ["rec_no"])


def build_fact_table(ods: DataFrame) -> DataFrame:
    """Build the fact table from raw ODS records."""
    return get_latest_store_records(parse_ods_records(ods))


def count_stores_by_category(
    fact: DataFrame, area_columns: Sequence[str] = ADDRESS
) -> DataFrame:
    """Compute ``store_count`` per area and category."""
    return fact.groupBy(*area_columns, "cate3_nm").agg(
        F.count("*").alias("store_count")
    )


def find_top_categories(counts: DataFrame, area_columns: Sequence[str]) -> DataFrame:
    """Return the category with the most stores in each area, breaking ties by ascending name.

    ``counts`` may have a finer grain than the area. ``district_stores`` is the area's store total.
    """
    area_counts = counts.groupBy(*area_columns, "cate3_nm").agg(
        F.sum("store_count").alias("stores")
    )
    return area_counts.groupBy(*area_columns).agg(
        F.min_by("cate3_nm", F.struct(-F.col("stores"), "cate3_nm")).alias("cate3_nm"),
        F.max("stores").alias("store_count"),
        F.sum("stores").alias("district_stores"),
    )


def classify_store_changes(batch: DataFrame, fact: DataFrame) -> DataFrame:
    """Add each incoming store's existing fact row (``stored``), if any, and its ``change_kind``."""
    value_columns = list(FACT_DEFAULTS)
    existing = fact.select("smb_id", F.struct(*value_columns, "rec_no").alias("stored"))
    is_unchanged = F.struct(*value_columns) == F.col("stored").dropFields("rec_no")
    change_kind = (
        F.when(F.isnull("stored"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return batch.join(existing, "smb_id", "left").withColumn("change_kind", change_kind)


def count_by_district_category(fact: DataFrame) -> DataFrame:
    """Count all (``store_count``) and geocoded (``located``) stores per district and category."""
    geocoded_count = F.count_if(F.col("lon") != 0).alias("located")
    return fact.groupBy(*_COUNT_GROUP_COLUMNS).agg(
        F.count("*").alias("store_count"), geocoded_count
    )


def apply_count_deltas(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Update district/category counts after a merge, subtracting old rows and adding new ones."""
    metric_columns = "store_count", "located"
    old_counts = count_by_district_category(
        changes.where(F.col("stored").isNotNull()).select("stored.*")
    )
    decrements = old_counts.withColumns({name: -F.col(name) for name in metric_columns})
    combined = counts.unionByName(count_by_district_category(changes)).unionByName(
        decrements
    )
    updated_counts = combined.groupBy(*_COUNT_GROUP_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )
    return updated_counts.where(F.col("store_count") > 0)


def find_top_category_changes(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Return the districts whose top category, or its store count, differs between two marts."""

    def prefix_columns(mart: DataFrame, prefix: str) -> DataFrame:
        top_categories = mart.select(*ADDRESS, "cate3_nm", "store_count")
        return top_categories.toDF(*ADDRESS, f"{prefix}_category", f"{prefix}_count")

    joined = prefix_columns(old_mart, "old").join(
        prefix_columns(new_mart, "new"), list(ADDRESS), "full"
    )
    return joined.where(
        "NOT (old_category <=> new_category AND old_count <=> new_count)"
    )
