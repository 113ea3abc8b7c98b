"""Store warehouse jobs: build the raw (ODS), fact and mart layers from CSV, and merge deliveries.

Each layer is written in one atomic commit, so an interrupted job leaves it unchanged or complete.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanhouse.jobs.report import JobReport, log_job_report
from gleanhouse.operators.cleansing import first_violation
from gleanhouse.operators.ordering import largest_id
from gleanhouse.operators.quality import count_where, count_layer_records
from gleanhouse.plans import stores, weather
from gleanhouse.plans.store_reports import (
    BoundingBox,
    find_stores,
    build_quality_report_from_counts,
    get_reported_store_count,
    with_local_weather,
)
from gleanhouse.schemas import (
    DISTRICT_MART,
    STORE_COUNTS,
    STORE_DELIVERY,
    STORE_FACT,
    STORE_MART,
    STORE_ODS,
    STORE_QUALITY,
    STORE_WEATHER,
    WEATHER_READINGS,
    WEATHER_STATIONS,
)
from gleanhouse.session import run_concurrently
from gleanhouse.sources.csv_files import read_csv_table
from gleanhouse.sources.scratch import materialize, scratch_scope
from gleanhouse.sources.store import Change, TableStore, append, replace, upsert

LAYERS = {"ODS": STORE_ODS, "FACT": STORE_FACT, "MART": STORE_MART}


@scratch_scope()
def load_ods(store: TableStore, csv_folder: str, multi_line: bool = False) -> JobReport:
    """Overwrite the raw layer from a folder of CSV files and return its rows."""
    raw_df = read_csv_table(store.spark, csv_folder, STORE_ODS, multi_line)
    (ods_df,) = store.commit(replace(STORE_ODS, raw_df))
    return log_job_report("load_ods", ods_df, loaded=ods_df.count())


@scratch_scope()
def append_delivery(
    store: TableStore, csv_folder: str, delivery: str, multi_line: bool = False
) -> JobReport:
    """Append a quarterly delivery, which has only the 39 published columns, to the raw layer.

    Returns the new records, numbered in file order after the existing ones. The load is
    idempotent: a delivery that is already in the raw layer is skipped.
    """
    ods_df = store.read(STORE_ODS)
    if not ods_df.where(F.col("delivery") == delivery).isEmpty():
        return log_job_report("append_delivery", ods_df.limit(0), loaded=0)
    raw_df = read_csv_table(
        store.spark, csv_folder, STORE_DELIVERY, multi_line, numbered=True
    )
    numbered_df = raw_df.withColumn(
        "rec_no", F.col("seq_no") + largest_id(ods_df, "rec_no")
    )
    (appended_df,) = store.commit(
        append(STORE_ODS, numbered_df.withColumn("delivery", F.lit(delivery)))
    )
    return log_job_report("append_delivery", appended_df, loaded=appended_df.count())


def build_fact(store: TableStore, before_delivery: str | None = None) -> JobReport:
    """Rebuild the fact table from the raw layer and return its rows.

    If ``before_delivery`` is set, only earlier deliveries are used. The category counts and the
    quality report are written in the same commit.
    """
    records_df = stores.parse_ods_records(store.read(STORE_ODS))
    if before_delivery is not None:
        records_df = records_df.where(F.col("delivery") < before_delivery)

    def write_fact() -> tuple[DataFrame, int]:
        # Persist because the sort samples its input first, which would run the deduplication twice.
        latest_df = stores.get_latest_store_records(records_df).persist(
            StorageLevel.DISK_ONLY
        )
        try:
            fact_change = store.prepare(replace(STORE_FACT, latest_df))
        finally:
            latest_df.unpersist()
        counts_change = _prepare_counts_change(store, fact_change.rows)
        quality_change = store.prepare(
            replace(STORE_QUALITY, build_quality_report_from_counts(counts_change.rows))
        )
        store.commit(fact_change, counts_change, quality_change)
        return fact_change.rows, get_reported_store_count(quality_change.rows)

    (fact_df, inserted), counts = run_concurrently(
        store.spark, write_fact, partial(count_records, records_df)
    )
    skipped = counts["records"] - counts["invalid"] - inserted
    return log_job_report(
        "build_fact",
        fact_df,
        inserted=inserted,
        skipped=skipped,
        errors=counts["invalid"],
    )


def build_marts(store: TableStore, recount: bool = True) -> JobReport:
    """Rebuild the tables derived from the fact table in a single scan.

    Returns the mart keyed by district name. Right after ``build_fact`` the stored counts are
    current, so no ``recount`` is needed.
    """
    if recount:
        counts_change = _prepare_counts_change(store, store.read(STORE_FACT))
        changes = [*build_derived_changes(counts_change.rows), counts_change]
    else:
        changes = _build_mart_changes(store.read(STORE_COUNTS))
    mart_df, *_ = store.commit(*changes)
    return log_job_report("build_marts", mart_df, districts=mart_df.count())


def build_warehouse(
    store: TableStore,
    csv_folder: str | None = None,
    layers: Sequence[str] = tuple(LAYERS),
    multi_line: bool = False,
) -> JobReport:
    """Build each selected layer from its upstream layer. Returns every layer's row count."""
    if not set(layers) <= set(LAYERS):
        raise ValueError(f"The layers are {', '.join(LAYERS)}.")
    counts, written_counts = {}, {}
    if "ODS" in layers:
        if csv_folder is None:
            raise ValueError("The ODS layer needs a folder of CSV files.")
        counts |= load_ods(store, csv_folder, multi_line).counts
        written_counts["ODS"] = counts["loaded"]
    if "FACT" in layers:
        counts |= build_fact(store).counts
        written_counts["FACT"] = counts["inserted"]
    if "MART" in layers:
        counts |= build_marts(store, recount="FACT" not in layers).counts
        written_counts["MART"] = counts["districts"]
    layer_dfs = {name: store.read(table) for name, table in LAYERS.items()}
    return JobReport(count_layer_records(layer_dfs, written_counts), counts)


def get_latest_delivery(store: TableStore) -> str:
    """Return the maximum ``delivery`` in the raw layer, or '' if the layer is empty."""
    return store.read(STORE_ODS).agg(F.max("delivery")).first()[0] or ""


def merge_delivery(store: TableStore, delivery: str) -> JobReport:
    """Upsert one delivery from the raw layer into the fact table and refresh the marts.

    Matching stores are overwritten, and stores missing from the delivery are kept. Returns the
    delivery's stores with their ``change_kind``.
    """
    batch_df = stores.build_fact_table(
        store.read(STORE_ODS).where(F.col("delivery") == delivery)
    )
    classified_df = materialize(
        stores.classify_store_changes(batch_df, store.read(STORE_FACT))
    )
    store.commit(*build_merge_changes(store, classified_df))
    conditions = {
        kind: F.col("change_kind") == kind
        for kind in ("inserted", "updated", "unchanged")
    }
    return log_job_report(
        "merge_delivery",
        classified_df.drop("stored"),
        **count_where(classified_df, **conditions),
    )


@scratch_scope()
def refresh_marts(store: TableStore, delivery: str) -> JobReport:
    """Merge a delivery and return the districts whose top category or its count changed."""
    previous_top_df = stores.find_top_categories(
        store.read(STORE_COUNTS), stores.ADDRESS
    )
    counts = merge_delivery(store, delivery).counts
    return JobReport(
        stores.find_top_category_changes(previous_top_df, store.read(DISTRICT_MART)),
        counts,
    )


def look_up_stores(
    store: TableStore, address: Sequence[str] = (), box: Sequence[Decimal] | None = None
) -> JobReport:
    """Find stores in the fact table by address or bounding box."""
    matched_df = find_stores(store.read(STORE_FACT), address, box and BoundingBox(*box))
    return log_job_report("look_up_stores", matched_df, found=matched_df.count())


@scratch_scope()
def attach_weather(store: TableStore) -> JobReport:
    """Rebuild and return the table of stores enriched with the nearest station's latest reading."""
    latest_df = weather.get_latest_readings(store.read(WEATHER_READINGS))
    stations_df = materialize(
        store.read(WEATHER_STATIONS).join(latest_df, "station_id")
    )
    enriched_df = with_local_weather(store.read(STORE_FACT), stations_df)
    (written_df,) = store.commit(replace(STORE_WEATHER, enriched_df))
    counts = count_where(
        written_df, stores=F.lit(True), without_station=F.isnull("station_id")
    )
    return log_job_report("attach_weather", written_df, **counts)


def build_merge_changes(store: TableStore, classified_df: DataFrame) -> list[Change]:
    """Build the changes that merge classified stores.

    Reports are derived from incrementally updated counts to avoid rescanning the fact table.
    """
    updated_counts_df = stores.apply_count_deltas(
        store.read(STORE_COUNTS), classified_df
    )
    counts_change = store.prepare(replace(STORE_COUNTS, updated_counts_df))
    new_df = classified_df.where(F.isnull("stored"))
    matched_df = classified_df.where(F.isnotnull("stored"))
    fact_changes = append(STORE_FACT, new_df), upsert(STORE_FACT, matched_df)
    return [*fact_changes, counts_change, *build_derived_changes(counts_change.rows)]


def build_derived_changes(counts_df: DataFrame) -> list[Change]:
    """Build changes for both marts and the quality report from ``count_by_district_category`` rows."""
    return [
        *_build_mart_changes(counts_df),
        replace(STORE_QUALITY, build_quality_report_from_counts(counts_df)),
    ]


def count_records(records: DataFrame) -> dict[str, int]:
    """Return the total (``records``) and ``invalid`` counts for parsed records."""
    violation = first_violation(stores.build_rejection_conditions())
    return count_where(records, records=F.lit(True), invalid=violation.isNotNull())


def _prepare_counts_change(store: TableStore, fact_df: DataFrame) -> Change:
    return store.prepare(
        replace(STORE_COUNTS, stores.count_by_district_category(fact_df))
    )


def _build_mart_changes(counts_df: DataFrame) -> list[Change]:
    marts = STORE_MART, DISTRICT_MART
    return [
        replace(mart, stores.find_top_categories(counts_df, mart.key)) for mart in marts
    ]
