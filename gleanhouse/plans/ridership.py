"""Subway ridership: boardings (``t_count``) per line (``t_type``) and month (``t_date``).

Every report first aggregates by line and period, so window partitions stay small even when the
input is skewed toward one line. Line names are matched exactly, and null forms its own group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanhouse.functions.numbers import format_thousands, parse_int
from gleanhouse.functions.text import non_empty
from gleanhouse.functions.times import in_year, parse_year_month
from gleanhouse.operators.joins import skew_safe_join
from gleanhouse.operators.ordering import top_per_group
from gleanhouse.sources.scratch import materialize

CSV_FIELDS = ("running_no", "line", "year_month", "boardings")


def parse_ridership_records(records: DataFrame) -> DataFrame:
    """Parse numbered ridership CSV records. Unparseable values become null; no rows are dropped."""
    return records.select(
        "seq_no",
        non_empty("line").alias("t_type"),
        parse_year_month("year_month").alias("t_date"),
        parse_int(F.trim("boardings")).alias("t_count"),
    )


def merge_line_name_variants(rides: DataFrame) -> DataFrame:
    """Sum boardings per line and month, then normalize line names that MySQL treats as equal.

    The collation ignores case, accents and trailing spaces. The variant that sorts first is used.
    """
    totals = rides.groupBy("t_type", "t_date").agg(F.sum("t_count").alias("t_count"))
    line_window = Window.partitionBy(F.collate("t_type", "UNICODE_CI_AI_RTRIM"))
    return totals.withColumn("t_type", F.min("t_type").over(line_window))


def compute_year_total(rides: DataFrame, year: int, line: str) -> DataFrame:
    """Return one row with a line's yearly boardings, raw and formatted; null if no counts exist."""
    filtered = rides.where(in_year(F.col("t_date"), year) & (F.col("t_type") == line))
    total = filtered.agg(F.sum("t_count").alias("total"))
    return total.withColumn("total_text", format_thousands("total"))


def compute_monthly_totals(rides: DataFrame, year: int) -> DataFrame:
    """Count records and sum boardings per line and month of a year, omitting empty months."""
    return (
        rides.where(in_year(F.col("t_date"), year))
        .groupBy("t_type", F.month("t_date").alias("month_no"))
        .agg(F.count("*").alias("records"), F.sum("t_count").alias("total"))
    )


def find_peak_months(rides: DataFrame, year: int) -> DataFrame:
    """Return each line's busiest month of a year, including ties, ordered by line."""
    return _find_top_ranked_months(rides, year, F.desc_nulls_last("total"))


def find_trough_months(rides: DataFrame, year: int) -> DataFrame:
    """Return each line's lowest-ridership month, including ties. Null totals rank lowest."""
    return _find_top_ranked_months(rides, year, F.asc_nulls_first("total"))


def build_year_report(rides: DataFrame, year: int, line: str) -> DataFrame:
    """Union one line's yearly total with every line's peak and trough months."""
    total = compute_year_total(rides, year, line).select(
        F.lit("total").alias("report"),
        F.lit(line).alias("t_type"),
        F.lit(None).cast("int").alias("month_no"),
        "total_text",
    )
    report_columns = ("t_type", "month_no", "total_text")
    peaks = find_peak_months(rides, year).select(F.lit("peak"), *report_columns)
    troughs = find_trough_months(rides, year).select(F.lit("trough"), *report_columns)
    return total.union(peaks).union(troughs)


def compute_yearly_growth(rides: DataFrame) -> DataFrame:
    """Compute each line's yearly total, year-over-year growth and share of network ridership."""
    totals = materialize(
        rides.where(F.col("t_date").isNotNull())
        .groupBy("t_type", F.year("t_date").alias("year_no"))
        .agg(F.sum("t_count").alias("total"))
    )
    network_totals = totals.groupBy("year_no").agg(F.sum("total").alias("network"))
    prior_year_window = (
        Window.partitionBy("t_type").orderBy("year_no").rangeBetween(-1, -1)
    )
    totals_with_prior = totals.withColumn(
        "earlier", F.max("total").over(prior_year_window)
    )
    return skew_safe_join(totals_with_prior, network_totals, ["year_no"]).select(
        "t_type",
        "year_no",
        "total",
        F.try_divide(F.col("total") - F.col("earlier"), "earlier").alias("growth"),
        F.try_divide("total", "network").alias("share"),
    )


def build_monthly_series(rides: DataFrame) -> DataFrame:
    """Return ``(t_type, month_start, total)`` for all years, excluding null dates and counts."""
    return (
        rides.where(F.col("t_date").isNotNull() & F.col("t_count").isNotNull())
        .groupBy("t_type", F.trunc("t_date", "month").alias("month_start"))
        .agg(F.sum("t_count").alias("total"))
    )


def compute_seasonal_profile(rides: DataFrame) -> DataFrame:
    """Compute each month's seasonal index relative to the line's same-year monthly average."""
    line_year_window = Window.partitionBy("t_type", F.year("month_start"))
    ratios = build_monthly_series(rides).select(
        "t_type",
        F.month("month_start").alias("month_no"),
        F.try_divide("total", F.avg("total").over(line_year_window)).alias("ratio"),
        (F.col("total") == F.max("total").over(line_year_window)).alias("is_peak"),
    )
    return (
        ratios.where(F.col("ratio").isNotNull())
        .groupBy("t_type", "month_no")
        .agg(
            F.count("*").alias("year_count"),
            F.avg("ratio").alias("season_index"),
            F.count_if("is_peak").alias("peak_years"),
        )
    )


def _find_top_ranked_months(rides: DataFrame, year: int, order_by: Column) -> DataFrame:
    top_months = top_per_group(
        compute_monthly_totals(rides, year), ["t_type"], [order_by], ties=True
    )
    return top_months.select(
        "t_type", "month_no", "total", format_thousands("total").alias("total_text")
    ).orderBy("t_type", "month_no")
