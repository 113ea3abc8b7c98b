"""Monthly boarding forecasts for each subway line."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanhouse.plans.ridership import build_monthly_series
from gleanhouse.sources.scratch import materialize


def forecast_year(rides: DataFrame, year: int, min_months: int = 24) -> DataFrame:
    """Return each line's ``forecast`` and ``actual`` for the twelve months of ``year``.

    Lines need at least ``min_months`` of history before ``year``. Monthly totals are modelled as
    a linear trend plus a seasonal level. The slope is the median rate of change between successive
    totals for the same calendar month, and each level is the median detrended total. Medians make
    the forecast robust to months with missing records. All lines are fitted at once, using only
    their monthly totals.
    """
    totals = materialize(build_monthly_series(rides.where(F.col("t_type").isNotNull())))
    month = F.col("month_start")
    history = totals.where(F.year(month) < year).select(
        "t_type",
        "total",
        F.month(month).alias("month_no"),
        _month_offset(month, year).alias("time"),
    )
    line_window = Window.partitionBy("t_type")
    month_window = Window.partitionBy("t_type", "month_no").orderBy("time")
    delta_y, delta_t = (
        F.col(name) - F.lag(name).over(month_window) for name in ("total", "time")
    )
    seasonal_levels = (
        history.withColumn("change", delta_y / delta_t)
        .withColumn(
            "slope", F.coalesce(F.median("change").over(line_window), F.lit(0.0))
        )
        .groupBy("t_type", "slope", "month_no")
        .agg(
            F.median(F.col("total") - F.col("slope") * F.col("time")).alias("level"),
            F.count("*").alias("months"),
        )
    )
    models = seasonal_levels.groupBy("t_type", "slope").agg(
        F.map_from_entries(F.collect_list(F.struct("month_no", "level"))).alias(
            "levels"
        ),
        F.median("level").alias("usual_level"),
        F.sum("months").alias("months"),
    )
    months = F.lit([f"{year:04}-{number:02}-01" for number in range(1, 13)]).cast(
        "array<date>"
    )
    level = F.coalesce(F.try_element_at("levels", F.month(month)), "usual_level")
    forecast = F.greatest(
        level + F.col("slope") * _month_offset(month, year), F.lit(0.0)
    )
    return (
        models.where(F.col("months") >= min_months)
        .withColumn("month_start", F.explode(months))
        .join(totals, ["t_type", "month_start"], "left")
        .select(
            "t_type",
            "month_start",
            F.col("total").alias("actual"),
            forecast.alias("forecast"),
        )
    )


def _month_offset(month: Column, year: int) -> Column:
    """Return the number of months since the start of ``year``."""
    return (F.year(month) - year) * 12 + F.month(month) - 1
