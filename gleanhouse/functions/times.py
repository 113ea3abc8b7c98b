"""Helpers for timestamps without a time zone (``timestamp_ntz``).

Several Spark functions (``date_trunc``, ``date_format``, ``timestampdiff``) convert these values
through the session time zone, which shifts them around DST transitions. These helpers avoid that.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanhouse.functions.text import full_match_or_null, or_empty

# Minutes per unit for the forum's relative age suffixes (minutes, hours and days ago).
AGE_UNITS = {"분전": 1, "시간전": 60, "일전": 24 * 60}
# The news portal's AM and PM markers.
MORNING, AFTERNOON = "오전", "오후"

_AGE_UNIT = "|".join(AGE_UNITS)
_YEAR = "(?!0000)[0-9]{4}"
_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal with second precision."""
    return F.lit(f"{timestamp:%Y-%m-%d %H:%M:%S}").cast("timestamp_ntz")


def format_audit_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as the 19-character string 'YYYY-MM-DD HH:MM:SS'."""
    return F.substring(timestamp.cast("string"), 1, 19)


def minutes_interval(minutes: Column | int) -> Column:
    """Build an interval of the given number of minutes."""
    return F.make_dt_interval(mins=F.lit(minutes))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock time from ``start`` to ``end`` in whole seconds."""
    return (end - start).cast("bigint")


def days_between(start: Column, end: Column) -> Column:
    """Return the time from ``start`` to ``end`` in fractional 24-hour days."""
    return (end - start).cast("decimal(20,6)").cast("double") / (24 * 60 * 60)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return _truncate_to_day(timestamp) + F.make_dt_interval(hours=F.hour(timestamp))


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(timestamp.cast("date"), "week")


def in_year(date_col: Column, year: int) -> Column:
    """Check whether a date is in a year, using a range (not ``year()``) for predicate pushdown."""
    start_date, end_date = (
        F.lit(f"{year:04}-{month_day}").cast("date") for month_day in ("01-01", "12-31")
    )
    return date_col.between(start_date, end_date)


def parse_year_month(text: Column | str) -> Column:
    """Parse a strict 'YYYYMM' string as the first day of that month; null if invalid."""
    return F.to_date(full_match_or_null(text, _YEAR + "(?:0[1-9]|1[0-2])"), "yyyyMM")


def leading_date(text: Column | str) -> Column:
    """Parse a 'YYYY-MM-DD' prefix as a date; null if missing or invalid."""
    return full_match_or_null(F.substring(text, 1, 10), _DATE).try_cast("date")


def clean_pub_date(text: Column | str) -> Column:
    """An article's date stamp in its stored form: '2025.08.11. 오후 3:05' → '2025-08-11오후 3:05'."""
    return F.translate(F.replace(text, F.lit(". "), F.lit("")), ".", "-")


def parse_pub_time(text: Column | str) -> Column:
    """Parse a stored publication date (12-hour clock) as a timestamp; null if invalid."""
    pattern = rf"\A({_DATE})({MORNING}|{AFTERNOON}) (0?[1-9]|1[0-2]):([0-5][0-9])\z"
    date_str, am_pm, hour, minute = (
        F.regexp_extract(text, pattern, group) for group in (1, 2, 3, 4)
    )
    hour_24 = hour.try_cast("int") % 12 + F.when(am_pm == AFTERNOON, 12).otherwise(0)
    time_of_day = F.make_dt_interval(hours=hour_24, mins=minute.try_cast("int"))
    return _truncate_to_day(date_str.try_cast("date")) + time_of_day


def find_relative_age(text: Column | str) -> Column:
    """Extract the first relative age string, such as '3시간전'; return '' if there is none."""
    return or_empty(F.regexp_extract(text, f"[0-9]+(?:{_AGE_UNIT})", 0))


def parse_relative_age(text: Column | str) -> Column:
    """Parse a relative age of up to five digits ('3시간전') as an interval; null if invalid."""
    pattern = rf"\A([0-9]{{1,5}})({_AGE_UNIT})\z"
    minutes_per_unit = F.create_map(
        *(F.lit(value) for entry in AGE_UNITS.items() for value in entry)
    )
    amount = F.regexp_extract(text, pattern, 1).try_cast("int")
    return minutes_interval(
        amount * F.try_element_at(minutes_per_unit, F.regexp_extract(text, pattern, 2))
    )


def _truncate_to_day(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz")
