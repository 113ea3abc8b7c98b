"""Parse numbers from untrusted text and format them for display. These expressions never raise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanhouse.functions.text import full_match_or_null


def parse_int(text: Column | str, signed: bool = True) -> Column:
    """Parse ASCII digits as a 32-bit int; null on overflow or bad input ('1,234', '3.0', ' 7')."""
    return full_match_or_null(text, "[+-]?[0-9]+" if signed else "[0-9]+").try_cast(
        "int"
    )


def parse_coordinate(text: Column | str) -> Column:
    """Parse plain decimal degrees, rounding half away from zero to 12 places; null if invalid."""
    return full_match_or_null(text, r"-?[0-9]{1,3}(?:\.[0-9]+)?").try_cast(
        "decimal(16,12)"
    )


def format_thousands(number: Column | str) -> Column:
    """Format a number as an integer with comma thousands separators, preserving nulls."""
    return F.format_number(number, 0)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to two decimal places.

    Returns null if ``total`` is zero. Uses decimal division because a floating-point result can
    fall just below an exact half and round the wrong way.
    """
    return F.round(
        F.try_divide(part.cast("decimal(19,0)") * 100, total.cast("decimal(19,0)")), 2
    )


def format_percent(percent: Column) -> Column:
    """Format a ``percentage`` result with two decimal places, such as '50.00%'."""
    return F.concat(percent.cast("string"), F.lit("%"))
