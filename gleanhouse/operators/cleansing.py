"""Convert raw text columns to typed, validated records using caller-defined mappings and rules."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanhouse.functions.text import non_empty, strip_text


class RawField(NamedTuple):
    """A raw text column and an optional parser that converts it to the target type."""

    column: str
    parse: Callable[[Column], Column] | None = None


def map_fields(
    raw_df: DataFrame, mapping: Mapping[str, RawField], keep: Sequence[str] = ()
) -> DataFrame:
    """Trim, rename and parse raw columns. Blank and unparseable values become null."""
    text_cols = (
        non_empty(strip_text(field.column)).alias(name)
        for name, field in mapping.items()
    )
    typed_cols = {
        name: field.parse(F.col(name)) for name, field in mapping.items() if field.parse
    }
    return raw_df.select(*text_cols, *keep).withColumns(typed_cols)


def fill_nulls(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace nulls with each column's default, preserving the column's type."""
    types = dict(df.dtypes)
    return df.withColumns(
        {
            name: F.coalesce(name, F.lit(value).cast(types[name]))
            for name, value in defaults.items()
        }
    )


def first_violation(reject_rules: Mapping[str, Column]) -> Column:
    """Return the name of the first reject rule that a row matches, or null if the row is valid."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in reject_rules.items())
    )


def drop_invalid(df: DataFrame, reject_rules: Mapping[str, Column]) -> DataFrame:
    """Drop rows that match any reject rule."""
    return df.where(first_violation(reject_rules).isNull())
