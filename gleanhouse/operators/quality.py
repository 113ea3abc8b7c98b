"""Data quality metrics, column profiles and checks for constraints that files don't enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanhouse.functions.numbers import percentage
from gleanhouse.functions.text import non_empty, strip_text
from gleanhouse.operators.sketches import estimate_distinct_count


@dataclass(frozen=True)
class Rule:
    """A named constraint on one column. As in SQL, null passes every rule but ``NotNull``."""

    name: str
    table: str
    column: str


@dataclass(frozen=True)
class RowRule(Rule):
    """A constraint evaluated independently on each row."""

    def broken(self) -> Column:
        raise NotImplementedError


@dataclass(frozen=True)
class KeyRule(Rule):
    """A constraint evaluated across rows, such as uniqueness or referential integrity."""

    def violations(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return a DataFrame whose ``count`` column sums to the number of violations."""
        raise NotImplementedError

    def _value_counts(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        values = tables[self.table].select(F.col(self.column).alias("value"))
        return values.dropna().groupBy("value").count()


@dataclass(frozen=True)
class NotNull(RowRule):
    def broken(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class MaxLength(RowRule):
    limit: int
    in_bytes: bool = False

    def broken(self) -> Column:
        length_fn = F.octet_length if self.in_bytes else F.length
        return length_fn(self.column) > self.limit


@dataclass(frozen=True)
class OneOf(RowRule):
    allowed: tuple[str, ...]

    def broken(self) -> Column:
        return ~F.col(self.column).isin(*self.allowed)


@dataclass(frozen=True)
class Unique(KeyRule):
    """A uniqueness constraint. Every occurrence of a value after the first is a violation."""

    def violations(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return self._value_counts(tables).withColumn("count", F.col("count") - 1)


@dataclass(frozen=True)
class ForeignKey(KeyRule):
    parent_table: str
    parent_column: str

    def violations(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        parent_keys = tables[self.parent_table].select(
            F.col(self.parent_column).alias("value")
        )
        return self._value_counts(tables).join(
            parent_keys.distinct(), "value", "left_anti"
        )


def count_constraint_violations(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Return ``(rule_name, violations)`` for every rule. A table's row rules share one scan."""
    reports = [
        rule.violations(tables).agg(
            F.lit(rule.name).alias("rule_name"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("violations"),
        )
        for rule in rules
        if isinstance(rule, KeyRule)
    ]
    counters: dict[str, list[Column]] = {}
    for rule in rules:
        if isinstance(rule, RowRule):
            counters.setdefault(rule.table, []).append(
                F.count_if(rule.broken()).alias(rule.name)
            )
    for table, counts in counters.items():
        reports.append(
            tables[table].agg(*counts).unpivot([], None, "rule_name", "violations")
        )
    return reduce(DataFrame.union, reports)


def totals(rows: DataFrame, **values: Column | str) -> dict[str, int]:
    """Sum each named expression in a single scan, returning 0 for null sums."""
    sums = rows.agg(*map(F.sum, values.values())).first()
    return {name: total or 0 for name, total in zip(values, sums)}


def count_where(rows: DataFrame, **conditions: Column) -> dict[str, int]:
    """Count the rows that match each named condition in a single scan."""
    return totals(
        rows, **{name: condition.cast("int") for name, condition in conditions.items()}
    )


def compute_valid_ratio(rows: DataFrame, is_valid: Column) -> DataFrame:
    """Return one row of ``(total, valid, percent)``. A null condition counts as invalid."""
    counts = rows.agg(F.count("*").alias("total"), F.count_if(is_valid).alias("valid"))
    return counts.withColumn("percent", percentage(F.col("valid"), F.col("total")))


def count_layer_records(
    layers: Mapping[str, DataFrame], known_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Return ``(layer, records)`` for each named table, to reconcile row counts across layers.

    Tables with an entry in ``known_counts`` aren't scanned again.
    """

    def count_layer(name: str) -> DataFrame:
        if known_counts and name in known_counts:
            query = "SELECT ? AS layer, CAST(? AS BIGINT) AS records"
            return layers[name].sparkSession.sql(query, [name, known_counts[name]])
        return layers[name].agg(
            F.lit(name).alias("layer"), F.count("*").alias("records")
        )

    return reduce(DataFrame.union, map(count_layer, layers))


def profile_text_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile trimmed columns in one scan: blank count, max length and estimated distinct count."""

    def profile_column(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - F.count(name)).alias("blanks"),
            F.max(F.length(name)).alias("max_chars"),
            estimate_distinct_count(name).alias("distinct_values"),
        )

    trimmed = rows.select(
        *(non_empty(strip_text(name)).alias(name) for name in columns)
    )
    return trimmed.agg(F.inline(F.array(*map(profile_column, columns))))
