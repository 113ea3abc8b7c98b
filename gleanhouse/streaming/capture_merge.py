"""Merge page captures into a master table, handling out-of-order arrival."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanhouse.operators.dedup import first_per_key
from gleanhouse.operators.joins import make_key_prefilter
from gleanhouse.operators.ordering import number_rows
from gleanhouse.plans.captures import CAPTURE_ORDER
from gleanhouse.schemas import Table
from gleanhouse.sources.scratch import materialize
from gleanhouse.sources.store import Change, TableStore, append, upsert
from gleanhouse.streaming.runner import get_max_seq_no

_CAPTURE_SCHEMA = "struct<fetched_at: timestamp_ntz, capture_id: bigint>"


@dataclass(frozen=True)
class CaptureMerge:
    """Merge rules that populate master columns from each key's earliest and latest captures.

    ``from_first`` columns are set only on rows inserted by the merge. ``from_last`` columns also
    update existing rows and set ``stamp`` to the capture time, unless ``stamp`` is already later.
    The ``origins`` table tracks both captures per key, so a late-arriving page can replace the
    earliest capture but never overwrites ``from_last`` values from a newer one.
    """

    name: str
    master: Table
    key: str
    from_first: tuple[str, ...]
    from_last: tuple[str, ...] = ()
    stamp: str | None = None

    @property
    def origins(self) -> Table:
        """Lineage table of each key's master row and captures. ``first`` is null for pre-existing rows."""
        columns = {
            self.key: "string",
            "seq_no": "bigint",
            "first": _CAPTURE_SCHEMA,
            "last": _CAPTURE_SCHEMA,
        }
        return Table(f"{self.name}_origins", columns, key=(self.key,))

    def arrivals(self, pages_df: DataFrame) -> DataFrame:
        """Return each key's ``earliest`` and ``latest`` extracted page with no ``fail_reason``.

        Both are null if all of a key's pages failed. The result is materialized.
        """
        capture = F.struct(*CAPTURE_ORDER).alias("capture")
        sort_key = F.when(F.isnull("fail_reason"), capture)
        return materialize(
            pages_df.groupBy(self.key).agg(
                F.min_by(F.struct(capture, *self.from_first), sort_key).alias(
                    "earliest"
                ),
                F.max_by(F.struct(capture, *self.from_last), sort_key).alias("latest"),
            )
        )

    def changes(self, store: TableStore, incoming_df: DataFrame) -> list[Change]:
        """Build the changes that merge ``incoming_df`` into the master and ``origins`` tables."""
        master_df = store.read(self.master)
        valid_df = incoming_df.where(F.col("earliest").isNotNull())
        merged_df = materialize(
            self._merge(valid_df, master_df, store.read(self.origins))
        )
        updates_df = merged_df.where(F.isnotnull("seq_no"))
        new_df = merged_df.where(F.isnull("seq_no"))
        max_seq_no = get_max_seq_no(store, self.master, f"{self.name}/last_id")
        ids_df = number_rows(
            new_df.select(self.key, "first"), ["first"], after=max_seq_no
        ).drop("first")
        inserts_df = new_df.drop("seq_no").join(ids_df, self.key)
        origins_change = upsert(self.origins, updates_df.unionByName(inserts_df))
        return [
            append(self.master, inserts_df),
            upsert(self.master, updates_df),
            origins_change,
        ]

    def _merge(
        self, incoming_df: DataFrame, master_df: DataFrame, origins_df: DataFrame
    ) -> DataFrame:
        join_keys = [self.key]
        prefilter = make_key_prefilter(incoming_df, join_keys)
        joined_df = incoming_df.join(
            first_per_key(prefilter(master_df), join_keys, ["seq_no"]),
            join_keys,
            "left",
        )
        joined_df = joined_df.join(
            prefilter(origins_df).drop("seq_no"), join_keys, "left"
        )

        earliest = F.col("earliest.capture")
        latest = F.col("latest.capture")
        is_first = F.isnull("seq_no") | (earliest < F.col("first"))
        is_last = F.isnull("last") | (latest > F.col("last"))
        latest_values = {name: F.col(f"latest.{name}") for name in self.from_last}
        if self.stamp:
            is_last &= F.isnull(self.stamp) | (
                latest["fetched_at"] >= F.col(self.stamp)
            )
            latest_values[self.stamp] = latest["fetched_at"]
        earliest_values = {name: F.col(f"earliest.{name}") for name in self.from_first}
        if not latest_values:
            # No columns come from later captures, so skip rewriting those rows.
            joined_df = joined_df.where(is_first)
        defaults = {name: F.expr(value) for name, value in self.master.defaults.items()}
        return joined_df.withColumns(
            {
                **_overwrite_when(F.isnull("seq_no"), defaults),
                **_overwrite_when(is_first, {**earliest_values, "first": earliest}),
                **_overwrite_when(is_last, {**latest_values, "last": latest}),
            }
        ).drop("earliest", "latest")


def _overwrite_when(condition: Column, values: dict[str, Column]) -> dict[str, Column]:
    return {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in values.items()
    }
