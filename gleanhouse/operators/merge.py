"""Updates, upserts and deletes for tables stored in immutable files.

Updates and upserts return only the affected rows, which is all that a commit has to write.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanhouse.operators.joins import make_key_prefilter
from gleanhouse.sources.scratch import materialize


class UpsertResult(NamedTuple):
    updated: DataFrame
    inserted: DataFrame


class DeleteResult(NamedTuple):
    remaining: DataFrame
    detached: DataFrame


def update_rows(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return the matching target rows with ``updates`` applied. Update keys must be unique."""
    update_columns = [name for name in updates.columns if name != key]
    return target.drop(*update_columns).join(updates, key).select(*target.columns)


def upsert_rows(
    target: DataFrame, source: DataFrame, key: str, updatable: Sequence[str], order: str
) -> UpsertResult:
    """Upsert ``source`` into ``target`` as if its records were applied one by one in ``order``.

    A key's ``updatable`` columns come from its last record. The others keep their target values,
    or those of its first record if the key is new. Null keys never match, so those records are
    always inserted. ``order`` must be unique. Inserted rows have the columns of ``source``.
    """
    insert_only_columns = [
        name for name in source.columns if name != key and name not in updatable
    ]
    null_key_id = F.when(F.isnull(key), F.col(order)).alias("_keyless")
    deduplicated = materialize(
        source.groupBy(key, null_key_id)
        .agg(
            F.min_by(F.struct(*insert_only_columns), order).alias("_first"),
            F.max_by(F.struct(*updatable), order).alias("_last"),
        )
        .select(key, "_first.*", "_last.*")
    )
    keyed_rows = deduplicated.where(F.col(key).isNotNull())
    target = make_key_prefilter(keyed_rows, [key])(target)
    new_rows = keyed_rows.join(target, key, "left_anti")
    return UpsertResult(
        updated=update_rows(target, keyed_rows.select(key, *updatable), key),
        inserted=new_rows.unionByName(deduplicated.where(F.isnull(key))),
    )


def delete_set_null(
    parent: DataFrame, child: DataFrame, condition: Column, key: str, foreign_key: str
) -> DeleteResult:
    """Delete the parent rows that match a condition, with ``ON DELETE SET NULL`` semantics.

    Returns the remaining parent rows, and the orphaned child rows with their foreign key set to
    null. Rows where the condition is null are not deleted.
    """
    remaining = parent.where(~F.coalesce(condition, F.lit(False)))
    orphans = child.where(F.col(foreign_key).isNotNull()).join(
        remaining.select(F.col(key).alias(foreign_key)), foreign_key, "left_anti"
    )
    null_key = F.lit(None).cast(child.schema[foreign_key].dataType)
    return DeleteResult(
        remaining, orphans.withColumn(foreign_key, null_key).select(*child.columns)
    )
