"""Publish the hourly index incrementally to a database or another store."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, struct

from tallyline.scratch import materialize_measuring, temporary_tables
from tallyline.session import run_concurrently
from tallyline.sinks.database import Database
from tallyline.sinks.store import Store
from tallyline.sinks.table import Table
from tallyline.sinks.tables import BALANCES, INDEX_TABLES


class PublishResult(NamedTuple):
    """Inserted and updated row counts for one target table."""

    table_name: str
    inserted: int
    updated: int


def open_target(spark: SparkSession, location: str | None) -> Database | Store:
    """Return a ``Database`` if ``location`` is a JDBC URL, otherwise a file-based ``Store``."""
    is_database = location is not None and location.startswith("jdbc:")
    return Database(spark, location) if is_database else Store(spark, location)


def publish_index(index: Store, target: Database | Store) -> list[PublishResult]:
    """Atomically publish changes in the six index tables to the target.

    Balances are upserted by address, while metric tables are append-only. Changes are computed
    against the target's current contents, so a failed run is safe to retry.
    """
    with temporary_tables(), index.transaction():
        diff_tasks = (
            partial(_compute_changes, table, index, target) for table in INDEX_TABLES
        )
        diffs = dict(zip(INDEX_TABLES, run_concurrently(index.spark, *diff_tasks)))
        changes = {
            t: df
            for t, (df, result) in diffs.items()
            if result.inserted or result.updated
        }
        if changes:
            _merge(changes, target)
    return [result for _, result in diffs.values()]


def _compute_changes(
    table: Table, index: Store, target: Database | Store
) -> tuple[DataFrame, PublishResult]:
    row = struct(*table.schema.names)
    is_new = col("held").isNull()
    target_df = target.read(table).select(*table.key, row.alias("held"))
    needs_write = ~row.eqNullSafe(col("held")) if table is BALANCES else is_new
    changes, counts = materialize_measuring(
        index.read(table).join(target_df, list(table.key), "left").filter(needs_write),
        array(count_if(is_new), count_if(~is_new)),
    )
    return changes.select(table.schema.names), PublishResult(table.name, *counts)


def _merge(changes: Mapping[Table, DataFrame], target: Database | Store) -> None:
    if isinstance(target, Database):
        target.merge(changes, overwrite=[BALANCES])
        return
    with target.transaction():
        writes = (
            partial(target.upsert if table is BALANCES else target.append, table, df)
            for table, df in changes.items()
        )
        run_concurrently(target.spark, *writes)
