"""Sync the index's source tables from a relational database and publish its output tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from tallyline.jobs.index import advance_index
from tallyline.jobs.publication import open_target, publish_index
from tallyline.jobs.source_copy import sync_source_tables
from tallyline.ledger import Ledger
from tallyline.operators.payments import get_referenced_accounts
from tallyline.plans.index import INTERRUPTED_AT
from tallyline.settings import DEFAULTS, Settings
from tallyline.sinks import tables
from tallyline.sinks.database import Database
from tallyline.sinks.store import Store

# Column summed as a control total to verify that each published table loaded completely.
_CONTROL_TOTAL_COLUMNS = {
    tables.BALANCES: "balance",
    tables.BALANCE_METRICS: "addresses_count",
    tables.MISC_METRICS: "tph",
    tables.ASSET_METRICS: "count",
    tables.TRANSACTION_METRICS: "count_native",
    tables.ECONOMICS: "realized_cap",
}


def source_database_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interrupted_at: int = INTERRUPTED_AT,
) -> DataFrame:
    """Run three incremental syncs, the first from an earlier snapshot, and report rows added."""
    ledger = Ledger(spark, data_dir)
    store = Store(spark, output_dir)
    snapshot = ledger.landed_before(interrupted_at)
    snapshot = snapshot.with_tables(
        ledger_accounts=get_referenced_accounts(snapshot.txns, ledger.accounts),
        ledger_blocks=ledger.blocks.filter(col("ts") < interrupted_at),
    )
    report = [
        (run_no, *stats)
        for run_no, source in enumerate((snapshot, ledger, ledger), 1)
        for stats in sync_source_tables(source.table, store)
    ]
    columns = "added bigint, backfilled bigint, row_count bigint, last_key bigint"
    return spark.createDataFrame(report, f"run_no int, table_name string, {columns}")


def database_publish(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    target: str | None = None,
    interrupted_at: int = INTERRUPTED_AT,
) -> DataFrame:
    """Publish three index runs and report inserts, updates and control totals after each.

    ``target`` is a JDBC URL or a directory.
    """
    ledger = Ledger(spark, data_dir, settings)
    store = Store(spark, output_dir)
    sink, report = open_target(spark, target), []
    for run_no, snapshot in enumerate(
        (ledger.landed_before(interrupted_at), ledger, ledger), 1
    ):
        advance_index(snapshot, store, run_no)
        publish_stats = publish_index(store, sink)
        control_totals = _compute_control_totals(sink)
        report += [
            (run_no, *stats, *control_totals[stats.table_name])
            for stats in publish_stats
        ]
    columns = "inserted bigint, updated bigint, row_count bigint, total decimal(38,2)"
    return spark.createDataFrame(report, f"run_no int, table_name string, {columns}")


def _compute_control_totals(target: Database | Store) -> dict[str, list]:
    totals = (
        target.read(table).select(
            lit(table.name), count("*"), zeroifnull(F.sum(column)).cast("decimal(38,2)")
        )
        for table, column in _CONTROL_TOTAL_COLUMNS.items()
    )
    return {name: values for name, *values in reduce(DataFrame.union, totals).collect()}
