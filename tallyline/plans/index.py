"""Hourly index runs and the merges that keep its tables consistent across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds

from tallyline.jobs import corrections
from tallyline.jobs.index import advance_index, read_index_summary, restate_index
from tallyline.ledger import Ledger
from tallyline.operators import lateness
from tallyline.scratch import materialize
from tallyline.settings import DEFAULTS, Settings
from tallyline.sinks import tables
from tallyline.sinks.store import Store

# Default interruption timestamp for two-part loads: 2019-09-18.
INTERRUPTED_AT = 1568764800


def hourly_index_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build or incrementally update the balance and metric tables, and return an hourly summary."""
    store = Store(spark, output_dir)
    advance_index(Ledger(spark, data_dir, settings), store)
    return read_index_summary(store)


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    interrupted_at: int = INTERRUPTED_AT,
) -> DataFrame:
    """Return the economics table after a partial index run, a resumed run and a no-op rerun.

    The first run reads only data loaded before ``interrupted_at``. ``run_no`` identifies the run
    that wrote each row.
    """
    ledger = Ledger(spark, data_dir, settings)
    store = Store(spark, output_dir)
    for run_no, snapshot in enumerate(
        (ledger.landed_before(interrupted_at), ledger, ledger), 1
    ):
        advance_index(snapshot, store, run_no)
    return store.read(tables.ECONOMICS_BY_RUN)


def index_restatement(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    interrupted_at: int = INTERRUPTED_AT,
) -> DataFrame:
    """Restate the index for late-arriving transactions, and report old and new values per hour.

    The index is initially built in two runs, the first from data loaded before ``interrupted_at``.
    """
    ledger = Ledger(spark, data_dir, settings)
    store = Store(spark, output_dir)
    for snapshot in (ledger.landed_before(interrupted_at), ledger):
        advance_index(snapshot, store)
    return restate_index(ledger, store)


def balance_upsert(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    interrupted_at: int = INTERRUPTED_AT,
) -> DataFrame:
    """Return the balances after upserting two batches and idempotently replaying the first."""
    ledger = Ledger(spark, data_dir, settings)
    store = Store(spark, output_dir)
    prices = materialize(ledger.hourly_prices(ledger.hours))
    is_before_cutoff = col("loaded_at") < timestamp_seconds(lit(interrupted_at))
    batches = {
        1: ledger.txns.filter(is_before_cutoff),
        2: ledger.txns.filter(~is_before_cutoff),
    }
    store.seed(tables.BALANCES_BY_BATCH, ledger.genesis.withColumn("batch_no", lit(0)))
    for batch_no in (1, 2, 1):
        corrections.merge_balances(
            batches[batch_no], ledger.accounts, prices, batch_no, store
        )
    return store.read(tables.BALANCES_BY_BATCH)


def metrics_insert_if_absent(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    interrupted_at: int = INTERRUPTED_AT,
) -> DataFrame:
    """Insert asset metrics from a partial ledger and then the full one, skipping existing keys."""
    ledger = Ledger(spark, data_dir, settings)
    store = Store(spark, output_dir)
    for write_no, snapshot in enumerate(
        (ledger.landed_before(interrupted_at), ledger), 1
    ):
        metrics = snapshot.asset_metrics(snapshot.hours).withColumn(
            "write_no", lit(write_no)
        )
        store.insert_if_absent(tables.ASSET_METRICS_BY_WRITE, metrics)
    return store.read(tables.ASSET_METRICS_BY_WRITE)


def late_row_restatement(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Restate stored asset metrics for late-arriving transactions, and report the changed rows.

    An empty store is first seeded with metrics computed from on-time transactions only.
    """
    ledger = Ledger(spark, data_dir, settings)
    store = Store(spark, output_dir)
    on_time_ledger = ledger.with_tables(
        ledger_txns=lateness.flag_late_rows(ledger.txns).filter("NOT is_late")
    )
    store.seed(tables.ASSET_METRICS, on_time_ledger.asset_metrics(ledger.hours))
    return corrections.restate_asset_metrics(ledger, ledger.hours, store)
