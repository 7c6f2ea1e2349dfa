"""The hourly index: incremental, atomic updates of the balances table and the metric tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from tallyline.jobs.loaders import load_new_pages
from tallyline.ledger import Ledger
from tallyline.operators import activity, balances, economics
from tallyline.operators.intervals import sum_active_versions
from tallyline.operators.payments import (
    build_account_legs,
    get_referenced_accounts,
    payments,
)
from tallyline.operators.periods import Periods, get_completed_hours
from tallyline.scratch import materialize, temporary_tables
from tallyline.session import run_concurrently
from tallyline.settings import NATIVE_ASSET_ID
from tallyline.sinks import tables
from tallyline.sinks.store import Store
from tallyline.sinks.table import Table

logger = logging.getLogger(__name__)

_SUMMARY_METRICS = ("tph", "volume_native", "addresses_count", "realized_cap", "nvt")

_WriteFn = Callable[[Table, DataFrame], DataFrame]


def advance_index(ledger: Ledger, store: Store, run_no: int | None = None) -> Periods:
    """Index the hours after the checkpoint, up to the first incomplete or unpriced hour.

    All tables are committed atomically, so a failed run leaves no partial results and is safe to
    retry. Late transactions for indexed hours are ignored until ``restate_index``. Price pages are
    stored as candles, so a run parses only new pages, and none if no hours are pending.

    Args:
        run_no: Recorded on the new economics rows; defaults to the previous run number plus one.

    Returns:
        The hours that were written.
    """
    with temporary_tables(), store.transaction():
        indexed_hours, last_run_no = _read_checkpoint(store, ledger.settings.start)
        (hours, prices), *_ = run_concurrently(
            ledger.spark,
            lambda: _get_pending_hours(ledger, store, indexed_hours.until),
            lambda: store.seed(tables.BALANCES, ledger.genesis),
            lambda: store.seed(tables.EXCLUDED_ADDRESSES, ledger.excluded),
        )
        if hours:
            last_run_no = run_no or last_run_no + 1
            snapshot = None if indexed_hours else store.read(tables.BALANCES)
            run_concurrently(
                ledger.spark,
                lambda: _write_hourly_tables(
                    ledger, store, store.append, hours, prices, last_run_no, snapshot
                ),
                lambda: store.append(
                    tables.HOURLY_PRICES, prices.filter(f"ts <= {hours.until}")
                ),
            )
        _save_checkpoint(store, Periods(indexed_hours.since, hours.until), last_run_no)
    logger.info("indexed %d hours, up to %d", len(hours), hours.until)
    return hours


def restate_index(ledger: Ledger, store: Store) -> DataFrame:
    """Apply late-arriving transactions to indexed hours and recompute all subsequent hours.

    Every table is rewritten in one commit from the first hour with a missing transaction, using
    the original prices. ``ledger`` must contain all transactions since the start of the index.

    Returns:
        For each restated hour, its ``late_count`` and its old and new summary metrics.
    """
    with temporary_tables(), store.transaction():
        indexed_hours, last_run_no = _read_checkpoint(store, ledger.settings.start)
        old_metrics = _read_summary_metrics(store, "old")
        hours = Periods(
            _find_complete_until(ledger, store, indexed_hours), indexed_hours.until
        )
        if hours:
            prices, unaffected_hours = store.read(tables.HOURLY_PRICES), Periods(
                indexed_hours.since, hours.since
            )
            snapshot = materialize(ledger.balances_after(unaffected_hours, prices))
            store.cursor.pop("last_block_ts", None)
            prices = prices.filter(col("ts") > hours.since)
            _write_hourly_tables(
                ledger, store, store.upsert, hours, prices, last_run_no + 1, snapshot
            )
            _save_checkpoint(store, indexed_hours, last_run_no + 1)
    logger.info("restated %d hours", len(hours))
    return (
        old_metrics.join(_read_summary_metrics(store, "new"), "ts")
        .filter(col("ts") > hours.since)
        .selectExpr(
            "ts",
            "new_tph - old_tph AS late_count",
            *(
                f"{prefix}_{metric}"
                for metric in _SUMMARY_METRICS
                for prefix in ("old", "new")
            ),
        )
    )


def has_index(store: Store) -> bool:
    """Return whether ``advance_index`` has run on the store."""
    return "index" in store.cursor


def read_index_summary(store: Store) -> DataFrame:
    """Join the main metrics of the four metric tables into one row per indexed hour."""
    native_volume = F.max(when(col("asset_id") == NATIVE_ASSET_ID, col("volume")))
    asset_summary = (
        store.read(tables.ASSET_METRICS)
        .groupBy("ts")
        .agg(count("*").alias("assets"), native_volume.alias("native_volume"))
    )
    return (
        store.read(tables.MISC_METRICS)
        .join(store.read(tables.BALANCE_METRICS), "ts")
        .join(store.read(tables.ECONOMICS), "ts")
        .join(asset_summary, "ts", "left")
        .select(
            "ts",
            "tph",
            zeroifnull("assets").alias("assets"),
            zeroifnull("native_volume").alias("native_volume"),
            "addresses_count",
            "average_balance",
            "tradeable_supply",
            "realized_cap",
            "market_cap",
            "mvrv_ratio",
        )
    )


def _read_checkpoint(store: Store, start: int) -> tuple[Periods, int]:
    """Return the indexed hours and last run number. Balances are as of the end of those hours."""
    if has_index(store):
        checkpoint = store.cursor["index"]
        modified_tables = [
            name
            for name, write_ids in _get_latest_write_ids(store).items()
            if write_ids != checkpoint[name]
        ]
        if modified_tables:
            raise ValueError(
                f"another job has rewritten {', '.join(modified_tables)} in {store.root}"
            )
        return (
            Periods(*checkpoint["hours"]) or Periods(start, start),
            checkpoint["run_no"],
        )
    for table in filter(store.exists, tables.INDEX_TABLES):
        if not store.read(table).filter(col("ts") > start).isEmpty():
            raise ValueError(
                f"{store.root} already holds {table.name} from after the start"
            )
    return Periods(start, start), 0


def _save_checkpoint(store: Store, hours: Periods, run_no: int) -> None:
    checkpoint = {"hours": [hours.since, hours.until], "run_no": run_no}
    store.cursor["index"] = checkpoint | _get_latest_write_ids(store)


def _get_latest_write_ids(store: Store) -> dict[str, list[str]]:
    return {
        table.name: [path.rpartition("/")[2] for path in store.folders(table)[-1:]]
        for table in tables.INDEX_TABLES
    }


def _get_pending_hours(
    ledger: Ledger, store: Store, since: int
) -> tuple[Periods, DataFrame | None]:
    """Return the completed hours from ``since`` to the first price gap, and their prices."""
    settings = ledger.settings
    hours = get_completed_hours(ledger.txns, since, settings.clock())
    if not hours:
        return hours, None
    if ledger.candle_store:
        return ledger.priced(hours)
    if hours.until >= settings.price_cutover:
        load_new_pages(
            ledger.candle_pages.filter(col("pair") == settings.native_pair), store
        )
    return ledger.priced(hours, store.read(tables.CANDLES))


def _find_complete_until(ledger: Ledger, store: Store, indexed_hours: Periods) -> int:
    """Return the start of the first hour missing a transaction, or the end of the index if none."""
    current_counts = activity.tx_counts(ledger.txns, indexed_hours).withColumnRenamed(
        "tph", "now"
    )
    first_stale_ts, is_source_truncated = (
        current_counts.join(store.read(tables.MISC_METRICS), "ts")
        .selectExpr("min(IF(now > tph, ts, NULL))", "any(now < tph)")
        .first()
    )
    if is_source_truncated:
        raise ValueError(
            "the ledger no longer holds every transaction that was indexed"
        )
    return (
        indexed_hours.until
        if first_stale_ts is None
        else first_stale_ts - indexed_hours.step
    )


def _read_summary_metrics(store: Store, prefix: str) -> DataFrame:
    return (
        store.read(tables.MISC_METRICS)
        .join(store.read(tables.TRANSACTION_METRICS).drop("tph"), "ts")
        .join(store.read(tables.BALANCE_METRICS), "ts")
        .join(store.read(tables.ECONOMICS), "ts")
        .selectExpr(
            "ts", *(f"{metric} AS {prefix}_{metric}" for metric in _SUMMARY_METRICS)
        )
    )


def _write_hourly_tables(
    ledger: Ledger,
    store: Store,
    write: _WriteFn,
    hours: Periods,
    prices: DataFrame,
    run_no: int,
    snapshot: DataFrame | None,
) -> None:
    """Aggregate the ledger into balance versions and hourly sums, and write every table from them.

    ``snapshot`` is the full balances table as of ``hours.since``. If it is None, the update is
    incremental: only affected balances are read, and the stored totals are carried forward.

    The totals need just the amount of every version, while the balances table needs the full record
    of just the latest. Each is aggregated from the legs separately so that the history, which is
    never persisted, does not carry transaction ids, which account for most of a version's size.
    """
    spark, settings = ledger.spark, ledger.settings
    previous_totals, write_balances = None, store.replace
    if snapshot is None:
        previous_totals = store.read(tables.BALANCE_TOTALS).filter(
            col("ts") == hours.since
        )
        write_balances = store.upsert

    blocks = _get_effective_blocks(ledger, store, hours)
    system_balances = balances.system_balances(blocks, hours, settings)
    (legs, accounts, opening_balances), store.cursor["last_block_ts"], _ = (
        run_concurrently(
            spark,
            lambda: _load_balance_inputs(ledger, store, hours, snapshot),
            lambda: blocks.agg(F.max("ts")).first()[0],
            lambda: _write_activity_metrics(ledger, write, hours),
        )
    )

    def write_valuation() -> None:
        history = balances.balance_history(
            opening_balances,
            balances.hourly_balances(legs, accounts),
            system_balances,
            hours,
        )
        excluded_addresses = store.read(tables.EXCLUDED_ADDRESSES)
        flagged_history = economics.flag_excluded(
            balances.with_valuation(history, prices), excluded_addresses
        )
        measures = {
            **economics.distribution_measures(settings),
            **economics.supply_measures(),
        }
        totals = write(
            tables.BALANCE_TOTALS,
            sum_active_versions(flagged_history, hours, measures, previous_totals),
        )
        asset_metrics = store.read(tables.ASSET_METRICS)
        valuation = economics.economics(
            economics.supply(totals, settings),
            prices,
            activity.trailing_volume(asset_metrics, hours, settings.volume_lookback),
            earlier=store.read(tables.ECONOMICS).filter(col("ts") <= hours.since),
        )
        run_concurrently(
            spark,
            lambda: write(
                tables.ECONOMICS_BY_RUN, valuation.withColumn("run_no", lit(run_no))
            ),
            lambda: write(tables.BALANCE_METRICS, economics.balance_metrics(totals)),
        )

    latest_legs = balances.get_latest_legs(legs, accounts)
    closing_balances = balances.current_balances(
        opening_balances, latest_legs, system_balances, prices, hours
    )
    run_concurrently(
        spark,
        write_valuation,
        lambda: write_balances(tables.BALANCES, closing_balances),
    )


def _write_activity_metrics(ledger: Ledger, write: _WriteFn, hours: Periods) -> None:
    partial_aggs = activity.to_partial_aggregates(ledger.txns.filter(hours.contain()))
    hourly_aggs = materialize(
        activity.merge_partial_aggregates(partial_aggs, "asset_id", "ts", "is_payment")
    )
    metrics = {
        tables.ASSET_METRICS: activity.asset_hours_from_aggregates(
            hourly_aggs, ledger.settings
        ),
        tables.MISC_METRICS: activity.tx_counts_from_metrics(hourly_aggs, hours),
        tables.TRANSACTION_METRICS: activity.transaction_metrics_from_aggregates(
            hourly_aggs, hours, ledger.settings
        ),
    }
    run_concurrently(
        ledger.spark, *(partial(write, *entry) for entry in metrics.items())
    )


def _load_balance_inputs(
    ledger: Ledger, store: Store, hours: Periods, opening_balances: DataFrame | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the payment legs, account lookup table and opening balances for ``hours``."""
    settings = ledger.settings
    accounts = ledger.accounts
    payment_txns = payments(ledger.txns.filter(hours.contain()))
    if opening_balances is None:
        accounts = get_referenced_accounts(payment_txns, accounts)
        system_addresses = ledger.spark.tvf.explode(
            lit([settings.rewards_pool, settings.fee_sink])
        )
        affected_addresses = accounts.select("address").union(system_addresses)
        opening_balances = materialize(
            store.read(tables.BALANCES, keys=affected_addresses)
        )
    return build_account_legs(payment_txns, accounts), accounts, opening_balances


def _get_effective_blocks(ledger: Ledger, store: Store, hours: Periods) -> DataFrame:
    """Return the blocks before ``hours.until``, starting at the previous run's last block."""
    blocks = ledger.blocks.filter(col("ts") < hours.until)
    if store.cursor.get("last_block_ts") is not None:
        blocks = blocks.filter(col("ts") >= store.cursor["last_block_ts"])
    return blocks
