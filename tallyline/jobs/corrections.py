"""Jobs that apply late-arriving transactions to existing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from tallyline.functions.times import hour_end
from tallyline.jobs.index import has_index
from tallyline.ledger import Ledger
from tallyline.operators import balances
from tallyline.operators.payments import build_account_legs
from tallyline.operators.periods import Periods
from tallyline.sinks import tables
from tallyline.sinks.store import Store


def restate_asset_metrics(ledger: Ledger, hours: Periods, store: Store) -> DataFrame:
    """Recompute asset metrics for ``hours`` and upsert the rows that differ or are missing.

    Returns the rows that changed, with their old and new values.
    """
    if has_index(store):
        raise ValueError(
            "the tables of an index must be restated together, by restate_index"
        )
    join_keys = list(tables.ASSET_METRICS.key)
    old_metrics = store.read(tables.ASSET_METRICS).filter(
        col("ts").between(hours.first_end, hours.until)
    )
    old_metrics = old_metrics.selectExpr(
        *join_keys, "count AS old_count", "volume AS old_volume"
    )
    corrections = (
        ledger.asset_metrics(hours)
        .join(old_metrics, join_keys, "left")
        .filter("NOT (count <=> old_count AND volume <=> old_volume)")
    )
    return (
        store.upsert(tables.ASSET_METRICS, corrections)
        .join(old_metrics, join_keys, "left")
        .selectExpr(
            *join_keys,
            "zeroifnull(old_count) AS old_count",
            "old_volume",
            "count AS new_count",
            "volume AS new_volume",
        )
    )


def merge_balances(
    txns: DataFrame, accounts: DataFrame, prices: DataFrame, batch_no: int, store: Store
) -> None:
    """Upsert a batch's valued balances; a lower transaction index never overwrites a higher one.

    Batches may therefore arrive late, out of order or twice. Only payments in hours that have a
    price in the hourly ``prices`` table are included.
    """
    priced_hours = broadcast(
        prices.filter("price IS NOT NULL").selectExpr("ts AS hour")
    )
    priced_txns = txns.join(priced_hours, hour_end("ts") == col("hour"), "left_semi")
    latest_balances = balances.latest_balances(
        build_account_legs(priced_txns, accounts), accounts
    )
    updates = balances.with_valuation_at_leg_hour(latest_balances, prices).withColumn(
        "batch_no", lit(batch_no)
    )
    store.upsert(tables.BALANCES_BY_BATCH, updates)
