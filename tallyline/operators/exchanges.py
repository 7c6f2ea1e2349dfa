"""Inflows, outflows and reserves of exchange wallets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag

from tallyline.functions.columns import sum_where
from tallyline.functions.money import UNIT_SUM_TYPE
from tallyline.functions.times import period_end_date, utc_date
from tallyline.operators.intervals import sum_active_versions_by_group
from tallyline.operators.payments import (
    get_account_lookup,
    large_payments,
    resolve_listed_accounts,
    moves,
    join_addresses,
)
from tallyline.operators.periods import Periods
from tallyline.operators.skew import skew_aware_join
from tallyline.settings import Settings

UNKNOWN_OWNER = "unknown"

DEPOSIT_COLUMNS = (
    "tx_index",
    "ts",
    "txid",
    "sender",
    "receiver",
    "amount",
    "close",
    "close_amount",
    "owner",
)


def owners(exchanges: DataFrame) -> DataFrame:
    """Deduplicate the exchange list by address, keeping the minimum ``owner``."""
    return exchanges.groupBy("address").agg(F.min("owner").alias("owner"))


def wallets(accounts: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Resolve exchange addresses to accounts, with their ``owner``."""
    return resolve_listed_accounts(accounts, owners(exchanges))


def deposits(
    txns: DataFrame,
    accounts: DataFrame,
    exchange_wallets: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return full records of large payments to exchange wallets, with addresses and owner."""
    large_txns = large_payments(
        txns, settings.large_payment_coins, settings.last_checked_index
    )
    receivers = exchange_wallets.selectExpr(
        "account_id AS receiver_id", "address AS receiver", "owner"
    )
    deposit_txns = skew_aware_join(large_txns, receivers, "receiver_id")
    return join_addresses(
        deposit_txns, get_account_lookup(deposit_txns, accounts), ("sender", "close")
    )


def compute_net_flows(txns: DataFrame, exchange_wallets: DataFrame) -> DataFrame:
    """Compute each owner's daily deposits and withdrawals, excluding same-owner transfers."""
    flows = moves(txns)
    wallet_owners = exchange_wallets.fillna(UNKNOWN_OWNER, ["owner"])
    for role in ("sender", "target"):
        owner_lookup = wallet_owners.selectExpr(
            f"account_id AS {role}_id", f"owner AS {role}_owner"
        )
        flows = skew_aware_join(flows, owner_lookup, f"{role}_id", "left")
    unpivot_expr = (
        "stack(2, target_owner, true, sender_owner, false) AS (owner, incoming)"
    )
    incoming = col("incoming")
    return (
        flows.filter("sender_owner IS DISTINCT FROM target_owner")
        .selectExpr("ts", "value", unpivot_expr)
        .filter("owner IS NOT NULL")
        .groupBy("owner", utc_date("ts").alias("day"))
        .agg(
            count_if(incoming).alias("deposits"),
            count_if(~incoming).alias("withdrawals"),
            sum_where(incoming, "value").cast(UNIT_SUM_TYPE).alias("inflow"),
            sum_where(~incoming, "value").cast(UNIT_SUM_TYPE).alias("outflow"),
        )
        .withColumn("net_flow", col("inflow") - col("outflow"))
    )


def compute_reserves(
    history: DataFrame, exchanges: DataFrame, days: Periods
) -> DataFrame:
    """Compute each owner's end-of-day reserve and its change from the previous day."""
    exchange_history = history.join(
        owners(exchanges).fillna(UNKNOWN_OWNER, ["owner"]), "address"
    )
    totals = sum_active_versions_by_group(
        exchange_history, days, ["owner"], {"reserve": col("balance")}
    )
    previous_reserve = lag("reserve").over(Window.partitionBy("owner").orderBy("ts"))
    return totals.select(
        "owner",
        period_end_date("ts").alias("day"),
        col("members").alias("wallets"),
        "reserve",
        (col("reserve") - previous_reserve).alias("change"),
    )
