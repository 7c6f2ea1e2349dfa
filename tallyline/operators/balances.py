"""Current and historical balances.

Balances are read from the payments that recorded them, never summed from amounts. Ledger state is
built by upserting each address's latest leg into the opening balances, then overriding the two
system addresses with balances from blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    last,
    lead,
    lit,
    max_by,
    stack,
    struct,
    when,
    zeroifnull,
)

from tallyline.functions.money import to_stored_price
from tallyline.functions.times import hour_end, month_from_number, month_number
from tallyline.functions.valuation import realized_value
from tallyline.operators.intervals import explode_to_snapshots
from tallyline.operators.periods import Periods, fill_missing_periods
from tallyline.settings import Settings

# Placeholder ``txid`` for balances sourced from a block.
SYSTEM_TXID = "special_address"

_RECORD_COLUMNS = ("tx_index", "ts", "txid", "balance")
_VALUATION_COLUMNS = ("price", "realized_cap")


def latest_balances(legs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each address's latest leg in ledger order, with its leg count in ``legs``.

    Legs are aggregated to one row per account before the join with the accounts table.
    """

    # One aggregate per column, as in ``hourly_balances``.
    def latest_values(*columns: str) -> Iterator[Column]:
        return (max_by(column, "order").alias(column) for column in columns)

    return (
        legs.withColumn("order", when(col("settles"), col("tx_index")))
        .groupBy("account_id")
        .agg(*latest_values("step", *_RECORD_COLUMNS), count("*").alias("legs"))
        .join(accounts, "account_id")
        .withColumn("order", struct("tx_index", "step"))
        .groupBy("address")
        .agg(
            *latest_values("account_id", *_RECORD_COLUMNS), F.sum("legs").alias("legs")
        )
    )


def hourly_balances(legs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account's latest leg per active hour, valid from the end of that hour.

    Partial aggregation before the shuffle reduces even the busiest account to one row per hour.
    """
    # One aggregate per column allows column pruning and hash rather than sort aggregation.
    latest_leg = (
        max_by(column, "tx_index").alias(column)
        for column in ("step", *_RECORD_COLUMNS)
    )
    per_hour = (
        legs.filter("settles")
        .groupBy("account_id", hour_end("ts").alias("valid_from"))
        .agg(*latest_leg)
    )
    return per_hour.join(accounts, "account_id").select(
        "address", "valid_from", "step", *_RECORD_COLUMNS
    )


def get_latest_legs(legs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account's latest ``hourly_balances`` row without computing the earlier ones.

    Legs are ordered by hour and then by index, to match processing one hour at a time.
    """
    leg = struct(hour_end("ts").alias("valid_from"), *_RECORD_COLUMNS, "step")
    per_account = (
        legs.filter("settles").groupBy("account_id").agg(F.max(leg).alias("leg"))
    )
    return per_account.join(accounts, "account_id").select("address", "leg.*")


def system_balances(blocks: DataFrame, hours: Periods, settings: Settings) -> DataFrame:
    """Return both system balances per hour end ``ts``, from the last block strictly before it."""
    block = struct("ts", "block_no", "rewardspool_balance", "feesink_balance")
    latest_per_hour = (
        blocks.filter(col("ts") < hours.until)
        .groupBy(greatest(hour_end("ts"), lit(hours.first_end)).alias("ts"))
        .agg(F.max(block).alias("block"))
    )
    unpivoted_balances = stack(
        lit(2),
        lit(settings.rewards_pool),
        "block.rewardspool_balance",
        lit(settings.fee_sink),
        "block.feesink_balance",
    )
    return (
        fill_missing_periods(latest_per_hour, hours)
        .withColumn("block", last("block", ignorenulls=True).over(Window.orderBy("ts")))
        .filter("block IS NOT NULL")
        .select(
            "ts",
            unpivoted_balances.alias("address", "balance"),
            "block.block_no",
            col("block.ts").alias("block_ts"),
        )
    )


def balance_history(
    opening: DataFrame, hourly: DataFrame, system: DataFrame, hours: Periods
) -> DataFrame:
    """Build the version history of every balance, with ``valid_from`` and ``valid_to``.

    A system balance replaces its address's version for that hour, keeping the index of the last
    payment, but never inserts a new address. ``price`` and ``realized_cap`` are set for opening
    versions only; ``with_valuation`` fills in the rest. An address has at most one version per hour.

    Args:
        opening: The balances table at ``hours.since``.
        hourly: The result of ``hourly_balances`` for these hours.
        system: The result of ``system_balances`` for these hours.
    """
    candidates = (
        opening.withColumn("valid_from", lit(hours.since).cast("bigint"))
        .unionByName(hourly, allowMissingColumns=True)
        .unionByName(_system_versions(system), allowMissingColumns=True)
    )
    address_window = Window.partitionBy("address").orderBy(
        "valid_from", asc_nulls_last("tx_index"), "step"
    )
    running_window = address_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    version_columns = {
        "valid_to": lead("valid_from").over(address_window),
        "tx_index": last("tx_index", ignorenulls=True).over(running_window),
    }
    return (
        candidates.withColumns(version_columns)
        .filter("tx_index IS NOT NULL AND valid_to IS DISTINCT FROM valid_from")
        .select(
            "address", "valid_from", "valid_to", *_RECORD_COLUMNS, *_VALUATION_COLUMNS
        )
    )


def with_valuation(versions: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the hourly price at ``valid_from`` and the realized cap at that price to each version.

    ``prices`` has one row per hour of a ``Periods``. Versions with no matching hour, such as
    opening balances, keep their existing values.
    """
    quotes = broadcast(prices.selectExpr("ts AS valid_from", "price AS quote"))
    values = {
        "price": to_stored_price("quote"),
        "realized_cap": realized_value("balance", "quote"),
    }
    if "price" in versions.columns:
        values = {name: coalesce(value, name) for name, value in values.items()}
    return versions.join(quotes, "valid_from", "left").withColumns(values).drop("quote")


def with_valuation_at_leg_hour(latest_legs: DataFrame, prices: DataFrame) -> DataFrame:
    """Convert latest legs to balances table rows, each valued at the price of its own hour."""
    valued_legs = with_valuation(
        latest_legs.withColumn("valid_from", hour_end("ts")), prices
    )
    return valued_legs.select("address", *_RECORD_COLUMNS, *_VALUATION_COLUMNS)


def current_balances(
    opening: DataFrame,
    latest_legs: DataFrame,
    system: DataFrame,
    prices: DataFrame,
    hours: Periods,
) -> DataFrame:
    """Build the balances table at ``hours.until`` using only each address's latest leg.

    Args:
        latest_legs: The result of ``get_latest_legs`` for these hours.
    """
    latest_system = system.filter(col("ts") == hours.until)
    return get_closing_balances(
        balance_history(opening, latest_legs, latest_system, hours), prices
    )


def get_closing_balances(history: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the balances table at the end of a ``balance_history``."""
    return with_valuation(history.filter("valid_to IS NULL"), prices).select(
        "address", *_RECORD_COLUMNS, *_VALUATION_COLUMNS
    )


def to_monthly_validity(history: DataFrame) -> DataFrame:
    """Map each validity bound to the first month end at or after it, as in ``Periods.months``."""
    return history.withColumns(
        {
            bound: month_number(col(bound) - 1) + 1
            for bound in ("valid_from", "valid_to")
        }
    )


def month_end_balances(history: DataFrame, hours: Periods) -> DataFrame:
    """Return a snapshot of all balances at the end of each month."""
    snapshots = explode_to_snapshots(
        to_monthly_validity(history), hours.months(), "month_end"
    )
    month = month_from_number(col("month_end") - 1).alias("month")
    return snapshots.select(month, "address", "balance", "tx_index", "ts")


def listed_balances(
    history: DataFrame, address_list: DataFrame, genesis: DataFrame
) -> DataFrame:
    """Return the latest balance of each listed address and its ``change`` since genesis."""
    change = col("balance") - zeroifnull("genesis_balance")
    return (
        history.filter("valid_to IS NULL")
        .join(address_list, "address")
        .join(
            genesis.selectExpr("address", "balance AS genesis_balance"),
            "address",
            "left",
        )
        .select("address", "owner", "ts", "balance", change.alias("change"))
    )


def _system_versions(system: DataFrame) -> DataFrame:
    return system.select(
        "address",
        col("ts").alias("valid_from"),
        col("block_ts").alias("ts"),
        lit(SYSTEM_TXID).alias("txid"),
        "balance",
    )
