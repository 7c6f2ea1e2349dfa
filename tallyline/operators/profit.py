"""Holder profit and loss, using the price at each address's last activity as its cost basis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    lag,
    lit,
    struct,
    try_divide,
)

from tallyline.functions.columns import alias_columns, sum_where
from tallyline.functions.money import (
    COIN_SUM_TYPE,
    UNIT_SUM_TYPE,
    UNITS_PER_COIN,
    coins,
    to_stored_price,
)
from tallyline.functions.times import DAY, period_end_date
from tallyline.operators.intervals import sum_active_versions_by_group
from tallyline.operators.periods import Periods


def compute_supply_in_profit(
    holdings: DataFrame, prices: DataFrame, days: Periods
) -> DataFrame:
    """Compute daily holder counts and balances in profit and in loss at the closing price.

    Holdings are pre-aggregated by cost basis before being compared with each day's price.
    """
    by_cost = sum_active_versions_by_group(
        holdings.withColumnRenamed("price", "cost"),
        days,
        ["cost"],
        {"balance": col("balance")},
    )
    closing_prices = prices.select("ts", to_stored_price("price").alias("price"))
    cost, price = col("cost"), col("price")
    conditions = {"": lit(True), "_in_profit": cost < price, "_in_loss": cost > price}
    totals = {
        **{
            f"holders{suffix}": sum_where(cond, "members")
            for suffix, cond in conditions.items()
        },
        **{
            f"balance{suffix}": sum_where(cond, "balance")
            for suffix, cond in conditions.items()
        },
    }
    share = try_divide(col("balance_in_profit").cast("double"), "balance")
    return (
        by_cost.unionByName(days.ends(holdings.sparkSession), allowMissingColumns=True)
        .join(broadcast(closing_prices), "ts")
        .groupBy(period_end_date("ts").alias("day"), "price")
        .agg(*alias_columns(totals))
        .withColumn("profit_share", share)
    )


def compute_realized_profit(history: DataFrame, excluded: DataFrame) -> DataFrame:
    """Compute daily realized profit and loss, treating each balance decrease as a spend."""
    previous_version = lag(struct("valid_from", "balance", "price")).over(
        Window.partitionBy("address").orderBy("valid_from")
    )
    spends = (
        history.join(excluded, "address", "left_anti")
        .withColumn("earlier", previous_version)
        .withColumn("fall", col("earlier.balance") - col("balance"))
        .filter("fall > 0")
    )
    spent = col("fall").cast("double") / UNITS_PER_COIN
    price = col("price")
    cost = col("earlier.price")
    days_held = (col("valid_from") - col("earlier.valid_from")) / DAY
    return spends.groupBy(period_end_date("valid_from").alias("day")).agg(
        count("*").alias("spends"),
        coins(F.sum("fall"), COIN_SUM_TYPE).alias("coins_spent"),
        sum_where(price > cost, spent * (price - cost)).alias("profit"),
        sum_where(price < cost, spent * (cost - price)).alias("loss"),
        F.sum(spent * days_held).alias("coin_days"),
        try_divide(F.sum(spent * price), F.sum(spent * cost)).alias("profit_ratio"),
    )


def compute_cost_basis(holdings: DataFrame) -> DataFrame:
    """Aggregate current holdings into one-cent cost basis buckets.

    Stored prices span at most a million buckets, which bounds the unpartitioned window.
    """
    price_from = floor("price", lit(2)).cast("decimal(8,2)")
    price_window = Window.orderBy("price_from")
    full_window = price_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("balance").over(price_window).cast("double") / F.sum("balance").over(
        full_window
    )
    return (
        holdings.groupBy(price_from.alias("price_from"))
        .agg(
            count("*").alias("addresses"),
            F.sum("balance").cast(UNIT_SUM_TYPE).alias("balance"),
            F.sum("realized_cap").alias("realized_cap"),
        )
        .withColumn("cumulative_share", share)
    )
