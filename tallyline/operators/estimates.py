"""Approximate metrics that use mergeable sketches to avoid shuffling the full ledger."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    exp,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    log,
    percentile_approx,
    posexplode,
    unix_date,
    when,
)

from tallyline.functions.money import UNITS_PER_COIN
from tallyline.functions.times import period_end_date, utc_date, utc_month
from tallyline.operators.intervals import sum_active_versions_by_group
from tallyline.operators.periods import Periods

# 2 ** 14 registers give a standard error of about 0.8%; small sets are counted almost exactly.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Width ratio of consecutive histogram bins; a bin's midpoint is within 1.5% of its balances.
BIN_GROWTH_FACTOR = 1.03
# A frequent-items sketch of this size undercounts by less than 0.1% of all rows.
MAX_TRACKED_SENDERS = 4096


def estimate_active_accounts(txns: DataFrame, trailing_days: int = 30) -> DataFrame:
    """Estimate each asset's distinct accounts per day and over a trailing window.

    The trailing count merges the daily sketches, so the ledger is scanned only once.
    """
    party = posexplode(array("sender_id", "receiver_id", "close_id"))
    daily = (
        txns.select(
            "asset_id", utc_date("ts").alias("day"), party.alias("step", "account_id")
        )
        .groupBy("asset_id", "day")
        .agg(
            count_if(col("step") == 0).alias("tx_count"),
            hll_sketch_agg("account_id", HLL_PRECISION).alias("sketch"),
        )
    )
    asset_window = Window.partitionBy("asset_id").orderBy(unix_date("day"))
    trailing_sketch = hll_union_agg("sketch").over(
        asset_window.rangeBetween(1 - trailing_days, 0)
    )
    return daily.select(
        "asset_id",
        "day",
        "tx_count",
        hll_sketch_estimate("sketch").alias("active_1d"),
        hll_sketch_estimate(trailing_sketch).alias(f"active_{trailing_days}d"),
    )


def estimate_amount_quantiles(
    txns: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of positive transfer amounts, in units, per asset and month."""
    quantiles = percentile_approx(
        col("amount").cast("double"),
        [percent / 100 for percent in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        txns.filter("tx_type IN ('pay', 'axfer') AND amount > 0")
        .groupBy("asset_id", utc_month("ts").alias("month"))
        .agg(
            count("*").alias("transfers"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percentiles)
            ),
        )
    )


def estimate_balance_quantiles(
    history: DataFrame, days: Periods, percentiles: tuple[int, ...] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of positive balances, in coins, at the end of each day.

    Unlike a quantile sketch, a histogram with logarithmic bins supports removing a balance,
    so it can be updated incrementally from day to day.
    """
    bin_width = math.log(BIN_GROWTH_FACTOR)
    binned = history.filter("balance > 0").withColumn(
        "bin", floor(log("balance") / bin_width)
    )
    day_window = Window.partitionBy("ts")
    histograms = sum_active_versions_by_group(binned, days, ["bin"], {}).withColumns(
        {
            "holders": F.sum("members").over(day_window),
            "up_to_here": F.sum("members").over(day_window.orderBy("bin")),
        }
    )
    midpoint = exp((col("bin") + 0.5) * bin_width) / UNITS_PER_COIN
    return histograms.groupBy(period_end_date("ts").alias("day"), "holders").agg(
        *(
            F.min(
                when(col("up_to_here") * 100 >= col("holders") * percent, midpoint)
            ).alias(f"p{percent}")
            for percent in percentiles
        )
    )


def estimate_heavy_senders(txns: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Estimate which senders account for at least ``min_share`` of a month's transactions.

    The threshold is lowered by 25% so that sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    top_senders = call_function(
        "approx_top_k",
        col("sender_id"),
        lit(math.ceil(2 / min_share)),
        lit(MAX_TRACKED_SENDERS),
    )
    return (
        txns.groupBy(utc_month("ts").alias("month"))
        .agg(top_senders.alias("frequent"), count("*").alias("month_total"))
        .select(
            "month", inline("frequent").alias("sender_id", "tx_count"), "month_total"
        )
        .filter(col("tx_count") >= threshold * col("month_total"))
    )
