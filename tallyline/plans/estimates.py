"""Approximate counts and quantiles with documented error bounds and low shuffle cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.ledger import Ledger
from tallyline.operators import estimates
from tallyline.settings import DEFAULTS, Settings


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts per asset over 1-day and 30-day windows, with about 1% error."""
    return estimates.estimate_active_accounts(Ledger(spark, data_dir).txns)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile transfer amount per asset and month."""
    return estimates.estimate_amount_quantiles(Ledger(spark, data_dir).txns)


def approx_balance_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate four percentiles of positive end-of-day balances, to within 1.5%."""
    ledger = Ledger(spark, data_dir, settings)
    return estimates.estimate_balance_quantiles(
        ledger.history(ledger.hours), ledger.hours.days()
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate heavy hitters: accounts that send at least 1% of a month's transactions."""
    return estimates.estimate_heavy_senders(Ledger(spark, data_dir).txns)
