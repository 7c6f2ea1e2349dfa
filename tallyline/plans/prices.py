"""Queries for hourly and daily prices, USD volumes and price feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.ledger import Ledger
from tallyline.operators import prices
from tallyline.settings import DEFAULTS, Settings


def hourly_price(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the native coin's price and source quote for each completed hour."""
    ledger = Ledger(spark, data_dir, settings)
    return ledger.hourly_prices(ledger.hours)


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate candles by pair and day, with the volume-weighted price and daily change."""
    return prices.aggregate_daily_candles(Ledger(spark, data_dir).candles())


def price_feed_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find gaps in each pair's price feed and count the unpriced hours per gap."""
    return prices.find_feed_gaps(
        Ledger(spark, data_dir).candles(), settings.price_lookback
    )


def asset_usd_volume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each asset's daily USD volume and the volume that could not be priced."""
    ledger = Ledger(spark, data_dir, settings)
    return prices.compute_asset_usd_volume(ledger.txns, ledger.candles(), settings)
