"""Transaction counts and volumes, by hour and by asset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.ledger import Ledger
from tallyline.operators import activity
from tallyline.settings import DEFAULTS, Settings
from tallyline.sinks import tables
from tallyline.sinks.store import publish


def hourly_tx_count(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the transaction count for each completed hour, including empty hours."""
    ledger = Ledger(spark, data_dir, settings)
    return publish(
        tables.MISC_METRICS, activity.tx_counts(ledger.txns, ledger.hours), output_dir
    )


def hourly_asset_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each asset's transaction count and volume for completed hours with activity."""
    ledger = Ledger(spark, data_dir, settings)
    return publish(tables.ASSET_METRICS, ledger.asset_metrics(ledger.hours), output_dir)


def hourly_transaction_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write throughput, payment, stablecoin and issued-asset metrics for each completed hour."""
    ledger = Ledger(spark, data_dir, settings)
    metrics = activity.transaction_metrics(ledger.txns, ledger.hours, settings)
    return publish(tables.TRANSACTION_METRICS, metrics, output_dir)


def trailing_volume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return native volume per completed hour and the rolling sum used for velocity and NVT."""
    ledger = Ledger(spark, data_dir, settings)
    metrics = ledger.asset_metrics(ledger.hours)
    return activity.trailing_volume(metrics, ledger.hours, settings.volume_lookback)


def asset_metrics_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each asset's totals and peak hour at daily, monthly and all-time grain."""
    ledger = Ledger(spark, data_dir, settings)
    return activity.rollup_asset_metrics(ledger.asset_metrics(ledger.hours))


def asset_leaderboard(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return each day's top issued assets by transaction count, with their previous-day rank."""
    return activity.rank_daily_top_assets(Ledger(spark, data_dir).txns, places)
