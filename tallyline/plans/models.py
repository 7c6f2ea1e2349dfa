"""Queries that fit a model to the ledger and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.ledger import Ledger
from tallyline.models import anomalies, exchange_wallets, forecast, segments
from tallyline.operators import accounts
from tallyline.settings import DEFAULTS, Settings


def exchange_wallet_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's similarity to known exchange wallets to identify unlabeled ones."""
    ledger = Ledger(spark, data_dir)
    return exchange_wallets.score_wallets(
        ledger.txns, ledger.accounts, ledger.exchanges
    )


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into six segments by sending and receiving behavior."""
    return segments.segment_accounts(
        accounts.build_account_profiles(Ledger(spark, data_dir).txns)
    )


def hourly_count_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest day-ahead hourly count forecasts for high-activity assets on the last two weeks."""
    ledger = Ledger(spark, data_dir, settings)
    return forecast.forecast_counts(ledger.asset_metrics(ledger.hours), ledger.hours)


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each payment is for its sender and flag outliers for review."""
    return anomalies.score_payments(Ledger(spark, data_dir).txns)
