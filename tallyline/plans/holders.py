"""Distribution of coins across holders over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.ledger import Ledger
from tallyline.operators import holders
from tallyline.settings import DEFAULTS, Settings


def daily_rich_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, places: int = 100
) -> DataFrame:
    """Return each day's top non-treasury holders by end-of-day balance."""
    ledger = Ledger(spark, data_dir, settings)
    return holders.build_rich_list(_load_holdings(ledger), ledger.hours.days(), places)


def holder_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the Gini coefficient, median and top shares of non-treasury holdings each Monday."""
    ledger = Ledger(spark, data_dir, settings)
    return holders.compute_concentration(_load_holdings(ledger), ledger.hours.weeks())


def tier_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count address transitions between wealth tiers from one month end to the next."""
    ledger = Ledger(spark, data_dir, settings)
    return holders.count_tier_transitions(ledger.history(ledger.hours), ledger.hours)


def holding_age_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate daily non-treasury holdings by time since each address was last active."""
    ledger = Ledger(spark, data_dir, settings)
    return holders.aggregate_by_age_band(_load_holdings(ledger), ledger.hours.days())


def _load_holdings(ledger: Ledger) -> DataFrame:
    return holders.filter_holdings(ledger.history(ledger.hours), ledger.excluded)
