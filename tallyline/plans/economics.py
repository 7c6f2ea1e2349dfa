"""Hourly distribution, supply and valuation tables, each computed for all hours in one batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.ledger import Ledger
from tallyline.operators import activity, balances, economics
from tallyline.operators.intervals import sum_active_versions
from tallyline.operators.periods import Periods
from tallyline.settings import DEFAULTS, Settings
from tallyline.sinks import tables
from tallyline.sinks.store import publish


def hourly_economics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write supply, realized and market cap, MVRV, velocity and NVT for every indexed hour."""
    ledger = Ledger(spark, data_dir, settings)
    hours, prices = ledger.priced(ledger.hours)
    volumes = activity.trailing_volume(
        ledger.asset_metrics(hours), hours, settings.volume_lookback
    )
    valuation = economics.economics(
        _compute_supply(ledger, hours, prices), prices, volumes
    )
    return publish(tables.ECONOMICS, valuation, output_dir)


def hourly_supply(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return circulating supply, tradeable supply and realized cap for every indexed hour."""
    ledger = Ledger(spark, data_dir, settings)
    return _compute_supply(ledger, *ledger.priced(ledger.hours))


def hourly_balance_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the address count above each threshold and the mean balance per completed hour."""
    ledger = Ledger(spark, data_dir, settings)
    measures = economics.distribution_measures(settings)
    totals = sum_active_versions(ledger.history(ledger.hours), ledger.hours, measures)
    return publish(
        tables.BALANCE_METRICS, economics.balance_metrics(totals), output_dir
    )


def _compute_supply(ledger: Ledger, hours: Periods, prices: DataFrame) -> DataFrame:
    history = balances.with_valuation(ledger.history(hours), prices)
    flagged_history = economics.flag_excluded(history, ledger.excluded)
    totals = sum_active_versions(flagged_history, hours, economics.supply_measures())
    return economics.supply(totals, ledger.settings)
