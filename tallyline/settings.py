"""Constants and configuration for a ledger and its reports."""

from __future__ import annotations

import json
import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from tallyline.functions.times import DAY, HOUR

NATIVE_ASSET_ID = -1

# Wealth thresholds in coins, keyed by the suffix of the column counting addresses above each one.
WEALTH_TIERS = {
    "1k": 1_000,
    "10k": 10_000,
    "100k": 100_000,
    "1m": 1_000_000,
    "10m": 10_000_000,
    "100m": 100_000_000,
}


@dataclass(frozen=True)
class Settings:
    """Job configuration. Timestamps are UTC epoch seconds and durations are in seconds.

    Attributes:
        start: Indexing start time. Genesis balances represent the state as of this time.
        now: Current time override; hours that end later are incomplete. None uses the wall clock.
        total_supply: Total coin supply.
        rewards_pool, fee_sink: System addresses whose balances are read from blocks.
        usdt_asset_id, usdc_asset_id: Asset IDs of the USD stablecoins.
        native_pair: Trading pair for the native coin in the price feed.
        candles_since: Start time of the price feed.
        price_cutover: Hours that end before this time use daily prices; the rest use candles.
        price_lookback: Maximum age of a candle used for pricing.
        volume_lookback: Interval between the first and last hour of a trailing window. Both bounds
            are inclusive, so the default spans 25 hours; use 82800 for exactly 24.
        null_as_zero: Whether an amount column that is all null within a group contributes 0 to the
            group's volume. By default the volume is null.
        patience: Watermark delay: how long the stream keeps an hour open after event time passes it.
        average_band: Minimum and maximum balance, in coins, included in the average balance.
        large_payment_coins: Threshold above which a payment is considered large.
        large_outflow_coins: Threshold above which a watchlist outflow is reported.
        last_checked_index: Exclusive lower bound on the transaction index in payment reports.
        cohort_report_time: As-of time for the single-day cohort report.
        cohort_horizons: Maps each cohort horizon in days to the last date of its warm-up period,
            during which the ledger has too little history for a meaningful MVRV.
    """

    start: int = 1560556800  # 2019-06-15
    now: int | None = None
    total_supply: int = 10_000_000_000
    rewards_pool: str = "REWARDS_POOL"
    fee_sink: str = "FEE_SINK"
    usdt_asset_id: int = 312769
    usdc_asset_id: int = 31566704
    native_pair: str = "coin-usd"
    candles_since: int = 1567296000  # 2019-09-01
    price_cutover: int = 1568764800  # 2019-09-18
    price_lookback: int = 12 * HOUR
    volume_lookback: int = DAY
    null_as_zero: bool = False
    patience: int = 0
    average_band: tuple[int, int] = (1, 100_000_000)
    large_payment_coins: int = 1_000_000
    large_outflow_coins: int = 15_000_000
    last_checked_index: int = 0
    cohort_report_time: int = 1576368000  # 2019-12-15
    cohort_horizons: Mapping[int, str] = field(
        default_factory=lambda: {30: "2019-09-29", 60: "2019-11-28"}
    )

    def __post_init__(self) -> None:
        if self.start % HOUR:
            raise ValueError(f"start must be on the hour, not {self.start}")

    def clock(self) -> int:
        """Return ``now`` if set, otherwise the current wall-clock time."""
        return int(time.time()) if self.now is None else self.now

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Load settings from a JSON file, using defaults for omitted keys."""
        overrides = json.loads(Path(path).read_text(encoding="utf-8"))
        if "average_band" in overrides:
            overrides["average_band"] = tuple(overrides["average_band"])
        if "cohort_horizons" in overrides:
            horizons = overrides["cohort_horizons"].items()
            overrides["cohort_horizons"] = {int(days): date for days, date in horizons}
        return cls(**overrides)


# Pin the clock to 2020-01-01 so that query results are deterministic for the same input tables.
DEFAULTS = Settings(now=1577836800)
