"""A ledger's input tables and the derived DataFrames shared across jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from tallyline.operators import activity, balances, prices, replies
from tallyline.operators.payments import build_account_legs, resolve_listed_accounts
from tallyline.operators.periods import Periods, get_completed_hours
from tallyline.operators.skew import semi_join
from tallyline.scratch import materialize_measuring
from tallyline.settings import DEFAULTS, Settings
from tallyline.sinks.store import Store
from tallyline.sinks.tables import CANDLES, SOURCE_COPIES
from tallyline.sources.files import read_table
from tallyline.sources.jdbc import read_jdbc


def _input_table_property(name: str) -> property:
    return property(
        lambda ledger: ledger.table(name), doc=f"The input table ``{name}``."
    )


class Ledger:
    """Lazy access to the tables in ``data_dir``.

    A DataFrame passed under a table's name, such as ``ledger_txns``, overrides that table.
    If ``candle_store`` (the price loader's output directory) is set, raw pages are not reparsed.
    If ``source_copy`` is set, transactions, accounts and blocks are read from that directory.
    Otherwise, if ``data_dir`` is a JDBC URL, they are read from database tables of the same names.
    """

    txns = _input_table_property("ledger_txns")
    accounts = _input_table_property("ledger_accounts")
    blocks = _input_table_property("ledger_blocks")
    genesis = _input_table_property("genesis_balances")
    excluded = _input_table_property("excluded_addresses")
    exchanges = _input_table_property("exchange_addresses")
    price_list = _input_table_property("daily_prices")
    candle_pages = _input_table_property("candle_pages")
    account_replies = _input_table_property("account_snapshots")

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULTS,
        candle_store: str | None = None,
        source_copy: str | None = None,
        **overrides: DataFrame,
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir)
        self.settings = settings
        self.candle_store = candle_store
        self.source_copy = source_copy
        self._given = overrides
        self._tables = dict(overrides)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._read(name)
        return self._tables[name]

    def _read(self, name: str) -> DataFrame:
        if self.source_copy and name in SOURCE_COPIES:
            return Store(self.spark, self.source_copy).read(SOURCE_COPIES[name])
        if self.data_dir.startswith("jdbc:"):
            return read_jdbc(self.spark, self.data_dir, name, name)
        return read_table(self.spark, self.data_dir, name)

    def with_tables(self, **overrides: DataFrame) -> Ledger:
        """Return a copy of this ledger with the given tables overridden."""
        overrides = {**self._given, **overrides}
        stores = (self.candle_store, self.source_copy)
        return Ledger(self.spark, self.data_dir, self.settings, *stores, **overrides)

    def refreshed(self) -> Ledger:
        """Return a copy of this ledger with fresh file listings, to pick up newly arrived data."""
        return self.with_tables()

    def landed_before(self, cutoff_ts: int) -> Ledger:
        """Return a copy of this ledger with only the transactions loaded before ``cutoff_ts``."""
        is_before_cutoff = col("loaded_at") < timestamp_seconds(lit(cutoff_ts))
        return self.with_tables(ledger_txns=self.txns.filter(is_before_cutoff))

    @cached_property
    def hours(self) -> Periods:
        """All completed hours."""
        return get_completed_hours(
            self.txns, self.settings.start, self.settings.clock()
        )

    def asset_metrics(self, hours: Periods) -> DataFrame:
        """Return hourly count and volume per asset, omitting hours where it has no transactions."""
        return activity.asset_hours(self.txns.filter(hours.contain()), self.settings)

    def daily_prices(self) -> DataFrame:
        return prices.daily_prices(self.price_list)

    def candles(self) -> DataFrame:
        if self.candle_store:
            return Store(self.spark, self.candle_store).read(CANDLES)
        return replies.candles(replies.parse_pages(self.candle_pages))

    def hourly_prices(
        self, hours: Periods, candles: DataFrame | None = None
    ) -> DataFrame:
        candles = self.candles() if candles is None else candles
        return prices.hourly_prices(hours, self.daily_prices(), candles, self.settings)

    def priced(
        self, hours: Periods, candles: DataFrame | None = None
    ) -> tuple[Periods, DataFrame]:
        """Return ``hours`` truncated before the first missing price, and the hourly prices."""
        first_unpriced = F.min(when(col("price").isNull(), col("ts")))
        prices_df, gap_ts = materialize_measuring(
            self.hourly_prices(hours, candles), first_unpriced
        )
        return (
            hours if gap_ts is None else Periods(hours.since, gap_ts - hours.step)
        ), prices_df

    def legs(
        self, hours: Periods | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return payment legs by account id, optionally filtered by hour and by account."""
        txns = self.txns if hours is None else self.txns.filter(hours.contain())
        return build_account_legs(txns, self.accounts, only)

    def system_balances(self, hours: Periods) -> DataFrame:
        return balances.system_balances(self.blocks, hours, self.settings)

    def history(self, hours: Periods) -> DataFrame:
        """Return the full balance history from genesis to the end of ``hours``."""
        hourly = balances.hourly_balances(self.legs(hours), self.accounts)
        return balances.balance_history(
            self.genesis, hourly, self.system_balances(hours), hours
        )

    def history_of(self, address_list: DataFrame, hours: Periods) -> DataFrame:
        """Return ``history`` for the given addresses only, filtering before any shuffle."""
        addresses = address_list.select("address").distinct()
        accounts = resolve_listed_accounts(self.accounts, addresses)
        return balances.balance_history(
            semi_join(self.genesis, addresses),
            balances.hourly_balances(self.legs(hours, only=accounts), accounts),
            semi_join(self.system_balances(hours), addresses),
            hours,
        )

    def current_balances(self) -> DataFrame:
        """Return balances and their valuations as of the last hour before any price gap."""
        return self.balances_after(*self.priced(self.hours))

    def balances_after(self, hours: Periods, prices_df: DataFrame) -> DataFrame:
        """Return balances as of the end of ``hours``, which must start at genesis."""
        latest_legs = balances.get_latest_legs(self.legs(hours), self.accounts)
        system_df = self.system_balances(hours)
        return balances.current_balances(
            self.genesis, latest_legs, system_df, prices_df, hours
        )
