"""Definitions of all output tables. In hourly tables, ``ts`` is the end of the hour."""

from dataclasses import replace

from tallyline.settings import WEALTH_TIERS
from tallyline.sinks.table import Table
from tallyline.sources.schemas import SCHEMAS

_TIER_COUNT_COLUMNS_DDL = ", ".join(
    f"addresses_over_{tier} bigint NOT NULL" for tier in WEALTH_TIERS
)

# Hourly index

BALANCES = Table(
    "balances",
    """address string, tx_index bigint NOT NULL, ts bigint NOT NULL, txid string NOT NULL,
    balance decimal(24,0) NOT NULL, price decimal(8,4) NOT NULL,
    realized_cap decimal(28,4) NOT NULL""",
    key=("address",),
)
BALANCE_TOTALS = Table(
    "balance_totals",
    f"""ts bigint, {_TIER_COUNT_COLUMNS_DDL}, addresses_count bigint NOT NULL,
    band_addresses bigint NOT NULL, band_balance decimal(38,0) NOT NULL,
    all_balance decimal(38,0) NOT NULL, all_realized decimal(38,4) NOT NULL,
    excluded_balance decimal(38,0) NOT NULL, excluded_realized decimal(38,4) NOT NULL""",
    key=("ts",),
)
BALANCE_METRICS = Table(
    "balance_metrics",
    f"ts bigint, {_TIER_COUNT_COLUMNS_DDL}, addresses_count bigint NOT NULL, average_balance decimal(24,2)",
    key=("ts",),
)
MISC_METRICS = Table("misc_metrics", "ts bigint, tph bigint NOT NULL", key=("ts",))
ASSET_METRICS = Table(
    "asset_metrics",
    "asset_id bigint, ts bigint, count bigint NOT NULL, volume decimal(36,0)",
    key=("asset_id", "ts"),
)
TRANSACTION_METRICS = Table(
    "transaction_metrics",
    """ts bigint, tps decimal(24,2) NOT NULL, tph bigint NOT NULL,
    count_native bigint NOT NULL, volume_native decimal(24,2), average_native_amount decimal(24,2),
    count_usdt bigint NOT NULL, volume_usdt decimal(24,2),
    count_usdc bigint NOT NULL, volume_usdc decimal(24,2), count_issued bigint NOT NULL""",
    key=("ts",),
)
ECONOMICS = Table(
    "economics",
    """ts bigint, tradeable_supply decimal(24,2) NOT NULL, realized_cap decimal(24,2) NOT NULL,
    market_cap decimal(24,2) NOT NULL, mvrv_ratio double, mvrv_zscore double,
    realized_price double, token_velocity double, nvt double NOT NULL,
    price decimal(8,4) NOT NULL""",
    key=("ts",),
)
HOURLY_PRICES = Table(
    "hourly_prices", "ts bigint, price decimal(12,8) NOT NULL", key=("ts",)
)

# The index's consumer-facing tables. The others hold state for incremental runs and restatements.
INDEX_TABLES = (
    BALANCES,
    BALANCE_METRICS,
    MISC_METRICS,
    ASSET_METRICS,
    TRANSACTION_METRICS,
    ECONOMICS,
)

# Variants with an audit column identifying the load that wrote each row

ECONOMICS_BY_RUN = replace(
    ECONOMICS, columns=f"{ECONOMICS.columns}, run_no int NOT NULL"
)
ASSET_METRICS_BY_WRITE = replace(
    ASSET_METRICS, columns=f"{ASSET_METRICS.columns}, write_no int NOT NULL"
)
BALANCES_BY_BATCH = replace(
    BALANCES,
    columns=f"{BALANCES.columns}, batch_no int NOT NULL",
    version=("tx_index",),
)

# Copies of the source database's tables

SOURCE_COPIES = {
    name: Table(name, SCHEMAS[name], key=(key,))
    for name, key in (
        ("ledger_txns", "tx_index"),
        ("ledger_accounts", "account_id"),
        ("ledger_blocks", "block_no"),
    )
}

# Manually maintained reference data

GENESIS_BALANCES = replace(BALANCES, name="genesis_balances")
EXCLUDED_ADDRESSES = Table(
    "excluded_addresses", SCHEMAS["excluded_addresses"], key=("address",)
)
EXCHANGE_ADDRESSES = Table(
    "exchange_addresses", SCHEMAS["exchange_addresses"], key=("address",)
)
DAILY_PRICES = Table(
    "daily_prices", "day date, price decimal(12,8) NOT NULL", key=("day",)
)
REJECTED_PRICES = Table(
    "rejected_prices",
    "entry string, reason string NOT NULL, copies bigint",
    key=("entry",),
)

# Price and account API responses

CANDLES = Table(
    "candles",
    """pair string, ts bigint, low decimal(12,8), high decimal(12,8), open decimal(12,8),
    close decimal(12,8), volume decimal(28,8), page_id bigint NOT NULL""",
    key=("pair", "ts"),
    version=("page_id",),
)
PROCESSED_PAGES = Table("taken_pages", "page_id bigint", key=("page_id",))
REJECTED_PAGES = Table(
    "rejected_pages",
    f"{SCHEMAS['candle_pages']}, reason string NOT NULL",
    key=("page_id",),
)
ACCOUNT_STATES = Table(
    "account_states",
    """address string, reply_id bigint NOT NULL, fetched_at timestamp NOT NULL,
    balance decimal(24,6) NOT NULL, status string""",
    key=("address",),
    version=("reply_id",),
)
REJECTED_REPLIES = Table(
    "rejected_replies",
    f"{SCHEMAS['account_snapshots']}, reason string NOT NULL",
    key=("reply_id",),
)

# Reports

WATCHLIST = Table(
    "watchlist",
    """address string, owner string, url string, balance decimal(24,6),
    account_id bigint NOT NULL, txid string, status string""",
    key=("address",),
)
MONTH_END_BALANCES = Table(
    "month_end_balances",
    """month date, address string, balance decimal(24,0) NOT NULL, tx_index bigint NOT NULL,
    ts bigint NOT NULL""",
    key=("month", "address"),
    partition_by=("month",),
)
FLAGGED_TRANSACTIONS = Table(
    "flagged_transactions",
    f"{SCHEMAS['ledger_txns']}, reasons array<string> NOT NULL",
    key=("tx_index",),
)

# Streaming

PENDING_TRANSACTIONS = Table(
    "pending_transactions", SCHEMAS["ledger_txns"], key=("tx_index",)
)
LATE_TRANSACTIONS = Table(
    "late_transactions", SCHEMAS["ledger_txns"], key=("tx_index",)
)
OPEN_ASSET_HOURS = Table(
    "open_asset_hours",
    """asset_id bigint, ts bigint, count bigint NOT NULL, amount decimal(36,0),
    close_amount decimal(36,0)""",
    key=("asset_id", "ts"),
)
ASSET_HOURS = replace(OPEN_ASSET_HOURS, name="asset_hours")
TRAILING_ACTIVITY = Table(
    "trailing_activity",
    """asset_id bigint, ts bigint, window_count bigint NOT NULL,
    window_volume decimal(38,0) NOT NULL""",
    key=("asset_id", "ts"),
)
LATEST_BALANCES = Table(
    "latest_balances",
    """address string, tx_index bigint NOT NULL, ts bigint NOT NULL, txid string NOT NULL,
    balance decimal(24,0) NOT NULL, legs bigint NOT NULL""",
    key=("address",),
)
DEPOSIT_ALERTS = Table(
    "deposit_alerts",
    """tx_index bigint NOT NULL, ts bigint NOT NULL, txid string, sender string NOT NULL,
    receiver string NOT NULL, amount decimal(24,6), close string, close_amount decimal(24,6),
    owner string""",
    key=("txid",),
)
WATCHED_ADDRESSES = Table(
    "watched_addresses",
    """address string, listed_index bigint, listed_ts bigint, parent string,
    root string NOT NULL, depth int NOT NULL""",
    key=("address",),
)
WATCHLIST_ALERTS = Table(
    "watchlist_alerts",
    """tx_index bigint, kind string, ts bigint NOT NULL, sender string NOT NULL, address string,
    coins decimal(24,6)""",
    key=("tx_index", "kind"),
)
# ``ts`` is part of the key so that time filters are pushed down to the file scan.
PRICED_PAYMENTS = Table(
    "priced_payments",
    """tx_index bigint, ts bigint, quote_ts bigint, price decimal(12,8), usd_value double,
    units decimal(25,0) NOT NULL""",
    key=("ts", "tx_index"),
)
