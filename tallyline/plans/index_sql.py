"""DuckDB SQL equivalents of ``plans.index``."""

from tallyline.plans.activity_sql import (
    HOUR_END,
    HOURLY_ASSET_METRICS,
    HOURLY_TRANSACTION_METRICS,
    HOURLY_TX_COUNT,
    TRAILING_VOLUME,
)
from tallyline.plans.economics_sql import HOURLY_BALANCE_METRICS, HOURLY_ECONOMICS
from tallyline.plans.payments_sql import LEG_ORDER_DESC, PAYMENT_LEGS
from tallyline.plans.prices_sql import HOURLY_PRICE, INDEXED_HOURS
from tallyline.plans.quality_sql import LATE_TX_INDEXES

LOADED_BEFORE_RESTART = "epoch_us(loaded_at) < 1568764800000000"


def with_transaction_filter(query: str, condition: str) -> str:
    """Rewrite ``query`` to read only the ``ledger_txns`` rows that match ``condition``."""
    return query.replace(
        "ledger_txns", f"(SELECT * FROM ledger_txns WHERE {condition})"
    )


INDEX_SUMMARY = f"""
SELECT ts, tph, coalesce(assets, 0) AS assets, hour_volume AS native_volume, addresses_count,
       average_balance, tradeable_supply, realized_cap, market_cap, mvrv_ratio
FROM ({HOURLY_ECONOMICS})
JOIN ({HOURLY_TX_COUNT}) USING (ts)
JOIN ({TRAILING_VOLUME}) USING (ts)
JOIN ({HOURLY_BALANCE_METRICS}) USING (ts)
LEFT JOIN (SELECT ts, count(*) AS assets FROM ({HOURLY_ASSET_METRICS}) GROUP BY ts) USING (ts)
"""

# The first run's high-water mark (end of its last hour), and a filter for rows either run includes.
FIRST_RUN = f"""first_run AS MATERIALIZED (
    SELECT coalesce(max(hour), 0) FROM ({with_transaction_filter(INDEXED_HOURS, LOADED_BEFORE_RESTART)})
)"""
INCLUDED_ACROSS_RESTART = f"({LOADED_BEFORE_RESTART} OR ts >= (FROM first_run))"

ECONOMICS_ACROSS_RESTART = f"""
WITH {FIRST_RUN}
SELECT *, if(ts <= (FROM first_run), 1, 2) AS run_no
FROM ({with_transaction_filter(HOURLY_ECONOMICS, INCLUDED_ACROSS_RESTART)})
"""

_KEY_METRICS = f"""
SELECT ts, tph, volume_native, addresses_count, realized_cap, nvt
FROM ({HOURLY_ECONOMICS})
JOIN ({HOURLY_TRANSACTION_METRICS}) USING (ts)
JOIN ({HOURLY_BALANCE_METRICS}) USING (ts)
"""

RESTATED_HOURS = f"""
WITH {FIRST_RUN}, ignored AS (
    SELECT {HOUR_END} AS ts, count(*) AS late_count FROM ledger_txns
    WHERE ledger_txns.ts >= 1560556800 AND NOT {INCLUDED_ACROSS_RESTART} GROUP BY 1
)
SELECT ts, coalesce(late_count, 0) AS late_count, old.tph AS old_tph, new.tph AS new_tph,
       old.volume_native AS old_volume_native, new.volume_native AS new_volume_native,
       old.addresses_count AS old_addresses_count, new.addresses_count AS new_addresses_count,
       old.realized_cap AS old_realized_cap, new.realized_cap AS new_realized_cap,
       old.nvt AS old_nvt, new.nvt AS new_nvt
FROM ({with_transaction_filter(_KEY_METRICS, INCLUDED_ACROSS_RESTART)}) old
JOIN ({_KEY_METRICS}) new USING (ts)
LEFT JOIN ignored USING (ts)
WHERE ts >= (SELECT min(ts) FROM ignored)
"""

MERGED_BALANCES = f"""
WITH offered AS (
    SELECT address, tx_index, ts, txid, balance, round(quote, 4)::DECIMAL(8,4) AS price,
           round(balance * quote, 4)::DECIMAL(28,4) AS realized_cap, batch_no, role
    FROM ({PAYMENT_LEGS})
    JOIN (SELECT ts AS hour, price AS quote FROM ({HOURLY_PRICE})) ON hour = {HOUR_END}
    JOIN (SELECT tx_index, if({LOADED_BEFORE_RESTART}, 1, 2) AS batch_no FROM ledger_txns) USING (tx_index)
    WHERE quote IS NOT NULL
    UNION ALL SELECT *, 0, NULL FROM genesis_balances
)
SELECT * EXCLUDE (role) FROM offered
QUALIFY row_number() OVER (PARTITION BY address ORDER BY {LEG_ORDER_DESC}) = 1
"""

FIRST_WRITTEN_METRICS = f"""
SELECT * FROM (
    SELECT *, 1 AS write_no FROM ({with_transaction_filter(HOURLY_ASSET_METRICS, LOADED_BEFORE_RESTART)})
    UNION ALL SELECT *, 2 FROM ({HOURLY_ASSET_METRICS})
)
QUALIFY row_number() OVER (PARTITION BY asset_id, ts ORDER BY write_no) = 1
"""

ON_TIME_ASSET_METRICS = with_transaction_filter(
    HOURLY_ASSET_METRICS, f"tx_index NOT IN ({LATE_TX_INDEXES})"
)

RESTATED_ASSET_METRICS = f"""
SELECT asset_id, ts, coalesce(reported.count, 0) AS old_count, reported.volume AS old_volume,
       corrected.count AS new_count, corrected.volume AS new_volume
FROM ({HOURLY_ASSET_METRICS}) corrected
LEFT JOIN ({ON_TIME_ASSET_METRICS}) reported USING (asset_id, ts)
WHERE old_count <> new_count
"""
