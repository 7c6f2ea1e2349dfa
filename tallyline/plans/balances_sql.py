"""DuckDB SQL equivalents of ``plans.balances``."""

from tallyline.plans.activity_sql import COMPLETED_DAYS, COMPLETED_HOURS, HOUR_END
from tallyline.plans.payments_sql import LEG_ORDER_DESC, PAYMENT_LEGS
from tallyline.plans.prices_sql import INDEXED_HOURS

LATEST_BALANCES = f"""
SELECT address, account_id, tx_index, ts, txid, balance FROM ({PAYMENT_LEGS})
QUALIFY row_number() OVER (PARTITION BY address ORDER BY {LEG_ORDER_DESC}) = 1
"""

BALANCES_WITH_LEG_COUNTS = f"""
SELECT address, tx_index, ts, txid, balance, legs
FROM ({LATEST_BALANCES})
JOIN (SELECT address, count(*) AS legs FROM ({PAYMENT_LEGS}) GROUP BY address) USING (address)
"""

SYSTEM_BALANCES = f"""
SELECT hours.ts, unnest(['REWARDS_POOL', 'FEE_SINK']) AS address,
       unnest([rewardspool_balance, feesink_balance]) AS balance, block_no, blocks.ts AS block_ts
FROM ({COMPLETED_HOURS}) hours
ASOF JOIN (
    SELECT * FROM ledger_blocks QUALIFY block_no = max(block_no) OVER (PARTITION BY ts)
) blocks ON blocks.ts < hours.ts
"""

BALANCE_HISTORY = f"""
WITH recorded AS (
    SELECT address, 1560556800::BIGINT AS valid_from, tx_index, ts, txid, balance
    FROM genesis_balances
    UNION ALL
    SELECT address, {HOUR_END} AS hour, tx_index, ts, txid, balance FROM ({PAYMENT_LEGS})
    WHERE hour IN ({COMPLETED_HOURS})
    QUALIFY row_number() OVER (PARTITION BY address, hour ORDER BY {LEG_ORDER_DESC}) = 1
), from_blocks AS (
    SELECT system.address, system.ts AS valid_from, recorded.tx_index, block_ts AS ts,
           'special_address' AS txid, system.balance
    FROM ({SYSTEM_BALANCES}) system
    ASOF JOIN recorded ON recorded.address = system.address AND recorded.valid_from <= system.ts
)
SELECT address, valid_from,
       lead(valid_from) OVER (PARTITION BY address ORDER BY valid_from) AS valid_to,
       tx_index, ts, txid, balance
FROM (
    SELECT * FROM recorded ANTI JOIN from_blocks USING (address, valid_from)
    UNION ALL SELECT * FROM from_blocks
)
"""

VALUED_VERSIONS = f"""
SELECT address, valid_from,
       lead(valid_from) OVER (PARTITION BY address ORDER BY valid_from) AS valid_to,
       history.tx_index, history.ts, history.txid, history.balance,
       coalesce(round(quote, 4), genesis.price)::DECIMAL(8,4) AS price,
       coalesce(round(history.balance * quote, 4), genesis.realized_cap)::DECIMAL(28,4)
           AS realized_cap
FROM ({BALANCE_HISTORY}) history
LEFT JOIN ({INDEXED_HOURS}) ON hour = valid_from
LEFT JOIN genesis_balances genesis USING (address)
WHERE hour IS NOT NULL OR valid_from = 1560556800
"""

VALUED_BALANCE_HISTORY = f"""
SELECT address, valid_from, balance, price, realized_cap FROM ({VALUED_VERSIONS})
"""

CURRENT_BALANCES = f"""
SELECT * EXCLUDE (valid_from, valid_to) FROM ({VALUED_VERSIONS}) WHERE valid_to IS NULL
"""

EXCLUDED_BALANCES = f"""
SELECT address, owner, history.ts, history.balance,
       (history.balance - coalesce(genesis.balance, 0))::DECIMAL(25,0) AS change
FROM ({BALANCE_HISTORY}) history
JOIN excluded_addresses USING (address)
LEFT JOIN genesis_balances genesis USING (address)
WHERE valid_to IS NULL
"""


def valid_at(ts_column: str) -> str:
    """Build a SQL predicate that matches versions valid at ``ts_column``."""
    return f"valid_from <= {ts_column} AND {ts_column} < coalesce(valid_to, 9223372036854775807)"


# Full snapshot of balances at the end of each day.
DAILY_STATES = f"""
SELECT * FROM ({COMPLETED_DAYS}) JOIN ({BALANCE_HISTORY}) ON {valid_at("midnight")}
"""

MONTH_END_BALANCES = f"""
SELECT date_trunc('month', day)::DATE AS month, address, balance, tx_index, ts
FROM ({DAILY_STATES})
WHERE day = last_day(day)
"""
