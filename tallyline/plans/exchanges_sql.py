"""DuckDB SQL equivalents of ``plans.exchanges``."""

from tallyline.plans.activity_sql import UTC_DATE
from tallyline.plans.balances_sql import DAILY_STATES
from tallyline.plans.payments_sql import (
    LARGE_PAYMENTS,
    PAYMENT_MOVES,
    RESOLVED_PAYMENTS,
)

_EXCHANGE_OWNERS = """
SELECT address, coalesce(min(owner), 'unknown') AS owner FROM exchange_addresses GROUP BY address
"""

EXCHANGE_DEPOSITS = f"""
SELECT tx_index, large.ts, large.txid, sender, receiver, large.amount, close, large.close_amount,
       min(owner) AS owner
FROM ({LARGE_PAYMENTS}) large
JOIN ({RESOLVED_PAYMENTS}) USING (tx_index)
JOIN exchange_addresses ON address = receiver
GROUP BY ALL
"""

EXCHANGE_NET_FLOWS = f"""
WITH wallets AS (
    SELECT account_id, owner FROM ledger_accounts JOIN ({_EXCHANGE_OWNERS}) USING (address)
), flows AS (
    SELECT ts, value, unnest([target.owner, source.owner]) AS party, unnest([true, false]) AS enters
    FROM ({PAYMENT_MOVES})
    LEFT JOIN wallets source ON source.account_id = sender_id
    LEFT JOIN wallets target ON target.account_id = target_id
    WHERE source.owner IS DISTINCT FROM target.owner
)
SELECT party AS owner, {UTC_DATE} AS day, count(*) FILTER (enters) AS deposits,
       count(*) FILTER (NOT enters) AS withdrawals,
       coalesce(sum(value) FILTER (enters), 0) AS inflow,
       coalesce(sum(value) FILTER (NOT enters), 0) AS outflow, inflow - outflow AS net_flow
FROM flows
WHERE party IS NOT NULL
GROUP BY party, day
"""

EXCHANGE_RESERVES = f"""
SELECT owner, day, count(*) AS wallets, sum(balance) AS reserve,
       sum(balance) - lag(sum(balance)) OVER (PARTITION BY owner ORDER BY day) AS change
FROM ({DAILY_STATES}) JOIN ({_EXCHANGE_OWNERS}) USING (address)
GROUP BY owner, day
"""
