"""DuckDB SQL equivalents of the queries in ``plans.watchlist``."""

from tallyline.plans.activity_sql import COMPLETED_HOURS
from tallyline.plans.balances_sql import BALANCE_HISTORY, LATEST_BALANCES, valid_at
from tallyline.plans.ingest_sql import ACCOUNT_STATES
from tallyline.plans.payments_sql import RESOLVED_PAYMENTS, select_as_coins


def _earliest_arrivals_sql(edges_sql: str) -> str:
    """Build SQL that traverses the trees formed by each target's earliest reachable edge."""
    return f"""
    WITH RECURSIVE edges AS ({edges_sql}), usable AS (
        SELECT * FROM edges WHERE sender IN (SELECT address FROM excluded_addresses)
        UNION
        SELECT * FROM edges
        SEMI JOIN usable ON usable.target = edges.sender AND usable.tx_index < edges.tx_index
    ), firsts AS (
        SELECT * FROM usable ANTI JOIN excluded_addresses ON address = target
        WHERE target IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY target ORDER BY tx_index) = 1
    ), tree AS (
        SELECT address, NULL::BIGINT AS tx_index, NULL::BIGINT AS ts, NULL::VARCHAR AS parent,
               address AS root, 0 AS depth
        FROM excluded_addresses
        UNION ALL
        SELECT target, firsts.tx_index, firsts.ts, sender, root, depth + 1
        FROM tree JOIN firsts ON sender = address
    )
    SELECT * FROM tree
    """


_CLOSING_EDGES = (
    f"SELECT tx_index, ts, sender, close AS target FROM ({RESOLVED_PAYMENTS})"
)

_PAYMENT_EDGES = f"""
SELECT tx_index, ts, sender,
       unnest([if(amount > 0, receiver, NULL), if(close_amount > 0, close, NULL)]) AS target
FROM ({RESOLVED_PAYMENTS}) ANTI JOIN exchange_addresses ON address = sender
"""

WATCHLIST_EXPANSION = f"""
SELECT address, tx_index AS listed_index, ts AS listed_ts, parent, root, depth
FROM ({_earliest_arrivals_sql(_CLOSING_EDGES)})
"""

WATCHLIST_PAYMENT_REACH = f"""
SELECT address, tx_index AS reached_index, ts AS reached_ts, parent, depth AS hops,
       address IN (SELECT address FROM exchange_addresses) AS is_exchange
FROM ({_earliest_arrivals_sql(_PAYMENT_EDGES)})
"""

DESCRIBED_WATCHLIST = f"""
SELECT address, if(depth > 0, 'tracked', owner) AS owner, url,
       coalesce((latest.balance * 0.000001)::DECIMAL(24,6), states.balance) AS balance,
       coalesce(account_id, 0) AS account_id, txid, status
FROM ({WATCHLIST_EXPANSION})
LEFT JOIN excluded_addresses USING (address)
LEFT JOIN ({LATEST_BALANCES}) latest USING (address)
LEFT JOIN ({ACCOUNT_STATES}) states USING (address)
"""

WATCHLIST_OUTFLOWS = f"""
SELECT tx_index, ts, txid, sender, receiver, {select_as_coins("amount")}, source.owner
FROM ({RESOLVED_PAYMENTS})
JOIN excluded_addresses source ON source.address = sender
ANTI JOIN excluded_addresses target ON target.address = receiver
WHERE amount > 15000000000000
"""

TRACKED_TRADEABLE_SUPPLY = f"""
WITH history AS MATERIALIZED ({BALANCE_HISTORY}), hours AS (
    SELECT ts AS hour FROM ({COMPLETED_HOURS})
), members AS (
    SELECT hour, address, depth
    FROM hours LEFT JOIN ({WATCHLIST_EXPANSION}) ON coalesce(listed_ts, 0) < hour
)
SELECT hour AS ts, count(*) FILTER (depth > 0) AS tracked_addresses,
       coalesce(sum(balance) FILTER (depth = 0), 0) AS seed_balance,
       coalesce(sum(balance) FILTER (depth > 0), 0) AS tracked_balance,
       (10000000000 - round((seed_balance + tracked_balance) * 0.000001, 2))::DECIMAL(24,2)
           AS tradeable_supply
FROM members
LEFT JOIN history ON history.address = members.address AND {valid_at("hour")}
GROUP BY hour
"""
