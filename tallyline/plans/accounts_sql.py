"""DuckDB reference queries for ``plans.accounts``."""

from tallyline.plans.activity_sql import UTC_DATE
from tallyline.plans.payments_sql import PAYMENT_MOVES

ACCOUNT_APPEARANCES = f"""
SELECT * FROM (
    SELECT {UTC_DATE} AS day, asset_id, unnest([sender_id, receiver_id, close_id]) AS account_id,
           unnest([true, false, false]) AS sends
    FROM ledger_txns
)
WHERE account_id IS NOT NULL
"""

DAILY_ACTIVE_ACCOUNTS = f"""
SELECT *, sum(new_accounts) OVER (ORDER BY day)::BIGINT AS total_accounts
FROM (
    SELECT day, count(DISTINCT account_id) FILTER (sends) AS senders,
           count(DISTINCT account_id) FILTER (NOT sends) AS recipients,
           count(DISTINCT account_id) AS active,
           count(DISTINCT account_id) FILTER (day = first_day) AS new_accounts
    FROM (SELECT *, min(day) OVER (PARTITION BY account_id) AS first_day FROM ({ACCOUNT_APPEARANCES}))
    GROUP BY day
)
"""

ACCOUNT_RETENTION = f"""
WITH active AS (
    SELECT DISTINCT account_id, date_trunc('week', day)::DATE AS week FROM ({ACCOUNT_APPEARANCES})
), members AS (
    SELECT account_id, min(week) AS cohort_week,
           count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM active GROUP BY account_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(*) AS accounts,
       cohort_size, count(*) / cohort_size AS retention
FROM active JOIN members USING (account_id)
GROUP BY cohort_week, weeks_since, cohort_size
"""

ACCOUNT_PROFILES = f"""
WITH moves AS ({PAYMENT_MOVES}), sides AS (
    SELECT sender_id AS account_id, target_id AS other_id, true AS outgoing, ts, value FROM moves
    UNION ALL SELECT target_id, sender_id, false, ts, value FROM moves
)
SELECT account_id, address, count(*) FILTER (outgoing) AS sent_count,
       count(*) FILTER (NOT outgoing) AS received_count,
       coalesce(sum(value) FILTER (outgoing), 0) AS sent,
       coalesce(sum(value) FILTER (NOT outgoing), 0) AS received,
       count(DISTINCT other_id) FILTER (other_id <> account_id) AS counterparties,
       min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT {UTC_DATE}) AS active_days
FROM sides LEFT JOIN ledger_accounts USING (account_id)
GROUP BY account_id, address
"""

_CLOSINGS = """
SELECT tx_index, sender_id, close_id FROM ledger_txns WHERE tx_type = 'pay' AND close_id IS NOT NULL
"""

CLOSE_CHAIN_DESTINATIONS = f"""
WITH RECURSIVE linked AS (
    SELECT this.*, min(later.tx_index) AS successor
    FROM ({_CLOSINGS}) this
    LEFT JOIN ({_CLOSINGS}) later
      ON later.sender_id = this.close_id AND later.tx_index > this.tx_index
    GROUP BY ALL
), walk AS (
    SELECT tx_index, sender_id, tx_index AS final_index, close_id AS final_id, 1 AS hops, successor
    FROM linked
    UNION ALL
    SELECT walk.tx_index, walk.sender_id, linked.tx_index, close_id, hops + 1, linked.successor
    FROM walk JOIN linked ON linked.tx_index = walk.successor
)
SELECT * EXCLUDE (successor) FROM walk WHERE successor IS NULL
"""

ACCOUNT_CLUSTERS = f"""
WITH RECURSIVE wallets AS (
    SELECT account_id FROM ledger_accounts SEMI JOIN exchange_addresses USING (address)
), links AS (
    SELECT unnest([sender_id, close_id]) AS near, unnest([close_id, sender_id]) AS far
    FROM ({_CLOSINGS})
    WHERE sender_id <> close_id
      AND sender_id NOT IN (FROM wallets) AND close_id NOT IN (FROM wallets)
), connected AS (
    SELECT near AS account_id, near AS origin FROM links GROUP BY near HAVING near < min(far)
    UNION
    SELECT far, origin FROM connected JOIN links ON near = account_id WHERE far > origin
)
SELECT account_id, min(origin) AS cluster_id,
       count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM connected
GROUP BY account_id
"""

VOLUME_BY_OWNERSHIP = f"""
WITH owners AS (
    SELECT account_id, cluster_id, nullif(owner, 'unknown') AS owner,
           address IN (SELECT address FROM excluded_addresses) AS is_treasury
    FROM ledger_accounts
    LEFT JOIN (SELECT address, min(owner) AS owner FROM exchange_addresses GROUP BY 1)
        USING (address)
    FULL JOIN ({ACCOUNT_CLUSTERS}) USING (account_id)
), daily AS (
    SELECT {UTC_DATE} AS day,
           CASE WHEN sender_id = target_id THEN 'self'
                WHEN one.is_treasury AND other.is_treasury THEN 'treasury'
                WHEN one.owner = other.owner THEN 'exchange'
                WHEN one.cluster_id = other.cluster_id THEN 'cluster'
                ELSE 'transfer' END AS kind,
           count(*) AS moves, sum(value) AS volume
    FROM ({PAYMENT_MOVES})
    LEFT JOIN owners one ON one.account_id = sender_id
    LEFT JOIN owners other ON other.account_id = target_id
    GROUP BY day, kind
)
SELECT *, volume / sum(volume) OVER (PARTITION BY day) AS share FROM daily
"""

ACCOUNT_RANK = """
WITH RECURSIVE edges AS (
    SELECT DISTINCT sender_id, receiver_id FROM ledger_txns
    WHERE tx_type = 'pay' AND amount > 0 AND sender_id <> receiver_id
), nodes AS (
    SELECT account_id, count(*) FILTER (NOT sends) AS in_degree,
           count(*) FILTER (sends) AS out_degree, count(*) OVER () AS n
    FROM (
        SELECT unnest([sender_id, receiver_id]) AS account_id, unnest([true, false]) AS sends
        FROM edges
    )
    GROUP BY account_id
), scores AS (
    SELECT 0 AS step, account_id, out_degree, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, account_id, nodes.out_degree,
           0.15 / n + 0.85 * (coalesce(inherited, 0) + (
               SELECT coalesce(sum(score), 0) FROM scores WHERE out_degree = 0) / n)
    FROM scores JOIN nodes USING (account_id)
    LEFT JOIN (
        SELECT receiver_id AS account_id, sum(score / out_degree) AS inherited
        FROM scores JOIN edges ON sender_id = scores.account_id GROUP BY receiver_id
    ) USING (account_id)
    WHERE step < 20
)
SELECT account_id, in_degree, nodes.out_degree, score
FROM scores JOIN nodes USING (account_id)
WHERE step = 20
"""
