"""DuckDB SQL equivalents of the queries in ``plans.quality``."""

from tallyline.plans.activity_sql import COMPLETED_HOURS, HOUR_END
from tallyline.plans.ingest_sql import ACCOUNT_STATES, CANDLES
from tallyline.plans.payments_sql import LEG_ORDER_DESC, PAYMENT_LEGS

HIGH_WATER_MARKS = f"""
SELECT 'ledger_txns' AS table_name, count(*) AS row_count, max(ts) AS last_ts,
       coalesce(max(tx_index), 0) AS last_index
FROM ledger_txns
UNION ALL
SELECT 'genesis_balances', count(*), max(ts), coalesce(max(tx_index), 0) FROM genesis_balances
UNION ALL
SELECT 'ledger_blocks', count(*), max(ts), coalesce(max(block_no), 0) FROM ledger_blocks
UNION ALL
SELECT 'candles', count(*), coalesce(max(ts), 1567296000), coalesce(max(page_id), 0)
FROM ({CANDLES}) WHERE pair = 'coin-usd'
"""

HOUR_COMPLETENESS = f"""
WITH txns AS (SELECT {HOUR_END} AS hour, loaded_at FROM ledger_txns), closings AS (
    SELECT ts, min(first_landed) AS closed_at
    FROM ({COMPLETED_HOURS})
    JOIN (SELECT hour, min(loaded_at) AS first_landed FROM txns GROUP BY hour) ON hour > ts
    GROUP BY ts
)
SELECT ts, count(hour) AS tx_count, count(*) FILTER (loaded_at > closed_at) AS late_count,
       closed_at, greatest(closed_at, max(loaded_at)) AS settled_at
FROM closings LEFT JOIN txns ON hour = ts
GROUP BY ts, closed_at
"""

TIME_FORMATS = """
SELECT tx_index, ts, strftime(moment, '%Y-%m-%d %H:%M:%S') AS datetime_text,
       strftime(moment, '%Y-%m-%d') AS date_text, strftime(moment, '%-m/%-d/%Y') AS mdy_text,
       ts AS datetime_ts, epoch(moment::DATE)::BIGINT AS date_ts, date_ts AS mdy_ts
FROM (SELECT *, make_timestamp(ts * 1000000) AS moment FROM ledger_txns)
"""


def _column_violations_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name, counts.rows AS row_count,
           counts.rows - counts.filled AS nulls, counts.filled - counts.different AS repeats
    FROM (
        UNPIVOT (
            SELECT {{'rows': count(*), 'filled': count(COLUMNS(*)),
                    'different': count(DISTINCT COLUMNS(*))}}
            FROM {table}
        ) ON COLUMNS(*) INTO NAME column_name VALUE counts
    )"""


TABLE_CONFORMANCE = f"""
SELECT table_name, column_name, row_count, nulls,
       CASE WHEN column_name IN ('txid', 'address', 'day_text') THEN repeats END AS duplicates,
       CASE column_name
           WHEN 'asset_id' THEN (
               SELECT count(*) FROM ledger_txns
               WHERE asset_id NOT BETWEEN -2147483648 AND 2147483647)
           WHEN 'amount' THEN (
               SELECT count(*) FROM ledger_txns
               WHERE amount NOT BETWEEN -9223372036854775808 AND 9223372036854775807)
           WHEN 'close_amount' THEN (
               SELECT count(*) FROM ledger_txns
               WHERE close_amount NOT BETWEEN -9223372036854775808 AND 9223372036854775807)
           WHEN 'price' THEN (SELECT count(*) FROM daily_prices WHERE abs(price) >= 9999.99995)
       END AS overflows
FROM (
    {_column_violations_sql("ledger_txns")}
    UNION ALL {_column_violations_sql("exchange_addresses")}
    UNION ALL {_column_violations_sql("daily_prices")}
)
"""

LATE_TX_INDEXES = f"""
SELECT tx_index FROM ledger_txns
QUALIFY loaded_at > min(loaded_at) OVER (
    ORDER BY {HOUR_END} RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
)
"""

TRANSACTION_FAULTS = f"""
WITH known AS (SELECT account_id FROM ledger_accounts)
SELECT * FROM (
    SELECT tx_index, unnest([
        CASE WHEN sender_id NOT IN (FROM known) THEN 'unknown_sender' END,
        CASE WHEN receiver_id IS NOT NULL AND receiver_id NOT IN (FROM known)
             THEN 'unknown_receiver' END,
        CASE WHEN close_id IS NOT NULL AND close_id NOT IN (FROM known) THEN 'unknown_close' END,
        CASE WHEN tx_type = 'pay' AND receiver_id IS NULL THEN 'missing_receiver' END,
        CASE WHEN tx_type = 'pay' AND (
                 sender_balance IS NULL
                 OR receiver_id IS NOT NULL AND receiver_balance IS NULL
                 OR close_id IS NOT NULL AND close_balance IS NULL)
             THEN 'missing_balance' END,
        CASE WHEN tx_index > first_index THEN 'repeated_txid' END,
        CASE WHEN ts < previous_ts THEN 'time_reversal' END,
        CASE WHEN tx_index IN ({LATE_TX_INDEXES}) THEN 'late' END
    ]) AS reason, ts, txid
    FROM (
        SELECT *, min(tx_index) OVER (PARTITION BY txid) AS first_index,
               lag(ts) OVER (ORDER BY tx_index) AS previous_ts
        FROM ledger_txns
    )
)
WHERE reason IS NOT NULL
"""

BALANCE_GAPS = """
WITH entries AS (
    SELECT account_id, tx_index,
           CASE account_id WHEN close_id THEN close_balance WHEN receiver_id THEN receiver_balance
                ELSE sender_balance END AS balance,
           CAST(if(account_id = receiver_id, sent, 0) + if(account_id = close_id, swept, 0)
                - if(account_id = sender_id, sent + swept, 0) AS DECIMAL(38,0)) AS flow
    FROM (
        SELECT *, coalesce(amount, 0) AS sent, coalesce(close_amount, 0) AS swept,
               unnest(list_distinct([sender_id, receiver_id, close_id])) AS account_id
        FROM ledger_txns WHERE tx_type = 'pay'
    )
)
SELECT account_id, tx_index,
       lag(balance) OVER (PARTITION BY account_id ORDER BY tx_index) AS previous_balance,
       balance, flow, balance - previous_balance - flow AS gap
FROM entries
QUALIFY abs(gap) > 1000000
"""

SNAPSHOT_RECONCILIATION = f"""
WITH states AS ({ACCOUNT_STATES}), legs AS MATERIALIZED ({PAYMENT_LEGS}), recorded AS (
    SELECT address, legs.balance FROM legs JOIN states USING (address)
    WHERE ts * 1000000 <= epoch_us(fetched_at)
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY {LEG_ORDER_DESC}) = 1
)
SELECT address, states.balance AS snapshot_balance,
       (coalesce(recorded.balance, genesis.balance) * 0.000001)::DECIMAL(24,6) AS ledger_balance,
       snapshot_balance - ledger_balance AS difference,
       CASE WHEN ledger_balance IS NULL THEN 'unseen'
            WHEN abs(difference) <= 1 THEN 'match' ELSE 'differs' END AS verdict
FROM states LEFT JOIN recorded USING (address) LEFT JOIN genesis_balances genesis USING (address)
"""
