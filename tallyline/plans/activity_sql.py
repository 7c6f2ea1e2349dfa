"""DuckDB SQL equivalents of ``plans.activity``."""

HOUR_END = "(ts - (ts % 3600 + 3600) % 3600 + 3600)"
UTC_DATE = "CAST(make_timestamp(ts * 1000000) AS DATE)"

COMPLETED_HOURS = """
SELECT unnest(generate_series(1560556800 + 3600, least(coalesce(max(ts), 0), 1577836800), 3600)) ts
FROM ledger_txns
"""

# One row per completed day, with the midnight timestamp at which it ends.
COMPLETED_DAYS = f"""
SELECT ts AS midnight, {UTC_DATE} - 1 AS day FROM ({COMPLETED_HOURS}) WHERE ts % 86400 = 0
"""

HOURLY_TX_COUNT = f"""
SELECT hours.ts, count(tx_index) AS tph
FROM ({COMPLETED_HOURS}) hours
LEFT JOIN (SELECT tx_index, {HOUR_END} AS hour FROM ledger_txns) txns ON txns.hour = hours.ts
GROUP BY hours.ts
"""

HOURLY_ASSET_METRICS = f"""
SELECT asset_id, hour AS ts, count(*) AS count,
       CAST(sum(amount) + sum(close_amount) AS DECIMAL(36,0)) AS volume
FROM (SELECT *, {HOUR_END} AS hour FROM ledger_txns)
WHERE hour IN ({COMPLETED_HOURS})
GROUP BY asset_id, hour
"""


def _volume_in_coins(condition: str) -> str:
    total = f"sum(amount) FILTER ({condition}) + sum(close_amount) FILTER ({condition})"
    return f"CAST(({total}) * 0.000001 AS DECIMAL(24,2))"


def mean_in_coins(column: str, condition: str) -> str:
    """Build SQL for the exact mean of a base-unit column, in coins to two decimal places."""
    total, count = (
        f"{agg_func}({column}) FILTER ({condition})" for agg_func in ("sum", "count")
    )
    return f"CAST(CAST({total}::HUGEINT // {count} AS DECIMAL(30,0)) * 0.000001 AS DECIMAL(24,2))"


HOURLY_TRANSACTION_METRICS = f"""
SELECT hours.ts,
       CAST((count(tx_index) * 1000 // 3600) * 0.001 AS DECIMAL(24,2)) AS tps,
       count(tx_index) AS tph,
       count(*) FILTER (tx_type = 'pay') AS count_native,
       {_volume_in_coins("tx_type = 'pay'")} AS volume_native,
       {mean_in_coins("amount", "tx_type = 'pay'")} AS average_native_amount,
       count(*) FILTER (asset_id = 312769) AS count_usdt,
       {_volume_in_coins("asset_id = 312769")} AS volume_usdt,
       count(*) FILTER (asset_id = 31566704) AS count_usdc,
       {_volume_in_coins("asset_id = 31566704")} AS volume_usdc,
       count(*) FILTER (asset_id <> -1) AS count_issued
FROM ({COMPLETED_HOURS}) hours
LEFT JOIN (SELECT * EXCLUDE (ts), {HOUR_END} AS hour FROM ledger_txns) txns ON txns.hour = hours.ts
GROUP BY hours.ts
"""

TRAILING_VOLUME = f"""
SELECT ts,
       CAST(coalesce(volume, 0) AS DECIMAL(36,0)) AS hour_volume,
       sum(coalesce(volume, 0)) OVER (ORDER BY ts ROWS 24 PRECEDING) AS window_volume
FROM ({COMPLETED_HOURS})
LEFT JOIN (SELECT * FROM ({HOURLY_ASSET_METRICS}) WHERE asset_id = -1) USING (ts)
"""

ASSET_METRICS_ROLLUP = f"""
WITH hourly AS (
    SELECT *, make_timestamp((ts - 3600) * 1000000) AS began FROM ({HOURLY_ASSET_METRICS})
), labelled AS (
    SELECT *, strftime(began, '%Y-%m-%d') AS period, 'day' AS grain FROM hourly
    UNION ALL SELECT *, strftime(began, '%Y-%m'), 'month' FROM hourly
    UNION ALL SELECT *, 'all', 'all' FROM hourly
)
SELECT asset_id, period, grain, sum(count)::BIGINT AS tx_count, sum(volume) AS volume,
       count(*) AS active_hours, count(*) - count(volume) AS null_volume_hours,
       first(ts ORDER BY count DESC, ts) AS peak_ts, max(count) AS peak_count
FROM labelled
GROUP BY asset_id, period, grain
"""

ASSET_LEADERBOARD = f"""
WITH ranking AS (
    SELECT day, asset_id, count(*) AS tx_count, count(DISTINCT sender_id) AS senders,
           count(*) / sum(count(*)) OVER (PARTITION BY day) AS share,
           row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, asset_id)::INT AS place
    FROM (SELECT *, {UTC_DATE} AS day FROM ledger_txns WHERE asset_id <> -1)
    GROUP BY day, asset_id
)
SELECT today.day, today.place, today.asset_id, today.tx_count, today.senders, today.share,
       yesterday.place AS previous_place
FROM ranking today
LEFT JOIN ranking yesterday ON yesterday.asset_id = today.asset_id AND yesterday.day = today.day - 1
WHERE today.place <= 10
"""

TRAILING_ASSET_ACTIVITY = f"""
WITH hourly AS ({HOURLY_ASSET_METRICS})
SELECT this.asset_id, this.ts, sum(other.count)::BIGINT AS window_count,
       sum(coalesce(other.volume, 0)) AS window_volume
FROM hourly this
JOIN hourly other ON other.asset_id = this.asset_id AND other.ts BETWEEN this.ts - 86400 AND this.ts
GROUP BY this.asset_id, this.ts
"""
