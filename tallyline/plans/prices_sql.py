"""DuckDB SQL equivalents of the queries in ``plans.prices``."""

from tallyline.plans.activity_sql import COMPLETED_HOURS, UTC_DATE
from tallyline.plans.ingest_sql import CANDLES

VALID_DAILY_PRICES = """
SELECT try_strptime(day_text, '%m/%d/%Y')::DATE AS day, min(price) AS price
FROM daily_prices
WHERE regexp_full_match(day_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND day IS NOT NULL
GROUP BY day
HAVING count(DISTINCT price) = 1
"""

QUOTES = f"SELECT pair, ts AS quote_ts, close AS price FROM ({CANDLES}) WHERE close IS NOT NULL"

HOURLY_PRICE = f"""
WITH hours AS ({COMPLETED_HOURS})
SELECT ts, 'daily' AS source, price, epoch(day)::BIGINT AS quote_ts
FROM hours LEFT JOIN ({VALID_DAILY_PRICES}) ON day = {UTC_DATE}
WHERE ts < 1568764800
UNION ALL
SELECT ts, 'candle', arg_max(price, quote_ts), max(quote_ts)
FROM hours
LEFT JOIN (SELECT * FROM ({QUOTES}) WHERE pair = 'coin-usd') ON quote_ts BETWEEN ts - 43200 AND ts
WHERE ts >= 1568764800
GROUP BY ts
"""

# Completed hours before the first unpriced hour, with the price aliased as ``quote``.
INDEXED_HOURS = f"""
SELECT ts AS hour, price AS quote FROM ({HOURLY_PRICE})
QUALIFY bool_and(price IS NOT NULL) OVER (ORDER BY ts)
"""

DAILY_CANDLES = f"""
WITH days AS (
    SELECT pair, {UTC_DATE} AS day, count(*) AS candles, min(low) AS low, max(high) AS high,
           first(open ORDER BY ts) FILTER (open IS NOT NULL) AS open,
           last(close ORDER BY ts) FILTER (close IS NOT NULL) AS close,
           sum(volume) AS volume,
           sum(close::DOUBLE * volume) / nullif(sum(volume) FILTER (close IS NOT NULL), 0)
               AS weighted_price
    FROM ({CANDLES})
    GROUP BY pair, day
)
SELECT today.*, today.close / nullif(yesterday.close, 0) AS price_ratio
FROM days today
LEFT JOIN days yesterday ON yesterday.pair = today.pair AND yesterday.day = today.day - 1
"""

PRICE_FEED_GAPS = f"""
SELECT pair, gap_from, gap_to, gap_to - gap_from AS gap_seconds,
       len(range((gap_from + 43200) // 3600 * 3600 + 3600, gap_to, 3600)) AS unpriced_hours
FROM (
    SELECT pair, lag(quote_ts) OVER (PARTITION BY pair ORDER BY quote_ts) AS gap_from,
           quote_ts AS gap_to
    FROM ({QUOTES})
)
WHERE gap_to - gap_from > 3600
"""

PRICED_TRANSFERS = f"""
SELECT transfers.*,
       CASE WHEN quotes.quote_ts >= ts - 43200 THEN quotes.quote_ts END AS quote_ts,
       CASE WHEN quotes.quote_ts >= ts - 43200 THEN quotes.price END AS price
FROM (
    SELECT tx_index, ts, tx_type, asset_id, coalesce(amount, 0) + coalesce(close_amount, 0) AS units
    FROM ledger_txns WHERE tx_type IN ('pay', 'axfer')
) transfers
ASOF LEFT JOIN ({QUOTES}) quotes
    ON pair = if(asset_id = -1, 'coin', asset_id::VARCHAR) || '-usd' AND quotes.quote_ts <= ts
"""

ASSET_USD_VOLUME = f"""
SELECT asset_id, {UTC_DATE} AS day, count(*) AS transfers, count(price) AS priced,
       coalesce(sum(units) FILTER (price IS NULL), 0) AS unpriced_units,
       sum(units / 1000000 * price) AS usd_volume
FROM ({PRICED_TRANSFERS})
GROUP BY asset_id, day
"""
