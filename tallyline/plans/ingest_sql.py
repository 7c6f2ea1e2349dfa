"""DuckDB SQL equivalents of ``plans.ingest``."""

from tallyline.plans.activity_sql import UTC_DATE


def _json_number_sql(field: str, data_type: str) -> str:
    return f"TRY_CAST(json_extract(element, '$.{field}')::VARCHAR AS {data_type}) AS {field}"


_PARSED_CANDLES = f"""
WITH pages AS (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.history[*]') AS history
    FROM candle_pages WHERE http_status = 200
), elements AS (
    SELECT pair, page_id, fetched_at, unnest(history) AS element,
           generate_subscripts(history, 1) AS position
    FROM pages
)
SELECT pair, TRY_CAST(json_extract(element, '$.timestamp') AS BIGINT) AS ts,
       {_json_number_sql("low", "DECIMAL(12,8)")}, {_json_number_sql("high", "DECIMAL(12,8)")},
       {_json_number_sql("open", "DECIMAL(12,8)")}, {_json_number_sql("close", "DECIMAL(12,8)")},
       {_json_number_sql("volume", "DECIMAL(28,8)")}, page_id, position, fetched_at
FROM elements
WHERE json_type(element, '$.timestamp') IN ('BIGINT', 'UBIGINT') AND ts IS NOT NULL
"""

CANDLES = f"""
SELECT * EXCLUDE (position, fetched_at) FROM ({_PARSED_CANDLES})
QUALIFY row_number() OVER (PARTITION BY pair, ts ORDER BY page_id DESC, position DESC) = 1
"""

CANDLE_CHANGES_ON_RESUME = f"""
SELECT pair, count(*) AS candles, min(ts) AS first_ts, max(ts) AS last_ts,
       coalesce(max(ts) FILTER (early_page IS NOT NULL), 1567296000) AS resumed_from,
       count(*) FILTER (early_page IS NULL) AS inserted,
       count(*) FILTER (early_page <> final_page) AS replaced
FROM (
    SELECT pair, ts, max(page_id) AS final_page,
           max(page_id) FILTER (epoch_us(fetched_at) < 1572566400000000) AS early_page
    FROM ({_PARSED_CANDLES})
    GROUP BY pair, ts
)
GROUP BY pair
"""

ACCOUNT_STATES = """
WITH readable AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS reply
    FROM account_snapshots WHERE http_status = 200
), usable AS (
    SELECT *, json_extract(reply, '$.balance')::VARCHAR AS units FROM readable
    WHERE regexp_full_match(units, '-?[0-9]{1,24}')
)
SELECT address, reply_id, fetched_at,
       CAST(units::DECIMAL(24,0) * 0.000001 AS DECIMAL(24,6)) AS balance,
       json_extract_string(reply, '$.status') AS status
FROM usable
QUALIFY row_number() OVER (PARTITION BY address ORDER BY reply_id DESC) = 1
"""

ARCHIVE_DAILY_TOTALS = f"""
SELECT {UTC_DATE} AS day, count(*) AS tx_count, min(tx_index) AS first_index,
       max(tx_index) AS last_index, count(DISTINCT txid) AS txids,
       sum(coalesce(amount, 0)) AS amount_sum, sum(coalesce(close_amount, 0)) AS close_amount_sum
FROM ledger_txns
GROUP BY day
"""
