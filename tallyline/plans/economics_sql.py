"""DuckDB SQL equivalents of ``plans.economics``, computed from full hourly snapshots."""

from tallyline.plans.activity_sql import COMPLETED_HOURS, TRAILING_VOLUME, mean_in_coins
from tallyline.plans.balances_sql import BALANCE_HISTORY, VALUED_VERSIONS, valid_at
from tallyline.plans.prices_sql import INDEXED_HOURS


def _ratio_sql(dividend: str, divisor: str) -> str:
    """Build SQL that divides two decimals using integer arithmetic, rounded to three places."""
    numerator, denominator = (
        f"(({expr}) * 1000000)::HUGEINT" for expr in (dividend, divisor)
    )
    return f"round(({numerator} * 10000 // nullif({denominator}, 0))::DECIMAL(34,0) * 0.0001, 3)::DOUBLE"


HOURLY_BALANCE_METRICS = f"""
SELECT hours.ts,
       count(*) FILTER (balance > 1000000000) AS addresses_over_1k,
       count(*) FILTER (balance > 10000000000) AS addresses_over_10k,
       count(*) FILTER (balance > 100000000000) AS addresses_over_100k,
       count(*) FILTER (balance > 1000000000000) AS addresses_over_1m,
       count(*) FILTER (balance > 10000000000000) AS addresses_over_10m,
       count(*) FILTER (balance > 100000000000000) AS addresses_over_100m,
       count(balance) AS addresses_count,
       {mean_in_coins("balance", "balance BETWEEN 1000000 AND 100000000000000")} AS average_balance
FROM ({COMPLETED_HOURS}) hours
LEFT JOIN ({BALANCE_HISTORY}) ON {valid_at("hours.ts")}
GROUP BY hours.ts
"""

HOURLY_SUPPLY = f"""
WITH versions AS (
    SELECT valid_from, valid_to, balance, realized_cap,
           address IN (SELECT address FROM excluded_addresses) AS is_excluded
    FROM ({VALUED_VERSIONS})
), sums AS (
    SELECT hour AS ts,
           coalesce(sum(balance), 0) * 0.000001 AS held,
           coalesce(sum(balance) FILTER (is_excluded), 0) * 0.000001 AS withheld,
           coalesce(sum(realized_cap), 0) * 0.000001 AS realized,
           coalesce(sum(realized_cap) FILTER (is_excluded), 0) * 0.000001 AS realized_withheld
    FROM ({INDEXED_HOURS}) LEFT JOIN versions ON {valid_at("hour")}
    GROUP BY hour
)
SELECT ts, held::DECIMAL(30,6) AS circulating_supply,
       (10000000000 - round(withheld, 2))::DECIMAL(24,2) AS tradeable_supply,
       round(round(realized, 2) - realized_withheld, 2)::DECIMAL(24,2) AS realized_cap
FROM sums
"""

HOURLY_ECONOMICS = f"""
WITH caps AS (
    SELECT *, round(tradeable_supply * quote, 2)::DECIMAL(24,2) AS market_cap,
           window_volume * 0.000001 AS coins
    FROM ({HOURLY_SUPPLY}) JOIN ({TRAILING_VOLUME}) USING (ts) JOIN ({INDEXED_HOURS}) ON hour = ts
)
SELECT ts, tradeable_supply, realized_cap, market_cap,
       CASE WHEN realized_cap > 0 THEN {_ratio_sql("market_cap", "realized_cap")} END AS mvrv_ratio,
       CASE WHEN count(*) OVER earlier >= 3
             AND min(market_cap) OVER earlier < max(market_cap) OVER earlier
            THEN round((market_cap - realized_cap) / stddev_samp(market_cap) OVER earlier, 3)
       END AS mvrv_zscore,
       {_ratio_sql("realized_cap", "tradeable_supply")} AS realized_price,
       {_ratio_sql("coins", "tradeable_supply")} AS token_velocity,
       CASE WHEN coins > 0 THEN {_ratio_sql("market_cap", "coins")} ELSE 0 END AS nvt,
       round(quote, 4)::DECIMAL(8,4) AS price
FROM caps
WINDOW earlier AS (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
