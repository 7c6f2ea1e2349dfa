"""DuckDB SQL equivalents of the queries in ``plans.valuation``."""

from tallyline.plans.activity_sql import COMPLETED_DAYS, UTC_DATE
from tallyline.plans.balances_sql import (
    CURRENT_BALANCES,
    LATEST_BALANCES,
    VALUED_VERSIONS,
    valid_at,
)
from tallyline.plans.holders_sql import IS_HOLDER
from tallyline.plans.payments_sql import LEG_ORDER_DESC, PAYMENT_LEGS, select_as_coins
from tallyline.plans.prices_sql import INDEXED_HOURS, VALID_DAILY_PRICES

VALUE_AT_LAST_MOVE = f"""
SELECT address, ts, day, {select_as_coins("balance")}, price, balance * price / 1000000 AS realized_value
FROM ({LATEST_BALANCES}) JOIN ({VALID_DAILY_PRICES}) ON day = {UTC_DATE}
"""

SNAPSHOT_MVRV = f"""
SELECT addresses, supply, price, supply::DOUBLE * price AS market_cap, realized_cap,
       round(market_cap / nullif(realized_cap, 0), 6) AS mvrv
FROM (
    SELECT count(*) AS addresses, sum(balance)::DECIMAL(30,6) AS supply,
           arg_max(price, ts) AS price, sum(realized_value) AS realized_cap
    FROM ({VALUE_AT_LAST_MOVE})
)
"""


def _cohorts_sql(report_times_sql: str) -> str:
    """Build SQL that recomputes the four cohorts for each ``until`` in ``report_times_sql``."""
    return f"""
    WITH cohorts AS (
        SELECT *, until - horizon_days * 86400 AS split FROM (
            SELECT until, unnest([30, 30, 60, 60]) AS horizon_days,
                   unnest(['old', 'young', 'old', 'young']) AS side
            FROM ({report_times_sql})
        )
    ), legs AS (
        SELECT ts, balance, dense_rank() OVER (ORDER BY address) AS holder,
               row_number() OVER (ORDER BY {LEG_ORDER_DESC}) AS recency
        FROM ({PAYMENT_LEGS})
    ), members AS (
        SELECT until, horizon_days, side, min(recency) AS recency
        FROM cohorts JOIN legs
          ON ts > if(side = 'old', -9223372036854775807, split)
         AND ts <= if(side = 'old', split, until)
        GROUP BY until, horizon_days, side, holder
    ), priced AS (
        SELECT * FROM members JOIN legs USING (recency)
        JOIN ({VALID_DAILY_PRICES}) ON day = {UTC_DATE}
    )
    SELECT until, horizon_days, side, count(recency) AS addresses,
           coalesce(sum(balance), 0) AS balance,
           round(sum(balance) * arg_max(price, day) / nullif(sum(balance * price), 0), 6) AS mvrv
    FROM cohorts LEFT JOIN priced USING (until, horizon_days, side)
    GROUP BY until, horizon_days, side
    """


COHORT_MVRV = f"SELECT * EXCLUDE (until) FROM ({_cohorts_sql('SELECT 1576368000::BIGINT AS until')})"

DAILY_COHORT_MVRV = f"""
SELECT make_timestamp(until * 1000000)::DATE AS until_day, horizon_days, side, addresses, balance,
       CASE WHEN until_day > if(horizon_days = 30, DATE '2019-09-29', DATE '2019-11-28')
            THEN mvrv END AS mvrv
FROM ({_cohorts_sql(f"SELECT midnight AS until FROM ({COMPLETED_DAYS})")})
"""

SUPPLY_IN_PROFIT = f"""
WITH days AS (
    SELECT day, midnight, round(quote, 4)::DECIMAL(8,4) AS price
    FROM ({COMPLETED_DAYS}) JOIN ({INDEXED_HOURS}) ON hour = midnight
), held AS (
    SELECT valid_from, valid_to, balance AS units, price AS cost
    FROM ({VALUED_VERSIONS}) WHERE {IS_HOLDER}
)
SELECT day, price, count(units) AS holders,
       count(*) FILTER (cost < price) AS holders_in_profit,
       count(*) FILTER (cost > price) AS holders_in_loss,
       coalesce(sum(units), 0) AS balance,
       coalesce(sum(units) FILTER (cost < price), 0) AS balance_in_profit,
       coalesce(sum(units) FILTER (cost > price), 0) AS balance_in_loss,
       balance_in_profit / sum(units) AS profit_share
FROM days LEFT JOIN held ON {valid_at("midnight")}
GROUP BY day, price
"""

DAILY_REALIZED_PROFIT = f"""
WITH spends AS (
    SELECT valid_from - 1 AS ts, price, lag(price) OVER timeline AS cost,
           (lag(balance) OVER timeline - balance) * 0.000001 AS coins,
           (valid_from - lag(valid_from) OVER timeline) / 86400 AS days_held
    FROM ({VALUED_VERSIONS}) ANTI JOIN excluded_addresses USING (address)
    WINDOW timeline AS (PARTITION BY address ORDER BY valid_from)
    QUALIFY coins > 0
)
SELECT {UTC_DATE} AS day, count(*) AS spends, sum(coins)::DECIMAL(30,6) AS coins_spent,
       sum(coins::DOUBLE * greatest(price - cost, 0)) AS profit,
       sum(coins::DOUBLE * greatest(cost - price, 0)) AS loss,
       sum(coins * days_held) AS coin_days,
       sum(coins::DOUBLE * price) / nullif(sum(coins::DOUBLE * cost), 0) AS profit_ratio
FROM spends
GROUP BY day
"""

COST_BASIS_DISTRIBUTION = f"""
SELECT *, sum(balance) OVER (ORDER BY price_from) / sum(balance) OVER () AS cumulative_share
FROM (
    SELECT (floor(price * 100) * 0.01)::DECIMAL(8,2) AS price_from, count(*) AS addresses,
           sum(balance) AS balance, sum(realized_cap) AS realized_cap
    FROM ({CURRENT_BALANCES}) WHERE {IS_HOLDER}
    GROUP BY price_from
)
"""
