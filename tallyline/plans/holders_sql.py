"""DuckDB SQL equivalents of ``plans.holders``, computed from full daily snapshots."""

from tallyline.plans.balances_sql import DAILY_STATES, MONTH_END_BALANCES

IS_HOLDER = "balance > 0 AND address NOT IN (SELECT address FROM excluded_addresses)"

_DAILY_HOLDERS = f"SELECT * FROM ({DAILY_STATES}) WHERE {IS_HOLDER}"

DAILY_RICH_LIST = f"""
SELECT day, row_number() OVER (PARTITION BY day ORDER BY balance DESC, address)::INT AS place,
       address, balance, balance / sum(balance) OVER (PARTITION BY day) AS share
FROM ({_DAILY_HOLDERS})
QUALIFY place <= 100
"""

HOLDER_CONCENTRATION = f"""
WITH ranked AS (
    SELECT midnight, balance AS x, row_number() OVER rising AS i, count(*) OVER week AS n,
           sum(balance) OVER week AS total,
           total - sum(balance) OVER (rising ROWS UNBOUNDED PRECEDING) AS above
    FROM ({_DAILY_HOLDERS})
    WHERE dayname(day) = 'Sunday'
    WINDOW week AS (PARTITION BY midnight), rising AS (week ORDER BY balance, address)
)
SELECT midnight AS ts, n AS holders, total AS balance,
       2 * sum(i * x::HUGEINT) / (n * total::HUGEINT) - (n + 1) / n AS gini,
       max(x) FILTER (i = ceil(n / 2)) AS median_balance,
       sum(x) FILTER (i > n - ceil(n / 100)) / total AS top_percent_share,
       count(*) FILTER (2 * above <= total) AS majority_holders
FROM ranked
GROUP BY midnight, n, total
"""


def _wealth_tier_sql(column: str) -> str:
    return " + ".join(f"({column} > {10**exponent})::INT" for exponent in range(9, 15))


TIER_TRANSITIONS = f"""
WITH states AS (
    SELECT month, address, balance FROM ({MONTH_END_BALANCES})
    UNION ALL SELECT NULL, address, balance FROM genesis_balances
), changes AS (
    SELECT *, lag(balance) OVER (PARTITION BY address ORDER BY month NULLS FIRST) AS opening
    FROM states
)
SELECT month, coalesce({_wealth_tier_sql("opening")}, -1) AS from_tier, {_wealth_tier_sql("balance")} AS to_tier,
       count(*) AS addresses, sum(balance - coalesce(opening, 0)) AS balance_change
FROM changes
WHERE month IS NOT NULL
GROUP BY ALL
"""

HOLDING_AGE_BANDS = f"""
SELECT *, balance / sum(balance) OVER (PARTITION BY day) AS share
FROM (
    SELECT day,
           CASE WHEN age >= 90 THEN 90 WHEN age >= 60 THEN 60 WHEN age >= 30 THEN 30
                WHEN age >= 7 THEN 7 WHEN age >= 1 THEN 1 ELSE 0 END AS band_days,
           count(*) AS addresses, sum(balance) AS balance
    FROM (SELECT *, (midnight - ts) / 86400 AS age FROM ({_DAILY_HOLDERS}))
    GROUP BY day, band_days
)
"""
