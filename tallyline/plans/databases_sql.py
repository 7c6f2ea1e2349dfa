"""DuckDB SQL equivalents of ``plans.databases``."""

from tallyline.plans.activity_sql import (
    HOURLY_ASSET_METRICS,
    HOURLY_TRANSACTION_METRICS,
    HOURLY_TX_COUNT,
)
from tallyline.plans.balances_sql import CURRENT_BALANCES
from tallyline.plans.economics_sql import HOURLY_BALANCE_METRICS, HOURLY_SUPPLY
from tallyline.plans.index_sql import (
    FIRST_RUN,
    LOADED_BEFORE_RESTART,
    INCLUDED_ACROSS_RESTART,
    with_transaction_filter,
)
from tallyline.plans.prices_sql import INDEXED_HOURS

COPIED_ROWS = f"""
WITH early AS (SELECT * FROM ledger_txns WHERE {LOADED_BEFORE_RESTART}), keys AS (
    SELECT 'ledger_txns' AS table_name, tx_index AS key, if({LOADED_BEFORE_RESTART}, 1, 2) AS added_in
    FROM ledger_txns
    UNION ALL SELECT 'ledger_blocks', block_no, if(ts < 1568764800, 1, 2) FROM ledger_blocks
    UNION ALL SELECT 'ledger_accounts', account_id, if(
        account_id IN (SELECT unnest([sender_id, receiver_id, close_id]) FROM early), 1, 2
    ) FROM ledger_accounts
), marked AS (
    SELECT *, added_in = 2 AND key < max(key) FILTER (added_in = 1) OVER (PARTITION BY table_name)
              AS is_backfill
    FROM keys
)
SELECT run_no, table_name, count(key) FILTER (added_in = run_no) AS added,
       count(key) FILTER (added_in = run_no AND is_backfill) AS backfilled,
       count(key) FILTER (added_in <= run_no) AS row_count,
       coalesce(max(key) FILTER (added_in <= run_no), 0) AS last_key
FROM (
    SELECT unnest([1, 2, 3]) AS run_no, table_name
    FROM unnest(['ledger_txns', 'ledger_accounts', 'ledger_blocks']) names(table_name)
)
LEFT JOIN marked USING (table_name)
GROUP BY run_no, table_name
"""


def _published_rows_sql(
    name: str, query: str, key: str, sum_col: str, hourly: bool = True
) -> str:
    """Build SQL for a table's three report rows by comparing its state after runs 1 and 2."""
    if hourly:
        query = f"FROM ({query}) WHERE ts IN (SELECT hour FROM ({INDEXED_HOURS}))"
    first_run_sql, second_run_sql = (
        f"SELECT {key}, state, {sum_col} AS control FROM ({with_transaction_filter(query, condition)}) state"
        for condition in (LOADED_BEFORE_RESTART, INCLUDED_ACROSS_RESTART)
    )
    return f"""
    SELECT unnest([1, 2, 3]) AS run_no, '{name}' AS table_name,
           unnest([before, after - before, 0]) AS inserted, unnest([0, changed, 0]) AS updated,
           unnest([before, after, after]) AS row_count,
           unnest([total_before, total_after, total_after])::DECIMAL(38,2) AS total
    FROM (
        SELECT count(old.state) AS before, count(*) AS after,
               count(old.state) FILTER (old.state IS DISTINCT FROM new.state) AS changed,
               coalesce(sum(old.control), 0) AS total_before,
               coalesce(sum(new.control), 0) AS total_after
        FROM ({second_run_sql}) new LEFT JOIN ({first_run_sql}) old USING ({key})
    )"""


PUBLISHED_ROWS = f"""
WITH {FIRST_RUN}
{_published_rows_sql("balances", CURRENT_BALANCES, "address", "balance", hourly=False)}
UNION ALL {_published_rows_sql("balance_metrics", HOURLY_BALANCE_METRICS, "ts", "addresses_count")}
UNION ALL {_published_rows_sql("misc_metrics", HOURLY_TX_COUNT, "ts", "tph")}
UNION ALL {_published_rows_sql("asset_metrics", HOURLY_ASSET_METRICS, "asset_id, ts", "count")}
UNION ALL {_published_rows_sql("transaction_metrics", HOURLY_TRANSACTION_METRICS, "ts", "count_native")}
UNION ALL {_published_rows_sql("economics", HOURLY_SUPPLY, "ts", "realized_cap")}
"""
