"""Check every query that has an exact result against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tallyline.plans import (
    accounts,
    accounts_sql,
    activity,
    activity_sql,
    balances,
    balances_sql,
    databases,
    databases_sql,
    economics,
    economics_sql,
    exchanges,
    exchanges_sql,
    holders,
    holders_sql,
    index,
    index_sql,
    ingest,
    ingest_sql,
    payments,
    payments_sql,
    prices,
    prices_sql,
    quality,
    quality_sql,
    valuation,
    valuation_sql,
    watchlist,
    watchlist_sql,
)
from tests.support.compare import assert_results_equal, run_sql, without_broadcasts

SQL_BY_QUERY = {
    index.hourly_index_run: index_sql.INDEX_SUMMARY,
    index.incremental_refresh: index_sql.ECONOMICS_ACROSS_RESTART,
    index.balance_upsert: index_sql.MERGED_BALANCES,
    index.metrics_insert_if_absent: index_sql.FIRST_WRITTEN_METRICS,
    index.late_row_restatement: index_sql.RESTATED_ASSET_METRICS,
    index.index_restatement: index_sql.RESTATED_HOURS,
    databases.source_database_sync: databases_sql.COPIED_ROWS,
    databases.database_publish: databases_sql.PUBLISHED_ROWS,
    economics.hourly_economics: economics_sql.HOURLY_ECONOMICS,
    economics.hourly_supply: economics_sql.HOURLY_SUPPLY,
    economics.hourly_balance_metrics: economics_sql.HOURLY_BALANCE_METRICS,
    activity.hourly_tx_count: activity_sql.HOURLY_TX_COUNT,
    activity.hourly_asset_metrics: activity_sql.HOURLY_ASSET_METRICS,
    activity.hourly_transaction_metrics: activity_sql.HOURLY_TRANSACTION_METRICS,
    activity.trailing_volume: activity_sql.TRAILING_VOLUME,
    activity.asset_metrics_rollup: activity_sql.ASSET_METRICS_ROLLUP,
    activity.asset_leaderboard: activity_sql.ASSET_LEADERBOARD,
    payments.resolved_payments: payments_sql.RESOLVED_PAYMENTS,
    payments.payment_legs: payments_sql.PAYMENT_LEGS,
    payments.native_transfers: payments_sql.NATIVE_TRANSFERS,
    payments.large_payments: payments_sql.LARGE_PAYMENTS,
    balances.latest_balances: balances_sql.LATEST_BALANCES,
    balances.current_balances: balances_sql.CURRENT_BALANCES,
    balances.balance_history: balances_sql.BALANCE_HISTORY,
    balances.valued_balance_history: balances_sql.VALUED_BALANCE_HISTORY,
    balances.system_balances_asof: balances_sql.SYSTEM_BALANCES,
    balances.excluded_balances: balances_sql.EXCLUDED_BALANCES,
    balances.month_end_balances: balances_sql.MONTH_END_BALANCES,
    ingest.candle_ingest: ingest_sql.CANDLES,
    ingest.candle_ingest_resume: ingest_sql.CANDLE_CHANGES_ON_RESUME,
    ingest.account_snapshot_ingest: ingest_sql.ACCOUNT_STATES,
    ingest.ledger_archive: ingest_sql.ARCHIVE_DAILY_TOTALS,
    prices.hourly_price: prices_sql.HOURLY_PRICE,
    prices.daily_candles: prices_sql.DAILY_CANDLES,
    prices.price_feed_gaps: prices_sql.PRICE_FEED_GAPS,
    prices.asset_usd_volume: prices_sql.ASSET_USD_VOLUME,
    valuation.value_at_last_move: valuation_sql.VALUE_AT_LAST_MOVE,
    valuation.snapshot_mvrv: valuation_sql.SNAPSHOT_MVRV,
    valuation.cohort_mvrv: valuation_sql.COHORT_MVRV,
    valuation.daily_cohort_mvrv: valuation_sql.DAILY_COHORT_MVRV,
    valuation.supply_in_profit: valuation_sql.SUPPLY_IN_PROFIT,
    valuation.daily_realized_profit: valuation_sql.DAILY_REALIZED_PROFIT,
    valuation.cost_basis_distribution: valuation_sql.COST_BASIS_DISTRIBUTION,
    holders.daily_rich_list: holders_sql.DAILY_RICH_LIST,
    holders.holder_concentration: holders_sql.HOLDER_CONCENTRATION,
    holders.tier_transitions: holders_sql.TIER_TRANSITIONS,
    holders.holding_age_bands: holders_sql.HOLDING_AGE_BANDS,
    accounts.daily_active_accounts: accounts_sql.DAILY_ACTIVE_ACCOUNTS,
    accounts.account_retention: accounts_sql.ACCOUNT_RETENTION,
    accounts.account_profiles: accounts_sql.ACCOUNT_PROFILES,
    accounts.close_chain_destinations: accounts_sql.CLOSE_CHAIN_DESTINATIONS,
    accounts.account_clusters: accounts_sql.ACCOUNT_CLUSTERS,
    accounts.owner_adjusted_volume: accounts_sql.VOLUME_BY_OWNERSHIP,
    accounts.account_rank: accounts_sql.ACCOUNT_RANK,
    exchanges.exchange_deposits: exchanges_sql.EXCHANGE_DEPOSITS,
    exchanges.exchange_net_flows: exchanges_sql.EXCHANGE_NET_FLOWS,
    exchanges.exchange_reserves: exchanges_sql.EXCHANGE_RESERVES,
    watchlist.watchlist_expansion: watchlist_sql.WATCHLIST_EXPANSION,
    watchlist.watchlist_refresh: watchlist_sql.DESCRIBED_WATCHLIST,
    watchlist.watchlist_outflows: watchlist_sql.WATCHLIST_OUTFLOWS,
    watchlist.watchlist_payment_reach: watchlist_sql.WATCHLIST_PAYMENT_REACH,
    watchlist.tracked_tradeable_supply: watchlist_sql.TRACKED_TRADEABLE_SUPPLY,
    quality.high_water_marks: quality_sql.HIGH_WATER_MARKS,
    quality.completed_hours: quality_sql.HOUR_COMPLETENESS,
    quality.normalize_times: quality_sql.TIME_FORMATS,
    quality.table_conformance: quality_sql.TABLE_CONFORMANCE,
    quality.ledger_audit: quality_sql.TRANSACTION_FAULTS,
    quality.balance_continuity_audit: quality_sql.BALANCE_GAPS,
    quality.snapshot_reconciliation: quality_sql.SNAPSHOT_RECONCILIATION,
}


@pytest.fixture(scope="module", params=["odd", "small", "empty"])
def ledger(request):
    return request.param, request.getfixturevalue(f"{request.param}_ledger")


@pytest.fixture(scope="module")
def results(request, spark, ledger):
    """Yield a future per selected query. Queries run concurrently, as each leaves most cores idle.

    Broadcast joins are disabled for the "odd" ledger to exercise the joins used on large ledgers.
    """
    ledger_name, data_dir = ledger
    selected_queries = {
        item.callspec.params["query"]: None
        for item in request.session.items
        if item.module is request.module
    }
    with without_broadcasts(spark) if ledger_name == "odd" else nullcontext():
        pool = ThreadPoolExecutor(4)
        yield {
            query: pool.submit(_run, query, spark, data_dir)
            for query in selected_queries
        }
        pool.shutdown(cancel_futures=True)


def _run(query, spark, data_dir):
    return query(spark, data_dir).toArrow()


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(ledger, results, query):
    ledger_name, data_dir = ledger
    expected = run_sql(data_dir, SQL_BY_QUERY[query])
    assert expected.num_rows or ledger_name != "odd"
    assert_results_equal(results[query].result(), expected)
