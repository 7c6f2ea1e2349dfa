"""Tests for the physical plan properties that determine performance on large ledgers."""

import re

import pytest

from tallyline import Ledger
from tallyline.jobs import archive
from tallyline.plans import (
    economics,
    exchanges,
    holders,
    payments,
    prices,
    quality,
    valuation,
)
from tests.support.compare import without_broadcasts


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_transaction_scans(plan: str) -> list[str]:
    return [node for node in plan.split("\n\n") if "ledger_txns.parquet" in node]


def test_time_filter_is_pushed_down_and_unused_columns_are_pruned(
    spark, small_ledger, plan_of
):
    ledger = Ledger(spark, small_ledger)
    (scan,) = find_transaction_scans(plan_of(ledger.asset_metrics(ledger.hours)))
    assert f"LessThan(ts,{ledger.hours.until})" in scan
    assert "txid" not in scan and "sender" not in scan


def test_supply_scans_ledger_once_and_partially_aggregates_before_shuffle(
    spark, small_ledger, plan_of
):
    plan = plan_of(economics.hourly_supply(spark, small_ledger))
    (scan,) = find_transaction_scans(plan)
    assert "EqualTo(tx_type,pay)" in scan and "txid" not in scan
    assert re.search(
        r"HashAggregate\n.*\nKeys \[2\]: \[account_id.*\n.*partial_max_by", plan
    )


def test_amount_threshold_is_pushed_down(spark, small_ledger, plan_of):
    (scan,) = find_transaction_scans(
        plan_of(exchanges.exchange_deposits(spark, small_ledger))
    )
    assert "GreaterThan(amount,1000000000000)" in scan


def test_account_join_is_salted_above_broadcast_threshold(spark, small_ledger, plan_of):
    with without_broadcasts(spark):
        plan = plan_of(payments.resolved_payments(spark, small_ledger))
    assert "Broadcast" not in plan
    assert re.search(r"hashpartitioning\(sender_id#\w+, _salt", plan)
    assert sum("IsNull(close_id)" in scan for scan in find_transaction_scans(plan)) == 1


def test_rich_list_applies_partial_limit_before_both_shuffles(
    spark, small_ledger, plan_of
):
    assert (
        plan_of(holders.daily_rich_list(spark, small_ledger)).count("100, Partial") == 2
    )


def test_holders_are_exploded_by_week_only_after_their_last_shuffle(
    spark, small_ledger, plan_of
):
    tree = plan_of(holders.holder_concentration(spark, small_ledger)).split("\n\n")[0]
    operators = re.findall(r"Aggregate|Exchange|Window|Generate", tree)
    assert operators[:6] == [
        "Aggregate",
        "Exchange",
        "Aggregate",
        "Window",
        "Generate",
        "Exchange",
    ]


def test_archive_read_prunes_day_partitions(spark, small_ledger, tmp_path, plan_of):
    ledger = Ledger(spark, small_ledger)
    archive_dir = str(tmp_path / "archive")
    archive.archive_range(ledger.txns, archive_dir, until=ledger.settings.start)
    plan = plan_of(
        archive.read_archive(spark, archive_dir, since=ledger.settings.start - 1)
    )
    assert re.search(r"PartitionFilters: .*day#\d+ >= 2019-06-14", plan)


@pytest.mark.parametrize(
    "query",
    [
        holders.holding_age_bands,
        prices.asset_usd_volume,
        quality.table_conformance,
        valuation.daily_cohort_mvrv,
        valuation.supply_in_profit,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_ledger, plan_of, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python", plan_of(query(spark, small_ledger))
    )
