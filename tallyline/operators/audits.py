"""Data quality checks for transactions and balances that are inconsistent with the ledger."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from tallyline.functions.money import UNIT_SUM_TYPE, coins, total_debit_units, units
from tallyline.operators.balances import latest_balances
from tallyline.operators.lateness import flag_late_rows
from tallyline.operators.payments import (
    ROLES,
    build_account_legs,
    filter_by_known_account,
    resolve_listed_accounts,
    payments,
    split_legs,
)
from tallyline.operators.skew import skew_aware_join, add_preceding_value
from tallyline.scratch import materialize
from tallyline.session import run_concurrently

# Fees and rewards are not recorded, so valid balances may differ by up to this many coins.
TOLERANCE_COINS = 1


def flagged_transactions(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return transactions the hourly index would drop, double-count or miss, with ``reasons``."""
    violations = run_concurrently(
        txns.sparkSession,
        lambda: materialize(_find_unknown_accounts(txns, accounts)),
        lambda: materialize(
            _flag_with_reason(_find_out_of_order_timestamps(txns), "time_reversal")
        ),
        lambda: _flag_with_reason(_find_duplicate_txids(txns), "repeated_txid"),
        lambda: _flag_with_reason(flag_late_rows(txns).filter("is_late"), "late"),
        lambda: _find_incomplete_payments(txns),
    )
    reasons = (
        reduce(DataFrame.unionByName, violations)
        .groupBy("tx_index")
        .agg(sort_array(collect_list("reason")).alias("reasons"))
    )
    return txns.join(materialize(reasons), "tx_index")


def find_balance_gaps(txns: DataFrame) -> DataFrame:
    """Find payments where an account's balance differs from its previous balance plus net flow."""

    def get_role_amount(role: str, amount: Column) -> Column:
        return when(col(f"{role}_id") == col("account_id"), amount).otherwise(0)

    net_flow = (
        get_role_amount("receiver", zeroifnull("amount"))
        + get_role_amount("close", zeroifnull("close_amount"))
        - get_role_amount("sender", total_debit_units())
    )
    entries = (
        split_legs(payments(txns), keep_null_balances=True)
        .filter("settles")
        .select(
            "account_id",
            "tx_index",
            # Wrap in a struct so a null balance propagates to the next row and is not skipped.
            struct("balance").alias("recorded"),
            net_flow.cast(UNIT_SUM_TYPE).alias("flow"),
        )
    )
    return (
        add_preceding_value(
            entries, "previous", "recorded", "tx_index", by=["account_id"]
        )
        .selectExpr(
            "account_id",
            "tx_index",
            "previous.balance AS previous_balance",
            "recorded.balance",
            "flow",
            "recorded.balance - previous.balance - flow AS gap",
        )
        .filter(F.abs("gap") > units(TOLERANCE_COINS))
    )


def reconcile_balances(
    account_states: DataFrame, txns: DataFrame, accounts: DataFrame, genesis: DataFrame
) -> DataFrame:
    """Compare each snapshot balance with the ledger balance as of its fetch time."""
    snapshots = materialize(account_states.select("address", "fetched_at", "balance"))
    snapshot_accounts = resolve_listed_accounts(
        accounts,
        snapshots.select("address", unix_seconds("fetched_at").alias("fetched_ts")),
    )
    legs_as_of_fetch = skew_aware_join(
        build_account_legs(txns, accounts),
        snapshot_accounts.drop("address"),
        "account_id",
    ).filter("ts <= fetched_ts")
    ledger_balances = latest_balances(
        legs_as_of_fetch, snapshot_accounts.drop("fetched_ts")
    )
    match_status = (
        when(col("ledger_balance").isNull(), "unseen")
        .when(F.abs("difference") <= TOLERANCE_COINS, "match")
        .otherwise("differs")
    )
    return (
        snapshots.join(
            ledger_balances.selectExpr("address", "balance AS recorded"),
            "address",
            "left",
        )
        .join(genesis.selectExpr("address", "balance AS opening"), "address", "left")
        .select(
            "address",
            col("balance").alias("snapshot_balance"),
            coins(coalesce("recorded", "opening")).alias("ledger_balance"),
        )
        .withColumn("difference", col("snapshot_balance") - col("ledger_balance"))
        .withColumn("verdict", match_status)
    )


def _flag_with_reason(df: DataFrame, reason: str) -> DataFrame:
    return df.select("tx_index", lit(reason).alias("reason"))


def _find_unknown_accounts(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    stack_args = ", ".join(f"'unknown_{role}', {role}_id" for role in ROLES)
    account_refs = txns.selectExpr(
        "tx_index", f"stack({len(ROLES)}, {stack_args}) AS (reason, account_id)"
    )
    account_refs = account_refs.filter("account_id IS NOT NULL")
    return filter_by_known_account(
        account_refs, accounts, "account_id", known=False
    ).drop("account_id")


def _find_incomplete_payments(txns: DataFrame) -> DataFrame:
    missing_balance_expr = " OR ".join(
        f"{role}_id IS NOT NULL AND {role}_balance IS NULL" for role in ROLES
    )
    reasons = array(
        when(col("receiver_id").isNull(), "missing_receiver"),
        when(expr(missing_balance_expr), "missing_balance"),
    )
    flagged = payments(txns).select("tx_index", explode(reasons).alias("reason"))
    return flagged.filter("reason IS NOT NULL")


def _find_duplicate_txids(txns: DataFrame) -> DataFrame:
    duplicate_txids = materialize(
        txns.groupBy("txid")
        .agg(F.min("tx_index").alias("first_index"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    occurrences = skew_aware_join(
        txns.select("tx_index", "txid"), duplicate_txids, "txid"
    )
    return occurrences.filter("tx_index > first_index")


def _find_out_of_order_timestamps(txns: DataFrame) -> DataFrame:
    with_previous_ts = add_preceding_value(
        txns.select("tx_index", "ts"), "previous_ts", "ts", "tx_index"
    )
    return with_previous_ts.filter("ts < previous_ts")
