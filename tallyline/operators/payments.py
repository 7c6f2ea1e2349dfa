"""Payments at three grains: transactions, legs (one row per party) and moves (one per amount)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit

from tallyline.functions.money import coins, units
from tallyline.operators.skew import fits_broadcast, skew_aware_join, semi_join
from tallyline.scratch import materialize
from tallyline.settings import NATIVE_ASSET_ID

# A payment's parties, in the order in which their balances are recorded.
ROLES = ("sender", "receiver", "close")

_AMOUNT_COLUMNS = ("amount", "close_amount")
_BALANCE_COLUMNS = tuple(f"{role}_balance" for role in ROLES)


def payments(txns: DataFrame) -> DataFrame:
    """Return native coin payment transactions, including zero-amount payments."""
    return txns.filter("tx_type = 'pay'")


def filter_closings(txns: DataFrame) -> DataFrame:
    """Keep payments that transfer the sender's remaining balance to a close account."""
    return payments(txns).filter("close_id IS NOT NULL")


def explode_parties(txns: DataFrame) -> DataFrame:
    """Explode each transaction to one row per non-null role, with that party as ``account_id``."""
    party_id = explode(array(*(f"{role}_id" for role in ROLES)))
    return txns.withColumn("account_id", party_id).filter("account_id IS NOT NULL")


def moves(txns: DataFrame) -> DataFrame:
    """Return one row per positive ``value`` paid to a receiver or close account (``target_id``)."""
    stack_expr = (
        "stack(2, receiver_id, amount, close_id, close_amount) AS (target_id, value)"
    )
    return (
        payments(txns)
        .selectExpr("tx_index", "ts", "sender_id", stack_expr)
        .filter("target_id IS NOT NULL AND value > 0")
    )


def resolve_listed_accounts(accounts: DataFrame, address_list: DataFrame) -> DataFrame:
    """Join accounts to a list with one row per address, keeping the list's columns.

    The result is materialized so that later joins get an accurate size estimate and avoid
    shuffling the ledger.
    """
    return materialize(accounts.join(address_list, "address"))


def join_addresses(
    txns: DataFrame, accounts: DataFrame, roles: Sequence[str] = ROLES
) -> DataFrame:
    """Add an address column per role, dropping rows with an unknown sender.

    Other unknown parties get a null address.
    """
    resolved = txns
    if "close" in roles and len(roles) > 1 and not fits_broadcast(accounts):
        # Few transactions have a close account, so join them separately to avoid shuffling the rest.
        closings = join_addresses(
            txns.filter("close_id IS NOT NULL"), accounts, ["close"]
        )
        resolved = closings.unionByName(
            txns.filter("close_id IS NULL"), allowMissingColumns=True
        )
        roles = [role for role in roles if role != "close"]
    for role in roles:
        address_lookup = accounts.selectExpr(
            f"account_id AS {role}_id", f"address AS {role}"
        )
        join_type = "inner" if role == "sender" else "left"
        resolved = skew_aware_join(
            resolved, address_lookup, f"{role}_id", join_type, keys_from=txns
        )
    return resolved


def filter_by_known_account(
    df: DataFrame, accounts: DataFrame, id_column: str, known: bool = True
) -> DataFrame:
    """Keep rows whose id is in ``accounts``, or the unmatched rows if ``known`` is false.

    When ``accounts`` is too large to broadcast, the set of missing ids is usually still small, so
    the join is inverted to use that set and only distinct ids are shuffled.
    """
    known_ids = accounts.selectExpr(f"account_id AS {id_column}")
    if fits_broadcast(known_ids) or fits_broadcast(df):
        return skew_aware_join(
            df, known_ids, id_column, "left_semi" if known else "left_anti"
        )
    missing_ids = materialize(
        df.select(id_column).distinct().join(known_ids, id_column, "left_anti")
    )
    return skew_aware_join(
        df, missing_ids, id_column, "left_anti" if known else "left_semi"
    )


def resolve_payments(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return payments from known senders, with account ids resolved to addresses."""
    resolved = join_addresses(payments(txns), accounts)
    return resolved.select(
        "tx_index", "ts", "txid", *ROLES, *_AMOUNT_COLUMNS, *_BALANCE_COLUMNS
    )


def split_legs(payment_txns: DataFrame, keep_null_balances: bool = False) -> DataFrame:
    """Unpivot payments to one row per party, with ``step`` (``ROLES`` index), id and ``balance``.

    ``settles`` flags an account's last leg within the payment, which holds its final balance.
    """

    def has_leg_expr(role: str) -> str:
        has_balance = "true" if keep_null_balances else f"{role}_balance IS NOT NULL"
        return f"({role}_id IS NOT NULL AND {has_balance})"

    leg_exprs = []
    for step, role in enumerate(ROLES):
        later_matches = [
            f"{has_leg_expr(later_role)} AND {later_role}_id <=> {role}_id"
            for later_role in ROLES[step + 1 :]
        ]
        is_last_leg = f"NOT ({' OR '.join(later_matches) or 'false'})"
        leg_exprs.append(
            f"{step}, IF({has_leg_expr(role)}, {role}_id, NULL), {role}_balance, {is_last_leg}"
        )
    stack_expr = f"stack({len(ROLES)}, {', '.join(leg_exprs)}) AS (step, account_id, balance, settles)"
    return payment_txns.selectExpr("*", stack_expr).filter("account_id IS NOT NULL")


def build_account_legs(
    txns: DataFrame, accounts: DataFrame, subset: DataFrame | None = None
) -> DataFrame:
    """Build the legs of payments from known senders by account id; addresses are joined later.

    ``subset`` limits the result to some of ``accounts``. It is applied first to avoid shuffling
    the other legs.
    """
    if subset is None:
        return split_legs(
            filter_by_known_account(payments(txns), accounts, "sender_id")
        )
    legs = skew_aware_join(
        split_legs(payments(txns)),
        subset.select("account_id"),
        "account_id",
        "left_semi",
    )
    return filter_by_known_account(legs, accounts, "sender_id")


def build_payment_legs(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build the account statement: one row per payment and known party with a recorded balance."""
    role = array(*map(lit, ROLES))[col("step")].alias("role")
    legs = skew_aware_join(build_account_legs(txns, accounts), accounts, "account_id")
    return legs.select(
        "tx_index", role, "ts", "txid", "account_id", "address", "balance"
    )


def exceeds_threshold(threshold_coins: int) -> Column:
    """Return whether either ``amount`` or ``close_amount`` individually exceeds the threshold."""
    threshold = units(threshold_coins)
    return (col("amount") > threshold) | (col("close_amount") > threshold)


def large_payments(
    txns: DataFrame, threshold_coins: int, after_index: int
) -> DataFrame:
    """Return payments after ``after_index`` that exceed the threshold, with amounts in coins."""
    return (
        payments(txns)
        .filter((col("tx_index") > after_index) & exceeds_threshold(threshold_coins))
        .withColumns({column: coins(column) for column in _AMOUNT_COLUMNS})
    )


def get_native_transfers(
    txns: DataFrame, accounts: DataFrame, after_index: int, until: int
) -> DataFrame:
    """Return native coin transfers of any transaction type, with addresses and values in coins."""
    transfers = txns.filter(
        (col("asset_id") == NATIVE_ASSET_ID)
        & (col("tx_index") > after_index)
        & (col("ts") < until)
        & expr("amount <> 0 OR (amount = 0 AND close_amount > 0)")
    )
    coin_columns = [
        coins(column).alias(column) for column in (*_AMOUNT_COLUMNS, *_BALANCE_COLUMNS)
    ]
    return join_addresses(transfers, accounts).select(
        "tx_index", "ts", "txid", *ROLES, "receiver_id", "close_id", *coin_columns
    )


def get_referenced_accounts(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the accounts referenced by a small transaction batch, without shuffling the rest."""
    referenced_ids = explode_parties(txns).select("account_id")
    if not fits_broadcast(txns):
        referenced_ids = materialize(referenced_ids.distinct())
    return materialize(semi_join(accounts, referenced_ids))


def get_account_lookup(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the cheapest lookup table: all accounts if broadcastable, else the referenced ones."""
    return (
        accounts
        if fits_broadcast(accounts)
        else get_referenced_accounts(txns, accounts)
    )
