"""Trace the share of each balance that originated in the treasury, using pro-rata attribution.

Outgoing coins carry the sender's current treasury share, and update the receiver's share in
proportion to their weight in its new balance.

That rule is sequential, so the ledger is range-partitioned into slices of consecutive payments,
which are scanned in parallel from the current estimates of their opening shares. Closing shares
are then propagated across each account's slices, and the scan repeats from the first slice whose
opening shares changed. Each iteration traces coins at least one payment further and makes one more
slice exact. Receipts are batched and partitioned once; iterations shuffle only the account shares.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    log1p,
    max_by,
    spark_partition_id,
    when,
    zeroifnull,
)

from tallyline.functions.money import coins
from tallyline.operators.balances import latest_balances
from tallyline.operators.mixing import WAVES_SCHEMA, arrange_in_waves, closing_shares
from tallyline.operators.payments import (
    build_account_legs,
    resolve_listed_accounts,
    payments,
    split_legs,
)
from tallyline.operators.skew import skew_aware_join, add_preceding_value
from tallyline.scratch import IterationState, materialize, materialize_measuring
from tallyline.workers import ship_package

# Each slice must fit in a single task's memory.
MAX_SLICE_ROWS = 1_000_000
MIN_SLICES = 4

# Dilution is the log of the factor by which a share shrinks. At _MAX_DILUTION the remaining share
# is negligible; exp(_DILUTION_SPAN) still fits in a double.
_MAX_DILUTION = 50.0
_DILUTION_SPAN = 400.0

_SHARE_DECIMAL_PLACES = 9
_MAX_ERROR = 1e-13


def compute_treasury_shares(
    txns: DataFrame,
    accounts: DataFrame,
    genesis: DataFrame,
    excluded: DataFrame,
    num_slices: int | None = None,
) -> DataFrame:
    """Compute each address's latest coin balance and the share and amount traced to the treasury.

    Treasury addresses always have a share of 1. ``num_slices``, derived from the receipt count by
    default, controls partitioning and does not affect the result.
    """
    treasury = resolve_listed_accounts(accounts, excluded.select("address")).select(
        "account_id"
    )
    opening_balances = resolve_listed_accounts(
        accounts, genesis.selectExpr("address", "balance AS opening")
    )
    receipts = skew_aware_join(
        _build_receipts(txns, opening_balances.drop("address")),
        treasury,
        "account_id",
        "left_anti",
    )
    shares = _compute_final_shares(receipts, treasury, num_slices)

    is_treasury = col("listed").isNotNull()
    share = when(is_treasury, 1.0).otherwise(
        F.round(zeroifnull("share"), _SHARE_DECIMAL_PLACES)
    )
    return (
        latest_balances(build_account_legs(txns, accounts), accounts)
        .join(shares, "account_id", "left")
        .join(genesis.selectExpr("address", "balance AS opening"), "address", "full")
        .join(excluded.selectExpr("address", "true AS listed"), "address", "left")
        .select(
            "address",
            is_treasury.alias("is_treasury"),
            coins(coalesce("balance", "opening")).alias("balance"),
            share.alias("treasury_share"),
        )
        .withColumn("treasury_coins", col("balance") * col("treasury_share"))
    )


def _build_receipts(txns: DataFrame, opening_balances: DataFrame) -> DataFrame:
    """Return each transfer received from another account, with its ``weight`` in the new balance.

    A missing balance is imputed as the last recorded balance plus the amount received.
    """
    legs = split_legs(payments(txns), keep_null_balances=True).selectExpr(
        "account_id",
        "sender_id",
        "tx_index",
        "step",
        "double(CASE step WHEN 1 THEN amount WHEN 2 THEN close_amount END) AS value",
        "double(balance) AS balance",
        "IF(settles, double(balance), NULL) AS settled",
    )
    is_receipt = expr("value > 0 AND account_id <> sender_id")
    is_missing_balance = is_receipt & col("balance").isNull()
    accounts_to_impute = legs.where(is_missing_balance).select("account_id").distinct()
    accounts_to_impute = materialize(
        accounts_to_impute.join(opening_balances, "account_id", "left")
    )
    affected_legs = materialize(skew_aware_join(legs, accounts_to_impute, "account_id"))
    imputed = (
        add_preceding_value(
            affected_legs, "held", "settled", "tx_index", by=["account_id"]
        )
        .where(is_missing_balance)
        .withColumn("balance", coalesce("held", "opening", lit(0)) + col("value"))
        .select(legs.columns)
    )
    weight = col("value") / greatest("balance", "value")
    return (
        legs.where(is_receipt & ~is_missing_balance)
        .unionByName(imputed)
        .select("account_id", "sender_id", "tx_index", "step", weight.alias("weight"))
    )


def _compute_final_shares(
    receipts: DataFrame, treasury: DataFrame, num_slices: int | None
) -> DataFrame:
    """Iterate to convergence and return the final ``share`` of every sender and receiver."""
    ship_package(receipts.sparkSession)
    receipts, receipt_count = materialize_measuring(receipts, count("*"))
    num_slices = num_slices or max(
        MIN_SLICES, math.ceil(receipt_count / MAX_SLICE_ROWS)
    )
    sliced_receipts = materialize(
        receipts.repartitionByRange(num_slices, "tx_index").withColumn(
            "slice", spark_partition_id()
        )
    )

    def partition_by_slice(df: DataFrame) -> DataFrame:
        return df.repartitionById(num_slices, "slice")

    waves = materialize(
        partition_by_slice(sliced_receipts)
        .groupBy("slice")
        .applyInPandas(arrange_in_waves, WAVES_SCHEMA)
    )
    waves = partition_by_slice(waves).persist()
    loop = IterationState()
    state = materialize(_init_account_slices(sliced_receipts, treasury))
    first_pending = 0
    convergence_metrics = array(
        F.max("change"), F.min(when(col("change") > 0, col("slice")))
    )
    try:
        while True:
            is_pending = col("slice") >= first_pending
            opening_shares = partition_by_slice(state.where(is_pending)).groupBy(
                "slice"
            )
            cogrouped = waves.where(is_pending).groupBy("slice").cogroup(opening_shares)
            scanned = cogrouped.applyInPandas(closing_shares, state.schema)
            propagated = _propagate_gains(state.where(~is_pending).unionByName(scanned))
            state, (max_change, first_changed) = loop.advance(
                propagated, convergence_metrics
            )
            first_pending = max(first_pending + 1, int(first_changed or num_slices))
            # Shares are weighted averages, so no later iteration can exceed this max_change.
            if (max_change or 0) * (num_slices - first_pending) <= _MAX_ERROR:
                return state.groupBy("account_id").agg(
                    max_by("closing", "slice").alias("share")
                )
    finally:
        waves.unpersist()


def _init_account_slices(sliced_receipts: DataFrame, treasury: DataFrame) -> DataFrame:
    """Build the initial state, with one row per account and slice in which it is active.

    ``kept`` is the fraction of the opening share retained after the slice's receipts, and
    ``dilution`` is the running sum of its negative log over the account's slices.
    """
    unpivot_parties = (
        "stack(2, sender_id, 0D, account_id, weight) AS (account_id, weight)"
    )
    max_dilution = lit(_MAX_DILUTION)
    slice_dilution = least(
        F.sum(coalesce(-log1p(-col("weight")), max_dilution)), max_dilution
    )
    return (
        sliced_receipts.selectExpr("slice", unpivot_parties)
        .groupBy("account_id", "slice")
        .agg(slice_dilution.alias("diluted"))
        .join(treasury.withColumn("listed", lit(1.0)), "account_id", "left")
        .select(
            "account_id",
            "slice",
            col("listed").isNotNull().alias("is_treasury"),
            exp(-col("diluted")).alias("kept"),
            F.sum("diluted").over(_account_slice_window()).alias("dilution"),
            zeroifnull("listed").alias("opening"),
            zeroifnull("listed").alias("closing"),
        )
    )


def _propagate_gains(state: DataFrame) -> DataFrame:
    """Propagate the share gained in each slice to all later slices of the same account."""
    gain = greatest(col("closing") - col("kept") * col("opening"), lit(0.0))
    treasury_override = when(col("is_treasury"), 1.0)
    opening = treasury_override.otherwise(
        lag("closing", default=0.0).over(_account_slice_window())
    )
    # Repartition by account once so that all three windows reuse the same shuffle.
    return (
        state.repartition("account_id")
        .withColumn("closing", treasury_override.otherwise(_diluted_running_sum(gain)))
        .withColumns({"opening": opening, "change": F.abs(opening - col("opening"))})
    )


def _diluted_running_sum(gain: Column) -> Column:
    """Return each account's running sum of ``gain``, decaying each term by subsequent dilution.

    To avoid overflow in the exponentials, the sum resets every ``_DILUTION_SPAN``. It is computed
    on two grids offset by half a span, so one of them always covers all non-negligible terms.
    """
    sums = []
    for offset in (0.0, _DILUTION_SPAN / 2):
        span = floor((col("dilution") + offset) / _DILUTION_SPAN)
        scale = exp(col("dilution") + offset - span * _DILUTION_SPAN)
        sums.append(F.sum(gain * scale).over(_account_slice_window(span)) / scale)
    return least(greatest(*sums), lit(1.0))


def _account_slice_window(*extra_partition_cols: Column) -> WindowSpec:
    return Window.partitionBy("account_id", *extra_partition_cols).orderBy("slice")
