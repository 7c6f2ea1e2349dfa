"""Computes an anomaly score for each payment relative to its sender's other payments.

The score sums three log-odds terms: an unusually large amount, a receiver the sender has not paid
before, and a time of day at which the sender rarely pays. Sender statistics are leave-one-out, so a
single large outlier cannot mask itself by inflating its own baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tallyline.functions.money import COIN_SUM_TYPE, coins, total_debit_units
from tallyline.functions.times import DAY
from tallyline.operators.payments import payments
from tallyline.operators.skew import skew_aware_join
from tallyline.scratch import materialize, materialize_measuring

# About one in a thousand normal payments reaches this score.
ANOMALY_THRESHOLD = 7.0

_DAY_PARTS = 4
# Pseudo-count: the pooled variance has the same weight as this many of a sender's own payments.
_PRIOR_PAYMENTS = 4.0
_MIN_VARIANCE = 0.01


def score_payments(txns: DataFrame) -> DataFrame:
    """Return each payment with its sender's ``usual_coins``, its ``score``, and ``is_unusual``.

    ``size_z`` is the z-score of the log amount, and is null for zero-amount payments.
    """
    payment_features = materialize(_extract_payment_features(payments(txns)))
    sender_stats, population_stats = materialize_measuring(
        _aggregate_sender_stats(payment_features), _population_stats()
    )
    expected_log_amount, size_z = _leave_one_out_size_stats(population_stats)

    other_payment_count = col("payments") - 1
    is_new_receiver = col("new_receiver")
    new_receiver_rate = col("receivers") / (other_payment_count + 1)
    day_part_rate = col("by_day_part")[col("day_part")] / (
        other_payment_count + _DAY_PARTS
    )
    score = (
        F.pow(greatest(col("size_z"), lit(0.0)), 2) / 2
        + when(is_new_receiver, -log(new_receiver_rate)).otherwise(0.0)
        + greatest(-log(day_part_rate * _DAY_PARTS), lit(0.0))
    )
    return (
        skew_aware_join(payment_features, sender_stats, "sender_id")
        .withColumn("size_z", size_z)
        .select(
            "tx_index",
            "ts",
            "sender_id",
            "receiver_id",
            "coins",
            exp(expected_log_amount).alias("usual_coins"),
            "size_z",
            "new_receiver",
            score.alias("score"),
        )
        .withColumn("is_unusual", col("score") >= ANOMALY_THRESHOLD)
    )


def _extract_payment_features(payment_txns: DataFrame) -> DataFrame:
    first_payments = (
        payment_txns.groupBy("sender_id", coalesce("receiver_id", "close_id"))
        .agg(F.min("tx_index").alias("tx_index"))
        .select("tx_index", lit(True).alias("is_first"))
    )
    amount_coins = coins(total_debit_units(), COIN_SUM_TYPE)
    return payment_txns.join(first_payments, "tx_index", "left").select(
        "tx_index",
        "ts",
        "sender_id",
        "receiver_id",
        amount_coins.alias("coins"),
        log(amount_coins).alias("size"),
        col("is_first").isNotNull().alias("new_receiver"),
        (pmod("ts", lit(DAY)) * _DAY_PARTS / DAY).cast("int").alias("day_part"),
    )


def _aggregate_sender_stats(payment_features: DataFrame) -> DataFrame:
    day_part_counts = (
        count_if(col("day_part") == day_part) for day_part in range(_DAY_PARTS)
    )
    return payment_features.groupBy("sender_id").agg(
        count("*").alias("payments"),
        count_if("new_receiver").alias("receivers"),
        array(*day_part_counts).alias("by_day_part"),
        count("size").alias("sizes"),
        zeroifnull(F.sum("size")).alias("size_sum"),
        zeroifnull(F.sum(F.pow("size", 2))).alias("square_sum"),
    )


def _population_stats() -> Column:
    """Aggregate sender stats into the mean log amount and between- and within-sender variances."""
    sender_mean = try_divide("size_sum", "sizes")
    within_variance = try_divide(
        F.sum(col("square_sum") - col("size_sum") * sender_mean),
        F.sum(greatest(col("sizes") - 1, lit(0))),
    )
    return struct(
        zeroifnull(avg(sender_mean)).alias("mean"),
        greatest(var_pop(sender_mean), lit(_MIN_VARIANCE)).alias("between"),
        greatest(within_variance, lit(_MIN_VARIANCE)).alias("within"),
    )


def _leave_one_out_size_stats(population_stats: Row) -> tuple[Column, Column]:
    """Return a payment's expected log amount and z-score, based on the sender's other payments.

    Mean and variance are shrunk towards the population prior; a sender with no other payments gets
    the prior alone. The Student's t statistic is converted to a z-score of equal tail probability.
    """
    log_amount = zeroifnull("size")
    other_count = col("sizes") - col("size").isNotNull().cast("int")
    other_sum = col("size_sum") - log_amount
    sum_sq_deviations = (
        col("square_sum")
        - log_amount * log_amount
        - try_divide(other_sum * other_sum, other_count)
    )

    prior_weight = min(population_stats.within / population_stats.between, 1.0)
    expected_log_amount = (other_sum + prior_weight * population_stats.mean) / (
        other_count + prior_weight
    )
    dof = _PRIOR_PAYMENTS + greatest(other_count - 1, lit(0))
    variance = (
        _PRIOR_PAYMENTS * population_stats.within
        + greatest(sum_sq_deviations, lit(0.0))
    ) / dof
    t = (col("size") - expected_log_amount) / sqrt(
        variance * (1 + 1 / (other_count + prior_weight))
    )
    return expected_log_amount, signum(t) * sqrt((dof - 0.5) * log1p(t * t / dof))
