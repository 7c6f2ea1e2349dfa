"""Trains a classifier on the listed exchange wallets to find accounts that behave like them."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    when,
)

from tallyline.functions.money import UNITS_PER_COIN
from tallyline.functions.times import DAY
from tallyline.operators.payments import payments
from tallyline.scratch import materialize_measuring

# Hold out one in this many accounts so the model can be evaluated on unseen data.
HOLDOUT_MODULUS = 4


def build_wallet_features(txns: DataFrame) -> DataFrame:
    """Build log-scaled count, amount and balance ``features`` for each account with payments."""
    unpivot_expr = """stack(3,
        sender_id, coalesce(receiver_id, close_id), true, amount, sender_balance,
        receiver_id, sender_id, false, amount, receiver_balance,
        close_id, sender_id, false, close_amount, close_balance
    ) AS (account_id, other_id, outgoing, value, balance)"""
    counterparty_stats = (
        payments(txns)
        .selectExpr("ts", unpivot_expr)
        .filter("account_id IS NOT NULL")
        .groupBy("account_id", "other_id", "outgoing")
        .agg(
            count("*").alias("payments"),
            (F.sum(col("value").cast("double")) / UNITS_PER_COIN).alias("coins"),
            (F.max(col("balance").cast("double")) / UNITS_PER_COIN).alias(
                "peak_balance"
            ),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    features = [F.max("peak_balance"), (F.max("last_ts") - F.min("first_ts")) / DAY]
    for direction in (col("outgoing"), ~col("outgoing")):
        features.append(count_if(direction))
        features += [
            F.sum(when(direction, col(column))) for column in ("payments", "coins")
        ]
    log_features = array(*(log1p(greatest(feature, lit(0.0))) for feature in features))
    return counterparty_stats.groupBy("account_id").agg(log_features.alias("features"))


def score_wallets(
    txns: DataFrame, accounts: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """Give each known account with payments a ``score`` from 0 to 1; higher is more exchange-like.

    The model is a logistic regression with balanced class weights, since listed wallets are rare.
    If either class is missing from the training set, no model is fitted and every score is 0.5.
    """
    exchange_labels = (
        exchanges.select("address").distinct().withColumn("listed", lit(True))
    )
    examples = (
        build_wallet_features(txns)
        .join(accounts, "account_id")
        .join(exchange_labels, "address", "left")
        .fillna(False, ["listed"])
        .withColumn("held_out", col("account_id") % HOLDOUT_MODULUS == 0)
    )
    is_training = ~col("held_out")
    is_listed = col("listed")
    examples, (positive_count, negative_count) = materialize_measuring(
        examples,
        array(count_if(is_training & is_listed), count_if(is_training & ~is_listed)),
    )
    output_columns = ("account_id", "address", "listed", "held_out")
    if not (positive_count and negative_count):
        return examples.select(*output_columns, lit(0.5).alias("score"))

    training_set = examples.filter(is_training).select(
        array_to_vector("features").alias("features"),
        is_listed.cast("double").alias("label"),
        when(is_listed, negative_count / positive_count).otherwise(1.0).alias("weight"),
    )
    model = LogisticRegression(weightCol="weight", regParam=0.05, tol=1e-4).fit(
        training_set
    )
    log_odds = model.intercept + sum(
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return examples.select(*output_columns, (1 / (1 + exp(-log_odds))).alias("score"))
