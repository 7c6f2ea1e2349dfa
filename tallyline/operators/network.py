"""Account graph analytics: close chains, ownership clustering and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tallyline.functions.money import UNIT_SUM_TYPE
from tallyline.functions.times import utc_date
from tallyline.operators.exchanges import UNKNOWN_OWNER
from tallyline.operators.graph import (
    connected_components,
    resolve_chain_ends,
    page_rank,
)
from tallyline.operators.payments import filter_closings, moves, payments
from tallyline.operators.skew import skew_aware_join, add_preceding_value
from tallyline.scratch import materialize


def resolve_close_chains(txns: DataFrame) -> DataFrame:
    """Resolve each account closing to the final closing in the chain that forwarded its coins.

    A closing's successor is the next closing sent by its close account. It is found by sorting each
    account's incoming and outgoing closings together, newest first.
    """
    timeline = filter_closings(txns).selectExpr(
        "tx_index",
        "sender_id",
        "close_id",
        "~tx_index AS newest_first",
        "stack(2, sender_id, tx_index, close_id, NULL) AS (account_id, sent_index)",
    )
    edges = (
        add_preceding_value(
            timeline, "next", "sent_index", "newest_first", by=["account_id"]
        )
        .filter("sent_index IS NULL")
        .selectExpr(
            "tx_index AS node",
            "next",
            "struct(tx_index, close_id) AS last",
            "sender_id",
        )
    )
    return resolve_chain_ends(edges).selectExpr(
        "node AS tx_index",
        "sender_id",
        "last.tx_index AS final_index",
        "last.close_id AS final_id",
        "hops",
    )


def cluster_accounts(txns: DataFrame, exchange_wallets: DataFrame) -> DataFrame:
    """Cluster accounts connected by closings, a heuristic for common ownership.

    Closings involving an exchange are excluded to avoid merging all its customers into one cluster.
    """
    members = _find_linked_accounts(txns, exchange_wallets).toDF(
        "account_id", "cluster_id"
    )
    cluster_sizes = materialize(
        members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    )
    with_sizes = skew_aware_join(
        members, cluster_sizes, "cluster_id", spread_by="account_id"
    )
    return with_sizes.select("account_id", "cluster_id", "cluster_size")


def aggregate_volume_by_ownership(
    txns: DataFrame, treasury: DataFrame, exchange_wallets: DataFrame
) -> DataFrame:
    """Aggregate daily move counts and volume by ``kind``.

    ``kind`` is the reason the sender and target share an owner, or ``transfer`` if none applies.
    """
    known_wallets = exchange_wallets.filter(col("owner") != UNKNOWN_OWNER)
    kinds = ("treasury", "exchange", "cluster")
    owners = materialize(
        treasury.selectExpr("account_id", "true AS treasury")
        .unionByName(known_wallets.selectExpr("account_id", "owner AS exchange"), True)
        .unionByName(
            _find_linked_accounts(txns, exchange_wallets).toDF("account_id", "cluster"),
            True,
        )
        .groupBy("account_id")
        .agg(struct(*(F.max(kind).alias(kind) for kind in kinds)))
    )
    enriched = raw_moves = moves(txns)
    for role in ("sender", "target"):
        enriched = skew_aware_join(
            enriched,
            owners.toDF(f"{role}_id", role),
            f"{role}_id",
            "left",
            keys_from=raw_moves,
        )
    reason = when(col("sender_id") == col("target_id"), "self")
    for kind in kinds:
        reason = reason.when(col(f"sender.{kind}") == col(f"target.{kind}"), kind)
    day_total = F.sum("volume").over(Window.partitionBy("day"))
    return (
        enriched.groupBy(
            utc_date("ts").alias("day"), reason.otherwise("transfer").alias("kind")
        )
        .agg(
            count("*").alias("moves"),
            F.sum("value").cast(UNIT_SUM_TYPE).alias("volume"),
        )
        .withColumn("share", col("volume").cast("double") / day_total)
    )


def compute_account_rank(
    txns: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each account's PageRank over the distinct sender-to-receiver payment edges."""
    edges = (
        payments(txns)
        .filter("amount > 0 AND sender_id <> receiver_id")
        .selectExpr("sender_id AS source", "receiver_id AS target")
        .distinct()
    )
    return page_rank(edges, damping, iterations).withColumnRenamed("node", "account_id")


def _find_linked_accounts(txns: DataFrame, exchange_wallets: DataFrame) -> DataFrame:
    edges = filter_closings(txns).selectExpr(
        "tx_index", "sender_id AS a", "close_id AS b"
    )
    for endpoint in ("a", "b"):
        edges = skew_aware_join(
            edges,
            exchange_wallets.selectExpr(f"account_id AS {endpoint}"),
            endpoint,
            "left_anti",
        )
    return connected_components(edges)
