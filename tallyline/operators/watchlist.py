"""Treasury fund tracking: watchlist expansion, outflows and alerts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    md5,
    unhex,
    when,
    zeroifnull,
)

from tallyline.functions.money import UNIT_SUM_TYPE, coins, units
from tallyline.functions.times import hour_end
from tallyline.operators.economics import tradeable_supply
from tallyline.operators.graph import find_earliest_arrivals
from tallyline.operators.intervals import sum_active_versions
from tallyline.operators.payments import (
    get_account_lookup,
    filter_by_known_account,
    filter_closings,
    resolve_listed_accounts,
    payments,
    join_addresses,
)
from tallyline.operators.periods import Periods
from tallyline.operators.skew import skew_aware_join, semi_join
from tallyline.scratch import materialize, materialize_measuring
from tallyline.session import run_concurrently
from tallyline.settings import Settings

# Owner label for addresses added to the watchlist by a closing transaction.
TRACKED_OWNER = "tracked"


def build_initial_watchlist(excluded: DataFrame) -> DataFrame:
    """Build the seed watchlist, with the same schema as ``expand_watchlist``."""
    return excluded.selectExpr(
        "address",
        "bigint(NULL) AS listed_index",
        "bigint(NULL) AS listed_ts",
        "string(NULL) AS parent",
        "address AS root",
        "0 AS depth",
    )


def find_additions(
    watchlist: DataFrame, txns: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Find the addresses to add because a sender already on the watchlist closes into them."""
    edges = filter_closings(txns).selectExpr(
        "tx_index", "ts", "sender_id", "close_id AS target_id"
    )
    return _find_reachable_addresses(edges, accounts, watchlist)


def expand_watchlist(
    excluded: DataFrame, txns: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the treasury addresses plus all addresses found by ``find_additions``."""
    seeds = build_initial_watchlist(excluded)
    return seeds.unionByName(find_additions(seeds, txns, accounts))


def enrich_watchlist(
    watchlist: DataFrame,
    excluded: DataFrame,
    latest_balances: DataFrame,
    account_states: DataFrame,
) -> DataFrame:
    """Add account details, using the account service's balance for addresses with no payments."""
    states = account_states.selectExpr(
        "address", "balance AS reported_balance", "status"
    )
    return (
        watchlist.select("address", "depth")
        .join(excluded, "address", "left")
        .join(latest_balances, "address", "left")
        .join(states, "address", "left")
        .select(
            "address",
            when(col("depth") > 0, TRACKED_OWNER)
            .otherwise(col("owner"))
            .alias("owner"),
            "url",
            coalesce(coins("balance"), "reported_balance").alias("balance"),
            zeroifnull("account_id").alias("account_id"),
            "txid",
            "status",
        )
    )


def find_outflows(
    txns: DataFrame, accounts: DataFrame, excluded: DataFrame, threshold_coins: int
) -> DataFrame:
    """Find payments above the threshold from a listed address to an unlisted or unknown one."""
    senders = resolve_listed_accounts(
        accounts, excluded.select("address", "owner")
    ).selectExpr("account_id AS sender_id", "address AS sender", "owner")
    treasury_payments = skew_aware_join(
        _filter_payments_above(txns, threshold_coins), senders, "sender_id"
    )
    receivers = senders.selectExpr("sender_id AS receiver_id")
    outflows = skew_aware_join(treasury_payments, receivers, "receiver_id", "left_anti")
    return join_addresses(
        outflows, get_account_lookup(outflows, accounts), ("receiver",)
    ).select(
        "tx_index",
        "ts",
        "txid",
        "sender",
        "receiver",
        coins("amount").alias("amount"),
        "owner",
    )


def build_alerts(
    txns: DataFrame, accounts: DataFrame, watchlist: DataFrame, threshold_coins: int
) -> DataFrame:
    """Build the ``listed`` and ``outflow`` alerts for a batch of transactions.

    ``watchlist`` must already include the batch's additions (see ``find_additions``). Each payment
    is evaluated against the watchlist as of just before that payment.
    """

    def was_listed(role: str) -> Column:
        entry = col(f"{role}_entry")
        return entry.isNotNull() & coalesce(
            entry.listed_index < col("tx_index"), lit(True)
        )

    large_payments = join_addresses(
        _filter_payments_above(txns, threshold_coins), accounts, ("sender", "receiver")
    )
    for role in ("sender", "receiver"):
        entries = watchlist.selectExpr(
            f"address AS {role}", f"struct(listed_index) AS {role}_entry"
        )
        large_payments = skew_aware_join(large_payments, entries, role, "left")
    outflows = large_payments.filter(was_listed("sender") & ~was_listed("receiver"))
    additions = filter_closings(txns).join(
        watchlist.withColumnRenamed("listed_index", "tx_index"), "tx_index"
    )
    return _format_alerts(
        outflows, "outflow", "sender", "receiver", "amount"
    ).unionByName(
        _format_alerts(additions, "listed", "parent", "address", "close_amount")
    )


def compute_payment_reach(
    txns: DataFrame, accounts: DataFrame, excluded: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """Find every address that treasury coins could have reached, by its earliest-arrival path.

    Paths end at exchanges, where coins are commingled with those of all other customers.
    """
    exchange_addresses = exchanges.select("address").distinct()
    exchange_senders = resolve_listed_accounts(accounts, exchange_addresses).selectExpr(
        "account_id AS sender_id"
    )
    funded_ids = (
        "array(IF(amount > 0, receiver_id, NULL), IF(close_amount > 0, close_id, NULL))"
    )
    edges = (
        skew_aware_join(payments(txns), exchange_senders, "sender_id", "left_anti")
        .selectExpr(
            "tx_index",
            "ts",
            "sender_id",
            f"explode(array_distinct({funded_ids})) target_id",
        )
        .filter("target_id IS NOT NULL")
    )
    seeds = build_initial_watchlist(excluded)
    return (
        seeds.unionByName(_find_reachable_addresses(edges, accounts, seeds))
        .drop("root")
        .toDF("address", "reached_index", "reached_ts", "parent", "hops")
        .join(
            exchange_addresses.withColumn("is_exchange", lit(True)), "address", "left"
        )
        .fillna(False, ["is_exchange"])
    )


def compute_tracked_supply(
    history: DataFrame, watchlist: DataFrame, hours: Periods, settings: Settings
) -> DataFrame:
    """Compute hourly tradeable supply, also excluding each addition from the hour it is listed."""
    members = watchlist.select(
        "address",
        hour_end("listed_ts").alias("listed_from"),
        (col("depth") > 0).alias("is_tracked"),
    )
    balances = history.join(members, "address").select(
        greatest("valid_from", "listed_from").alias("valid_from"),
        "valid_to",
        "is_tracked",
        "balance",
    )
    memberships = members.filter("is_tracked").selectExpr(
        "listed_from AS valid_from", "1 AS listed"
    )
    measures = {
        "tracked_addresses": col("listed"),
        "seed_balance": when(~col("is_tracked"), col("balance")),
        "tracked_balance": when(col("is_tracked"), col("balance")),
    }
    versions = balances.unionByName(memberships, allowMissingColumns=True)
    excluded_balance = (col("seed_balance") + col("tracked_balance")).cast(
        UNIT_SUM_TYPE
    )
    return sum_active_versions(versions, hours, measures).withColumn(
        "tradeable_supply", tradeable_supply(excluded_balance, settings)
    )


def _find_reachable_addresses(
    edges: DataFrame, accounts: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Find new addresses reachable from the watchlist along ``sender_id`` to ``target_id`` edges.

    The traversal runs on account ids, and only the ids it reaches are resolved to addresses.
    """
    seeds = (
        accounts.join(watchlist, "address")
        .groupBy("address", "root", "depth")
        .agg(F.min("account_id").alias("node"))
    )
    edges, seeds, (aliases, alias_count) = run_concurrently(
        edges.sparkSession,
        partial(materialize, filter_by_known_account(edges, accounts, "target_id")),
        partial(materialize, seeds),
        partial(materialize_measuring, _find_account_aliases(accounts), count("*")),
    )
    if alias_count:
        for id_col in ("sender_id", "target_id"):
            joined = skew_aware_join(
                edges, aliases.toDF(id_col, "least_id"), id_col, "left"
            )
            edges = joined.withColumn(id_col, coalesce("least_id", id_col)).drop(
                "least_id"
            )
        edges = materialize(edges.distinct())
    column_mapping = {"sender_id": "source", "target_id": "target"}
    arrivals = find_earliest_arrivals(edges.withColumnsRenamed(column_mapping), seeds)
    address_lookup = semi_join(
        accounts.selectExpr("account_id AS node", "address"), arrivals.select("node")
    )
    return (
        skew_aware_join(
            arrivals, address_lookup.toDF("parent", "parent_address"), "parent"
        )
        .join(address_lookup, "node")
        .select("address", "tx_index", "ts", "parent_address", "root", "depth")
        .toDF("address", "listed_index", "listed_ts", "parent", "root", "depth")
    )


def _find_account_aliases(accounts: DataFrame) -> DataFrame:
    """Map each duplicate account of an address to the canonical (lowest) id for that address."""
    canonical_id = F.min("account_id").over(Window.partitionBy(unhex(md5("address"))))
    return accounts.select("account_id", canonical_id.alias("least_id")).filter(
        "least_id < account_id"
    )


def _format_alerts(
    txns: DataFrame, kind: str, sender_col: str, address_col: str, amount_col: str
) -> DataFrame:
    return txns.select(
        "tx_index",
        lit(kind).alias("kind"),
        "ts",
        col(sender_col).alias("sender"),
        col(address_col).alias("address"),
        coins(amount_col).alias("coins"),
    )


def _filter_payments_above(txns: DataFrame, threshold_coins: int) -> DataFrame:
    return payments(txns).filter(col("amount") > units(threshold_coins))
