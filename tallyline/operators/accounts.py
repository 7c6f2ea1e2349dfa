"""Account metrics: daily activity, weekly retention and lifetime profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    expr,
    first,
    floor,
    lit,
    pmod,
    unix_date,
    zeroifnull,
)

from tallyline.functions.columns import alias_columns, sum_where
from tallyline.functions.times import utc_date, utc_week
from tallyline.operators.payments import moves, explode_parties


def count_daily_active_accounts(txns: DataFrame) -> DataFrame:
    """Return exact daily counts of sending, receiving, active, new and cumulative accounts.

    Pre-aggregating to one row per account and day limits skew from very active accounts.
    """
    unpivot_expr = "stack(3, sender_id, true, receiver_id, false, close_id, false) AS (account_id, sends)"
    account_days = (
        txns.select(utc_date("ts").alias("day"), expr(unpivot_expr))
        .filter("account_id IS NOT NULL")
        .groupBy("account_id", "day")
        .agg(F.max("sends").alias("sent"), F.max(~col("sends")).alias("received"))
        .withColumn("first_day", F.min("day").over(Window.partitionBy("account_id")))
    )
    return (
        account_days.groupBy("day")
        .agg(
            count_if("sent").alias("senders"),
            count_if("received").alias("recipients"),
            count("*").alias("active"),
            count_if(col("day") == col("first_day")).alias("new_accounts"),
        )
        .withColumn("total_accounts", F.sum("new_accounts").over(Window.orderBy("day")))
    )


def retention(txns: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping accounts by the week they were first seen."""
    account_weeks = (
        explode_parties(txns)
        .select("account_id", utc_week("ts").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("account_id")))
    )
    weeks_since = (date_diff("week", "cohort_week") / 7).cast("int")
    cohort_size = first("accounts").over(
        Window.partitionBy("cohort_week").orderBy("weeks_since")
    )
    return (
        account_weeks.groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("accounts"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("accounts") / col("cohort_size"))
    )


def build_account_profiles(txns: DataFrame) -> DataFrame:
    """Aggregate each account's sent and received totals, counterparty count and active days."""
    unpivot_expr = """stack(2,
        sender_id, target_id, true,
        target_id, sender_id, false
    ) AS (account_id, other_id, outgoing)"""
    legs = moves(txns).selectExpr("ts", "value", unpivot_expr)
    is_outgoing = col("outgoing")
    totals = {
        "sent_count": count_if(is_outgoing),
        "received_count": count_if(~is_outgoing),
        "sent": sum_where(is_outgoing, "value"),
        "received": sum_where(~is_outgoing, "value"),
    }
    # Track active days in 64-day bitmaps to shuffle one row per account and bitmap, not per day.
    epoch_day = unix_date(utc_date("ts"))
    day_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(epoch_day, lit(64))
    )
    activity = (
        legs.groupBy("account_id", floor(epoch_day / 64))
        .agg(
            *alias_columns(totals),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            bit_count(bit_or(day_bit)).alias("active_days"),
        )
        .groupBy("account_id")
        .agg(
            *(F.sum(name).alias(name) for name in (*totals, "active_days")),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    counterparty_counts = (
        legs.filter("other_id <> account_id")
        .groupBy("account_id")
        .agg(count_distinct("other_id").alias("partners"))
    )
    counterparties = zeroifnull("partners").alias("counterparties")
    return activity.join(counterparty_counts, "account_id", "left").select(
        "account_id", *totals, counterparties, "first_ts", "last_ts", "active_days"
    )


def with_address(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``address`` (null if unknown) after the id in a DataFrame with one row per account."""
    other_columns = [column for column in df.columns if column != "account_id"]
    return df.join(accounts, "account_id", "left").select(
        "account_id", "address", *other_columns
    )
