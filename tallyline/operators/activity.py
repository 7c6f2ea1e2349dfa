"""Ledger activity metrics: transaction counts and volumes per hour and asset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    desc,
    explode,
    lit,
    min_by,
    row_number,
    struct,
    substring,
    when,
    zeroifnull,
)

from tallyline.functions.columns import alias_columns, sum_where
from tallyline.functions.money import MONEY_TYPE, UNIT_SUM_TYPE, coins, mean_in_coins
from tallyline.functions.times import HOUR, period_end_date, hour_end, utc_date
from tallyline.operators.periods import Periods, fill_missing_periods
from tallyline.operators.skew import skew_aware_join
from tallyline.scratch import materialize
from tallyline.settings import NATIVE_ASSET_ID, Settings

_VOLUME_TYPE = "decimal(36,0)"


def volume_from_sums(sent: Column, swept: Column, settings: Settings) -> Column:
    """Compute a group's volume from its sums of ``amount`` and ``close_amount``."""
    if settings.null_as_zero:
        sent = zeroifnull(sent)
        swept = zeroifnull(swept)
    return (sent + swept).cast(_VOLUME_TYPE)


def volume(settings: Settings, where: Column | None = None) -> Column:
    """Return an aggregate expression for a group's volume, optionally filtered by ``where``."""
    sent, swept = (
        F.sum(col(name) if where is None else when(where, col(name)))
        for name in ("amount", "close_amount")
    )
    return volume_from_sums(sent, swept, settings)


def asset_hours(txns: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate count and volume for each asset and hour that has transactions."""
    return txns.groupBy("asset_id", hour_end("ts").alias("ts")).agg(
        count("*").alias("count"), volume(settings).alias("volume")
    )


def to_partial_aggregates(txns: DataFrame) -> DataFrame:
    """Map each transaction to an additive partial aggregate, with ``ts`` as the end of its hour."""
    return txns.select(
        "asset_id",
        hour_end("ts").alias("ts"),
        (col("tx_type") == "pay").alias("is_payment"),
        lit(1).cast("bigint").alias("count"),
        col("amount").isNotNull().cast("bigint").alias("amounts"),
        "amount",
        "close_amount",
    )


def merge_partial_aggregates(partials: DataFrame, *by: str) -> DataFrame:
    """Group partial aggregates by the ``by`` columns and sum all other columns."""
    return partials.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in partials.drop(*by).columns)
    )


def asset_hours_from_aggregates(partials: DataFrame, settings: Settings) -> DataFrame:
    """Compute ``asset_hours`` from raw or merged ``to_partial_aggregates`` output."""
    return partials.groupBy("asset_id", "ts").agg(
        F.sum("count").alias("count"), volume(settings).alias("volume")
    )


def tx_counts(txns: DataFrame, hours: Periods) -> DataFrame:
    """Return the transaction count, ``tph``, for every hour."""
    counts = txns.filter(hours.contain()).select(
        hour_end("ts").alias("ts"), lit(1).alias("count")
    )
    return tx_counts_from_metrics(counts, hours)


def tx_counts_from_metrics(metrics: DataFrame, hours: Periods) -> DataFrame:
    """Compute ``tx_counts`` from ``asset_hours`` output without rescanning the ledger."""
    totals = metrics.groupBy("ts").agg(F.sum("count").alias("tph"))
    return fill_missing_periods(totals, hours).fillna(0, ["tph"])


def transaction_metrics(
    txns: DataFrame, hours: Periods, settings: Settings
) -> DataFrame:
    """Return one row per hour with throughput, payment, stablecoin and issued-asset metrics."""
    return transaction_metrics_from_aggregates(
        to_partial_aggregates(txns.filter(hours.contain())), hours, settings
    )


def transaction_metrics_from_aggregates(
    partials: DataFrame, hours: Periods, settings: Settings
) -> DataFrame:
    """Compute ``transaction_metrics`` from raw or merged ``to_partial_aggregates`` output."""
    is_payment = col("is_payment")
    payment_totals = (sum_where(is_payment, name) for name in ("amount", "amounts"))
    metrics = {
        "tph": F.sum("count"),
        "count_native": sum_where(is_payment, "count"),
        "volume_native": coins(volume(settings, is_payment), MONEY_TYPE),
        "average_native_amount": mean_in_coins(*payment_totals),
    }
    for suffix, asset_id in (
        ("usdt", settings.usdt_asset_id),
        ("usdc", settings.usdc_asset_id),
    ):
        is_asset = col("asset_id") == asset_id
        metrics[f"count_{suffix}"] = sum_where(is_asset, "count")
        metrics[f"volume_{suffix}"] = coins(volume(settings, is_asset), MONEY_TYPE)
    metrics["count_issued"] = sum_where(col("asset_id") != NATIVE_ASSET_ID, "count")

    hourly_metrics = partials.groupBy("ts").agg(*alias_columns(metrics))
    count_columns = ["tph", *(name for name in metrics if name.startswith("count_"))]
    tps = (col("tph").cast(MONEY_TYPE) / HOUR).cast(MONEY_TYPE)
    return (
        fill_missing_periods(hourly_metrics, hours)
        .fillna(0, count_columns)
        .select("ts", tps.alias("tps"), *metrics)
    )


def trailing_volume(metrics: DataFrame, hours: Periods, lookback: int) -> DataFrame:
    """Return hourly native volume and its rolling sum over hours ``ts - lookback`` to ``ts``.

    Rows of ``metrics`` from before ``hours`` count towards the first windows.
    """
    native_metrics = metrics.filter(
        (col("asset_id") == NATIVE_ASSET_ID)
        & col("ts").between(hours.first_end - lookback, hours.until)
    )
    window = Window.orderBy("ts").rangeBetween(-lookback, 0)
    return (
        native_metrics.select("ts", "volume")
        .unionByName(hours.ends(metrics.sparkSession), allowMissingColumns=True)
        .groupBy("ts")
        .agg(zeroifnull(F.sum("volume")).cast(_VOLUME_TYPE).alias("hour_volume"))
        .withColumn("window_volume", F.sum("hour_volume").over(window))
        .filter(col("ts") > hours.since)
    )


def trailing_activity(metrics: DataFrame, lookback: int, **extra: Column) -> DataFrame:
    """Compute rolling count, volume and ``extra`` aggregates over ``lookback`` per asset hour."""
    window = Window.partitionBy("asset_id").orderBy("ts").rangeBetween(-lookback, 0)
    aggregations = {
        "window_count": F.sum("count"),
        "window_volume": F.sum(zeroifnull("volume")),
        **extra,
    }
    return metrics.select(
        "asset_id",
        "ts",
        *(expr.over(window).alias(name) for name, expr in aggregations.items()),
    )


def rollup_asset_metrics(metrics: DataFrame) -> DataFrame:
    """Roll up hourly asset metrics by day, month and all time, based on each hour's start time."""
    day = period_end_date("ts").cast("string")
    peak_sort_key = struct((-col("count")).alias("rank"), "ts")
    grain = (
        when(col("day").isNotNull(), "day")
        .when(col("month").isNotNull(), "month")
        .otherwise("all")
    )
    aggregations = {
        "tx_count": F.sum("count"),
        "volume": F.sum("volume").cast(UNIT_SUM_TYPE),
        "active_hours": count("*"),
        "null_volume_hours": count_if(col("volume").isNull()),
        "peak_ts": min_by("ts", peak_sort_key),
        "peak_count": F.max("count"),
    }
    grouping_sets = [("asset_id", "day"), ("asset_id", "month"), ("asset_id",)]
    return (
        metrics.withColumns({"day": day, "month": substring(day, 1, len("yyyy-MM"))})
        .groupingSets(grouping_sets, "asset_id", "day", "month")
        .agg(*alias_columns(aggregations))
        .select(
            "asset_id",
            coalesce("day", "month", lit("all")).alias("period"),
            grain.alias("grain"),
            *aggregations,
        )
    )


def rank_daily_top_assets(txns: DataFrame, places: int) -> DataFrame:
    """Return each day's top issued assets by transaction count, with their overall prior-day rank.

    Avoids sorting a full day's ranking. A top asset's previous rank is one plus the number of
    assets that outranked it, so each task compares its rows against at most ``places`` top assets.
    """
    sender_counts = (
        txns.filter(col("asset_id") != NATIVE_ASSET_ID)
        .groupBy(utc_date("ts").alias("day"), "asset_id", "sender_id")
        .count()
    )
    daily_counts = materialize(
        sender_counts.groupBy("day", "asset_id").agg(
            F.sum("count").alias("tx_count"), count("*").alias("senders")
        )
    )
    rank_key = struct((-col("tx_count")).alias("rank"), "asset_id")
    rank = row_number().over(
        Window.partitionBy("day").orderBy(desc("tx_count"), "asset_id")
    )
    top_assets = daily_counts.withColumn("place", rank).filter(col("place") <= places)

    previous_counts = daily_counts.withColumns(
        {"day": date_add("day", 1), "rival": rank_key}
    )
    previous_rank_keys = materialize(
        previous_counts.join(top_assets, ["day", "asset_id"], "left_semi")
        .groupBy("day")
        .agg(collect_list("rival").alias("leaders"))
    )
    previous_ranks = (
        skew_aware_join(
            previous_counts, previous_rank_keys, "day", spread_by="asset_id"
        )
        .withColumn("leader", explode("leaders"))
        .filter("rival <= leader")
        .groupBy("day", col("leader.asset_id").alias("asset_id"))
        .agg(count("*").cast("int").alias("previous_place"))
    )
    daily_totals = daily_counts.groupBy("day").agg(F.sum("tx_count").alias("day_total"))
    share = (col("tx_count") / col("day_total")).alias("share")
    return (
        top_assets.join(daily_totals, "day")
        .join(previous_ranks, ["day", "asset_id"], "left")
        .select(
            "day", "place", "asset_id", "tx_count", "senders", share, "previous_place"
        )
    )
