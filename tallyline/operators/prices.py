"""Prices: the manually maintained daily list, as-of joins on candles, and price feed summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    explode,
    first,
    floor,
    greatest,
    lag,
    last,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    try_divide,
    unix_date,
    when,
)

from tallyline.functions.columns import sum_where
from tallyline.functions.money import UNIT_SUM_TYPE, UNITS_PER_COIN, total_debit_units
from tallyline.functions.times import (
    DAY,
    HOUR,
    day_start,
    floor_to,
    parse_mdy,
    utc_date,
)
from tallyline.operators.periods import Periods
from tallyline.operators.skew import skew_aware_join
from tallyline.settings import NATIVE_ASSET_ID, Settings


def daily_prices(price_list: DataFrame) -> DataFrame:
    """Return one price per ``day``, dropping invalid rows and days with conflicting prices."""
    return (
        price_list.select(parse_mdy("day_text").alias("day"), "price")
        .groupBy("day")
        .agg(F.min("price").alias("price"), F.max("price").alias("greatest"))
        .filter("day IS NOT NULL AND price = greatest")
        .drop("greatest")
    )


def rejected_prices(price_list: DataFrame) -> DataFrame:
    """Return the entries dropped by ``daily_prices`` as JSON, with a reason and occurrence count."""
    entries = price_list.groupBy("day_text", "price").agg(count("*").alias("copies"))
    accepted = daily_prices(price_list)
    reason = (
        when(col("day").isNull(), "bad_date")
        .when(col("price").isNull(), "no_price")
        .otherwise("conflicting_prices")
    )
    return (
        entries.withColumn("day", parse_mdy("day_text"))
        .join(accepted, ["day", "price"], "left_anti")
        .select(
            to_json(struct("day_text", "price")).alias("entry"),
            reason.alias("reason"),
            "copies",
        )
    )


def join_price_asof(events: DataFrame, candles: DataFrame, lookback: int) -> DataFrame:
    """Add ``quote_ts`` and ``price``: the latest close of the ``pair`` in ``[ts - lookback, ts]``.

    Events and candles are sorted together in time buckets of about a day, and candles near the end
    of a bucket are replicated into the next. If ``events`` has at most one row per pair and second,
    bucket size stays bounded even for heavily traded pairs.
    """
    bucket_seconds = max(DAY, lookback)
    buckets = array(
        floor_to("ts", bucket_seconds), floor_to(col("ts") + lookback, bucket_seconds)
    )
    quotes = candles.filter("close IS NOT NULL").select(
        "pair",
        "ts",
        struct(col("ts").alias("quote_ts"), col("close").alias("price")).alias("quote"),
        explode(array_distinct(buckets)).alias("stretch"),
    )
    asof_window = Window.partitionBy("pair", "stretch").orderBy("ts")
    is_fresh = col("latest.quote_ts") >= col("ts") - lookback
    return (
        events.withColumn("stretch", floor_to("ts", bucket_seconds))
        .unionByName(quotes, allowMissingColumns=True)
        .withColumn("latest", last("quote", ignorenulls=True).over(asof_window))
        .filter("quote IS NULL")
        .withColumn("latest", when(is_fresh, col("latest")))
        .select(*events.columns, "latest.*")
    )


def hourly_prices(
    hours: Periods, prices_by_day: DataFrame, candles: DataFrame, settings: Settings
) -> DataFrame:
    """Return the native coin's price at the end of every hour, or null if its source has none.

    Hours that end before the cutover use the daily price for their end date.
    """
    hour_ends = hours.ends(prices_by_day.sparkSession)
    is_before_cutover = col("ts") < settings.price_cutover
    list_prices = (
        hour_ends.filter(is_before_cutover)
        .join(prices_by_day, utc_date("ts") == col("day"), "left")
        .select(
            "ts",
            lit("daily").alias("source"),
            "price",
            day_start("day").alias("quote_ts"),
        )
    )
    in_lookback_range = col("ts").between(
        hours.first_end - settings.price_lookback, hours.until
    )
    candle_prices = join_price_asof(
        hour_ends.filter(~is_before_cutover).withColumn(
            "pair", lit(settings.native_pair)
        ),
        candles.filter((col("pair") == settings.native_pair) & in_lookback_range),
        settings.price_lookback,
    ).select("ts", lit("candle").alias("source"), "price", "quote_ts")
    return list_prices.unionByName(candle_prices)


def priced_payments(
    amounts: DataFrame, candles: DataFrame, settings: Settings
) -> DataFrame:
    """Add ``quote_ts``, ``price`` and ``usd_value`` to rows of ``tx_index``, ``ts``, ``units``."""
    lookup_keys = (
        amounts.select("ts").distinct().withColumn("pair", lit(settings.native_pair))
    )
    native_candles = candles.filter(col("pair") == settings.native_pair)
    quotes = join_price_asof(lookup_keys, native_candles, settings.price_lookback).drop(
        "pair"
    )
    usd_value = (col("units") * col("price")).cast("double") / UNITS_PER_COIN
    return skew_aware_join(amounts, quotes, "ts").withColumn("usd_value", usd_value)


def compute_asset_usd_volume(
    txns: DataFrame, candles: DataFrame, settings: Settings
) -> DataFrame:
    """Compute USD volume per asset and day, pricing each transfer at its pair's latest close."""
    pair = when(col("asset_id") == NATIVE_ASSET_ID, settings.native_pair).otherwise(
        concat(col("asset_id").cast("string"), lit("-usd"))
    )
    volume_per_second = (
        txns.filter(col("tx_type").isin("pay", "axfer"))
        .groupBy("asset_id", "ts")
        .agg(count("*").alias("transfers"), F.sum(total_debit_units()).alias("units"))
        .withColumn("pair", pair)
    )
    is_priced = col("price").isNotNull()
    usd_value = col("units").cast("double") / UNITS_PER_COIN * col("price")
    return (
        join_price_asof(volume_per_second, candles, settings.price_lookback)
        .groupBy("asset_id", utc_date("ts").alias("day"))
        .agg(
            F.sum("transfers").alias("transfers"),
            sum_where(is_priced, "transfers").alias("priced"),
            sum_where(~is_priced, "units").cast(UNIT_SUM_TYPE).alias("unpriced_units"),
            F.sum(usd_value).alias("usd_volume"),
        )
    )


def aggregate_daily_candles(candles: DataFrame) -> DataFrame:
    """Aggregate daily OHLCV per pair, with the volume-weighted close and day-over-day price ratio."""
    weight = when(col("close").isNotNull(), col("volume"))
    turnover = col("close").cast("double") * col("volume")
    daily_candles = candles.groupBy("pair", utc_date("ts").alias("day")).agg(
        count("*").alias("candles"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        min_by("open", when(col("open").isNotNull(), col("ts"))).alias("open"),
        max_by("close", when(col("close").isNotNull(), col("ts"))).alias("close"),
        F.sum("volume").alias("volume"),
        try_divide(F.sum(turnover), F.sum(weight)).alias("weighted_price"),
    )
    prev_day_window = (
        Window.partitionBy("pair").orderBy(unix_date("day")).rangeBetween(-1, -1)
    )
    ratio = try_divide(
        col("close").cast("double"), first("close").over(prev_day_window)
    )
    return daily_candles.withColumn("price_ratio", ratio)


def find_feed_gaps(candles: DataFrame, lookback: int) -> DataFrame:
    """Find gaps of more than an hour between closes and count the hour ends they leave unpriced.

    Such a gap cannot fall within one clock hour, so candles are pre-aggregated to one row per hour.
    """
    hourly_bounds = (
        candles.filter("close IS NOT NULL")
        .groupBy("pair", floor_to("ts", HOUR))
        .agg(F.min("ts").alias("gap_to"), F.max("ts").alias("last_ts"))
    )
    gap_from = lag("last_ts").over(Window.partitionBy("pair").orderBy("gap_to"))
    unpriced_seconds = floor_to(col("gap_to") - 1, HOUR) - floor_to(
        col("gap_from") + lookback, HOUR
    )
    return (
        hourly_bounds.select("pair", gap_from.alias("gap_from"), "gap_to")
        .withColumn("gap_seconds", col("gap_to") - col("gap_from"))
        .filter(col("gap_seconds") > HOUR)
        .withColumn("unpriced_hours", greatest(floor(unpriced_seconds / HOUR), lit(0)))
    )
