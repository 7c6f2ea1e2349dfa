"""Forecasts hourly transaction counts one day ahead for assets with enough training data.

A forecast is the product of the asset's recent level, its hour-of-day and day-of-week seasonal
factors, and a factor for growth since the level was measured. Seasonality and growth are fitted on
the training period, and the level uses only hours that ended at least a day before the target hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    lag,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    try_divide,
    when,
)

from tallyline.functions.times import DAY, HOUR, WEEK, floor_to
from tallyline.operators.periods import Periods
from tallyline.operators.skew import repartition_small_input
from tallyline.scratch import materialize

TEST_SECONDS = 2 * WEEK
LEVEL_SECONDS = 2 * WEEK
HORIZON_SECONDS = DAY
MIN_TRAINING_TRANSACTIONS = 100

# At this many transactions, an asset's seasonality and growth have the same weight as the prior.
_PRIOR_TRANSACTIONS = 500.0
# Clip counts at this multiple of an asset's hourly mean so bursts are not fitted as seasonality.
_BURST_FACTOR = 5


def forecast_counts(metrics: DataFrame, hours: Periods) -> DataFrame:
    """Return ``actual``, ``baseline`` (one-week lag) and ``predicted`` for the last two weeks.

    The result is empty if the training period is shorter than the test period.

    Args:
        metrics: The result of ``activity.asset_hours`` within ``hours``.
    """
    split_ts = hours.until - TEST_SECONDS
    has_enough_history = lit(split_ts - hours.since >= TEST_SECONDS)
    eligible_series = _build_eligible_series(
        metrics.filter(has_enough_history), hours, split_ts
    )

    asset_window = Window.partitionBy("asset_id")
    is_training = col("ts") <= split_ts
    burst_threshold = _BURST_FACTOR * (
        avg(when(is_training, col("actual"))).over(asset_window) + 1
    )
    clipped_count = when(is_training, least("actual", burst_threshold))
    series = materialize(
        _with_lag_features(eligible_series).withColumn("habitual", clipped_count)
    )

    # Partition by asset once so the windows below share a single shuffle.
    partitioned_series = repartition_small_input(
        series.repartition("asset_id"), "asset_id"
    )
    forecast = partitioned_series.withColumn("predicted", col("level"))
    for season_column in ("hour_of_day", "day_of_week"):
        season_window = Window.partitionBy("asset_id", season_column)
        nonseasonal_total = avg("habitual").over(asset_window) * count("habitual").over(
            season_window
        )
        seasonal_factor = _smoothed_ratio(
            F.sum("habitual").over(season_window), nonseasonal_total, col("general")
        )
        forecast = (
            forecast.join(
                broadcast(_compute_global_seasonality(series, season_column)),
                season_column,
            )
            .withColumn("predicted", col("predicted") * seasonal_factor)
            .drop("general")
        )

    def sum_over_training(column: str) -> Column:
        return F.sum(when(is_training & col("level").isNotNull(), col(column))).over(
            asset_window
        )

    growth_factor = _smoothed_ratio(
        sum_over_training("actual"), sum_over_training("predicted"), lit(1)
    )
    return (
        forecast.withColumn("predicted", col("predicted") * growth_factor)
        .filter(~is_training)
        .select("asset_id", "ts", "actual", "baseline", "predicted")
    )


def _build_eligible_series(
    metrics: DataFrame, hours: Periods, split_ts: int
) -> DataFrame:
    """Build zero-filled hourly ``actual`` counts for assets with enough data up to ``split_ts``."""
    asset_window = Window.partitionBy("asset_id")
    ordered_window = asset_window.orderBy("ts")
    # Expand each active hour to fill the gap before it; the last one also fills the trailing gap.
    hour_sequence = sequence(
        lag("ts", default=hours.since).over(ordered_window) + HOUR,
        when(lead("ts").over(ordered_window).isNull(), hours.until).otherwise(
            col("ts")
        ),
        lit(HOUR),
    )
    return (
        metrics.withColumn(
            "seen", F.sum(when(col("ts") <= split_ts, col("count"))).over(asset_window)
        )
        .filter(col("seen") >= MIN_TRAINING_TRANSACTIONS)
        .withColumn("stretch", hour_sequence)
        .withColumn("hour", explode("stretch"))
        .selectExpr("asset_id", "hour AS ts", "IF(hour = ts, count, 0) AS actual")
    )


def _with_lag_features(series: DataFrame) -> DataFrame:
    """Add the features available a day ahead: calendar fields, ``baseline`` and ``level``."""
    ordered_window = Window.partitionBy("asset_id").orderBy("ts")
    horizon_hours = HORIZON_SECONDS // HOUR
    level_hours = LEVEL_SECONDS // HOUR
    rolling_sum = lag("so_far", horizon_hours).over(ordered_window) - lag(
        "so_far", horizon_hours + level_hours, 0
    ).over(ordered_window)
    observed_hours = least(
        row_number().over(ordered_window) - horizon_hours, lit(level_hours)
    )
    hour_start = col("ts") - HOUR
    return series.withColumn(
        "so_far", F.sum("actual").over(ordered_window)
    ).withColumns(
        {
            "hour_of_day": pmod(hour_start, lit(DAY)),
            "day_of_week": pmod(floor_to(hour_start, DAY), lit(WEEK)),
            "baseline": lag("actual", WEEK // HOUR).over(ordered_window),
            "level": try_divide(rolling_sum, observed_hours),
        }
    )


def _compute_global_seasonality(series: DataFrame, season_column: str) -> DataFrame:
    """Compute seasonal factors across all assets: each season's mean over the mean of seasons."""
    season_means = series.groupBy(season_column).agg(avg("habitual").alias("mean"))
    overall_mean = season_means.select(avg("mean")).scalar()
    return season_means.select(
        season_column, (col("mean") / overall_mean).alias("general")
    )


def _smoothed_ratio(actual: Column, expected: Column, prior: Column) -> Column:
    """Return ``actual / expected``, shrunk towards ``prior`` when the expected count is small."""
    return (actual + _PRIOR_TRANSACTIONS * prior) / (expected + _PRIOR_TRANSACTIONS)
