"""Streaming hourly asset metrics, with three policies for late data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    least,
    lit,
    sequence,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyline.functions.times import HOUR, floor_to
from tallyline.ledger import Ledger
from tallyline.operators import activity
from tallyline.operators.lateness import flag_late_rows
from tallyline.operators.periods import Periods, get_elapsed_hours
from tallyline.scratch import materialize, materialize_measuring
from tallyline.session import run_concurrently
from tallyline.settings import Settings
from tallyline.sinks import tables
from tallyline.sinks.store import Store
from tallyline.streaming.drops import FUTURE_DATED
from tallyline.streaming.sink import build_store_writer

# Maximum number of seconds that event time may be ahead of the system clock.
CLOCK_SKEW = 60

_KEY_COLUMNS = ["asset_id", "ts"]


def watermarked_metrics(
    txns: DataFrame, ledger: Ledger, store: Store
) -> DataStreamWriter:
    """Emit hourly metrics with a watermark delay of ``settings.patience``, dropping late rows.

    This is the cheapest policy, but which late rows are dropped depends on batch boundaries.
    Future-dated rows are also dropped, since they would advance the watermark past every open hour.
    The ``drops`` module reports both kinds.
    """
    settings = ledger.settings
    is_future = col("ts") > unix_seconds(current_timestamp()) + CLOCK_SKEW
    filtered_df = (
        txns.filter(col("ts") >= settings.start)
        .observe(FUTURE_DATED, count_if(is_future).alias("rows"))
        .filter(~is_future)
    )
    if settings.now is not None:
        # With a fixed clock, cap event time so that the watermark can reach ``now`` but not pass it.
        max_event_ts = settings.now + settings.patience
        filtered_df = filtered_df.withColumn("ts", least("ts", lit(max_event_ts)))
    hourly_df = (
        filtered_df.withColumn("moment", timestamp_seconds("ts"))
        .withWatermark("moment", f"{settings.patience} seconds")
        .groupBy("asset_id", window("moment", "1 hour"))
        .agg(count("*").alias("count"), activity.volume(settings).alias("volume"))
        .withColumn("ts", unix_seconds("window.end"))
    )
    return build_store_writer(
        hourly_df, store, lambda batch_df: store.append(tables.ASSET_METRICS, batch_df)
    )


def closing_metrics(txns: DataFrame, ledger: Ledger, store: Store) -> DataStreamWriter:
    """Close each hour when the first row of a later hour arrives, and quarantine late rows.

    Rows with the same ``loaded_at`` as that row are still on time, so the hour is emitted only
    after a later ``loaded_at`` is seen, or by ``flush_closed_metrics``. The result is independent
    of batch boundaries, provided that batches arrive in ``loaded_at`` order.
    """
    settings = ledger.settings

    def process_batch(batch_df: DataFrame) -> None:
        # ``max_hour`` is the latest hour start seen; ``watermark`` is its value before ``last_arrival``.
        watermark, max_hour, last_arrival = store.cursor.get(
            "closing", (settings.start, settings.start, None)
        )
        arrival = unix_micros("loaded_at")
        hour = floor_to("ts", HOUR)
        batch_max_arrival, batch_max_hour = batch_df.select(
            F.max(arrival), F.max(hour)
        ).first()
        if batch_max_arrival is None:
            return
        watermark_at_arrival = when(arrival == last_arrival, watermark).otherwise(
            max_hour
        )
        is_late = col("is_late") | (col("ts") < watermark_at_arrival)
        flagged_df, (prior_max_hour,) = run_concurrently(
            store.spark,
            lambda: flag_late_rows(batch_df),
            batch_df.filter(arrival < batch_max_arrival).select(F.max(hour)).first,
        )
        watermark = max(
            watermark if batch_max_arrival == last_arrival else max_hour,
            prior_max_hour or watermark,
        )
        on_time_df = _to_partial_sums(flagged_df.filter(~is_late))
        sums_df = materialize(
            _merge_sums(store.read(tables.OPEN_ASSET_HOURS), on_time_df)
        )
        run_concurrently(
            store.spark,
            lambda: _emit_closed_hours(sums_df, watermark, settings, store),
            lambda: store.append(tables.LATE_TRANSACTIONS, flagged_df.filter(is_late)),
        )
        store.cursor["closing"] = [
            watermark,
            max(max_hour, batch_max_hour),
            batch_max_arrival,
        ]

    return build_store_writer(
        txns.filter(col("ts") >= settings.start), store, process_batch
    )


def flush_closed_metrics(ledger: Ledger, store: Store) -> None:
    """At the end of a bounded stream, emit the hours closed by the last rows to arrive."""
    with store.transaction():
        watermark, max_hour, last_arrival = store.cursor.get("closing", (0, 0, None))
        if watermark < max_hour:
            _emit_closed_hours(
                store.read(tables.OPEN_ASSET_HOURS), max_hour, ledger.settings, store
            )
            store.cursor["closing"] = [max_hour, max_hour, last_arrival]


def trailing_activity(
    txns: DataFrame, ledger: Ledger, store: Store
) -> DataStreamWriter:
    """Maintain trailing windows per asset, recomputing every window that contains a late row.

    Allowed lateness is unbounded and no Spark state is used: batch sums are merged into the stored
    hourly aggregates. Only affected or newly completed windows are computed, from nearby hours.
    """
    settings = ledger.settings
    lookback = ledger.settings.volume_lookback

    def process_batch(batch_df: DataFrame) -> None:
        incoming_df, (min_ts, max_ts) = materialize_measuring(
            activity.merge_partial_aggregates(
                _to_partial_sums(batch_df), *_KEY_COLUMNS
            ),
            array(F.min("ts"), F.max("ts")),
        )
        if min_ts is None:
            return
        existing_df = store.read(
            tables.ASSET_HOURS, keys=incoming_df.select(_KEY_COLUMNS)
        )
        store.upsert(
            tables.ASSET_HOURS,
            _merge_sums(existing_df.filter(col("ts") >= min_ts), incoming_df),
        )

        max_hour = max(max_ts - HOUR, store.cursor.get("reached", settings.start))
        completed_hours = get_elapsed_hours(
            store.cursor.get("complete_until", settings.start),
            max_hour,
            settings.clock(),
        )
        hourly_df = (
            _read_affected_hours(store, incoming_df, completed_hours, lookback)
            .filter(
                col("ts").between(
                    min(min_ts, completed_hours.first_end) - lookback,
                    completed_hours.until,
                )
            )
            .withColumn("volume", _volume_column(settings))
            .join(
                incoming_df.select(*_KEY_COLUMNS, lit(True).alias("is_revised")),
                _KEY_COLUMNS,
                "left",
            )
        )
        windows_df = activity.trailing_activity(
            hourly_df, lookback, is_stale=F.max("is_revised")
        )
        needs_upsert = col("is_stale") | (col("ts") > completed_hours.since)
        store.upsert(tables.TRAILING_ACTIVITY, windows_df.filter(needs_upsert))
        store.cursor.update(reached=max_hour, complete_until=completed_hours.until)

    filtered_df = txns.filter(col("ts") >= settings.start)
    return build_store_writer(
        filtered_df.select(*_KEY_COLUMNS, "tx_type", "amount", "close_amount"),
        store,
        process_batch,
    )


def _to_partial_sums(txns: DataFrame) -> DataFrame:
    return activity.to_partial_aggregates(txns).select(tables.ASSET_HOURS.schema.names)


def _merge_sums(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    return activity.merge_partial_aggregates(
        existing_df.unionByName(incoming_df), *_KEY_COLUMNS
    )


def _volume_column(settings: Settings) -> Column:
    return activity.volume_from_sums(col("amount"), col("close_amount"), settings)


def _emit_closed_hours(
    sums_df: DataFrame, watermark: int, settings: Settings, store: Store
) -> None:
    """Write metrics for hours ending by ``watermark``, and store partial sums for the open hours."""
    is_complete = col("ts") <= min(watermark, settings.clock())
    complete_df = sums_df.filter(is_complete).withColumn(
        "volume", _volume_column(settings)
    )
    run_concurrently(
        store.spark,
        lambda: store.append(tables.ASSET_METRICS, complete_df),
        lambda: store.replace(tables.OPEN_ASSET_HOURS, sums_df.filter(~is_complete)),
    )


def _read_affected_hours(
    store: Store, updated_df: DataFrame, completed_hours: Periods, lookback: int
) -> DataFrame:
    """Read the hourly aggregates that share a window with an updated or newly completed hour."""
    max_offset = lookback - lookback % HOUR
    nearby_hours = explode(
        sequence(col("ts") - max_offset, col("ts") + max_offset, lit(HOUR))
    )
    affected_keys_df = updated_df.filter(col("ts") <= completed_hours.since).select(
        "asset_id", nearby_hours.alias("ts")
    )
    is_recent = (
        col("ts") >= completed_hours.first_end - lookback
        if completed_hours
        else lit(False)
    )
    historical_df = store.read(
        tables.ASSET_HOURS, keys=affected_keys_df.filter(~is_recent).distinct()
    )
    return store.read(tables.ASSET_HOURS).filter(is_recent).unionByName(historical_df)
