"""Point-in-time queries on a versioned table at every period end, without per-period snapshots.

A version is active during ``[valid_from, valid_to)``; a null ``valid_to`` is open-ended. These
operators scale with the number of versions plus the number of periods. The exception is
``explode_to_snapshots``, whose output grows with their product.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    zeroifnull,
)

from tallyline.functions.columns import alias_columns
from tallyline.functions.times import ceil_to
from tallyline.operators.periods import Periods


def align_to_periods(versions: DataFrame, periods: Periods) -> DataFrame:
    """Align validity intervals to period ends, dropping versions not active at any period end."""
    start, end = (
        ceil_to(ts, periods.step, periods.since) for ts in ("valid_from", "valid_to")
    )
    validity = {
        "valid_from": greatest(start, lit(periods.first_end)),
        "valid_to": least(end, lit(periods.beyond)),
    }
    return versions.withColumns(validity).filter("valid_from < valid_to")


def explode_to_snapshots(
    versions: DataFrame, periods: Periods, ts_column: str = "ts"
) -> DataFrame:
    """Explode each version to one row per period end (``ts_column``) at which it is active."""
    period_ends = _explode_period_ends(col("valid_from"), col("valid_to"), periods)
    return (
        align_to_periods(versions, periods)
        .withColumn(ts_column, period_ends)
        .drop("valid_from", "valid_to")
    )


def sum_active_versions(
    versions: DataFrame,
    periods: Periods,
    measures: Mapping[str, Column],
    initial_totals: DataFrame | None = None,
) -> DataFrame:
    """Sum each measure over the versions active at each period end ``ts``, defaulting to 0.

    Each version emits a positive delta when it starts and a negative delta when it ends, so the
    totals are running sums over one row per period.

    Pass ``initial_totals``, the single row of totals at ``periods.since``, to extend an earlier
    result incrementally. ``versions`` then only needs to cover the keys that change afterwards.
    """
    if initial_totals is None:
        deltas = _build_deltas(versions, periods, measures, by=())
    else:
        extended_periods = replace(periods, since=periods.since - periods.step)
        deltas = (
            _build_deltas(versions, extended_periods, measures, by=())
            .filter(col("ts") > periods.since)
            .unionByName(
                initial_totals.select(lit(periods.first_end).alias("ts"), *measures)
            )
        )
    dense_deltas = deltas.unionByName(
        periods.ends(versions.sparkSession), allowMissingColumns=True
    )
    running_window = Window.orderBy("ts")
    totals = {name: zeroifnull(F.sum(name).over(running_window)) for name in measures}
    return _sum_deltas(dense_deltas, measures, by=()).select(
        "ts", *alias_columns(totals)
    )


def sum_active_versions_by_group(
    versions: DataFrame,
    periods: Periods,
    by: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute ``sum_active_versions`` per group, adding the active version count as ``members``.

    Periods in which a group is empty are omitted. Each window holds at most one row per period.
    """
    measures = {"members": lit(1), **measures}
    running_window = Window.partitionBy(*by).orderBy("ts")
    totals = {name: F.sum(name).over(running_window) for name in measures}
    next_change = coalesce(lead("ts").over(running_window), lit(periods.beyond))
    return (
        _sum_deltas(_build_deltas(versions, periods, measures, by), measures, by)
        .select(*by, "ts", *alias_columns(totals), next_change.alias("next_change"))
        .filter("members > 0")
        .withColumn("ts", _explode_period_ends(col("ts"), col("next_change"), periods))
        .drop("next_change")
    )


def rank_top_active_versions(
    versions: DataFrame, periods: Periods, order_by: Sequence[Column], places: int
) -> DataFrame:
    """Return the top ``places`` active versions at each period end ``ts``, ranked as ``place``.

    Each validity interval is split into aligned blocks of 1, 2, 4, ... periods, at most two of each
    length. A version outside a block's top N cannot make the top N in any of its periods, so only
    each block's top N are exploded per period. Spark also applies both limits before the shuffle.
    """

    def keep_top_n(df: DataFrame, partition_column: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(partition_column).orderBy(*order_by)
        )
        return df.withColumn("place", rank).filter(col("place") <= places)

    top_per_block = keep_top_n(
        _split_into_aligned_blocks(align_to_periods(versions, periods), periods),
        "block",
    )
    return keep_top_n(explode_to_snapshots(top_per_block.drop("block"), periods), "ts")


def _split_into_aligned_blocks(versions: DataFrame, periods: Periods) -> DataFrame:
    """Split validity intervals into dyadic blocks, whose power-of-two length divides their start.

    At each level, an interval covers the blocks ``[low, high)``. An unpaired block at either end
    is emitted at that level, and the rest merge into blocks of twice the length.
    """
    origin, step = periods.first_end, periods.step
    levels = f"sequence(0, length(bin((valid_to - valid_from) div {step})) - 1)"
    unpaired_blocks = (
        "stack(2, IF(low & 1 = 1, low, NULL), IF(high & 1 = 1, high - 1, NULL))"
    )
    other_columns = [
        column
        for column in versions.columns
        if column not in ("valid_from", "valid_to")
    ]
    return (
        versions.selectExpr("*", f"explode({levels}) AS level")
        .selectExpr(
            *other_columns,
            f"shiftleft({step}L, level) AS span",
            f"(valid_from - {origin} + span - 1) div span AS low",
            f"(valid_to - {origin}) div span AS high",
        )
        .filter("low < high")
        .selectExpr(*other_columns, "span", f"{unpaired_blocks} AS position")
        .filter("position IS NOT NULL")
        .selectExpr(
            *other_columns,
            f"{origin} + position * span AS valid_from",
            "valid_from + span AS valid_to",
            "valid_from + valid_to AS block",
        )
    )


def _build_deltas(
    versions: DataFrame,
    periods: Periods,
    measures: Mapping[str, Column],
    by: Sequence[str],
) -> DataFrame:
    """Emit each version's measures at its first period end, and their negation after its last."""
    with_measures = versions.select(
        *by, "valid_from", "valid_to", *alias_columns(measures)
    )
    boundaries = posexplode(array("valid_from", "valid_to"))
    return (
        align_to_periods(with_measures, periods)
        .select(*by, *measures, boundaries.alias("edge", "ts"))
        .filter(col("ts") < periods.beyond)
        .selectExpr(
            *by,
            "ts",
            *(f"IF(edge = 0, {name}, -{name}) AS {name}" for name in measures),
        )
    )


def _sum_deltas(
    deltas: DataFrame, measures: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    return deltas.groupBy(*by, "ts").agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def _explode_period_ends(start: Column, end: Column, periods: Periods) -> Column:
    step = lit(periods.step).cast("bigint")
    return explode(sequence(start.cast("bigint"), end - step, step))
