"""Compute global row offsets with a distributed prefix sum, avoiding a single-task bottleneck."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, zeroifnull

from tallyline.scratch import materialize


def with_positions(
    df: DataFrame, order_cols: Sequence[str], size_col: str
) -> DataFrame:
    """Add ``position``: the sum of ``size_col`` over all preceding rows in ``order_cols`` order."""
    # Range bounds are sampled, so materialize to give both steps below the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*order_cols).withColumn("part", spark_partition_id())
    )
    local_offset = _exclusive_prefix_sum(
        size_col, Window.partitionBy("part").orderBy(*order_cols)
    )
    with_offsets = partitioned.join(
        broadcast(compute_partition_offsets(partitioned, size_col)), "part"
    )
    return with_offsets.select(
        *df.columns, (col("part_start") + local_offset).alias("position")
    )


def compute_partition_offsets(df: DataFrame, size_col: str) -> DataFrame:
    """For each range partition ``part``, sum ``size_col`` over earlier ones as ``part_start``.

    There is one row per partition, so the result is safe to broadcast.
    """
    totals = df.groupBy("part").agg(F.sum(size_col).alias(size_col))
    return totals.select(
        "part",
        _exclusive_prefix_sum(size_col, Window.orderBy("part")).alias("part_start"),
    )


def _exclusive_prefix_sum(size_col: str, window: WindowSpec) -> Column:
    return zeroifnull(
        F.sum(size_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
