"""Skew-aware joins and window operations.

One exchange wallet can send a third of a ledger's transactions, and most transactions have a null
close account. A plain shuffle on such keys would send all of those rows to a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    last,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Bounds the size of the quantile sketch used by ``add_range_segment``.
MAX_SEGMENTS = 8192

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20

# Below this many narrow rows, task startup and file creation cost more than the work itself.
_MIN_TASK_ROWS = 100_000


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df) <= threshold


def repartition_small_input(df: DataFrame, spread_by: str) -> DataFrame:
    """Repartition an input too small to split across all cores, before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if _estimate_size_bytes(df) >= cores * _MIN_SPLIT_BYTES:
        return df
    return df.repartition(cores, spread_by)


def limit_partitions(df: DataFrame, max_rows: float | None) -> DataFrame:
    """Coalesce the final stage to a partition count suited to ``max_rows`` rows, if known.

    Small tables in an iterative job would otherwise be written as one file per shuffle partition.
    """
    if max_rows is None or max_rows > _MIN_TASK_ROWS * get_shuffle_partitions(df):
        return df
    return df.coalesce(max(1, math.ceil(max_rows / _MIN_TASK_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys that would each fill more than half of an average shuffle partition.

    By that definition there are fewer of them than twice the number of shuffle partitions.
    ``pieces`` is the number of salt buckets needed to bring the hottest key down to that size.
    """

    key_hash: Column
    hashes: Sequence[int]
    pieces: int

    @classmethod
    def count(cls, df: DataFrame, columns: Sequence[str]) -> HotKeys:
        # Pin the types so that equal keys hash identically on both sides of a join.
        key_hash = xxhash64(*(col(c).try_cast(df.schema[c].dataType) for c in columns))
        counts = df.groupBy(key_hash.alias("hash")).count()
        total = counts.select(F.sum("count")).scalar()
        num_salts = ceil(col("count") / total * 2 * get_shuffle_partitions(df))
        salt_counts = dict(
            counts.select("hash", num_salts.alias("pieces"))
            .filter("pieces > 1")
            .collect()
        )
        return cls(key_hash, sorted(salt_counts), max(salt_counts.values(), default=1))

    def matches(self) -> Column:
        return self.key_hash.isin(self.hashes)

    def scatter(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Add a ``_salt`` column: a hash bucket of ``spread_by`` for hot keys, otherwise 0."""
        salt = pmod(xxhash64(spread_by), lit(self.pieces)).cast("int")
        return df.withColumn("_salt", when(self.matches(), salt).otherwise(0))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each hot key's row once per ``_salt`` value that ``scatter`` can assign."""
        max_salt = when(self.matches(), self.pieces - 1).otherwise(0)
        return lookup_df.withColumn("_salt", explode(sequence(lit(0), max_salt)))


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str = "tx_index",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup_df`` with at most one row per key.

    A small lookup table is broadcast. If only ``df`` is small, its keys pre-filter the lookup
    table, which is then scanned but not fully shuffled. Otherwise hot keys are salted.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread_by: A column of ``df`` that varies within a key, used to derive the salt.
        keys_from: A DataFrame that is cheaper to compute than ``df`` and has all of its keys.
    """
    on = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), on, how)
    keys_df = df if keys_from is None else keys_from
    if fits_broadcast(keys_df):
        return df.join(semi_join(lookup_df, keys_df.select(on)), on, how)
    hot_keys = HotKeys.count(keys_df, on)
    if not hot_keys.hashes:
        return df.join(lookup_df, on, how)
    salted = hot_keys.scatter(df, spread_by).join(
        hot_keys.replicate(lookup_df), [*on, "_salt"], how
    )
    return salted.drop("_salt")


class IterativeLookupJoin:
    """A skew-aware inner join of one DataFrame to successive lookup tables, as in graph iteration.

    The first time a lookup table is too large to broadcast, the DataFrame is salted, repartitioned
    and cached. After that only the lookup tables are shuffled. Use as a context manager to release
    the cache on exit.
    """

    def __init__(self, df: DataFrame, on: str, spread_by: str) -> None:
        self._rows = df
        self._on = on
        self._spread_by = spread_by
        self._hot: HotKeys | None = None
        self._placed: DataFrame | None = None

    def __enter__(self) -> IterativeLookupJoin:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._placed is not None:
            self._placed.unpersist()

    def join(self, lookup_df: DataFrame) -> DataFrame:
        if fits_broadcast(lookup_df):
            return self._rows.join(broadcast(lookup_df), self._on)
        join_keys = [self._on, "_salt"]
        if self._placed is None:
            self._hot = HotKeys.count(self._rows, [self._on])
            salted = self._hot.scatter(self._rows, self._spread_by)
            partitioned = salted.repartition(
                get_shuffle_partitions(lookup_df), *join_keys
            )
            self._placed = partitioned.sortWithinPartitions(*join_keys).persist()
        return self._placed.join(self._hot.replicate(lookup_df), join_keys).drop(
            "_salt"
        )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter an unskewed ``df`` to rows matching ``keys_df``, which may be heavily duplicated."""
    filter_keys = broadcast(keys_df) if fits_broadcast(keys_df) else keys_df.distinct()
    return df.join(filter_keys, keys_df.columns, "left_semi")


def add_range_segment(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``segment``, the approximate quantile bucket of the numeric column ``order_col``."""
    num_segments = min(2 * get_shuffle_partitions(df), MAX_SEGMENTS)
    probabilities = [i / num_segments for i in range(1, num_segments)]
    quantiles = sorted(
        set(df.approxQuantile(order_col, probabilities, 0.25 / num_segments))
    ) or [0.0]
    splits = [-math.inf, *quantiles, math.inf]
    segmented = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="segment"
    ).transform(df)
    return segmented.withColumn("segment", col("segment").cast("int"))


def add_preceding_value(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order_col: str,
    by: Sequence[str] = (),
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add the group's last non-null ``value_col`` among rows with a strictly smaller ``order_col``.

    ``order_col`` must be an integer that is unique among a group's rows with non-null values. A
    skewed group, or the whole table if ``by`` is empty, is split into range segments processed in
    parallel, each seeded with the last value of the preceding segments. Skew detection is skipped
    if ``sized_like``, a size proxy for ``df``, can be broadcast, as no group can then be too large.
    """

    def last_preceding_value(partition_cols: Sequence[str], sort_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(sort_col)
        frame = window.rangeBetween(Window.unboundedPreceding, -1)
        return last(value_col, ignorenulls=True).over(frame)

    is_hot = lit(True)
    if by:
        is_small = sized_like is not None and fits_broadcast(sized_like)
        if is_small or not (hot_keys := HotKeys.count(df, by)).hashes:
            return df.withColumn(output_col, last_preceding_value(by, order_col))
        is_hot = hot_keys.matches()

    segment_keys = [*by, "segment"]
    segment = when(is_hot, col("segment")).otherwise(0)
    segmented = add_range_segment(df, order_col).withColumn("segment", segment)
    seed_rows = (
        segmented.filter(is_hot)
        .groupBy(*segment_keys)
        .agg(
            max_by(value_col, when(col(value_col).isNotNull(), col(order_col))).alias(
                value_col
            )
        )
        .select(*segment_keys, last_preceding_value(by, "segment").alias(value_col))
    )
    # A seed row has a null ``order_col``, so it sorts first in its segment.
    return (
        segmented.unionByName(seed_rows, allowMissingColumns=True)
        .select(
            *df.columns, last_preceding_value(segment_keys, order_col).alias(output_col)
        )
        .filter(col(order_col).isNotNull())
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
