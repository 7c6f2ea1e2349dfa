"""Hour close times and detection of late-arriving rows.

An hour closes when the first row of any later hour is loaded, because it can then be indexed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, greatest, lit

from tallyline.functions.times import hour_end
from tallyline.operators.periods import Periods, fill_missing_periods
from tallyline.operators.skew import skew_aware_join
from tallyline.scratch import materialize


def get_hour_close_times(txns: DataFrame, also: DataFrame | None = None) -> DataFrame:
    """Return ``closed_at``, the earliest load time of any later hour, for each non-empty ``hour``.

    ``also`` lists additional hours to include, even if they have no rows.
    """
    load_times = txns.select(hour_end("ts").alias("hour"), "loaded_at")
    if also is not None:
        load_times = load_times.unionByName(also.toDF("hour"), allowMissingColumns=True)
    later_hours_window = Window.orderBy(desc("hour")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        load_times.groupBy("hour")
        .agg(F.min("loaded_at").alias("first_landed"))
        .select(
            "hour", F.min("first_landed").over(later_hours_window).alias("closed_at")
        )
    )


def flag_late_rows(txns: DataFrame, close_times: DataFrame | None = None) -> DataFrame:
    """Add ``is_late``, true if loaded after the row's hour closed (see ``get_hour_close_times``)."""
    if close_times is None:
        close_times = materialize(get_hour_close_times(txns))
    is_late = coalesce(col("loaded_at") > col("closed_at"), lit(False))
    return skew_aware_join(
        txns.withColumn("hour", hour_end("ts")), close_times, "hour"
    ).select(*txns.columns, is_late.alias("is_late"))


def compute_hour_completeness(txns: DataFrame, hours: Periods) -> DataFrame:
    """Return the total and late row counts, close time and settle time for every hour ``ts``."""
    close_times = materialize(
        get_hour_close_times(txns, also=hours.ends(txns.sparkSession))
    )
    load_stats = (
        flag_late_rows(txns.filter(hours.contain()), close_times)
        .groupBy(hour_end("ts").alias("ts"))
        .agg(
            count("*").alias("tx_count"),
            count_if("is_late").alias("late_count"),
            F.max("loaded_at").alias("last_landed"),
        )
    )
    settled_at = greatest("closed_at", "last_landed").alias("settled_at")
    return (
        fill_missing_periods(load_stats, hours)
        .fillna(0, ["tx_count", "late_count"])
        .join(close_times.withColumnRenamed("hour", "ts"), "ts")
        .select("ts", "tx_count", "late_count", "closed_at", settled_at)
    )
