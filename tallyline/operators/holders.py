"""Holder analytics: rich lists, concentration metrics, wealth tiers and holding age bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    first,
    greatest,
    lag,
    least,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tallyline.functions.money import UNIT_SUM_TYPE, units, integer_divide
from tallyline.functions.times import DAY, ceil_to, period_end_date, month_from_number
from tallyline.operators.balances import to_monthly_validity
from tallyline.operators.intervals import (
    sum_active_versions_by_group,
    align_to_periods,
    explode_to_snapshots,
    rank_top_active_versions,
    sum_active_versions,
)
from tallyline.operators.periods import Periods
from tallyline.operators.skew import get_shuffle_partitions, add_range_segment
from tallyline.scratch import materialize
from tallyline.settings import WEALTH_TIERS

AGE_BANDS_DAYS = (0, 1, 7, 30, 60, 90)

_VERSION_COLUMNS = ("balance", "valid_from", "valid_to")


def filter_holdings(balances: DataFrame, excluded_addresses: DataFrame) -> DataFrame:
    """Keep positive balances (or balance versions), excluding treasury addresses."""
    return balances.filter("balance > 0").join(
        excluded_addresses, "address", "left_anti"
    )


def build_rich_list(holdings: DataFrame, days: Periods, top_n: int) -> DataFrame:
    """Return the ``top_n`` holders at the end of each day, with their share of total holdings."""
    daily_versions = materialize(
        align_to_periods(holdings.select("address", *_VERSION_COLUMNS), days)
    )
    totals = sum_active_versions(daily_versions, days, {"total": col("balance")})
    rank_order = [desc("size"), desc("balance"), asc("address")]
    share = col("size") / col("total")
    return (
        rank_top_active_versions(
            _add_balance_as_double(daily_versions), days, rank_order, top_n
        )
        .join(broadcast(totals), "ts")
        .select(
            period_end_date("ts").alias("day"),
            "place",
            "address",
            "balance",
            share.alias("share"),
        )
    )


def compute_concentration(holdings: DataFrame, periods: Periods) -> DataFrame:
    """Compute exact wealth concentration metrics at each period end.

    The metrics are the Gini coefficient, the median balance, the share of the top 1% of holders,
    and the minimum number of holders that together own a majority of the coins.
    """
    tie_count = col("tied")
    holders_above = col("holders_above")
    holders = col("holders")
    balance_double = col("size")
    total = first("total")
    top_percent_count = greatest(
        lit(0), least(ceil(holders / 100) - holders_above, tie_count)
    )
    # A holder counts toward the majority if higher-ranked holders own at most half of the total.
    # ``total_above`` is null for most rows, so they skip the decimal arithmetic.
    shortfall = -2 * col("total_above") + col("total")
    holders_needed = holders_above + least(
        integer_divide(shortfall, 2 * col("balance")) + 1, tie_count
    )
    majority_holders = F.max(when(shortfall >= 0, holders_needed))
    return (
        _rank_balances(holdings, periods)
        .groupBy("ts")
        .agg(
            first("holders").alias("holders"),
            total.cast(UNIT_SUM_TYPE).alias("balance"),
            (
                F.sum(
                    balance_double
                    * tie_count
                    * (holders - 2 * holders_above - tie_count)
                    / holders
                )
                / total
            ).alias("gini"),
            max_by("balance", when(2 * holders_above <= holders, holders_above)).alias(
                "median_balance"
            ),
            (F.sum(balance_double * top_percent_count) / total).alias(
                "top_percent_share"
            ),
            majority_holders.cast("bigint").alias("majority_holders"),
        )
    )


def wealth_tier(balance: Column) -> Column:
    """Return the tier of a balance: the number of wealth thresholds it exceeds."""
    return sum(
        (balance > units(threshold)).cast("int") for threshold in WEALTH_TIERS.values()
    )


def count_tier_transitions(history: DataFrame, hours: Periods) -> DataFrame:
    """Count addresses per tier transition between month ends. New addresses start from tier -1.

    A version counts as a transition in its first month and as staying in its tier in later months.
    """
    months = hours.months()
    flagged = history.withColumn("is_opening", col("valid_from") == hours.since)
    # Treat opening balances as the closing balances of the month before the first.
    valid_from = when(col("is_opening"), months.since).otherwise(col("valid_from"))
    monthly_versions = to_monthly_validity(flagged).withColumn("valid_from", valid_from)
    prev_balance = lag("balance").over(
        Window.partitionBy("address").orderBy("valid_from")
    )
    changes = monthly_versions.filter(
        "valid_to IS DISTINCT FROM valid_from"
    ).withColumns(
        {
            "from_tier": coalesce(wealth_tier(prev_balance), lit(-1)),
            "to_tier": wealth_tier(col("balance")),
            "change": col("balance") - zeroifnull(prev_balance),
        }
    )
    tier_intervals = changes.selectExpr(
        "to_tier",
        """stack(2,
            from_tier, change, valid_from, valid_from + 1,
            to_tier, NULL, valid_from + 1, valid_to
        ) AS (from_tier, change, valid_from, valid_to)""",
    )
    tier_columns = ["from_tier", "to_tier"]
    return sum_active_versions_by_group(
        tier_intervals, months, tier_columns, {"change": zeroifnull("change")}
    ).select(
        month_from_number(col("ts") - 1).alias("month"),
        *tier_columns,
        col("members").alias("addresses"),
        col("change").cast(UNIT_SUM_TYPE).alias("balance_change"),
    )


def aggregate_by_age_band(holdings: DataFrame, days: Periods) -> DataFrame:
    """Aggregate daily holder counts and balances by time since each address was last active.

    Holders last active on the same day always share an age band, so they are pre-aggregated.
    """
    cohort_totals = sum_active_versions_by_group(
        holdings.withColumn("moved_by", ceil_to("ts", DAY)),
        days,
        ["moved_by"],
        {"balance": col("balance")},
    )
    age = col("ts") - col("moved_by")
    band = greatest(
        *(when(age >= band * DAY, band).otherwise(0) for band in AGE_BANDS_DAYS)
    )
    day_total = F.sum("balance").over(Window.partitionBy("day"))
    return (
        cohort_totals.groupBy(
            period_end_date("ts").alias("day"), band.alias("band_days")
        )
        .agg(
            F.sum("members").alias("addresses"),
            F.sum("balance").cast(UNIT_SUM_TYPE).alias("balance"),
        )
        .withColumn("share", col("balance").cast("double") / day_total)
    )


def _add_balance_as_double(balances: DataFrame) -> DataFrame:
    """Add ``size``, the balance cast to double, which resolves most comparisons much faster."""
    return balances.withColumn("size", col("balance").cast("double"))


def _rank_balances(holdings: DataFrame, periods: Periods) -> DataFrame:
    """Rank identical versions as a group per period end, counting tied, higher and all holders.

    To avoid sorting a whole period in one task, balances are ranked within range segments, then
    offset by the totals of all higher segments. ``total_above`` is populated only for the segment
    where it crosses half of the total. Versions are repartitioned by segment before being exploded
    to one row per period.
    """
    versions = materialize(
        align_to_periods(holdings.select(*_VERSION_COLUMNS), periods)
    )
    segmented = add_range_segment(_add_balance_as_double(versions), "size")

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        return zeroifnull(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    period_window = Window.partitionBy("ts")
    balance = col("balance")
    offset_window = period_window.orderBy(desc("segment"))
    total = F.sum(balance).over(period_window)
    total_above = sum_preceding(balance, offset_window)
    crosses_half = (2 * total_above <= total) & (2 * (total_above + balance) > total)
    offset = struct(
        F.sum("members").over(period_window).alias("holders"),
        total.alias("total"),
        sum_preceding(col("members"), offset_window).alias("holders_above"),
        when(crosses_half, total_above).alias("total_above"),
    )
    offsets = sum_active_versions_by_group(
        segmented, periods, ["segment"], {"balance": balance}
    ).select(
        "segment",
        col("ts").alias("valid_from"),
        (col("ts") + periods.step).alias("valid_to"),
        offset.alias("offset"),
    )
    tie_counts = segmented.groupBy("segment", "size", *_VERSION_COLUMNS).agg(
        count("*").alias("tied")
    )
    partitioned = tie_counts.unionByName(
        offsets, allowMissingColumns=True
    ).repartitionById(get_shuffle_partitions(holdings), "segment")

    # Offset rows have a null balance, so they sort first within each segment and period.
    segment_window = Window.partitionBy("segment", "ts").orderBy(
        desc_nulls_first("size"), desc("balance")
    )
    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        explode_to_snapshots(partitioned, periods)
        .withColumns(
            {
                "offset": first("offset").over(running_window),
                "tied_above": sum_preceding(col("tied"), segment_window),
                "held_above": sum_preceding(balance * col("tied"), segment_window),
            }
        )
        .filter("balance IS NOT NULL")
        .selectExpr(
            "ts",
            "size",
            "balance",
            "tied",
            "offset.holders",
            "offset.total",
            "offset.holders_above + tied_above AS holders_above",
            "offset.total_above + held_above AS total_above",
        )
    )
