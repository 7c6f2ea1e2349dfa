"""Period ranges: a ledger's completed hours and the days, weeks and months derived from them."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tallyline.functions.times import DAY, HOUR, WEEK

# More than a century of hours. Regardless of ledger size, this limit makes it safe to broadcast
# a table with one row per period or to run an unpartitioned window over it.
MAX_PERIODS = 1_000_000

_FIRST_MONDAY_TS = 4 * DAY


@dataclass(frozen=True)
class Periods:
    """Consecutive periods covering ``[since, until)``, each identified by its end."""

    since: int
    until: int
    step: int = HOUR

    def __post_init__(self) -> None:
        if not 0 <= self.until - self.since <= MAX_PERIODS * self.step:
            raise ValueError(f"{self} must hold between 0 and {MAX_PERIODS} periods")

    def __len__(self) -> int:
        return (self.until - self.since) // self.step

    @property
    def first_end(self) -> int:
        return self.since + self.step

    @property
    def beyond(self) -> int:
        """The exclusive upper bound for period ends, one step after ``until``."""
        return self.until + self.step

    def ends(self, spark: SparkSession) -> DataFrame:
        """Return one row per period, with its end as ``ts``."""
        return spark.range(
            self.first_end, self.beyond, self.step, numPartitions=1
        ).toDF("ts")

    def contain(self, ts_column: str = "ts") -> Column:
        """Return a filter for timestamps in ``[since, until)`` that supports predicate pushdown."""
        return (col(ts_column) >= self.since) & (col(ts_column) < self.until)

    def days(self) -> Periods:
        """Return the days whose end (midnight) coincides with the end of one of these hours."""
        return self._coarser(DAY, origin=0)

    def weeks(self) -> Periods:
        """Return the weeks whose end (Monday 00:00) coincides with the end of one of these hours."""
        return self._coarser(WEEK, origin=_FIRST_MONDAY_TS)

    def months(self) -> Periods:
        """Return the months that end within these hours, indexed by months since January 1970."""
        since, until = (time.gmtime(ts) for ts in (self.since, self.until))
        return Periods(
            *((t.tm_year - 1970) * 12 + t.tm_mon - 1 for t in (since, until)), step=1
        )

    def _coarser(self, step: int, origin: int) -> Periods:
        return Periods(
            *(ts - (ts - origin) % step for ts in (self.since, self.until)), step=step
        )


def get_elapsed_hours(since: int, watermark: int | None, now: int) -> Periods:
    """Return the hours after ``since`` that end at or before both ``watermark`` and ``now``."""
    cutoff = since if watermark is None else max(since, min(watermark, now))
    return Periods(since, cutoff - cutoff % HOUR)


def get_completed_hours(txns: DataFrame, since: int, now: int) -> Periods:
    """Return the complete hours after ``since``: those with a transaction at or after their end."""
    watermark = txns.filter(col("ts") >= since).agg(F.max("ts")).first()[0]
    return get_elapsed_hours(since, watermark, now)


def fill_missing_periods(df: DataFrame, periods: Periods) -> DataFrame:
    """Add a null row for each missing period end ``ts``. Expects at most one row per period."""
    return periods.ends(df.sparkSession).join(broadcast(df), "ts", "left")
