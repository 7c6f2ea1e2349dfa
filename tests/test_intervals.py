"""Check totals and rankings over validity intervals against full period-end snapshots."""

import random

import pytest
from pyspark.sql.functions import asc, col, desc

from tallyline.operators import intervals
from tallyline.operators.periods import Periods
from tests.support.compare import rows
from tests.support.ledgers import make_df

SCHEMA = "name bigint, valid_from bigint, valid_to bigint, size bigint"
SIZE_COLUMN = "size"


@pytest.fixture(params=[0, 1, 16, 37], ids="{} periods".format)
def periods(request):
    return Periods(103, 103 + 10 * request.param, step=10)


@pytest.fixture
def versions():
    rng = random.Random(3)
    starts = [rng.randrange(80, 500) for _ in range(300)]
    return [
        (
            name,
            start,
            rng.choice([None, start + 1, start + rng.randrange(200)]),
            rng.randrange(40),
        )
        for name, start in enumerate(starts)
    ]


def copies(versions, periods):
    """Return a snapshot of the active versions' (name, size) pairs for each period end."""
    return {
        end: [
            (name, size)
            for name, start, stop, size in versions
            if start <= end < (stop or 999)
        ]
        for end in range(periods.first_end, periods.beyond, periods.step)
    }


def test_totals_match_snapshots(spark, versions, periods):
    versions_df = make_df(spark, SCHEMA, versions)
    totals_df = intervals.sum_active_versions(
        versions_df, periods, {SIZE_COLUMN: col(SIZE_COLUMN)}
    )
    snapshots = copies(versions, periods).items()
    assert rows(totals_df) == [
        (end, sum(size for _, size in snapshot)) for end, snapshot in snapshots
    ]


def test_group_totals_match_snapshots(spark, versions, periods):
    totals_df = intervals.sum_active_versions_by_group(
        make_df(spark, SCHEMA, versions), periods, [SIZE_COLUMN], {}
    )
    assert rows(totals_df, "ts", SIZE_COLUMN, "members") == [
        (end, size, [row_size for _, row_size in snapshot].count(size))
        for end, snapshot in copies(versions, periods).items()
        for size in sorted({size for _, size in snapshot})
    ]


def test_top_n_ranking_matches_snapshots(spark, versions, periods):
    versions_df = make_df(spark, SCHEMA, versions)
    top_df = intervals.rank_top_active_versions(
        versions_df, periods, [desc(SIZE_COLUMN), asc("name")], places=5
    )
    assert rows(top_df, "ts", "place", "name") == [
        (end, rank, name)
        for end, snapshot in copies(versions, periods).items()
        for rank, (name, _) in enumerate(
            sorted(snapshot, key=lambda row: -row[1])[:5], 1
        )
    ]
