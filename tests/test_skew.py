"""Check that skew-aware joins and windows match plain Spark results and distribute hot keys."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, last

from tallyline.operators.skew import (
    HotKeys,
    fits_broadcast,
    skew_aware_join,
    add_preceding_value,
    add_range_segment,
)
from tests.support.compare import assert_results_equal, rows, without_broadcasts

NUM_ROWS = 6000


@pytest.fixture
def facts(spark):
    """Return skewed rows: a third have key 5, a third a null key, and tx_index has one huge gap."""
    return spark.range(NUM_ROWS).selectExpr(
        "IF(id = 0, -1000000000000000, id) AS tx_index",
        "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id % 700 END AS key",
        "IF(id % 1100 < 7, id, NULL) AS value",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, facts, how):
    lookup_df = spark.range(500).selectExpr("int(id) AS key", "string(id) AS name")
    with without_broadcasts(spark):
        assert_results_equal(
            skew_aware_join(facts, lookup_df, "key", how),
            facts.join(lookup_df, "key", how),
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_small_input_prefilters_large_lookup_with_broadcast_semi_join(
    spark, facts, how, capsys
):
    lookup_df = spark.range(3, 2_000_000).selectExpr("id AS key", "-id AS name")
    assert fits_broadcast(facts) and not fits_broadcast(lookup_df)
    joined_df = skew_aware_join(facts, lookup_df, "key", how)
    joined_df.explain()
    assert re.search(r"BroadcastHashJoin .*LeftSemi", capsys.readouterr().out)
    assert_results_equal(
        joined_df, facts.join(lookup_df.filter("key < 700"), "key", how)
    )


def test_salting_splits_hot_keys_into_small_buckets(facts):
    hot_keys = HotKeys.count(facts, ["key"])
    assert len(hot_keys.hashes) == 2
    bucket_counts_df = (
        hot_keys.scatter(facts, "tx_index").groupBy("key", "_salt").count()
    )
    assert max(rows(bucket_counts_df, "count"))[0] < NUM_ROWS / 10


def test_range_segments_are_ordered_and_balanced_despite_outliers(facts):
    agg_exprs = (F.min("tx_index"), F.max("tx_index"), count("*"))
    segments = rows(
        add_range_segment(facts, "tx_index").groupBy("segment").agg(*agg_exprs)
    )
    assert all(
        previous[2] < current[1] for previous, current in zip(segments, segments[1:])
    )
    assert max(segment[3] for segment in segments) < NUM_ROWS / 8


@pytest.mark.parametrize(
    "by", [[], ["key"], ["tx_index"]], ids=["whole", "hot", "even"]
)
def test_preceding_value_matches_plain_window(facts, by):
    window = (
        Window.partitionBy(*by)
        .orderBy("tx_index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = facts.withColumn(
        "before", last("value", ignorenulls=True).over(window)
    )
    assert_results_equal(
        add_preceding_value(facts, "before", "value", "tx_index", by), expected_df
    )
