"""Evaluate each model on held-out data or against a simpler baseline."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyline import Ledger
from tallyline.functions.times import DAY, HOUR, WEEK
from tallyline.models.forecast import forecast_counts
from tallyline.operators.periods import Periods
from tallyline.plans import models
from tallyline.settings import DEFAULTS
from tests.support.compare import assert_results_equal, rows
from tests.support.ledgers import make_df, payment, write_ledger_tables


@pytest.fixture(params=["medium", "large"])
def sample(request):
    return request.getfixturevalue(f"{request.param}_ledger")


def test_held_out_exchange_wallets_outscore_other_accounts(spark, sample):
    scores_pdf = models.exchange_wallet_scores(spark, sample).toPandas()
    assert scores_pdf.score.between(0, 1).all()
    holdout_pdf = scores_pdf[scores_pdf.held_out]
    listed_scores = holdout_pdf.score[holdout_pdf.listed]
    unlisted_scores = holdout_pdf.score[~holdout_pdf.listed]
    margins = np.subtract.outer(listed_scores.to_numpy(), unlisted_scores.to_numpy())
    assert (margins > 0).mean() >= 0.9


def test_detects_unlisted_hub_without_holdout_label_leakage(spark, tmp_path):
    rng = random.Random(4)
    hubs, customers = [1, 2, 3, 4, 5], range(10, 200)
    txns = [
        payment(-2, 0, 10, 10, 0),
        payment(-1, 0, 999, None, None, swept=None, close=11),
    ]
    for index in range(1500):
        sender, receiver = rng.sample([rng.choice(hubs), rng.choice(customers)], 2)
        txns.append(payment(index, index * 600, sender, receiver, rng.randint(1, 50)))

    def score_wallets(subdir, exchange_ids):
        data_dir = write_ledger_tables(
            tmp_path / subdir,
            ledger_txns=txns,
            ledger_accounts=[(account, f"A{account}") for account in range(200)],
            exchange_addresses=[(f"A{account}",) for account in exchange_ids],
        )
        return models.exchange_wallet_scores(spark, data_dir).select(
            "account_id", "score"
        )

    original_df = score_wallets("honest", [1, 1, 2, 3, 4])
    assert (
        sorted(original_df.toPandas().nlargest(len(hubs), "score").account_id) == hubs
    )
    assert_results_equal(score_wallets("relabelled", [1, 2, 3, 12, 16]), original_df)


def test_wallet_scores_are_equal_without_positive_training_examples(spark, tmp_path):
    data_dir = write_ledger_tables(
        tmp_path,
        ledger_txns=[payment(1, 0, 1, 2, 5), payment(2, 0, 4, None, None)],
        ledger_accounts=list(enumerate("ABCDE")),
        exchange_addresses=[("E",)],
    )
    scores = rows(
        models.exchange_wallet_scores(spark, data_dir), "address", "listed", "score"
    )
    assert scores == [("B", False, 0.5), ("C", False, 0.5), ("E", True, 0.5)]


def test_segments_are_compact_and_assign_accounts_to_nearest_centroid(spark, sample):
    segments_pdf = models.account_segments(spark, sample).toPandas()
    features = segments_pdf.filter(like="log_")
    centroids = features.groupby(segments_pdf.segment).mean()
    assert list(centroids.index) == list(range(6))
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(segments_pdf)), segments_pdf.segment
    ]
    assert (
        assigned_sq_distances.sum()
        <= 0.25 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.9


def test_similar_accounts_share_a_segment(spark, tmp_path):
    txns = [payment(-2, 0, 900, None, 5), payment(-1, 0, 901, 902, 0)]
    for profile_id, (count, amount) in enumerate([(1, 1), (30, 100), (2, 10**8)]):
        for sender in range(20 * profile_id, 20 * profile_id + 10):
            for _ in range(count):
                txns.append(
                    payment(
                        len(txns), 0, sender, sender + 10, amount * (1 + sender / 999)
                    )
                )

    segments_pdf = models.account_segments(
        spark, write_ledger_tables(tmp_path, ledger_txns=txns)
    ).toPandas()
    members = sorted(
        sorted(group) for _, group in segments_pdf.groupby("segment").account_id
    )
    assert members == [
        list(range(first_id, first_id + 10)) for first_id in range(0, 60, 10)
    ]


def test_forecast_learns_daily_seasonality_and_predicts_zero_for_inactive_asset(spark):
    hours = Periods(0, 6 * WEEK)
    hour_ends = range(hours.first_end, hours.beyond, HOUR)
    counts = [(1, ts, 40 if ts % DAY > 12 * HOUR else 10) for ts in hour_ends]
    counts += [(2, HOUR, 100), (3, HOUR, 99), (3, hours.until, 500)]
    metrics_df = make_df(spark, "asset_id bigint, ts bigint, count bigint", counts)

    by_asset = dict(
        iter(forecast_counts(metrics_df, hours).toPandas().groupby("asset_id"))
    )
    assert list(by_asset) == [1, 2]
    assert list(by_asset[1].predicted) == pytest.approx(
        list(by_asset[1].actual), rel=0.1
    )
    assert list(by_asset[2].predicted) == [0] * 336


def test_forecast_beats_seasonal_naive_and_training_mean_baselines(spark, sample):
    forecast_pdf = models.hourly_count_forecast(spark, sample).toPandas()
    ledger = Ledger(spark, sample)
    counts_pdf = ledger.asset_metrics(ledger.hours).toPandas()
    training_totals = (
        counts_pdf[counts_pdf.ts < forecast_pdf.ts.min()]
        .groupby("asset_id")["count"]
        .sum()
    )
    assert forecast_pdf.groupby("asset_id").size().to_dict() == dict.fromkeys(
        training_totals.index[training_totals >= 100], 336
    )

    actual_counts = counts_pdf.set_index(["asset_id", "ts"])["count"].to_dict()
    for row in forecast_pdf.itertuples():
        assert row.actual == actual_counts.get((row.asset_id, row.ts), 0)
        assert row.baseline == actual_counts.get((row.asset_id, row.ts - WEEK), 0)

    def mse(predictions):
        return ((forecast_pdf.actual - predictions) ** 2).mean()

    training_mean = forecast_pdf.asset_id.map(training_totals) / (
        len(ledger.hours) - 336
    )
    assert (forecast_pdf.predicted >= 0).all()
    assert mse(forecast_pdf.predicted) <= min(
        mse(forecast_pdf.baseline), 0.9 * mse(training_mean)
    )


def test_last_day_does_not_leak_into_forecast(spark, small_ledger):
    ledger = Ledger(spark, small_ledger)
    metrics_df = ledger.asset_metrics(ledger.hours)
    spiked_count = when(col("ts") > ledger.hours.until - DAY, 1000).otherwise(
        col("count")
    )
    original_df, spiked_df = (
        forecast_counts(counts_df, ledger.hours).drop("actual")
        for counts_df in (metrics_df, metrics_df.withColumn("count", spiked_count))
    )
    assert_results_equal(spiked_df, original_df)


def test_forecast_requires_four_weeks_of_history(spark, medium_ledger):
    settings = replace(DEFAULTS, now=DEFAULTS.start + 4 * WEEK - 1)
    assert models.hourly_count_forecast(spark, medium_ledger, settings).isEmpty()


def test_detects_injected_anomalies_regardless_of_sender_scale(spark, tmp_path):
    rng = random.Random(2)
    txns = [payment(-1, 0, 999, None, None, swept=None)]
    injected = set()
    for sender in range(40):
        typical_amount = 10 ** (sender % 8 - 1)
        for i in range(60):
            amount = typical_amount * rng.lognormvariate(0, 0.4)
            if i == 30 and sender % 3 == 0:
                amount = typical_amount * 40
                injected.add(len(txns))
            txns.append(
                payment(
                    len(txns), rng.randrange(WEEK), sender, rng.randrange(5), amount
                )
            )

    data_dir = write_ledger_tables(tmp_path, ledger_txns=txns)
    scores_pdf = models.payment_anomaly_scores(spark, data_dir).toPandas()
    assert len(scores_pdf) == len(txns) and (scores_pdf.score >= 0).all()
    assert set(scores_pdf.nlargest(len(injected), "score").tx_index) == injected
    flagged = set(scores_pdf.tx_index[scores_pdf.is_unusual])
    assert injected <= flagged and len(flagged - injected) <= 0.005 * len(txns)
    assert scores_pdf.usual_coins[scores_pdf.sender_id == 4].median() == pytest.approx(
        1000, rel=0.2
    )
