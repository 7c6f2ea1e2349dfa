"""Compare graph algorithms and fund tracing with sequential references on edge-case graphs."""

import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tallyline import Ledger
from tallyline.operators import graph, mixing, tracing
from tallyline.plans.watchlist import watchlist_expansion
from tests.support.compare import rows
from tests.support.ledgers import (
    UNITS_PER_COIN,
    make_df,
    make_genesis_row,
    payment,
    write_ledger_tables,
)


def assert_search_matches_reference(spark, pairs, seeds):
    edges = [
        (source, target, index, -index) for index, (source, target) in enumerate(pairs)
    ]
    expected = {seed: (seed, None, None, None, seed, 0) for seed in seeds}
    for source, target, index, ts in edges:
        if source in expected and target not in expected:
            *_, root, depth = expected[source]
            expected[target] = (target, index, ts, source, root, depth + 1)

    arrivals = graph.find_earliest_arrivals(
        make_df(
            spark, "source bigint, target bigint, tx_index bigint, ts bigint", edges
        ),
        make_df(
            spark,
            "node bigint, root bigint, depth int",
            [(seed, seed, 0) for seed in seeds],
        ),
    )
    assert rows(arrivals) == sorted(expected.values())
    return expected


def test_watchlist_ignores_account_closure_before_sender_was_listed(spark, tmp_path):
    closures = [(2, 3), (1, 2), (2, 4), (4, 1)]
    data_dir = write_ledger_tables(
        tmp_path,
        ledger_txns=[
            payment(i, i, a, None, 0, close=b) for i, (a, b) in enumerate(closures, 1)
        ],
        ledger_accounts=list(enumerate("ABCD", 1)),
        excluded_addresses=[("A",)],
    )
    assert rows(watchlist_expansion(spark, data_dir)) == [
        ("A", None, None, None, "A", 0),
        ("B", 2, 2, "A", "A", 1),
        ("D", 3, 3, "B", "A", 2),
    ]


def test_earliest_arrivals_on_dense_graph_with_long_chain(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(80), rng.randrange(80)) for _ in range(700)]
    pairs += [(5, 1000)]
    for node in range(1000, 3000):
        pairs += [(node, node + 1)] * rng.randint(1, 2)
    # Add a path with shuffled duplicate edges, some of which occur before the path is reached.
    pairs += rng.sample(
        [(5, 100), *((node, node + 1) for node in range(100, 105))] * 5, 30
    )
    assert assert_search_matches_reference(spark, pairs, (0, 1, 999))[3000][-1] > 2000


@pytest.mark.parametrize("second_sender", [lambda node: node - 2, lambda node: -node])
def test_deep_chain_with_two_senders_per_node_converges_quickly(
    spark, monkeypatch, second_sender
):
    update_counts = []
    original_improvements = graph._improvements

    def spy_improvements(*tables):
        updates, count = original_improvements(*tables)
        update_counts.append(count)
        return updates, count

    monkeypatch.setattr(graph, "_improvements", spy_improvements)
    pairs = [
        (sender, node)
        for node in range(1, 1500)
        for sender in (node - 1, second_sender(node))
    ]
    assert assert_search_matches_reference(spark, pairs, (0,))[1499][-1] == 1499
    assert (
        len(update_counts) < 2 * graph.STEPS_PER_POINTER_JUMP
        and sum(update_counts) < 2 * 1500
    )


def test_connected_components_of_shuffled_path_star_and_disjoint_pairs(spark):
    rng = random.Random(7)
    path = rng.sample(range(1000), 1000)
    edges = [
        *zip(path, path[1:]),
        *((leaf, 2999) for leaf in range(2000, 2999)),
        (9000, 9000),
    ]
    edges += [(node + 1, node) for node in range(4000, 4100, 2)] * 2
    expected = [(node, 0) for node in range(1000)] + [
        (node, 2000) for node in range(2000, 3000)
    ]
    expected += [(node, node - node % 2) for node in range(4000, 4100)]
    assert (
        rows(graph.connected_components(make_df(spark, "a bigint, b bigint", edges)))
        == expected
    )


def test_fund_tracing_matches_sequential_reference(spark, tmp_path):
    rng = random.Random(11)
    balances = defaultdict(int, {0: 10**9, 1: 10**8, 2: 10**6})
    genesis_rows = [
        make_genesis_row(f"A{account}", coins * UNITS_PER_COIN)
        for account, coins in balances.items()
    ]
    shares = defaultdict(float, {0: 1.0})

    def apply_transfer(sender, target, coins):
        balances[sender] -= coins
        balances[target] += coins
        if coins and target not in (0, sender):
            shares[target] += (
                coins / balances[target] * (shares[sender] - shares[target])
            )

    txns = []
    for index in range(3000):
        sender = rng.choice(
            [2, 2, rng.randrange(40), rng.randrange(40), rng.randrange(40)]
        )
        candidates = [
            account
            for account in (2, *rng.sample(range(3, 40), 3))
            if account != sender
        ]
        receiver, close_to = rng.sample(candidates, 2)
        amount = rng.randint(0, balances[sender] // (50 if sender < 2 else 1))
        apply_transfer(sender, receiver, amount)
        close_to = close_to if sender >= 2 and rng.random() < 0.1 else None
        close_amount = balances[sender] if close_to else 0
        apply_transfer(sender, close_to or sender, close_amount)
        balances_after = (balances[sender], balances[receiver], balances.get(close_to))
        txns.append(
            payment(
                index,
                index // 100,
                sender,
                receiver,
                amount,
                balances_after,
                close_to,
                close_amount,
            )
        )
    # The last receipt has no recorded balance, so its weight is based on the previous balance.
    apply_transfer(0, 1, 1000)
    txns.append(payment(3000, 30, 0, 1, 1000, (balances[0], None)))

    data_dir = write_ledger_tables(
        tmp_path,
        ledger_txns=rng.sample(txns, len(txns)),
        ledger_accounts=[(account, f"A{account}") for account in range(40)],
        genesis_balances=[*genesis_rows, make_genesis_row("idle", 5)],
        excluded_addresses=[("A0",)],
    )
    ledger = Ledger(spark, data_dir)

    def trace_shares(txns_df, slices=None):
        inputs = txns_df, ledger.accounts, ledger.genesis, ledger.excluded
        return dict(
            rows(
                tracing.compute_treasury_shares(*inputs, slices),
                "address",
                "treasury_share",
            )
        )

    expected = {
        "idle": 0.0,
        **{f"A{account}": round(shares[account], 9) for account in range(40)},
    }
    assert trace_shares(ledger.txns) == expected
    early_txns = ledger.txns.where("tx_index < 250")
    assert trace_shares(early_txns, slices=2) == trace_shares(early_txns, slices=64)
    assert sum(0.05 < value < 0.95 for value in expected.values()) > 10


def measure_peak_memory(function, *frames):
    tracemalloc.start()
    try:
        return function(*frames), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_slice_mixing_peak_memory_is_under_twice_receipts_size():
    rng = np.random.default_rng(3)
    num_receipts = 100_000
    num_accounts = 20_000
    senders = rng.permutation(num_receipts) % num_accounts
    receipts = pd.DataFrame(
        {
            "account_id": (senders + rng.integers(1, num_accounts, num_receipts))
            % num_accounts,
            "sender_id": senders,
            "weight": rng.random(num_receipts),
            "tx_index": rng.permutation(num_receipts),
            "step": np.int32(1),
            "slice": np.int32(0),
        }
    )
    shares = rng.random(num_accounts)
    account_ids = rng.permutation(num_accounts)
    opening_shares = pd.DataFrame(
        {"account_id": account_ids, "opening": shares[account_ids]}
    )
    for target, sender, weight, *_ in receipts.sort_values("tx_index").itertuples(
        index=False
    ):
        shares[target] += weight * (shares[sender] - shares[target])

    waves, arrange_peak_bytes = measure_peak_memory(mixing.arrange_in_waves, receipts)
    shuffled = waves.sample(frac=1, random_state=1, ignore_index=True)
    actual, scan_peak_bytes = measure_peak_memory(
        mixing.closing_shares, shuffled, opening_shares
    )
    np.testing.assert_allclose(
        actual["closing"], shares[actual["account_id"]], rtol=0, atol=1e-12
    )
    assert max(arrange_peak_bytes, scan_peak_bytes) < 2 * receipts.memory_usage().sum()
