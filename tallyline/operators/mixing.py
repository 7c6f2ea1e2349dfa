"""Vectorized proportional mixing within one slice of the ledger.

A *slot* is an index into the shares array: one per account for its opening share, ordered by id,
followed by one per receipt for the resulting share. Receipts are grouped once into *waves*
(dependency levels), each of which reads sender shares only from slots written before that wave.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd

WAVES_SCHEMA = "slice int, wave int, target int, slot int, source_slot int, own_slot int, weight double"


def arrange_in_waves(receipts: pd.DataFrame) -> pd.DataFrame:
    """Assign each receipt in a slice its wave and the slots it reads and writes."""
    order = np.lexsort((receipts["step"], receipts["tx_index"]))
    endpoints = receipts["sender_id"], receipts["account_id"]
    account_ids = np.union1d(*(ids.unique() for ids in endpoints))
    source, target = (
        account_ids.searchsorted(ids).astype(np.int32)[order] for ids in endpoints
    )
    slot = np.arange(len(account_ids), len(account_ids) + len(order), dtype=np.int32)
    wave, source_slot, own_slot = _assign_waves_and_slots(
        source, target, len(account_ids)
    )
    columns = {name: receipts[name].to_numpy()[order] for name in ("slice", "weight")}
    columns.update(
        wave=wave, target=target, slot=slot, source_slot=source_slot, own_slot=own_slot
    )
    return pd.DataFrame(columns, copy=False)


def closing_shares(waves: pd.DataFrame, parties: pd.DataFrame) -> pd.DataFrame:
    """Compute each party's ``closing`` share from its ``opening`` share and the slice's receipts."""
    order = np.lexsort((waves["slot"], waves["target"], waves["wave"]))
    target, slot, source_slot, own_slot, weight = (
        waves[name].to_numpy()
        for name in ("target", "slot", "source_slot", "own_slot", "weight")
    )
    first_slot = parties["account_id"].to_numpy().argsort().argsort()
    shares = np.zeros(len(parties) + len(waves))
    shares[first_slot] = parties["opening"]
    for start, stop in pairwise(np.bincount(waves["wave"]).cumsum()):
        rows = order[start:stop]
        targets = target[rows]
        retention = 1 - weight[rows]
        is_run_start = np.concatenate([[True], targets[1:] != targets[:-1]])
        carryover = np.where(is_run_start, retention * shares[own_slot[rows]], 0)
        contributions = weight[rows] * shares[source_slot[rows]] + carryover
        shares[slot[rows]] = _solve_linear_recurrence(
            np.where(is_run_start, 0, retention), contributions
        )

    last_slot = np.arange(len(parties), dtype=slot.dtype)
    np.maximum.at(last_slot, target, slot)
    return pd.DataFrame(
        {**parties, "closing": shares[last_slot[first_slot]]}, copy=False
    )


def _assign_waves_and_slots(
    sources: np.ndarray, targets: np.ndarray, num_accounts: int
) -> np.ndarray:
    """Return the wave, sender slot and receiver slot of each receipt, given in ledger order."""
    assignments = np.empty((3, len(targets)), np.int32)
    # Memoryviews index almost as fast as lists, without storing a Python object per element.
    waves, source_slots, own_slots = map(memoryview, assignments)
    latest_slot = memoryview(np.arange(num_accounts, dtype=np.int32))
    latest_wave = memoryview(np.zeros(num_accounts, np.int32))
    for row, (source, target) in enumerate(
        zip(memoryview(sources), memoryview(targets))
    ):
        source_slots[row], own_slots[row] = latest_slot[source], latest_slot[target]
        waves[row] = latest_wave[target] = max(
            latest_wave[target], latest_wave[source] + 1
        )
        latest_slot[target] = num_accounts + row
    return assignments


def _solve_linear_recurrence(coeffs: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Solve ``x[i] = coeffs[i] * x[i - 1] + terms[i]`` in place by recursive doubling.

    ``coeffs[0]`` must be 0.
    """
    stride = 1
    while coeffs.any():
        terms[stride:] += coeffs[stride:] * terms[:-stride]
        coeffs[stride:] = coeffs[stride:] * coeffs[:-stride]
        stride *= 2
    return terms
