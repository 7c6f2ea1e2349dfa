"""A synthetic ledger of six transactions, small enough to calculate its metrics by hand."""

from __future__ import annotations

from pathlib import Path

from tallyline import Settings
from tests.support.ledgers import (
    UNITS_PER_COIN,
    make_genesis_row,
    page,
    payment,
    write_ledger_tables,
)

START = 1704067200
SETTINGS = Settings(start=START, now=None)

FUND, A, B, C, D, EXCHANGE = range(1, 7)

TRANSACTIONS = [
    payment(1, START, A, B, 100_000_000, (799_998_999, 100_001_000)),
    payment(2, START + 3599, B, C, 1000, (100_000_000, 1000)),
    payment(3, START + 3600, C, A, 400, (0, 799_999_399, 600), close=D, swept=600),
    payment(4, START + 3700, A, B, 50, swept=None, tx_type="axfer", asset_id=312769),
    payment(5, START + 10800, FUND, EXCHANGE, 20_000_000, (8_980_000_000, 20_000_000)),
    payment(6, START + 14400, A, B, 0, (799_999_399, 100_000_000)),
]

GENESIS_BALANCES = {
    "F": 9_000_000_000,
    "A": 899_998_999,
    "REWARDS_POOL": 10**8,
    "B": 1000,
    "FEE_SINK": 1,
}

# ts, supply, realized cap, market cap, MVRV, z-score, realized price, velocity, NVT, price
EXPECTED_ECONOMICS = [
    (START + 3600, 900000000, 180000000, 180000000, 1.0, None, 0.2, 0.111, 1.8, 0.2),
    (
        START + 7200,
        900000000,
        220000000,
        225000000,
        1.023,
        None,
        0.244,
        0.111,
        2.25,
        0.25,
    ),
    (
        START + 10800,
        900000010,
        220000002.5,
        225000002.5,
        1.023,
        None,
        0.244,
        0.111,
        2.25,
        0.25,
    ),
    (
        START + 14400,
        920000010,
        228000004.15,
        368000004,
        1.614,
        5.389,
        0.248,
        0.13,
        3.067,
        0.4,
    ),
]


def write_worked_example(data_dir: Path, **overrides) -> str:
    tables = {
        "ledger_txns": TRANSACTIONS,
        "ledger_accounts": list(enumerate("FABCDX", start=FUND)),
        "ledger_blocks": [
            (1, START + 10, 10**8 * UNITS_PER_COIN, UNITS_PER_COIN),
            (2, START + 7200, 99_999_990 * UNITS_PER_COIN, 11 * UNITS_PER_COIN),
        ],
        "candle_pages": [
            page(1, {START + 3600: 0.2, START + 7200: 0.25, START + 14400: 0.4})
        ],
        "genesis_balances": [
            make_genesis_row(name, coins * UNITS_PER_COIN)
            for name, coins in GENESIS_BALANCES.items()
        ],
        "excluded_addresses": [("F", "fund"), ("REWARDS_POOL", "protocol")],
        "exchange_addresses": [("X", "exchange")],
    }
    return write_ledger_tables(data_dir, **{**tables, **overrides})
