"""Generate a random synthetic ledger covering edge cases and malformed data.

It includes out-of-order timestamps, a hot account that sends a third of the transactions, two IDs
sharing an address, a fee sink missing from genesis, and hour, day and threshold boundary values.
"""

from __future__ import annotations

import json
import random
from decimal import Decimal
from pathlib import Path

from tallyline.functions.times import DAY, HOUR
from tallyline.settings import DEFAULTS
from tests.support.ledgers import (
    UNITS_PER_COIN,
    make_genesis_row,
    moment,
    page,
    write_ledger_tables,
)

_END_TIME = DEFAULTS.cohort_report_time + 2 * DAY
_NUM_ACCOUNTS = 60
_HOT_ACCOUNT_ID = 7
_PRICE_FIELDS = ("low", "high", "open", "close")

_EDGE_CASE_UNITS = [
    0,
    0,
    1,
    4999,
    5000,
    UNITS_PER_COIN,
    *(10**power for power in range(9, 15)),
]

# Deliberately malformed API responses.
_MALFORMED_RESPONSE_BODIES = [
    None,
    "",
    "<html>back soon</html>",
    "null",
    '{"history":null,"balance":null}',
    '{"history":{},"balance":"7"}',
    '[{"history":[{"timestamp":1570000000,"close":9}],"balance":7}]',
    '{"balance":7,"history":[{"timestamp":1570000000,"close":9}]',
    '{"balance":7,"history":[{"timestamp":1570000000,"close":9}]} and more',
    "{'balance':7,'history':[{'timestamp':1570000000,'close':9}]}",
    '{"balance":1.5}',
    '{"balance":1000000000000000000000000}',
]


def write_edge_case_ledger(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    accounts = [(1, "REWARDS_POOL"), (2, "FEE_SINK"), (_NUM_ACCOUNTS, "A20")]
    accounts += [
        (number, f"A{number}") for number in range(3, _NUM_ACCOUNTS) if number % 17
    ]
    holders = [
        "REWARDS_POOL",
        "idle",
        "Ünicode",
        *(f"A{number}" for number in range(3, 12)),
    ]
    return write_ledger_tables(
        data_dir,
        ledger_txns=_generate_transactions(rng),
        ledger_accounts=accounts,
        ledger_blocks=[
            (
                number,
                _random_timestamp(rng) + 9 * DAY,
                _random_units(rng),
                _random_units(rng),
            )
            for number in range(150)
        ],
        candle_pages=_generate_pages(rng),
        account_snapshots=_generate_responses(rng),
        genesis_balances=[
            make_genesis_row(
                address, _random_units(rng), rng.choice(["0", "0.05", "0.24"])
            )
            for address in holders
        ],
        excluded_addresses=[
            ("REWARDS_POOL", "protocol", None),
            ("A3", 'Fund "One", Ltd. ', "https://fund.example"),
            ("A14", None, None),
            ("unused", "", ""),
        ],
        exchange_addresses=[
            ("A7", "Zeta", None),
            ("A7", "Alpha", None),
            ("A7", None, None),
            ("A8", "Alpha", None),
            ("A9", None, None),
            ("A14", "unknown", None),
            ("A20", "alpha", None),
            ("a21", "Zeta", None),
            ("A22 ", "Zeta", None),
        ],
        daily_prices=_generate_prices(rng),
    )


def _random_units(rng: random.Random) -> int:
    if rng.random() < 0.4:
        return rng.choice(_EDGE_CASE_UNITS) + rng.choice([0, 0, 1])
    return int(10 ** rng.uniform(3, 14.5))


def _random_timestamp(rng: random.Random) -> int:
    midnight = rng.randrange(DEFAULTS.start - 3 * DAY, _END_TIME, 3 * DAY)
    return midnight + rng.choice(
        [0, 0, -1, 1, HOUR, HOUR - 1, DAY, rng.randrange(2 * DAY)]
    )


def _generate_transactions(rng: random.Random) -> list[dict]:
    def maybe_null(value, keep_probability=0.92):
        return value if rng.random() < keep_probability else None

    def random_account():
        return rng.randint(1, _NUM_ACCOUNTS + 2)

    rows, tx_index = [], 0
    for ts in sorted(_random_timestamp(rng) for _ in range(900)):
        tx_index += rng.choice([1, 1, 2, 10**9])
        ts = _random_timestamp(rng) if rng.random() < 0.06 else ts
        sender = _HOT_ACCOUNT_ID if rng.random() < 1 / 3 else random_account()
        receiver = rng.choice([sender, None, *(random_account() for _ in range(12))])
        tx_type = rng.choice(["pay"] * 14 + ["axfer"] * 5 + ["keyreg", "Pay", "pay "])
        is_asset_transfer = tx_type == "axfer"
        row = {
            "ts": ts,
            "txid": f"TX{tx_index}",
            "tx_type": tx_type,
            "asset_id": (
                rng.choice([312769, 31566704, 5, 6, 2**31]) if is_asset_transfer else -1
            ),
            "sender_id": sender,
            "receiver_id": receiver,
            "close_id": maybe_null(
                rng.choice([sender, receiver, *(random_account() for _ in range(6))]),
                0.1,
            ),
            "amount": maybe_null(
                _random_units(rng) * (10**6 if is_asset_transfer else 1)
            ),
            "close_amount": maybe_null(rng.choice([0, _random_units(rng)]), 0.6),
            **{
                f"{role}_balance": maybe_null(_random_units(rng))
                for role in ("sender", "receiver", "close")
            },
        }
        if rows and rng.random() < 0.05:
            row = dict(rng.choice(rows))
        delay = rng.choice([0, 0, 0, 1, 2, HOUR, rng.randrange(40 * DAY)])
        rows.append(
            {**row, "tx_index": tx_index, "loaded_at": moment(row["ts"] + delay)}
        )
    rng.shuffle(rows)
    return rows


def _generate_pages(rng: random.Random) -> list[tuple]:
    def make_candle(ts: int, is_valid: bool) -> dict:
        values = {name: round(rng.uniform(0.1, 0.9), 9) for name in _PRICE_FIELDS}
        values["volume"] = rng.choice([0, 12.5, rng.randrange(10**6)])
        if not is_valid:
            values[rng.choice(list(values))] = rng.choice(
                [None, "0.5", 12345.6, True, {"a": 1}]
            )
        return {"timestamp": ts, "note": "ignored", **values}

    pages = []
    for since in range(DEFAULTS.candles_since, _END_TIME - DAY, DAY):
        for pair in ("coin-usd", "312769-usd", "COIN-USD"):
            if pair != "coin-usd" and rng.random() < 0.5:
                continue
            history = [
                make_candle(since + hour * HOUR, True) for hour in (0, 8, 16, 24, 24)
            ]
            history += [
                make_candle(since + rng.randrange(1, 8 * HOUR), False) for _ in range(3)
            ]
            history += [
                rng.choice([None, 5, "x", {"timestamp": None}, {"timestamp": "9"}])
            ]
            body = json.dumps({"history": history})
            pages.append(
                page(len(pages), body, pair, fetched=since + rng.randrange(9 * DAY))
            )
    for body in _MALFORMED_RESPONSE_BODIES:
        pages.append(page(len(pages), body, fetched=_random_timestamp(rng)))
    pages.append(
        page(len(pages), {1570000000: 9}, status=503, fetched=_random_timestamp(rng))
    )
    return pages + rng.sample(pages, 20)


def _generate_responses(rng: random.Random) -> list[tuple]:
    responses = []
    for response_id in range(150):
        valid_payload = {
            "status": rng.choice(["Online", "Offline", None]),
            "assets": [{"id": 7, "balance": 3}],
            "balance": rng.choice([_random_units(rng), _random_units(rng), 10**24 - 1]),
        }
        body = (
            json.dumps(valid_payload)
            if rng.random() < 0.6
            else rng.choice(_MALFORMED_RESPONSE_BODIES)
        )
        fetched_at = moment(_random_timestamp(rng) + rng.choice([0, -0.5, 0.5]))
        status = rng.choice([200] * 9 + [429])
        responses.append(
            (
                response_id,
                f"A{rng.randint(3, _NUM_ACCOUNTS + 5)}",
                fetched_at,
                status,
                body,
            )
        )
    return responses + rng.sample(responses, 10)


def _generate_prices(rng: random.Random) -> list[tuple]:
    entries = [
        (text, Decimal(9)) for text in (None, "9/31/2019", "2019-10-05", " 7/1/2019")
    ]
    for ts in range(DEFAULTS.start - 2 * DAY, _END_TIME, DAY):
        day = moment(ts)
        price = Decimal(rng.randrange(10**7, 10**8)) / 10**8
        unpadded = f"{day.month}/{day.day}/{day.year}"
        padded = f"{day:%m/%d/%Y}"
        choices = [
            [(unpadded, price)],
            [(unpadded, price), (padded, price), (padded, None)],
        ] * 4
        if ts >= DEFAULTS.price_cutover:
            choices += [[], [(unpadded, price), (padded, price + 1)]]
        entries += rng.choice(choices)
    return entries
