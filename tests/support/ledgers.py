"""Builders for small Parquet test ledgers. All addresses, owners and responses are synthetic."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyline.sources.schemas import SCHEMAS

UNITS_PER_COIN = 1_000_000

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def moment(ts: float) -> datetime:
    return datetime.fromtimestamp(ts, timezone.utc)


def make_arrow_table(ddl: str, rows) -> pa.Table:
    """Build an Arrow table from a DDL schema and tuple or dict rows. Omitted fields are null."""
    schema = pa.schema(
        (
            name,
            (
                pa.decimal128(int(precision), int(scale))
                if precision
                else _ARROW_TYPES[dtype]
            ),
        )
        for name, dtype, precision, scale in re.findall(
            r"(\w+) (\w+)(?:\((\d+),(\d+)\))?", ddl
        )
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, schema: str, rows):
    """Build a DataFrame from ``rows``; ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def append_input_file(data_dir: Path | str, name: str, rows) -> None:
    """Append a Parquet part file to an input table."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_id = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(SCHEMAS[name], rows), table_dir / f"part-{part_id:03d}.parquet"
    )


def write_ledger_tables(data_dir: Path, **tables) -> str:
    """Write all input tables, leaving any that are not provided empty."""
    for name in SCHEMAS:
        append_input_file(data_dir, name, tables.pop(name, []))
    assert not tables, f"not input tables: {list(tables)}"
    return str(data_dir)


def payment(
    tx_index,
    ts,
    sender,
    receiver,
    amount,
    balances=(),
    close=None,
    swept=0,
    **overrides,
) -> dict:
    """Build a transaction row from values given in coins.

    ``balances`` holds the post-transaction sender, receiver and close-to balances, in that order.
    """
    values = dict(
        zip(("sender_balance", "receiver_balance", "close_balance"), balances)
    )
    values.update(amount=amount, close_amount=swept)
    return {
        "tx_index": tx_index,
        "ts": ts,
        "txid": f"TX{tx_index}",
        "tx_type": "pay",
        "asset_id": -1,
        "sender_id": sender,
        "receiver_id": receiver,
        "close_id": close,
        "loaded_at": moment(ts + 2),
        **{
            name: round(value * UNITS_PER_COIN)
            for name, value in values.items()
            if value is not None
        },
        **overrides,
    }


def make_genesis_row(
    address: str, units: int, price: str = "0.1", ts: int = 1560211200
) -> tuple:
    return address, 0, ts, "genesis", units, Decimal(price), units * Decimal(price)


def page(page_id: int, closes, pair="coin-usd", status=200, fetched=None) -> tuple:
    """Build a price API response row. ``closes`` maps timestamps to prices, or is the raw body."""
    body = closes
    if isinstance(closes, dict):
        history = [{"timestamp": ts, "close": close} for ts, close in closes.items()]
        body = json.dumps({"history": history})
    return (
        page_id,
        pair,
        0,
        moment(page_id if fetched is None else fetched),
        status,
        body,
    )
