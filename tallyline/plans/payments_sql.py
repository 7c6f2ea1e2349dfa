"""DuckDB SQL equivalents of the queries in ``plans.payments``."""


def select_as_coins(*columns: str) -> str:
    """Build a SELECT list that converts the given columns from base units to coins."""
    return ", ".join(
        f"CAST({name} * 0.000001 AS DECIMAL(24,6)) AS {name}" for name in columns
    )


_TRANSACTIONS_WITH_ADDRESSES = """
SELECT txns.*, senders.address AS sender, receivers.address AS receiver, closes.address AS close
FROM ledger_txns txns
JOIN ledger_accounts senders ON senders.account_id = sender_id
LEFT JOIN ledger_accounts receivers ON receivers.account_id = receiver_id
LEFT JOIN ledger_accounts closes ON closes.account_id = close_id
"""

RESOLVED_PAYMENTS = f"""
SELECT tx_index, ts, txid, sender, receiver, close, amount, close_amount,
       sender_balance, receiver_balance, close_balance
FROM ({_TRANSACTIONS_WITH_ADDRESSES})
WHERE tx_type = 'pay'
"""

PAYMENT_LEGS = """
SELECT tx_index, role, ts, txid, account_id, address, balance
FROM (
    SELECT tx_index, ts, txid,
           unnest(['sender', 'receiver', 'close']) AS role,
           unnest([sender_id, receiver_id, close_id]) AS account_id,
           unnest([sender_balance, receiver_balance, close_balance]) AS balance
    FROM ledger_txns
    WHERE tx_type = 'pay' AND sender_id IN (SELECT account_id FROM ledger_accounts)
)
JOIN ledger_accounts USING (account_id)
WHERE balance IS NOT NULL
"""

# Sort order for payment legs, latest first.
LEG_ORDER_DESC = "tx_index DESC, role = 'close' DESC, role = 'receiver' DESC"

PAYMENT_MOVES = """
SELECT * FROM (
    SELECT tx_index, ts, sender_id,
           unnest([receiver_id, close_id]) AS target_id, unnest([amount, close_amount]) AS value
    FROM ledger_txns WHERE tx_type = 'pay'
)
WHERE target_id IS NOT NULL AND value > 0
"""

NATIVE_TRANSFERS = f"""
SELECT tx_index, ts, txid, sender, receiver, close, receiver_id, close_id,
       {select_as_coins("amount", "close_amount", "sender_balance", "receiver_balance", "close_balance")}
FROM ({_TRANSACTIONS_WITH_ADDRESSES})
WHERE asset_id = -1 AND tx_index > 0 AND ts < 1577836800
  AND amount IS NOT NULL AND (amount <> 0 OR close_amount > 0)
"""

LARGE_PAYMENTS = f"""
SELECT tx_index, ts, txid, sender_id, receiver_id, close_id, {select_as_coins("amount", "close_amount")}
FROM ledger_txns
WHERE tx_type = 'pay' AND tx_index > 0 AND greatest(amount, close_amount) > 1000000000000
"""
