"""Input table schemas. ``ts`` is UTC epoch seconds; amounts and balances are integer base units."""

_ADDRESS_LIST_SCHEMA = "address string, owner string, url string"

SCHEMAS = {
    "ledger_txns": """
        tx_index bigint, ts bigint, txid string, tx_type string, asset_id bigint,
        sender_id bigint, receiver_id bigint, close_id bigint,
        amount decimal(24,0), close_amount decimal(24,0),
        sender_balance decimal(24,0), receiver_balance decimal(24,0), close_balance decimal(24,0),
        loaded_at timestamp
    """,
    "ledger_accounts": "account_id bigint, address string",
    "ledger_blocks": """
        block_no bigint, ts bigint, rewardspool_balance decimal(24,0), feesink_balance decimal(24,0)
    """,
    "candle_pages": """
        page_id bigint, pair string, since_ts bigint, fetched_at timestamp, http_status int,
        body string
    """,
    "account_snapshots": """
        reply_id bigint, address string, fetched_at timestamp, http_status int, body string
    """,
    "genesis_balances": """
        address string, tx_index bigint, ts bigint, txid string, balance decimal(24,0),
        price decimal(8,4), realized_cap decimal(28,4)
    """,
    "excluded_addresses": _ADDRESS_LIST_SCHEMA,
    "exchange_addresses": _ADDRESS_LIST_SCHEMA,
    "daily_prices": "day_text string, price decimal(12,8)",
}
