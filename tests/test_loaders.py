"""Tests for ingesting files and API responses, quarantining invalid input, and archiving."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyline import Ledger
from tallyline.functions.times import DAY
from tallyline.jobs import archive, loaders
from tallyline.sinks import export, tables
from tallyline.sources import jdbc
from tallyline.sources.files import read_table
from tests.support.compare import assert_results_equal, rows_with_floats, rows
from tests.support.ledgers import make_df, make_genesis_row, moment, page, payment


def test_seed_data_round_trips_through_csv(spark, tmp_path, store):
    # Synthetic owner names covering common CSV parsing edge cases.
    owners = [
        'Fundação "Reserva", Inc. ',
        " a\nb\r\nc",
        "back\\slash\\",
        "#1",
        "null",
        " ",
    ]
    excluded = [(f" A{i}", owner, None) for i, owner in enumerate(owners)]
    genesis = [make_genesis_row("", 0), make_genesis_row("A", 10**24 - 1, "0.0001")]
    exchanges = [
        ("X", None, "a"),
        ("X", "", "a"),
        ("X", "b", None),
        ("X", "b", "c"),
        ("x", "", ""),
    ]
    seed_data = {
        "genesis_balances": genesis,
        "excluded_addresses": excluded,
        "exchange_addresses": exchanges,
    }
    for name, records in seed_data.items():
        export.export_to_files(
            make_df(spark, name, records), str(tmp_path / f"{name}.csv"), "csv"
        )

    ledger = Ledger(spark, str(tmp_path))
    loaders.load_seeds(ledger.genesis, ledger.excluded, ledger.exchanges, store)
    loaders.load_seeds(ledger.genesis, ledger.exchanges, ledger.excluded, store)
    assert rows(store.read(tables.GENESIS_BALANCES)) == genesis
    assert rows(store.read(tables.EXCLUDED_ADDRESSES)) == excluded
    assert rows(store.read(tables.EXCHANGE_ADDRESSES)) == [
        ("X", "b", "c"),
        ("x", None, None),
    ]


def test_quarantines_invalid_daily_prices(spark, tmp_path, store):
    lines = ["6/5/2019,0.5", "06/05/2019,0.50", "6/6/2019,1", "6/6/2019,2"]
    lines += ["9/31/2019,1", "6/7/2019,?", "6/8/2019,0,5"]
    (tmp_path / "daily_prices.csv").write_text("\n".join(["day_text,price", *lines]))
    loaders.load_daily_prices(Ledger(spark, str(tmp_path)).price_list, store)
    assert rows_with_floats(store.read(tables.DAILY_PRICES)) == [
        (date(2019, 6, 5), 0.5)
    ]
    reasons = [
        reason for (reason,) in rows(store.read(tables.REJECTED_PRICES), "reason")
    ]
    assert reasons == ["bad_date"] + ["conflicting_prices"] * 2 + ["no_price"] * 2


def test_price_loader_ingests_only_new_pages_and_quarantines_invalid_ones(spark, store):
    # Pages 2 to 4 are deliberately invalid.
    pages = [
        page(1, {300: 0.1, 600: 0.123456785}),
        page(2, {300: 9}, status=503),
        page(3, '{"history":[{"timestamp":300,"close":9},'),
        page(4, '{"history":null}'),
        page(5, {}),
    ]
    loaders.load_new_pages(make_df(spark, "candle_pages", pages * 2), store)
    pages.append(page(6, {300: None, 900: 0.3}, fetched=5))
    for _ in range(2):
        loaders.load_new_pages(make_df(spark, "candle_pages", pages), store)

    candles = rows_with_floats(store.read(tables.CANDLES), "ts", "close", "page_id")
    assert candles == [(300, None, 6), (600, 0.12345679, 1), (900, 0.3, 6)]
    rows_per_write = [
        spark.read.parquet(folder).count() for folder in store.folders(tables.CANDLES)
    ]
    assert rows_per_write == [2, 2]
    assert rows(store.read(tables.REJECTED_PAGES), "page_id", "reason") == [
        (2, "failed_request"),
        (3, "unreadable_body"),
        (4, "no_history"),
    ]


def test_late_arriving_page_is_loaded_once_regardless_of_fetch_time(spark, store):
    pages = [page(7, {300: 0.1}, fetched=900)]
    loaders.load_new_pages(make_df(spark, "candle_pages", pages), store)
    pages.append(page(3, {300: 9, 600: 0.2}, fetched=100))
    for _ in range(2):
        loaders.load_new_pages(make_df(spark, "candle_pages", pages), store)
    assert rows_with_floats(store.read(tables.CANDLES), "ts", "close") == [
        (300, 0.1),
        (600, 0.2),
    ]
    assert len(list(Path(store.root, "_commits").glob("*.json"))) == 2


def test_rejects_json_body_with_trailing_content(spark, store):
    # Deliberately malformed response bodies.
    valid_body = '{"history":[{"timestamp":1,"close":9}],"balance":7}'
    suffixes = [
        ',"x":1',
        ',"complete":true} <html>',
        "]",
        "}",
        ",{}",
        " {}",
        '],"x":[1',
    ]
    pages = [page(i, valid_body + suffix) for i, suffix in enumerate(suffixes)]
    responses = [
        (i, "A", moment(0), 200, valid_body + suffix)
        for i, suffix in enumerate(suffixes)
    ]
    loaders.upsert_price_pages(make_df(spark, "candle_pages", pages), store)
    loaders.upsert_account_responses(
        make_df(spark, "account_snapshots", responses), store
    )
    assert (
        store.read(tables.CANDLES).isEmpty()
        and store.read(tables.ACCOUNT_STATES).isEmpty()
    )
    for table in (tables.REJECTED_PAGES, tables.REJECTED_REPLIES):
        assert rows(store.read(table), "reason") == [("unreadable_body",)] * len(
            suffixes
        )


def test_keeps_candles_despite_duplicate_unknown_keys_and_invalid_elements(
    spark, store
):
    histories = [
        '{"timestamp":1,"close":0.1234567849999999999,"n":1,"n":2},{"timestamp":2,"close":"3"}',
        '5,[],{"timestamp":3,"close":0.1234567849999999999},{"timestamp":"9"}',
        '"x",{"timestamp":4,"close":2,"n":1,"n":2},{"timestamp":9.5}',
    ]
    pages = [page(i, f' {{"history":[{text}]}}\n') for i, text in enumerate(histories)]
    candles_df = loaders.upsert_price_pages(
        make_df(spark, "candle_pages", pages), store
    )
    assert rows_with_floats(candles_df, "ts", "close") == [
        (1, 0.12345678),
        (2, None),
        (3, 0.12345678),
        (4, 2),
    ]
    assert store.read(tables.REJECTED_PAGES).isEmpty()


def test_large_csv_file_is_read_into_multiple_partitions(spark, tmp_path):
    lines = "".join(f"{i},{i:058}\n" for i in range(200_000))
    (tmp_path / "ledger_accounts.csv").write_text(f"account_id,address\n{lines}")
    accounts_df = read_table(spark, str(tmp_path), "ledger_accounts")
    partition_counts = rows(accounts_df.groupBy(spark_partition_id()).count(), "count")
    assert (
        len(partition_counts) > 1
        and sum(count for (count,) in partition_counts) == 200_000
    )


def test_invalid_account_response_does_not_overwrite_earlier_valid_one(
    spark, tmp_path, store
):
    # Synthetic responses; the last two are deliberately invalid.
    valid_body = '{"assets":[{"balance":3}],"balance":1500000,"status":"Online"}'
    bodies = [valid_body, '{"balance":2', "{}"]
    responses = [(i, "A", moment(0), 200, body) for i, body in enumerate(bodies)]
    landing_path = str(tmp_path / "account_snapshots.json")
    export.export_to_files(
        make_df(spark, "account_snapshots", responses), landing_path, "json"
    )

    loaders.upsert_account_responses(
        Ledger(spark, str(tmp_path)).account_replies, store
    )
    states = rows_with_floats(store.read(tables.ACCOUNT_STATES))
    assert states == [("A", 0, moment(0), 1.5, "Online")]
    rejected = rows(store.read(tables.REJECTED_REPLIES), "reply_id", "reason")
    assert rejected == [(1, "unreadable_body"), (2, "no_balance")]


def test_overlapping_extracts_archive_every_row_once(spark, tmp_path):
    timestamps = [0, DAY - 1, DAY, DAY + 5, 3 * DAY]
    txns_df = make_df(
        spark, "ledger_txns", [payment(ts, ts, 1, None, 10**15) for ts in timestamps]
    )
    archive_dir = str(tmp_path / "archive")
    archive.archive_range(txns_df, archive_dir, until=DAY + 5)
    assert rows(archive.read_archive(spark, archive_dir, since=DAY - 1), "ts") == [
        (DAY - 1,),
        (DAY,),
    ]

    archive.archive_range(txns_df, archive_dir, since=DAY - 1)
    assert_results_equal(archive.read_archive(spark, archive_dir).drop("day"), txns_df)
    partitions = sorted(path.name for path in (tmp_path / "archive").glob("day=*"))
    assert partitions == ["day=1970-01-01", "day=1970-01-02", "day=1970-01-04"]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="ledger_blocks"):
        read_table(spark, str(tmp_path), "ledger_blocks")


def test_jdbc_read_uses_partition_bounds_of_filtered_rows(spark):
    # Mock session that returns results for the bounds query, then the table query.
    session = Mock()
    session.read.jdbc.side_effect = [
        make_df(spark, "low int, high int", [(10, 99)]),
        make_df(spark, "ADDRESS string, ACCOUNT_ID int", [("A", 10)]),
    ]
    predicate = jdbc.time_range_predicate(5, 9)
    accounts_df = jdbc.read_jdbc(
        session, "jdbc:none", "source", "ledger_accounts", 4, where=predicate
    )

    assert accounts_df.dtypes == [("account_id", "bigint"), ("address", "string")]
    (_, query), options = session.read.jdbc.call_args
    assert "FROM source WHERE ts >= 5 AND ts < 9" in query
    assert (options["column"], options["lowerBound"], options["upperBound"]) == (
        "account_id",
        10,
        100,
    )
