"""End-to-end CLI tests, from argument parsing to stored and exported tables."""

import json

from tallyline import Settings
from tallyline.cli import main
from tallyline.plans.balances_sql import BALANCES_WITH_LEG_COUNTS
from tallyline.sinks import tables
from tests.support.compare import assert_results_equal, rows_with_floats, rows, run_sql
from tests.support.ledgers import append_input_file, page, payment
from tests.support.worked_example import (
    EXPECTED_ECONOMICS,
    START,
    A,
    B,
    write_worked_example,
)


def test_load_candles_index_restate_and_export(spark, tmp_path, store):
    input_dir = write_worked_example(tmp_path / "input")
    candles_dir = str(tmp_path / "candles")
    export_dir = str(tmp_path / "exported")
    common_args = ["--input", input_dir, "--start", str(START), "--now", "clock"]

    main(["load-candles", *common_args, "--output", candles_dir])
    main(["index", *common_args, "--output", store.root, "--candles", candles_dir])
    assert rows_with_floats(store.read(tables.ECONOMICS)) == EXPECTED_ECONOMICS

    append_input_file(input_dir, "ledger_txns", [payment(7, START, A, B, 1)])
    main(["restate", *common_args, "--output", store.root])
    main(["show", "asset_metrics", "--store", store.root, "--to", export_dir])
    assert rows(spark.read.parquet(export_dir), "ts", "count")[0] == (START + 3600, 3)
    assert rows(store.read(tables.MISC_METRICS))[0] == (START + 3600, 3)


def test_stream_limits_files_per_batch(spark, tmp_path, store):
    input_dir = write_worked_example(tmp_path / "input")
    append_input_file(input_dir, "candle_pages", [page(2, {START: 0.1})])
    common_args = ["--input", input_dir, "--output", store.root]
    main(["stream", "candles", *common_args, "--once", "--max-files", "1"])
    assert store.read(tables.CANDLES).count() == 4
    assert store.cursor["batch_id"] == 1


def test_stream_accepts_single_file_table(spark, small_ledger, store):
    main(
        [
            "stream",
            "balances",
            "--input",
            small_ledger,
            "--output",
            store.root,
            "--once",
        ]
    )
    assert_results_equal(
        store.read(tables.LATEST_BALANCES),
        run_sql(small_ledger, BALANCES_WITH_LEG_COUNTS),
    )


def test_query_with_settings_file(spark, tmp_path, capsys):
    input_dir = write_worked_example(tmp_path / "input")
    settings_file = tmp_path / "settings.json"
    settings_file.write_text(json.dumps({"large_payment_coins": 50_000_000}))
    main(
        [
            "query",
            "large_payments",
            "--input",
            input_dir,
            "--settings",
            str(settings_file),
        ]
    )
    stdout = capsys.readouterr().out
    assert "TX1" in stdout and "TX5" not in stdout


def test_settings_json_round_trip_preserves_types(tmp_path):
    settings_file = tmp_path / "settings.json"
    settings_file.write_text(json.dumps(vars(Settings())))
    assert Settings.from_file(str(settings_file)) == Settings()


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("hourly_economics: ") for line in lines)
    assert all(line.endswith(".") for line in lines)
