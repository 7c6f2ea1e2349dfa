"""Hourly metrics, balances and reports for an account-based ledger."""

from __future__ import annotations

import dataclasses
import inspect
import logging
from argparse import SUPPRESS, ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyline import catalog
from tallyline.jobs import archive, loaders
from tallyline.jobs.index import advance_index, restate_index
from tallyline.jobs.publication import open_target, publish_index
from tallyline.jobs.source_copy import sync_source_tables
from tallyline.ledger import Ledger
from tallyline.session import build_session
from tallyline.settings import Settings
from tallyline.sinks import export
from tallyline.sinks.store import Store
from tallyline.sources import jdbc
from tallyline.sources.files import read_stream
from tallyline.streaming import activity, alerts, balances, index, prices
from tallyline.streaming.drops import DroppedRowsListener

logger = logging.getLogger(__name__)

_TXNS, _PAGES = "ledger_txns", "candle_pages"
_SETTING_FLAGS = ("start", "now", "patience")

# Streaming job name -> (job function, source tables).
STREAMS = {
    "index": (index.hourly_index, [_TXNS]),
    "asset-metrics": (activity.closing_metrics, [_TXNS]),
    "watermarked-metrics": (activity.watermarked_metrics, [_TXNS]),
    "trailing-activity": (activity.trailing_activity, [_TXNS]),
    "balances": (balances.latest_balances, [_TXNS]),
    "candles": (prices.candles, [_PAGES]),
    "priced-payments": (prices.priced_payments, [_TXNS, _PAGES]),
    "deposit-alerts": (alerts.deposit_alerts, [_TXNS]),
    "watchlist-alerts": (alerts.watchlist_alerts, [_TXNS]),
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tallyline").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.run(args)


def _cmd_index(args: Namespace) -> None:
    """Build or incrementally update the balances table and the hourly metric tables."""
    advance_index(_ledger(args), _store(args))


def _cmd_restate(args: Namespace) -> None:
    """Restate all index tables to include late-arriving transactions."""
    _output_result(restate_index(_ledger(args), _store(args)), args)


def _cmd_sync(args: Namespace) -> None:
    """Copy new transactions, accounts and blocks from a directory or database."""
    for result in sync_source_tables(
        Ledger(build_session(), args.input).table, _store(args)
    ):
        logger.info("%s", result)


def _cmd_publish(args: Namespace) -> None:
    """Publish index updates to a database or another directory."""
    spark = build_session()
    for result in publish_index(Store(spark, args.store), open_target(spark, args.to)):
        logger.info("%s", result)


def _cmd_load_seeds(args: Namespace) -> None:
    """Load the genesis balances and the address lists into tables that are still empty."""
    ledger = _ledger(args)
    loaders.load_seeds(ledger.genesis, ledger.excluded, ledger.exchanges, _store(args))


def _cmd_load_prices(args: Namespace) -> None:
    """Load the manually maintained daily price list."""
    loaders.load_daily_prices(_ledger(args).price_list, _store(args))


def _cmd_load_candles(args: Namespace) -> None:
    """Load price API pages that have not been ingested yet."""
    loaders.load_new_pages(_ledger(args).candle_pages, _store(args))


def _cmd_load_accounts(args: Namespace) -> None:
    """Load account API responses."""
    loaders.upsert_account_responses(_ledger(args).account_replies, _store(args))


def _cmd_archive(args: Namespace) -> None:
    """Archive a time range of transactions from files or a database, partitioned by day."""
    spark = build_session()
    if args.input.startswith("jdbc:"):
        predicate = jdbc.time_range_predicate(args.since, args.until)
        txns = jdbc.read_jdbc(
            spark, args.input, args.source_table, _TXNS, where=predicate
        )
    else:
        txns = Ledger(spark, args.input).txns
    archive.archive_range(txns, args.output, args.since, args.until)


def _cmd_stream(args: Namespace) -> None:
    """Run a streaming job on Parquet files arriving in the input table directories."""
    ledger = _ledger(args)
    job, source_tables = STREAMS[args.job]
    streams = [
        read_stream(ledger.spark, f"{args.input}/{name}.parquet", name, args.max_files)
        for name in source_tables
    ]
    writer = job(*streams, ledger, _store(args))
    trigger = (
        {"availableNow": True}
        if args.once
        else {"processingTime": f"{args.every} seconds"}
    )
    ledger.spark.streams.addListener(listener := DroppedRowsListener())
    try:
        writer.trigger(**trigger).start().awaitTermination()
    finally:
        ledger.spark.streams.removeListener(listener)
    if args.final:
        activity.flush_closed_metrics(ledger, _store(args))


def _cmd_query(args: Namespace) -> None:
    """Run one of the queries shown by 'list'."""
    query = catalog.discover_queries()[args.name]
    options = {"settings": _build_settings(args), "output_dir": args.output}
    kwargs = {
        name: options[name]
        for name in inspect.signature(query).parameters & options.keys()
    }
    _output_result(query(build_session(), args.input, **kwargs), args)


def _cmd_show(args: Namespace) -> None:
    """Export a stored table, or print its last rows."""
    table = catalog.get_table_definitions()[args.name]
    df = Store(build_session(), args.store).read(table)
    _output_result(df if args.to else df.orderBy(*table.key, ascending=False), args)


def _cmd_list(args: Namespace) -> None:
    """List all queries with a summary of what each returns."""
    for name, query in catalog.discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_settings(args: Namespace) -> Settings:
    settings = Settings.from_file(args.settings) if args.settings else Settings()
    overrides = {
        name: getattr(args, name) for name in _SETTING_FLAGS if hasattr(args, name)
    }
    return dataclasses.replace(settings, **overrides)


def _ledger(args: Namespace) -> Ledger:
    store_paths = (getattr(args, name, None) for name in ("candles", "copy"))
    return Ledger(build_session(), args.input, _build_settings(args), *store_paths)


def _store(args: Namespace) -> Store:
    return Store(build_session(), args.output)


def _output_result(df: DataFrame, args: Namespace) -> None:
    if not args.to:
        df.show(truncate=False)
    elif args.to.startswith("jdbc:"):
        export.to_jdbc(df, args.to, args.to_table or args.name, args.replace)
    else:
        export.export_to_files(df, args.to, args.format)


def _parse_now_arg(text: str) -> int | None:
    return None if text == "clock" else int(text)


def _build_parser() -> ArgumentParser:
    input_opts, output_opts, store_opts, export_opts = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    input_opts.add_argument("--input", required=True, help="folder of the input tables")
    input_opts.add_argument("--settings", help="JSON file of settings")
    input_opts.add_argument(
        "--start", type=int, default=SUPPRESS, help="first second to index, on the hour"
    )
    input_opts.add_argument(
        "--now",
        type=_parse_now_arg,
        default=SUPPRESS,
        help="no hour that ends later is complete; 'clock' follows the wall clock",
    )
    output_opts.add_argument(
        "--output", required=True, help="folder of the stored tables"
    )
    store_opts.add_argument(
        "--copy", help="output of sync, to read the ledger's own tables from"
    )
    store_opts.add_argument(
        "--candles", help="output of load-candles, to read instead of raw pages"
    )
    export_opts.add_argument(
        "--to", help="new folder or JDBC URL for the result; else it is printed"
    )
    export_opts.add_argument("--format", choices=export.FILE_FORMATS, default="parquet")
    export_opts.add_argument(
        "--to-table", help="database table, if not named like the result"
    )
    export_opts.add_argument(
        "--replace", action="store_true", help="empty the database table first"
    )

    parser = ArgumentParser(prog="tallyline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("index", _cmd_index, input_opts, output_opts, store_opts)
    add_command(
        "restate", _cmd_restate, input_opts, output_opts, store_opts, export_opts
    ).set_defaults(name="restatements")
    add_command("load-seeds", _cmd_load_seeds, input_opts, output_opts)
    add_command("load-prices", _cmd_load_prices, input_opts, output_opts)
    add_command("load-candles", _cmd_load_candles, input_opts, output_opts)
    add_command("load-accounts", _cmd_load_accounts, input_opts, output_opts)

    sync_parser = add_command("sync", _cmd_sync, output_opts)
    sync_parser.add_argument(
        "--input", required=True, help="folder of the input tables, or a JDBC URL"
    )

    publish_parser = add_command("publish", _cmd_publish)
    publish_parser.add_argument("--store", required=True, help="folder of the index")
    publish_parser.add_argument(
        "--to", required=True, help="JDBC URL or folder to keep current"
    )

    archive_parser = add_command("archive", _cmd_archive, output_opts)
    archive_parser.add_argument(
        "--input", required=True, help="folder of the input tables, or a JDBC URL"
    )
    archive_parser.add_argument(
        "--source-table", default=_TXNS, help="the table behind a JDBC URL"
    )
    archive_parser.add_argument("--since", type=int, help="first second to copy")
    archive_parser.add_argument("--until", type=int, help="first second not to copy")

    stream_parser = add_command(
        "stream", _cmd_stream, input_opts, output_opts, store_opts
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--every", type=int, default=30, help="seconds between batches"
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="stop when caught up"
    )
    stream_parser.add_argument(
        "--final", action="store_true", help="with --once: no more rows will land"
    )
    stream_parser.add_argument(
        "--patience", type=int, default=SUPPRESS, help="seconds that a watermark waits"
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="most files to take into one batch"
    )

    query_parser = add_command("query", _cmd_query, input_opts, export_opts)
    query_parser.add_argument(
        "name", choices=catalog.discover_queries(), metavar="name"
    )
    query_parser.add_argument(
        "--output", help="folder for the tables that the query stores"
    )

    show_parser = add_command("show", _cmd_show, export_opts)
    show_parser.add_argument("name", choices=catalog.get_table_definitions())
    show_parser.add_argument(
        "--store", required=True, help="folder of the stored tables"
    )

    add_command("list", _cmd_list)
    return parser
