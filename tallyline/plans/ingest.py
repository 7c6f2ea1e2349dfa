"""Ingest raw API responses and source transactions into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    timestamp_seconds,
    when,
)

from tallyline.jobs import archive, loaders
from tallyline.ledger import Ledger
from tallyline.plans.index import INTERRUPTED_AT
from tallyline.scratch import reserve_scratch_folder
from tallyline.settings import DEFAULTS, Settings
from tallyline.sinks import tables
from tallyline.sinks.store import Store

# Default interruption timestamp for the price loader: 2019-11-01.
PRICE_LOADER_INTERRUPTED_AT = 1572566400


def candle_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load unprocessed price pages, and return candles deduplicated by pair and timestamp."""
    store = Store(spark, output_dir)
    loaders.load_new_pages(Ledger(spark, data_dir).candle_pages, store)
    return store.read(tables.CANDLES)


def candle_ingest_resume(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    interrupted_at: int = PRICE_LOADER_INTERRUPTED_AT,
) -> DataFrame:
    """Report candles inserted and replaced per pair when an interrupted price load resumes."""
    pages = Ledger(spark, data_dir).candle_pages
    store = Store(spark, output_dir)
    is_before_cutoff = col("fetched_at") < timestamp_seconds(lit(interrupted_at))
    loaders.load_new_pages(pages.filter(is_before_cutoff), store)
    initial_candles = store.read(tables.CANDLES).selectExpr(
        "pair", "ts", "page_id AS page_before"
    )
    loaders.load_new_pages(pages, store)
    # This rerun is a no-op: there are no new pages, so nothing is committed.
    loaders.load_new_pages(pages, store)

    was_stored = col("page_before").isNotNull()
    resumed_from = coalesce(
        F.max(when(was_stored, col("ts"))), lit(settings.candles_since)
    )
    return (
        store.read(tables.CANDLES)
        .join(initial_candles, ["pair", "ts"], "left")
        .groupBy("pair")
        .agg(
            count("*").alias("candles"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            resumed_from.alias("resumed_from"),
            count_if(~was_stored).alias("inserted"),
            count_if(col("page_id") != col("page_before")).alias("replaced"),
        )
    )


def account_snapshot_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert account service responses, and return each address's latest balance and status."""
    store = Store(spark, output_dir)
    loaders.upsert_account_responses(Ledger(spark, data_dir).account_replies, store)
    return store.read(tables.ACCOUNT_STATES)


def ledger_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interrupted_at: int = INTERRUPTED_AT,
) -> DataFrame:
    """Archive transactions in two batches, retry the second, and return daily archive totals."""
    txns = Ledger(spark, data_dir).txns
    archive_dir = output_dir or str(
        reserve_scratch_folder(spark, "archive").remove_at_exit() / "days"
    )
    for since, until in (
        (None, interrupted_at),
        (interrupted_at, None),
        (interrupted_at, None),
    ):
        archive.archive_range(txns, archive_dir, since, until)
    return archive.compute_daily_totals(archive.read_archive(spark, archive_dir))
