"""The transaction archive: plain Parquet partitioned by UTC day, readable by any tool."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, zeroifnull

from tallyline.filesystem import HadoopPath
from tallyline.functions.money import UNIT_SUM_TYPE
from tallyline.functions.times import utc_date
from tallyline.sources.schemas import SCHEMAS


def archive_range(
    txns: DataFrame,
    archive_dir: str,
    since: int | None = None,
    until: int | None = None,
) -> None:
    """Append the transactions with ``since <= ts < until`` that are not already archived.

    This is idempotent: a rerun adds no duplicates and completes an interrupted run.
    """
    spark = txns.sparkSession
    new_txns = txns.filter(_in_range(since, until))
    if HadoopPath(spark, archive_dir).exists():
        new_txns = new_txns.join(
            read_archive(spark, archive_dir, since, until), "tx_index", "left_anti"
        )
    # Rebalance so small partitions get one file and large ones are split across many tasks.
    rebalanced = new_txns.withColumn("day", utc_date("ts")).hint("rebalance", "day")
    rebalanced.write.partitionBy("day").parquet(archive_dir, mode="append")


def read_archive(
    spark: SparkSession,
    archive_dir: str,
    since: int | None = None,
    until: int | None = None,
) -> DataFrame:
    """Read archived transactions with ``since <= ts < until``, using partition pruning."""
    txns = spark.read.schema(f"{SCHEMAS['ledger_txns']}, day date").parquet(archive_dir)
    if since is not None:
        txns = txns.filter(col("day") >= utc_date(lit(since)))
    if until is not None:
        txns = txns.filter(col("day") <= utc_date(lit(until - 1)))
    return txns.filter(_in_range(since, until))


def compute_daily_totals(archived_txns: DataFrame) -> DataFrame:
    """Compute daily control totals for reconciling an archive with its source."""
    return archived_txns.groupBy("day").agg(
        count("*").alias("tx_count"),
        F.min("tx_index").alias("first_index"),
        F.max("tx_index").alias("last_index"),
        count_distinct("txid").alias("txids"),
        zeroifnull(F.sum("amount")).cast(UNIT_SUM_TYPE).alias("amount_sum"),
        zeroifnull(F.sum("close_amount")).cast(UNIT_SUM_TYPE).alias("close_amount_sum"),
    )


def _in_range(since: int | None, until: int | None) -> Column:
    since_filter = lit(True) if since is None else col("ts") >= since
    return since_filter if until is None else since_filter & (col("ts") < until)
