"""Data quality checks for input tables: high-water marks, schema conformance and time formats."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyline.functions import times


def get_high_water_mark(
    df: DataFrame, table_name: str, index_col: str, default_ts: int | None = None
) -> DataFrame:
    """Return one row with the table's row count, maximum ``ts`` and maximum ``index_col``."""
    return df.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        coalesce(F.max("ts"), lit(default_ts)).alias("last_ts"),
        zeroifnull(F.max(index_col)).alias("last_index"),
    )


def check_conformance(
    df: DataFrame, table_name: str, key_col: str, target_types: Mapping[str, str]
) -> DataFrame:
    """Count the nulls, duplicate keys and type overflows that could fail a load, per column."""
    null_count = lit(None).cast("bigint")

    def build_column_stats(column: str) -> Column:
        value = col(column)
        overflows = null_count
        if column in target_types:
            overflows = count(value) - count(value.try_cast(target_types[column]))
        return struct(
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("nulls"),
            overflows.alias("overflows"),
        )

    # Count duplicates in a separate aggregation so that only the key column is shuffled.
    duplicates = df.agg(count(key_col) - count_distinct(key_col)).scalar()
    stats = df.agg(array(*map(build_column_stats, df.columns)).alias("reports"))
    return stats.select(inline("reports")).select(
        lit(table_name).alias("table_name"),
        "column_name",
        "row_count",
        "nulls",
        when(col("column_name") == key_col, duplicates).alias("duplicates"),
        "overflows",
    )


def convert_time_formats(txns: DataFrame) -> DataFrame:
    """Format each transaction's timestamp three ways and parse each back to epoch seconds."""
    formatted = txns.select(
        "tx_index",
        "ts",
        times.datetime_text("ts").alias("datetime_text"),
        times.date_text("ts").alias("date_text"),
        times.mdy_text("ts").alias("mdy_text"),
    )
    return formatted.withColumns(
        {
            "datetime_ts": times.parse_datetime("datetime_text"),
            "date_ts": times.day_start(times.parse_date("date_text")),
            "mdy_ts": times.day_start(times.parse_mdy("mdy_text")),
        }
    )
