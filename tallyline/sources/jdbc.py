"""JDBC readers for input tables in a ledger node's relational database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyline.sources.schemas import SCHEMAS


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    num_partitions: int = 32,
    properties: Mapping[str, str] | None = None,
    where: str = "1 = 1",
) -> DataFrame:
    """Read a database table or view in parallel, with the schema of input table ``name``.

    Args:
        table: A table or view with the columns of ``name``. The first schema column must be
            numeric: its range over the filtered rows is split into ``num_partitions``.
        where: A SQL predicate pushed down to the database, e.g. from ``time_range_predicate``.
    """
    schema = StructType.fromDDL(SCHEMAS[name])
    return read_jdbc_partitioned(
        spark, url, table, schema, schema.names[0], num_partitions, properties, where
    )


def read_jdbc_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    partition_column: str,
    num_partitions: int = 32,
    properties: Mapping[str, str] | None = None,
    where: str = "1 = 1",
) -> DataFrame:
    """Read any table as ``schema``, range-partitioned on the numeric ``partition_column``."""
    properties = dict(properties or {})
    bounds_query = f"(SELECT MIN({partition_column}) AS low, MAX({partition_column}) AS high FROM {table} WHERE {where}) bounds"
    min_value, max_value = spark.read.jdbc(
        url, bounds_query, properties=properties
    ).first()
    df = spark.read.jdbc(
        url,
        f"(SELECT * FROM {table} WHERE {where}) wanted",
        column=partition_column,
        lowerBound=min_value or 0,
        upperBound=(max_value or 0) + 1,
        numPartitions=num_partitions,
        properties=properties,
    )
    return df.select(*(col(f.name).cast(f.dataType).alias(f.name) for f in schema))


def time_range_predicate(since: int | None, until: int | None) -> str:
    """Build the SQL predicate for ``since <= ts < until``. A bound of None is omitted."""
    bounds = (("ts >=", since), ("ts <", until))
    return (
        " AND ".join(
            f"{comparison} {int(ts)}" for comparison, ts in bounds if ts is not None
        )
        or "1 = 1"
    )
