"""Readers for file-based input tables. Schemas are always explicit, never inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.filesystem import HadoopPath
from tallyline.sources.schemas import SCHEMAS

# Spreadsheet-style CSV: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# These tables are large and have no free text, so multiLine is off to keep their files splittable.
_SINGLE_LINE_TABLES = ("ledger_txns", "ledger_accounts", "ledger_blocks")

_REQUIRED_STRING_COLUMNS = ("address", "txid", "tx_type", "pair")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` in ``data_dir``, falling back to ``<name>.csv`` or ``<name>.json``.

    Each may be a single file or a directory of files.
    """
    for extension, read_fn in (
        ("parquet", read_parquet),
        ("csv", read_csv),
        ("json", read_json),
    ):
        path = f"{data_dir}/{name}.{extension}"
        if HadoopPath(spark, path).exists():
            return read_fn(spark, path, name)
    raise FileNotFoundError(
        f"{data_dir} has no {name}.parquet, {name}.csv or {name}.json"
    )


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet with the schema of input table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read CSV with the schema of input table ``name``. The header must list its columns in order.

    A malformed row fails the job, except in ``daily_prices``, where it gets a null price and is
    quarantined later. CSV cannot distinguish empty strings from nulls, so nulls in required string
    columns are read as empty strings.
    """
    reader = spark.read.options(**CSV_OPTIONS, enforceSchema=False, columnPruning=False)
    reader = reader.option("multiLine", name not in _SINGLE_LINE_TABLES)
    if name == "daily_prices":
        schema = f"{SCHEMAS[name]}, damage string"
        df = reader.csv(path, schema, columnNameOfCorruptRecord="damage")
        return df.selectExpr("day_text", "IF(damage IS NULL, price, NULL) AS price")
    df = reader.csv(path, SCHEMAS[name], mode="FAILFAST")
    return df.fillna(
        "", [column for column in df.columns if column in _REQUIRED_STRING_COLUMNS]
    )


def read_json(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read JSON Lines with the schema of input table ``name``."""
    return spark.read.schema(SCHEMAS[name]).json(path, mode="FAILFAST")


def read_stream(
    spark: SparkSession, path: str, name: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` with the schema of input table ``name``."""
    if HadoopPath(spark, path).is_file():
        # Spark can stream a single file only if its path is a glob pattern.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)
