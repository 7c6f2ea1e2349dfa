"""Export results to external systems as files or relational database tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyline.sources.files import CSV_OPTIONS

FILE_FORMATS = ("parquet", "csv", "json")


def export_to_files(
    df: DataFrame, output_dir: str, file_format: str, append: bool = False
) -> None:
    """Write ``df`` to a new directory or append to an existing one. Never overwrites data."""
    options = CSV_OPTIONS if file_format == "csv" else {}
    df.write.save(
        output_dir, file_format, mode="append" if append else "errorifexists", **options
    )


def to_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    replace: bool = False,
    max_connections: int = 8,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Append ``df`` to a database table, or truncate and reload it, preserving its definition."""
    options = {
        "numPartitions": str(max_connections),
        "truncate": "true",
        **(properties or {}),
    }
    df.write.jdbc(
        url, table, mode="overwrite" if replace else "append", properties=options
    )
