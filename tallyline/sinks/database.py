"""Keyed inserts and upserts for databases that support ``MERGE``, such as PostgreSQL 15 or later.

Executors load rows into staging tables in parallel. A single transaction then merges them into
the target tables, so updates are atomic across tables and task or job retries add no duplicates.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from tallyline.sinks.export import to_jdbc
from tallyline.sinks.table import Table
from tallyline.sources.jdbc import read_jdbc_partitioned

# Spark-to-SQL type mapping for types whose names differ.
_SQL_TYPES = {"string": "VARCHAR", "double": "DOUBLE PRECISION"}


class Database:
    """Reads and writes tables at a JDBC ``url``. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, url: str) -> None:
        self._spark, self._url = spark, url

    def read(self, table: Table) -> DataFrame:
        """Read a table, creating it with its primary key if missing. Requires a ``ts`` column."""
        primary_key = f"PRIMARY KEY ({_format_column_list(table.key)})"
        self._execute(
            [
                _create_table_sql(
                    table.name, [*map(_column_ddl, table.schema), primary_key]
                )
            ]
        )
        return read_jdbc_partitioned(
            self._spark, self._url, table.name, table.schema, "ts"
        )

    def merge(
        self, source_dfs: Mapping[Table, DataFrame], overwrite: Collection[Table] = ()
    ) -> None:
        """Insert rows with new keys. For tables in ``overwrite``, also update matching rows."""
        self._execute(
            _create_table_sql(_staging(t), map(_column_ddl, t.schema))
            for t in source_dfs
        )
        for table, df in source_dfs.items():
            to_jdbc(table.checked(df), self._url, _staging(table), replace=True)
        self._execute(_merge(table, table in overwrite) for table in source_dfs)

    def _execute(self, statements: Iterable[str]) -> None:
        connection = self._connect()
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _connect(self):
        return self._spark._jvm.java.sql.DriverManager.getConnection(self._url)


def _staging(table: Table) -> str:
    return f"{table.name}_staging"


def _format_column_list(
    columns: Iterable[str], template: str = "{0}", separator: str = ", "
) -> str:
    return separator.join(template.format(f'"{column}"') for column in columns)


def _column_ddl(column: StructField) -> str:
    spark_type = column.dataType.simpleString()
    null_constraint = "" if column.nullable else " NOT NULL"
    return f'"{column.name}" {_SQL_TYPES.get(spark_type, spark_type.upper())}{null_constraint}'


def _create_table_sql(name: str, definitions: Iterable[str]) -> str:
    return f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(definitions)})"


def _merge(table: Table, overwrite: bool) -> str:
    columns = table.schema.names
    non_key_columns = [column for column in columns if column not in table.key]
    update_clause = f"WHEN MATCHED THEN UPDATE SET {_format_column_list(non_key_columns, '{0} = offered.{0}')} "
    return (
        f"MERGE INTO {table.name} held USING (SELECT DISTINCT * FROM {_staging(table)}) offered "
        f"ON {_format_column_list(table.key, 'held.{0} = offered.{0}', ' AND ')} "
        f"{update_clause if overwrite else ''}WHEN NOT MATCHED THEN "
        f"INSERT ({_format_column_list(columns)}) VALUES ({_format_column_list(columns, 'offered.{0}')})"
    )
