"""Output table definition and write-time constraint validation."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    concat_ws,
    expr,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A table definition with a schema and a primary key.

    Attributes:
        name: The table's directory name within a store.
        columns: The schema as DDL. NOT NULL columns and key columns are required.
        key: The primary key columns.
        version: Columns that order rows with the same key. An upsert keeps the existing row
            if its version is higher; without version columns the last write always wins.
        partition_by: The columns used to partition the files.
    """

    name: str
    columns: str
    key: tuple[str, ...]
    version: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def checked(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table schema, failing on duplicate keys or null required values.

        The checks are part of the query plan, so rows are validated during the write and
        nothing is computed twice.
        """
        typed_df = df.selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) `{f.name}`"
                for f in self.schema
            )
        )
        required_columns = [
            f.name for f in self.schema if not f.nullable or f.name in self.key
        ]
        has_missing_value = expr(
            " OR ".join(f"`{name}` IS NULL" for name in required_columns)
        )
        violation = when(has_missing_value, "a required value is null").when(
            col("_occurrence") > 1, "the key is repeated"
        )
        message = concat_ws(
            " ", lit(f"{self.name}:"), violation, to_json(struct(*self.key))
        )
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(*self.key)
        )
        return (
            typed_df.withColumn("_occurrence", row_number)
            .filter(assert_true(violation.isNull(), message).isNull())
            .drop("_occurrence")
        )
