"""Run this package's array kernels in Spark tasks on batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyline.llm.kernels.ragged import split_into_batches
from tallyline.workers import ship_package

# The kernels need tens of bytes of working memory per input byte in a slice.
SLICE_BYTES = 2 * 2**20
SLICE_ROWS = 2048

ColumnDict = dict[str, object]


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split text or binary values into bounded slices. An oversized value gets its own slice."""
    return split_into_batches(
        pc.binary_length(values).to_numpy(), SLICE_BYTES, SLICE_ROWS
    )


def map_slices(
    df: DataFrame,
    payload_col: str,
    func: Callable[[pa.RecordBatch], ColumnDict],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to slices of rows, bounded by the total bytes in ``payload_col``.

    ``func`` returns the columns of ``ddl`` keyed by name, with any number of rows.
    """
    ship_package(df.sparkSession)
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[payload_col]):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), schema)

    return df.mapInArrow(process_batches, ddl)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], ColumnDict], ddl: str
) -> DataFrame:
    """Apply ``func`` to each group, as in ``map_slices``. The caller must bound the group size."""
    ship_package(groups.session)
    schema = arrow_schema(ddl)
    return groups.applyInArrow(lambda group: pa.table(func(group), schema=schema), ddl)


def map_cogroups(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], ColumnDict],
    ddl: str,
) -> DataFrame:
    """Like ``map_groups``, but for two tables cogrouped by key. Either side may be empty."""
    ship_package(left.session)
    schema = arrow_schema(ddl)
    cogrouped = left.cogroup(right)
    return cogrouped.applyInArrow(
        lambda left_group, right_group: pa.table(
            func(left_group, right_group), schema=schema
        ),
        ddl,
    )


def write_large_rows(df: DataFrame, path: str) -> None:
    """Write multi-megabyte rows to Parquet, in row groups that fit in a reading task's memory."""
    options = {
        "parquet.block.size": 16 * 2**20,
        "parquet.enable.dictionary": False,
        "parquet.page.size.row.check.min": 1,
    }
    df.write.options(**options).parquet(path, compression="zstd")
