"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage, survives the loss of any executor, and has a true size on which
Spark and ``operators.skew`` can base their choice of join. Those that are not removed sooner go
when the application ends.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyline.filesystem import ManagedDirectory

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temporary_folders: ContextVar[list[ManagedDirectory]] = ContextVar("temporary_folders")


def reserve_scratch_folder(spark: SparkSession, label: str) -> ManagedDirectory:
    """Reserve a scratch directory accessible to all executors."""
    return ManagedDirectory(spark, _get_scratch_root(spark), label)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the intermediate tables created within this context on exit.

    Use this in jobs that write their results. Queries cannot use it because the returned
    DataFrame may still read from those tables.
    """
    created_folders: list[ManagedDirectory] = []
    token = _temporary_folders.set(created_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read it back to avoid recomputation downstream."""
    return _write_and_read(rows, _reserve_table_folder(rows.sparkSession))


def materialize_measuring(rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and observe the aggregate ``measure`` during the write."""
    return IterationState().advance(rows, measure)


@contextmanager
def heavy_step(spark: SparkSession) -> Iterator[None]:
    """Reclaim the scratch and shuffle disk space used within this context.

    Intermediate tables are deleted on exit, and Spark deletes shuffle files right after use
    instead of waiting for garbage collection. Eager shuffle cleanup also applies to concurrent
    queries, but does not affect their results.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        with temporary_tables():
            yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Run ``step`` inside ``heavy_step``, retaining only its materialized result."""
    folder = _reserve_table_folder(spark)
    with heavy_step(spark):
        return _write_and_read(step(), folder, compression="zstd")


class IterationState:
    """Materialized state of an iterative computation. Only the latest version is retained."""

    def __init__(self) -> None:
        self._folder: ManagedDirectory | None = None

    def advance(self, rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
        """Materialize the next version and return it with the value of the aggregate ``measure``.

        This invalidates the DataFrame returned by the previous call.
        """
        folder = _reserve_table_folder(rows.sparkSession)
        observation = Observation()
        materialized_df = _write_and_read(
            rows.observe(observation, measure.alias("value")), folder
        )
        if self._folder is not None:
            self._folder.remove()
        self._folder = folder
        return materialized_df, observation.get["value"]


def _reserve_table_folder(spark: SparkSession) -> ManagedDirectory:
    folder = reserve_scratch_folder(spark, "table")
    _temporary_folders.get([]).append(folder)
    return folder


def _write_and_read(
    rows: DataFrame, folder: ManagedDirectory, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(str(folder), compression=compression)
    folder.remove_at_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder))


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
