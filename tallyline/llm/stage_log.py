"""Checkpoint the completed stages of a long job so that a new application can resume it.

Spark recovers from a lost executor, but not from a failed application. Each stage attempt writes to
its own directory, then commits it with a small manifest file. Nothing is overwritten or deleted, so
an interrupted attempt only leaves a directory that no manifest references.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyline.filesystem import ManagedDirectory, HadoopPath
from tallyline.scratch import heavy_step


@dataclass(frozen=True)
class CompletedStage:
    """Stage manifest: the job's input ``source``, the output ``folder`` and the row count."""

    source: str
    folder: str
    rows: int


class StageLog:
    """Stage checkpoints stored under ``root`` for a job that reads the ``source`` directory."""

    def __init__(self, spark: SparkSession, root: str, source: str) -> None:
        self._spark = spark
        self._root = HadoopPath(spark, root)
        self._source = HadoopPath(spark, source).uri()

    def finished(self, name: str) -> CompletedStage | None:
        """Return the stage's manifest, if any. Raise ``ValueError`` if its source differs."""
        manifest_path = self._root / f"{name}.json"
        if not manifest_path.exists():
            return None
        stage = CompletedStage(**json.loads(manifest_path.read_text()))
        if stage.source != self._source:
            raise ValueError(f"{self._root} holds the results for {stage.source}")
        return stage

    def result(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read a stage's output, computing and checkpointing it first if needed."""
        stage = self.finished(name) or self._run(name, compute)
        return self._spark.read.parquet(stage.folder)

    def _run(self, name: str, compute: Callable[[], DataFrame]) -> CompletedStage:
        output_dir = ManagedDirectory(self._spark, str(self._root), name).uri()
        with heavy_step(self._spark):
            compute().write.parquet(output_dir, compression="zstd")
        stage = CompletedStage(
            self._source, output_dir, self._spark.read.parquet(output_dir).count()
        )
        (self._root / f"{name}.json").publish_text(json.dumps(asdict(stage), indent=2))
        return stage
