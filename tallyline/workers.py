"""Distribution of this package to the Python workers that run its vectorized code."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tallyline.scratch import reserve_scratch_folder

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per SparkContext, so it need not be installed there."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        folder = reserve_scratch_folder(spark, "code")
        zip_path = folder / "tallyline-tasks.zip"
        zip_path.create(_zip_package(Path(__file__).resolve().parent))
        folder.remove_at_exit()
        spark.sparkContext.addPyFile(zip_path.uri())
        _shipped_contexts.add(spark.sparkContext)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
