"""A directory of Parquet tables with atomic multi-table commits.

Every write goes to a new directory, ``<root>/<table>/write=<id>``. It becomes visible when a JSON
commit file under ``<root>/_commits`` records it, along with the job's cursor. Files are never
modified or deleted, so a failed job leaves the previous version readable, and an existing DataFrame
is a snapshot unaffected by later commits. A store supports one writer at a time.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number

from tallyline.filesystem import HadoopPath
from tallyline.operators.skew import fits_broadcast, semi_join
from tallyline.scratch import materialize, reserve_scratch_folder
from tallyline.sinks.table import Table

# Above this many directories per table, the small ones are compacted to keep reads cheap.
MAX_FOLDERS = 32


@dataclass
class _Commit:
    """``writes`` lists each table's write IDs; keys may repeat across them in ``upserted`` tables."""

    number: int = 0
    writes: dict[str, list[str]] = field(default_factory=dict)
    upserted: set[str] = field(default_factory=set)
    cursor: dict[str, Any] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=sorted, indent=2)

    @classmethod
    def from_json(cls, text: str) -> _Commit:
        fields = json.loads(text)
        return cls(**{**fields, "upserted": set(fields["upserted"])})


class Store:
    """A transactional table store at ``root``, which defaults to a new scratch directory.

    Each write is auto-committed unless it runs inside ``transaction``. All write methods return
    the written rows, read back from disk.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            root.rstrip("/")
            if root
            else str(reserve_scratch_folder(spark, "store").remove_at_exit())
        )
        self._log = HadoopPath(spark, f"{self.root}/_commits")
        latest_file = self._log.last_match("*.json")
        self._committed = (
            _Commit.from_json(latest_file.read_text()) if latest_file else _Commit()
        )
        self._pending: _Commit | None = None

    @property
    def cursor(self) -> dict[str, Any]:
        """The job's progress state. Changes made inside a transaction are committed with it."""
        return self._current().cursor

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the block atomically, or roll them back if it raises."""
        if self._pending is not None:
            yield
            return
        base_commit = self._current()
        self._pending = new_commit = copy.deepcopy(base_commit)
        try:
            yield
        finally:
            self._pending = None
        if new_commit != base_commit:
            new_commit.number += 1
            self._commit_file(new_commit.number).publish_text(new_commit.to_json())

    def exists(self, table: Table) -> bool:
        return table.name in self._current().writes

    def folders(self, table: Table) -> list[str]:
        """Return the directories in the table's current version. Any siblings are obsolete."""
        return [self._folder(table, write_id) for write_id in self._writes(table)]

    def read(self, table: Table, keys: DataFrame | None = None) -> DataFrame:
        """Read a table, returning an empty DataFrame if it was never written.

        If given, ``keys`` filters the rows before any shuffle, using a semi join on all of its
        columns, which must be key columns.
        """
        commit = self._current()
        write_ids = commit.writes.get(table.name, [])
        return self._read(
            table, write_ids, keys, upserted=table.name in commit.upserted
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``."""
        with self.transaction():
            write_id = self._write(table, df, after=[])
            self._pending.upserted.discard(table.name)
        return self._read(table, [write_id])

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows whose keys are known to be new."""
        with self.transaction():
            write_id = self._write(table, df, after=self._writes(table))
            if len(self._writes(table)) > MAX_FOLDERS:
                self._merge_small_folders(table)
        return self._read(table, [write_id])

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Insert new keys and update existing ones, unless the stored ``table.version`` is higher.

        Uses merge-on-read: only the incoming rows are written, and ``read`` deduplicates by key.
        """
        with self.transaction():
            if self.exists(table):
                self._pending.upserted.add(table.name)
            return self.append(table, df)

    def insert_if_absent(self, table: Table, df: DataFrame) -> DataFrame:
        """Insert only the rows whose key does not exist yet (first write wins)."""
        if not self.exists(table):
            return self.append(table, df)
        existing_df = self.read(table)
        if not fits_broadcast(existing_df):
            df = materialize(df)
            existing_df = self.read(table, keys=df.select(*table.key))
        return self.append(table, df.join(existing_df, list(table.key), "left_anti"))

    def seed(self, table: Table, df: DataFrame) -> DataFrame:
        """Initialize the table from ``df`` if it is missing or empty, and return its contents."""
        if self.exists(table) and not self._read(table, self._writes(table)).isEmpty():
            return self.read(table)
        return self.replace(table, df)

    def _merge_small_folders(self, table: Table) -> None:
        """Compact writes into one, skipping leading writes larger than all later ones combined."""
        write_ids = self._writes(table)
        sizes = [
            HadoopPath(self.spark, folder).size() for folder in self.folders(table)
        ]
        start = 0
        while start < MAX_FOLDERS // 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        compacted_df = self._read(
            table, write_ids[start:], upserted=table.name in self._pending.upserted
        )
        self._write(table, compacted_df, after=write_ids[:start])

    def _write(self, table: Table, df: DataFrame, after: list[str]) -> str:
        """Stage a write following the IDs in ``after``. Return its ID, which sorts after them."""
        write_id = f"{len(after):04d}_{uuid.uuid4().hex}"
        writer = table.checked(df).write.partitionBy(*table.partition_by)
        writer.parquet(self._folder(table, write_id))
        self._pending.writes[table.name] = [*after, write_id]
        return write_id

    def _read(
        self,
        table: Table,
        write_ids: list[str],
        keys: DataFrame | None = None,
        upserted: bool = False,
    ) -> DataFrame:
        reader = self.spark.read.schema(f"{table.columns}, write string")
        if write_ids:
            reader = reader.option("basePath", f"{self.root}/{table.name}")
        df = reader.parquet(*(self._folder(table, write_id) for write_id in write_ids))
        if keys is not None:
            df = semi_join(df, keys)
        if upserted:
            newest_first = [desc(column) for column in (*table.version, "write")]
            rank = row_number().over(
                Window.partitionBy(*table.key).orderBy(*newest_first)
            )
            df = df.withColumn("_rank", rank).filter("_rank = 1")
        return df.selectExpr(*table.schema.names)

    def _folder(self, table: Table, write_id: str) -> str:
        return f"{self.root}/{table.name}/write={write_id}"

    def _writes(self, table: Table) -> list[str]:
        return self._current().writes.get(table.name, [])

    def _current(self) -> _Commit:
        if self._pending is not None:
            return self._pending
        while (next_file := self._commit_file(self._committed.number + 1)).exists():
            self._committed = _Commit.from_json(next_file.read_text())
        return self._committed

    def _commit_file(self, number: int) -> HadoopPath:
        return self._log / f"{number:012d}.json"


def publish(table: Table, df: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Overwrite one table in the store at ``output_dir`` and return the written rows."""
    return Store(df.sparkSession, output_dir).replace(table, df)
