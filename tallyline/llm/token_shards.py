"""Stores token ids in Re-Pair grammar-compressed shards that support random access.

A corpus is a directory of two Parquet tables, so Spark's commit protocol handles executor failures.
``shards`` has one row per shard: its document ids and lengths, and the terminals, rules, expansion
lengths and symbols of its ``Grammar``. ``parts`` holds the global token offset of each write
partition. It is written last, so a corpus without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyline.llm.documents import select_id_and_text
from tallyline.llm.kernels.grammar import Grammar
from tallyline.llm.kernels.ragged import (
    split_into_batches,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from tallyline.llm.kernels.tokenizer import ID_TYPE, text_encoder
from tallyline.llm.positions import compute_partition_offsets
from tallyline.llm.tasks import arrow_schema, iter_slices, write_large_rows
from tallyline.workers import ship_package

_SHARD_SCHEMA = (
    "start_in_part long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "grammar struct<terminals: binary, rules: binary, lengths: binary, symbols: binary>"
)
_PARTITIONS_SCHEMA = "part int, part_start long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_shards(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    shard_tokens: int = 2**20,
) -> None:
    """Tokenize documents and write them to the new directory ``path`` by ascending ``doc_id``.

    Every row is written and ends with ``eos_id``; null or empty text produces only that token. Null
    document ids sort first, and duplicate ids are ordered by a hash of the text. Documents are
    never split: a shard holds at most ``shard_tokens`` tokens, or a single oversized document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    schema = arrow_schema(_SHARD_SCHEMA)

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for shard in _fill_shards(
            _encode(batches, tokenizer_file, eos_id), shard_tokens
        ):
            token_ids, _ = unpack_binary(shard["ids"], ID_TYPE)
            row = {
                "start_in_part": token_offset,
                "n_tokens": len(token_ids),
                "doc_ids": shard["doc_id"].to_pylist(),
                "doc_tokens": shard["n_tokens"].to_numpy(),
                "grammar": Grammar.compress(token_ids).to_bytes(),
            }
            token_offset += len(token_ids)
            yield pa.RecordBatch.from_pylist([row], schema)

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = sorted_docs.mapInArrow(compress_partition, _SHARD_SCHEMA).withColumn(
        "part", spark_partition_id()
    )
    write_large_rows(shards, f"{path}/shards")
    compute_partition_offsets(_read_shard_files(spark, path), "n_tokens").write.parquet(
        f"{path}/parts"
    )


def read_shards(
    spark: SparkSession, path: str, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Read the token ids at offsets ``[start, stop)``, by default the whole corpus.

    Only the files and grammar rules that overlap the range are decoded.

    Returns:
        One row per document, clipped to the range: ``doc_id``, its ``start`` offset in the corpus,
        ``n_tokens``, and the ``ids`` as little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    partition_offsets = spark.read.schema(_PARTITIONS_SCHEMA).parquet(f"{path}/parts")
    first_partition, last_partition = partition_offsets.select(
        *(
            F.max(when(col("part_start") <= offset, col("part")))
            for offset in (start, stop)
        )
    ).first()
    shard_start = col("part_start") + col("start_in_part")
    shards = (
        _read_shard_files(spark, path)
        .filter(col("part").between(first_partition or 0, last_partition or 0))
        .join(broadcast(partition_offsets), "part")
        .filter(
            greatest(shard_start, lit(start))
            < least(shard_start + col("n_tokens"), lit(stop))
        )
        .select(shard_start.alias("begin"), "doc_ids", "doc_tokens", "grammar")
    )
    return shards.mapInArrow(
        partial(_decode, start, stop, arrow_schema(_DOCUMENTS_SCHEMA)),
        _DOCUMENTS_SCHEMA,
    )


def _read_shard_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(f"{path}/shards")


def _encode(
    batches: Iterable[pa.RecordBatch], tokenizer_file: str, eos_id: int
) -> Iterator[pa.Table]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            token_ids, offsets = text_encoder(tokenizer_file).encode(
                batch["text"][row_slice], eos_id
            )
            columns = [
                batch["doc_id"][row_slice],
                np.diff(offsets),
                pack_binary(token_ids, offsets),
            ]
            yield pa.table(columns, ["doc_id", "n_tokens", "ids"])


def _fill_shards(tables: Iterable[pa.Table], shard_tokens: int) -> Iterator[pa.Table]:
    remainder: list[pa.Table] = []
    for table in tables:
        buffer = pa.concat_tables([*remainder, table])
        *full_slices, last_slice = split_into_batches(
            buffer["n_tokens"].to_numpy(), shard_tokens, shard_tokens
        )
        yield from (buffer[shard_slice] for shard_slice in full_slices)
        remainder = [buffer[last_slice]]
    yield from remainder


def _decode(
    start: int, stop: int, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            shard_start = batch["begin"][row_index].as_py()
            doc_offsets = shard_start + lengths_to_offsets(
                batch["doc_tokens"][row_index].values.to_numpy()
            )
            doc_offsets = np.clip(doc_offsets, start, stop)
            grammar = Grammar.from_bytes(**batch["grammar"][row_index].as_py())
            token_ids = grammar.extract(
                doc_offsets[0] - shard_start, doc_offsets[-1] - shard_start
            )
            columns = {
                "doc_id": batch["doc_ids"][row_index].values,
                "start": doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "ids": pack_binary(token_ids, doc_offsets - doc_offsets[0]),
            }
            yield pa.RecordBatch.from_pydict(columns, schema).filter(
                np.diff(doc_offsets) > 0
            )
