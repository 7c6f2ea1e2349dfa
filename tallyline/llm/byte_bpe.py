"""Byte-level BPE with tiktoken-compatible token ids, for texts of any length.

Long texts are split into overlapping chunks and pre-tokenized in parallel across the cluster.
Chunks are stitched where their pre-token boundaries align, and BPE merges are then applied to each
pre-token. A text that fits in a single chunk needs no stitching and is encoded directly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_list,
    count,
    explode,
    expr,
    length,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
)

from tallyline.llm.documents import select_id_and_text
from tallyline.llm.kernels.pretokens import (
    UNSTABLE_PRETOKENS,
    split,
    stitch_pretokens,
    vocabulary,
)
from tallyline.llm.tasks import ColumnDict, map_slices
from tallyline.operators.skew import repartition_small_input

_ENCODED_SCHEMA = "doc_id long, ids binary"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"
_CHUNKS_SCHEMA = "doc_id long, digest binary, start int, text string"


def encode(
    docs: DataFrame,
    ranks_file: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each row's text, treating special token strings as ordinary text.

    The result does not depend on ``chunk_chars`` or ``overlap_chars``, even if a pre-token is
    longer than both. Null or empty text yields no tokens. Duplicate rows and rows with a null
    ``doc_id`` are preserved.

    Returns:
        ``doc_id``, ``n_tokens`` and the ``ids`` as little-endian unsigned 32-bit integers. Setting
        ``round_trip`` adds ``decoded`` as ``decode`` would, without a second worker per task.
    """
    if chunk_chars < 1 or overlap_chars < 0:
        raise ValueError("chunk_chars must be positive and overlap_chars not negative")
    df = repartition_small_input(select_id_and_text(docs), "doc_id")
    window_chars = chunk_chars + overlap_chars
    is_long = (octet_length("text") > window_chars) & (length("text") > window_chars)
    schema = _DECODED_SCHEMA if round_trip else _ENCODED_SCHEMA

    def encode_rows(
        source: DataFrame, runs_of: Callable[[dict], Iterable[list[str]]]
    ) -> DataFrame:
        encode_batch = partial(_encode, ranks_file, round_trip, runs_of)
        return map_slices(source, "text", encode_batch, f"{schema}, copies long")

    # The groupBy distributes chunks across tasks and deduplicates rows with the same id and text.
    chunks = (
        map_slices(
            df.filter(is_long),
            "text",
            partial(_split_into_chunks, chunk_chars, window_chars),
            _CHUNKS_SCHEMA,
        )
        .groupBy("doc_id", "digest", "start", "text")
        .agg(count("*").alias("copies"))
    )
    pretokenize_batch = partial(_pretokenize, chunk_chars)
    long_docs = (
        map_slices(
            chunks,
            "text",
            pretokenize_batch,
            f"{_CHUNKS_SCHEMA}, copies long, lengths binary",
        )
        .groupBy("doc_id", "digest", "copies")
        .agg(
            sort_array(collect_list(struct("start", "lengths", "text"))).alias("chunks")
        )
        .withColumn("text", array_join("chunks.text", ""))
        .select("doc_id", "copies", "chunks.start", "chunks.lengths", "text")
    )
    short_docs = df.filter(~is_long).selectExpr("*", "1L AS copies")
    return (
        encode_rows(short_docs, _pretokenize_full_text)
        .unionByName(encode_rows(long_docs, _stitch_chunks))
        .withColumn("copies", explode(sequence(lit(1), "copies")))
        .withColumn("n_tokens", expr("octet_length(ids) DIV 4"))
        .drop("copies")
    )


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``decoded``, the concatenated token bytes.

    The output is raw bytes because a partial token sequence can end in the middle of a character.
    Null ``ids`` are treated as empty, and an out-of-vocabulary id fails the job.
    """

    def decode_batch(batch: pa.RecordBatch) -> ColumnDict:
        decoded = vocabulary(ranks_file).decode(batch["ids"])
        return {"doc_id": batch["doc_id"], "ids": batch["ids"], "decoded": decoded}

    df = encoded.selectExpr("bigint(doc_id) AS doc_id", "coalesce(ids, X'') AS ids")
    return map_slices(df, "ids", decode_batch, _DECODED_SCHEMA)


def _split_into_chunks(step: int, reach: int, batch: pa.RecordBatch) -> ColumnDict:
    chunks = []
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
        digest = hashlib.sha256(text.encode()).digest()
        chunks += [
            (doc_id, digest, i, text[i : i + reach]) for i in range(0, len(text), step)
        ]
    return dict(zip(("doc_id", "digest", "start", "text"), zip(*chunks)))


def _pretokenize(step: int, batch: pa.RecordBatch) -> ColumnDict:
    """Record the lengths of each chunk's stable pre-tokens and trim the overlap from its text."""
    chunks = batch["text"].to_pylist()
    stable_runs = (split(chunk)[:-UNSTABLE_PRETOKENS] for chunk in chunks)
    return {
        **{name: batch[name] for name in ("doc_id", "digest", "start", "copies")},
        "text": [chunk[:step] for chunk in chunks],
        "lengths": [
            np.fromiter(map(len, pretokens), "<u4").tobytes()
            for pretokens in stable_runs
        ],
    }


def _pretokenize_full_text(row: dict) -> Iterable[list[str]]:
    return [split(row["text"])]


def _stitch_chunks(row: dict) -> Iterable[list[str]]:
    lengths = (np.frombuffer(packed, "<u4").tolist() for packed in row["lengths"])
    return stitch_pretokens(row["text"], zip(row["start"], lengths))


def _encode(
    ranks_file: str,
    round_trip: bool,
    runs_of: Callable[[dict], Iterable[list[str]]],
    batch: pa.RecordBatch,
) -> ColumnDict:
    vocab = vocabulary(ranks_file)
    ids = pa.array(
        [b"".join(map(vocab.encode, runs_of(row))) for row in batch.to_pylist()]
    )
    columns = {"doc_id": batch["doc_id"], "ids": ids, "copies": batch["copies"]}
    return {**columns, "decoded": vocab.decode(ids)} if round_trip else columns
