"""Pack documents into training sequences so that similar documents share a sequence.

Each document's hashed token counts are projected to a few dimensions. Documents are range-sorted
by their Hilbert curve index in that space, concatenated, and split into sequences. The sort
shuffles only keys and lengths; token ids are shuffled once, in the join with their positions.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallyline.llm.documents import select_id_and_text
from tallyline.llm.kernels.hilbert import curve_keys
from tallyline.llm.kernels.ragged import (
    lengths_to_offsets,
    owners,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from tallyline.llm.kernels.tokenizer import ID_TYPE, narrowest_id_type, text_encoder
from tallyline.llm.positions import with_positions
from tallyline.llm.tasks import ColumnDict, map_slices
from tallyline.operators.skew import repartition_small_input
from tallyline.scratch import materialize_step

_ENCODED_SCHEMA = "doc_id long, curve_key long, doc_tokens long, ids binary"
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "curve_key long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 4096,
    dimensions: int = 4,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill every sequence except the last.

    Every row is packed, including duplicates and null ids, and ends with ``end_id``; a null or
    empty text yields only that token. A long text spans as many sequences as needed. Ties on the
    curve key are broken by ``doc_id``, nulls first, so the result does not depend on partitioning.

    Returns:
        One row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
        ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, the document's
        ``curve_key``, and the token ``ids`` as little-endian unsigned 32-bit integers.
    """
    if sequence_length < 1 or not 1 <= dimensions <= 16:
        raise ValueError("sequence_length must be positive and dimensions from 1 to 16")
    stored_type = narrowest_id_type(tokenizer_file, end_id)

    def encode(batch: pa.RecordBatch) -> ColumnDict:
        ids, offsets = text_encoder(tokenizer_file).encode(batch["text"], end_id)
        return {
            "doc_id": batch["doc_id"],
            "curve_key": curve_keys(ids, offsets, dimensions),
            "doc_tokens": np.diff(offsets),
            "ids": pack_binary(ids.astype(stored_type), offsets),
        }

    tiebreaker_cols = {"content": xxhash64("ids"), "row": monotonically_increasing_id()}
    tokenized = map_slices(
        repartition_small_input(select_id_and_text(docs), "doc_id"),
        "text",
        encode,
        _ENCODED_SCHEMA,
    )
    encoded = materialize_step(
        docs.sparkSession, lambda: tokenized.withColumns(tiebreaker_cols)
    )

    order_cols = ["curve_key", "doc_id", "content", "row"]
    positions = with_positions(encoded.drop("ids"), order_cols, "doc_tokens")
    positioned_docs = encoded.join(positions.select("row", "position"), "row").drop(
        *tiebreaker_cols
    )
    return map_slices(
        positioned_docs,
        "ids",
        partial(_split_at_sequence_boundaries, stored_type, sequence_length),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into one row per sequence.

    A short sequence is padded with ``pad_id``, unless its length is a power of two.

    Returns:
        ``sequence_id``, ``n_tokens`` excluding padding, the ordered ``doc_ids`` and ``offsets`` of
        its pieces (for attention masks), and the token ``ids``.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = when(
        bit_count("n_tokens") > 1, sequence_length - col("n_tokens")
    ).otherwise(0)
    padding = unhex(
        repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        concat(token_ids, padding).alias("ids"),
    )


def _split_at_sequence_boundaries(
    stored_type: np.dtype, sequence_length: int, batch: pa.RecordBatch
) -> ColumnDict:
    ids, offsets = unpack_binary(batch["ids"], stored_type)
    doc_starts = batch["position"].to_numpy()
    doc_ends = doc_starts + np.diff(offsets)
    first_sequence_ids = doc_starts // sequence_length
    piece_counts = (doc_ends - 1) // sequence_length - first_sequence_ids + 1

    doc_indices = owners(lengths_to_offsets(piece_counts))
    sequence_ids = concat_ranges(first_sequence_ids, piece_counts)
    piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * sequence_length)
    piece_lengths = (
        np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_length)
        - piece_starts
    )
    return {
        **{
            name: batch[name].take(doc_indices)
            for name in ("doc_id", "doc_tokens", "curve_key")
        },
        "start": piece_starts - doc_starts[doc_indices],
        "length": piece_lengths,
        "sequence_id": sequence_ids,
        "offset": piece_starts % sequence_length,
        "ids": pack_binary(ids.astype(ID_TYPE), lengths_to_offsets(piece_lengths)),
    }
