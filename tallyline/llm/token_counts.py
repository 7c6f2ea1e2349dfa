"""Count unigram tokens without materializing them, to size a corpus or weight its sources.

An Aho-Corasick automaton finds vocabulary matches, and a Viterbi pass tracks only the best score
and its piece count, so no lattice or backtracking is needed. Counting requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from sentencepiece import SentencePieceProcessor

from tallyline.llm.documents import text_or_empty
from tallyline.llm.kernels.viterbi import PieceCounter
from tallyline.llm.tasks import ColumnDict, map_slices
from tallyline.operators.skew import repartition_small_input


def count_tokens(
    docs: DataFrame, model_file: str, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep_cols`` with the ``n_bytes`` and ``n_tokens`` of its text.

    ``model_file`` is a SentencePiece model. Its normalizer, pieces, scores and byte fallback are
    applied as a unigram tokenizer, with the tie-breaking rules of ``PieceCounter``. A null or empty
    text has no tokens. Duplicate rows and null keys are counted like any others.
    """

    def count_batch(batch: pa.RecordBatch) -> ColumnDict:
        model, counter = _load_model(model_file)
        normalized = [model.normalize(text) for text in batch["text"].to_pylist()]
        return {
            "kept": batch["kept"],
            "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            "n_tokens": counter.count_all(pa.array(normalized, pa.string())),
        }

    texts = docs.select(struct(*keep_cols).alias("kept"), text_or_empty().alias("text"))
    ddl = f"{texts.select('kept').schema.toDDL()}, n_bytes long, n_tokens long"
    counts = map_slices(
        repartition_small_input(texts, "kept"), "text", count_batch, ddl
    )
    return counts.select("kept.*", "n_bytes", "n_tokens")


def token_totals(
    docs: DataFrame, model_file: str, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate ``n_docs``, ``n_bytes`` and ``n_tokens`` by ``group_cols``, including null keys."""
    sums = (F.sum(name).alias(name) for name in ("n_bytes", "n_tokens"))
    return (
        count_tokens(docs, model_file, group_cols)
        .groupBy(*group_cols)
        .agg(count("*").alias("n_docs"), *sums)
    )


def get_piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Return the score of each vocabulary piece that can match text."""
    reserved_checks = (
        model.is_unknown,
        model.is_control,
        model.is_byte,
        model.is_unused,
    )
    return {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in reserved_checks)
    }


@lru_cache(maxsize=1)
def _load_model(model_file: str) -> tuple[SentencePieceProcessor, PieceCounter]:
    model = SentencePieceProcessor(model_file=model_file)
    return model, PieceCounter(
        get_piece_scores(model), model.is_byte(model.piece_to_id("<0x00>"))
    )
