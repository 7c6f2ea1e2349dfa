"""Helpers for selecting ``doc_id`` and ``text`` and joining results back to full document rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, unhex


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of ``text_or_empty`` encoded as UTF-8."""
    return unhex(sha2(text_or_empty(), 256))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, cast to long, and ``text``."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def select_by_id_and_digest(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``doc_id`` and text ``digest`` in ``selected``.

    The join is null-safe. Among rows with the same id and text, an arbitrary one is kept.
    """
    key = struct(
        col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest")
    )
    keyed_docs = docs.select(key.alias("key"), struct("*").alias("row")).dropDuplicates(
        ["key"]
    )
    selected_keys = selected.select(struct("doc_id", "digest").alias("key"))
    return keyed_docs.join(selected_keys, "key", "left_semi").select("row.*")
