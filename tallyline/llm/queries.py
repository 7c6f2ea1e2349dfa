"""Queries that run the corpus operators with production settings on full tables in a directory.

Each query covers every row and replaces large outputs, such as token ids, with checksums.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    sha2,
    size,
    transform,
)

from tallyline.llm import byte_bpe
from tallyline.llm.exact_dedup import find_duplicates_in_corpus
from tallyline.llm.jaccard_join import JaccardJoin
from tallyline.llm.kernels.additive_model import AdditiveModel
from tallyline.llm.neighbours import nearest_neighbours
from tallyline.llm.packing import pack_documents
from tallyline.llm.quality import fit_quality_model, score_quality
from tallyline.llm.repeats import RepeatIndex
from tallyline.llm.secret_scan import BASE_RULES, BlobScanCache
from tallyline.llm.token_counts import count_tokens
from tallyline.llm.token_shards import read_shards, write_shards
from tallyline.scratch import reserve_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 2


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into 4,096-token sequences."""
    return pack_with_checksums(read(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    duplicates = find_duplicates_in_corpus(read(spark, data_dir, "documents"))
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Find secrets in each document. With ``ledger_dir``, only uncached content is scanned."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    findings = BlobScanCache(spark, ledger_dir).findings(docs, keep=["doc_id"])
    return findings.select(
        "version.doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write token ids to compressed shards, then read them back and summarize each document."""
    path = output_dir or str(reserve_scratch_folder(spark, "tokens").remove_at_exit())
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_shards(read(spark, data_dir, "documents"), path, tokenizer_path, END_ID)
    return read_shards(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and unigram tokens in each document."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return count_tokens(read(spark, data_dir, "documents"), model_path)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what is removed from each document by dropping all repeated 400-byte substrings."""
    deduplicated = RepeatIndex(read(spark, data_dir, "documents")).without_repeats()
    return deduplicated.withColumn("kept_sha256", sha2("kept", 256)).drop(
        "kept", "kept_ranges"
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with byte-level BPE and decode it again."""
    ranks_path = resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    return byte_bpe.encode(
        read(spark, data_dir, "documents"), ranks_path, round_trip=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out third."""
    docs = read(spark, data_dir, "documents")
    return score_quality(docs, quality_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a 5-gram Jaccard similarity threshold of 0.75."""
    components = JaccardJoin(read(spark, data_dir, "documents")).components()
    return components.select("doc_id", "n_shingles", "component_id")


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences; return each piece with its ids and their CRC-32."""
    pieces = pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    layout_cols = ("doc_tokens", "sequence_id", "offset", "curve_key")
    return pieces.select("doc_id", "start", "length", checksum, *layout_cols, "ids")


def quality_model(docs: DataFrame, data_dir: str) -> AdditiveModel:
    """Fit a model to the labels in ``data_dir``, excluding the held-out third."""
    labels = read(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~_is_held_out()))


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from its Parquet file or directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.

    The directory must be available on every node.
    """
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
