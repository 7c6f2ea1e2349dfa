"""Turn raw documents into packed training sequences: filter, deduplicate, redact and pack.

Each stage takes the session, the previous stage's output, and the input table directory. All but
the last preserve the input columns. Edge-case rows are handled as documented by each stage's
operator, and empty input produces empty output.

As a script, ``corpus_pipeline.py --input CORPUS --output RESULTS`` persists every stage's output
and resumes after the last completed stage on restart.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tallyline.llm import queries
from tallyline.llm.exact_dedup import drop_exact_duplicates
from tallyline.llm.jaccard_join import drop_near_duplicates
from tallyline.llm.quality import filter_by_quality
from tallyline.llm.secret_scan import BlobScanCache, redact_spans
from tallyline.llm.stage_log import StageLog
from tallyline.scratch import materialize_step
from tallyline.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.5 by a model trained on the ``labels`` table."""
    return filter_by_quality(docs, queries.quality_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. Other rows are unchanged."""
    redacted_text = redact_spans(col("version.text"), col("spans"))
    redacted_doc = col("version").withField("text", col("text"))
    if "n_chars" in docs.columns:
        new_length = length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(size("spans") > 0, new_length).otherwise(col("version.n_chars"))
        redacted_doc = redacted_doc.withField("n_chars", n_chars)
    findings = BlobScanCache(spark).findings(docs).withColumn("text", redacted_text)
    return findings.select(redacted_doc.alias("version")).select("version.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences in Hilbert curve order.

    Returns each chunk's ids and position, which ``packing.assemble_sequences`` can assemble.
    """
    return queries.pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, log: StageLog | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    With a ``log``, outputs persist after the application exits and completed stages are skipped.
    """
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        step = partial(stage, spark, docs, sf_dir)
        docs = log.result(name, step) if log else materialize_step(spark, step)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the results of all stages"
    )
    args = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    log = StageLog(spark, args.output, args.input)
    run(spark, args.input, log)
    for name, _ in STAGES:
        stage = log.finished(name)
        print(name, stage.rows, stage.folder, sep="\t")


if __name__ == "__main__":
    main()
