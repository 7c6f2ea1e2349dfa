"""Score document quality with an interpretable model whose tables can be inspected and plotted.

The model (``kernels.additive_model``) is fitted on a bounded sample of labelled documents. Scoring
takes a few table lookups per text, in the task that reads it, and needs no shuffle of its own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from tallyline.llm.documents import select_id_and_text, text_or_empty
from tallyline.llm.kernels.additive_model import AdditiveModel
from tallyline.llm.kernels.ragged import to_list_array
from tallyline.llm.kernels.text_features import FEATURES, extract_text_features
from tallyline.llm.tasks import ColumnDict, map_slices, iter_slices
from tallyline.operators.skew import repartition_small_input
from tallyline.workers import ship_package


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 30_000, interactions: int = 6
) -> AdditiveModel:
    """Fit a model on text features to predict ``quality`` (0 or 1 per ``doc_id`` in ``labels``).

    At most ``max_rows`` labelled documents are sampled by id hash. Label rows with a null or with
    no matching document are ignored, and multiple labels for one id are averaged. If several texts
    share an id, only one is used. With no labels, every text scores 0.5.
    """
    texts = select_id_and_text(docs)
    sampled_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(avg(col("quality").cast("double")).alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled = repartition_small_input(texts, "doc_id").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = (
        map_slices(
            labelled,
            "text",
            _extract_features,
            "doc_id long, label double, features array<double>",
        )
        .groupBy(xxhash64("doc_id").alias("draw"), "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    features = np.array(examples["features"].to_pylist()).reshape(-1, len(FEATURES))
    return AdditiveModel.fit(features, examples["label"].to_numpy(), interactions)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full text has label 1.

    Null and empty texts get the same score. Duplicate rows and null ids are kept.
    """
    texts = repartition_small_input(select_id_and_text(docs), "doc_id")
    return texts.select("doc_id", _make_scoring_udf(docs, model)("text").alias("score"))


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns."""
    return repartition_small_input(docs, "doc_id").filter(
        _make_scoring_udf(docs, model)(text_or_empty()) >= threshold
    )


def _extract_features(batch: pa.RecordBatch) -> ColumnDict:
    features = extract_text_features(batch["text"])
    feature_vectors = to_list_array(
        features.ravel(), np.arange(len(batch) + 1) * len(FEATURES)
    )
    return {
        "doc_id": batch["doc_id"],
        "label": batch["label"],
        "features": feature_vectors,
    }


def _make_scoring_udf(
    docs: DataFrame, model: AdditiveModel
) -> Callable[[Column | str], Column]:
    def score(batch: pa.Array) -> pa.Array:
        score_chunks = [
            model.probabilities(extract_text_features(batch[row_slice]))
            for row_slice in iter_slices(batch)
        ]
        return pa.array(np.concatenate([np.empty(0), *score_chunks]))

    ship_package(docs.sparkSession)
    return arrow_udf(score, "double")
