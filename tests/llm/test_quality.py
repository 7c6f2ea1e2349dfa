"""Tests for the additive quality model, including accuracy on held-out rows."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tallyline.llm import queries
from tallyline.llm.kernels.additive_model import AdditiveModel
from tallyline.llm.kernels.text_features import FEATURES, extract_text_features
from tallyline.llm.quality import fit_quality_model, filter_by_quality, score_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
    count_row_occurrences,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def make_labelled_corpus():
    """Return document and label rows, with every fourth text deliberately corrupted by symbols."""
    texts = [
        generate_prose(i, 30 + i).replace(" ", " " if i % 4 else "#$ ")
        for i in range(200)
    ]
    return list(enumerate(texts, 1000)), [
        (1000 + i, int(i % 4 > 0)) for i in range(200)
    ]


def test_features_match_hand_computed_values():
    features = dict(
        zip(FEATURES, extract_text_features(pa.array(["Ab cd\nab CD\n\n12 #"]))[0])
    )
    assert features["upper_case_bytes"] == pytest.approx(3 / 17)
    assert features["words_starting_with_a_letter"] == pytest.approx(4 / 6)
    assert features["distinct_words"] == pytest.approx(4 / 6)
    assert features["commonest_word"] == pytest.approx(2 / 6)
    assert features["repeated_lines"] == pytest.approx(1 / 3)
    assert features["repeated_trigrams"] == 0


def test_features_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    unbatched = np.concatenate(
        [extract_text_features(pa.array([text])) for text in texts]
    )
    assert (
        extract_text_features(pa.array(texts)) == unbatched
    ).all() and not unbatched[0].any()


def test_model_learns_xor_only_with_interaction_term():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    targets = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def accuracy(model):
        return ((model.probabilities(features[3000:]) >= 0.5) == targets[3000:]).mean()

    interaction_model = AdditiveModel.fit(
        features[:3000], targets[:3000], interactions=1
    )
    assert (
        interaction_model.terms[-1].features == (1, 3)
        and accuracy(interaction_model) > 0.95
    )
    assert (
        accuracy(AdditiveModel.fit(features[:3000], targets[:3000], interactions=0))
        < 0.6
    )


def test_scores_all_rows_with_edge_case_documents_and_labels(spark, monkeypatch):
    rows, label_rows = make_labelled_corpus()
    docs_df = documents(spark, rows + make_edge_case_rows())
    labels_df = labels(
        spark, label_rows * 2 + [(None, 0), (1001, None), (5555, 0), (22, 1), (23, 1)]
    )
    training_sizes = []
    original_fit = AdditiveModel.fit
    monkeypatch.setattr(
        AdditiveModel,
        "fit",
        lambda *args: training_sizes.append(len(args[0])) or original_fit(*args),
    )
    model = fit_quality_model(docs_df, labels_df, max_rows=120)
    assert training_sizes == [120]

    scores = score_quality(docs_df, model).collect()
    assert Counter(doc_id for doc_id, _ in scores) == Counter(
        doc_id for doc_id, _ in rows + make_edge_case_rows()
    )
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[0] == dict(scores)[1]
    )
    filtered_df = filter_by_quality(
        docs_df.filter("doc_id BETWEEN 1000 AND 2000"), model
    )
    assert filtered_df.columns == docs_df.columns
    assert sorted(count_row_occurrences(filtered_df, "doc_id")) == [
        (doc_id,) for doc_id, quality in label_rows if quality
    ]


def test_empty_labels_or_documents_give_constant_model(spark):
    docs_df = documents(spark, [(1, "text"), (2, None)])
    model = fit_quality_model(docs_df.limit(0), labels(spark, [(1, 0)]))
    assert count_row_occurrences(score_quality(docs_df, model), "score") == {(0.5,): 2}
    assert fit_quality_model(docs_df, labels(spark, [])) == model
    assert score_quality(docs_df.limit(0), model).isEmpty()


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows, label_rows = make_labelled_corpus()
    results = []
    for flip in (0, 1):
        modified_labels = [
            (doc_id, label ^ (flip and crc32(b"%d" % doc_id) % 3 == 1))
            for doc_id, label in label_rows
        ]
        documents(spark, rows).write.parquet(f"{tmp_path}/{flip}/documents.parquet")
        labels(spark, modified_labels).write.parquet(
            f"{tmp_path}/{flip}/labels.parquet"
        )
        results.append(
            count_row_occurrences(queries.quality_scores(spark, f"{tmp_path}/{flip}"))
        )
    assert results[0] == results[1]


def test_query_is_accurate_on_held_out_documents(spark, large_corpus):
    predictions = {
        row.doc_id: row for row in queries.quality_scores(spark, large_corpus).collect()
    }
    assert all(
        row.held_out == (crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    label_rows = read_sample_rows(large_corpus, "labels", ("doc_id", "quality"))
    for quality in (0, 1):
        held_out_rows = [
            predictions[doc_id]
            for doc_id, label in label_rows
            if label == quality and predictions[doc_id].held_out
        ]
        assert np.mean([row.predicted == quality for row in held_out_rows]) > 0.9
