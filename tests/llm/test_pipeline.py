"""End-to-end pipeline tests on a corpus seeded with one test case per stage."""

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from tallyline.scratch import materialize
from tests.llm.corpora import (
    pack_token_ids,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_prose,
    count_row_occurrences,
)


def write_corpus(spark, data_dir, rows, label_rows) -> str:
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_changes_only_its_target_rows(spark, tmp_path):
    texts = {doc_id: generate_prose(doc_id, 150) for doc_id in range(100, 190)}
    # Deliberately corrupted texts and a fake password.
    corrupted = {
        doc_id: generate_prose(doc_id, 150).replace(" ", "#$% ")
        for doc_id in range(200, 240)
    }
    text_with_secret = f"{generate_prose(302, 150)} password=madeup1"
    stage_cases = {300: texts[100], 301: f"{texts[101]} more", 302: text_with_secret}
    label_rows = [(doc_id, int(doc_id in texts)) for doc_id in (*texts, *corrupted)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*(texts | corrupted | stage_cases).items(), (302, text_with_secret)],
        label_rows,
    )

    docs_df, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, materialize(
            stage(spark, docs_df, data_dir)
        )
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert ids_by_stage[0] == [*texts, 300, 301, 302, 302]
    assert ids_by_stage[1] == [*range(101, 190), 300, 301, 302]
    assert ids_by_stage[2] == ids_by_stage[3] == [*range(101, 190), 300, 302]

    final_texts = (
        texts
        | stage_cases
        | {302: text_with_secret.replace("password=madeup1", "[REDACTED]")}
    )
    expected = Counter(
        (doc_id, final_texts[doc_id], len(final_texts[doc_id]), "extra")
        for doc_id in ids_by_stage[3]
    )
    assert (
        count_row_occurrences(docs_df, "doc_id", "text", "n_chars", "spans") == expected
    )
    pieces = corpus_pipeline.pack_sequences(spark, docs_df, data_dir).collect()
    assert sum(p.length for p in pieces) == sum(
        len(reference_token_ids(final_texts[doc_id])) for doc_id in ids_by_stage[3]
    )
    for piece in pieces:
        token_ids = reference_token_ids(final_texts[piece.doc_id])[piece.start :][
            : piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(pack_token_ids(token_ids))


def test_pipeline_handles_unlabelled_edge_case_rows(spark, tmp_path):
    pieces_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, make_edge_case_rows(), [])
    )
    expected_ids = [*range(1, 8), 20, 22, 23, 23, None, 2**63 - 1]
    assert count_row_occurrences(pieces_df.filter("start = 0"), "doc_id") == Counter(
        (doc_id,) for doc_id in expected_ids
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    input_dir = write_corpus(
        spark, tmp_path / "input", [(1, "a"), (2, "b"), (3, "c")], []
    )
    argv = ["--input", input_dir, "--output", str(tmp_path / "results")]
    started_stages = []

    def make_filter_stage(condition):
        def stage(spark, docs_df, data_dir):
            started_stages.append(condition)
            return docs_df.filter(condition)

        return stage

    def run_with_filters(*conditions):
        stages = list(zip(("first", "second"), map(make_filter_stage, conditions)))
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        corpus_pipeline.main(argv)

    failing_condition = "assert_true(doc_id < 3, 'disk full') IS NULL"
    with pytest.raises(Exception, match="disk full"):
        run_with_filters("doc_id > 1", failing_condition)
    run_with_filters("doc_id > 1", "doc_id < 3")
    assert started_stages == ["doc_id > 1", failing_condition, "doc_id < 3"]
    first, second = (line.split("\t") for line in capsys.readouterr().out.splitlines())
    assert (first[:2], second[:2]) == (["first", "2"], ["second", "1"])
    assert count_row_occurrences(
        spark.read.parquet(second[2]), "doc_id", "text"
    ) == Counter([(2, "b")])

    argv[1] = write_corpus(spark, tmp_path / "other", [], [])
    with pytest.raises(ValueError, match="holds the results for"):
        run_with_filters("true", "true")


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
