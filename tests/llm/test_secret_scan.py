"""Tests for secret scanning with ``BlobScanCache``, using Python's ``re`` as the reference."""

import re
from collections import Counter
from dataclasses import replace
from hashlib import sha256

from pyspark.sql.functions import col

from tallyline.llm import queries
from tallyline.llm.secret_scan import BASE_RULES, BlobScanCache, redact_spans
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    read_sample_rows,
    count_row_occurrences,
)
from tests.support.compare import without_broadcasts

# Maps each secret kind to its pattern and the minimum length of the last capture group.
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}

# All credentials in this file are fake.
ACCESS = "AKIA" + "TEST" * 4
HEX = "0123456789abcdef" * 2
TEXTS_WITH_SECRETS = [
    f"😀 é PassWord = 'made-up1' and {ACCESS}, {HEX}",
    f"api_key:{HEX} {HEX}apikey={ACCESS}",
    f"token=short {ACCESS[:-1]} {HEX[:23]} ſecret=madeup toKen=madeup",
    "token=token: madeupvalue",
    f"{HEX}\ufeff " * 3000,
]


def reference_spans(text):
    matches = [
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, (pattern, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match.groups()[-1]) >= min_length
    ]
    return tuple((start, end, kind) for start, _, end, kind in sorted(matches))


def collect_spans_by_id(findings_df) -> Counter:
    return Counter(
        (row.version.doc_id, tuple(map(tuple, row.spans)))
        for row in findings_df.collect()
    )


def test_each_document_gets_the_spans_of_its_blob(spark):
    rows = [
        *make_edge_case_rows(),
        *enumerate(TEXTS_WITH_SECRETS, 100),
        *((doc_id, TEXTS_WITH_SECRETS[0]) for doc_id in range(200, 300)),
    ]
    with without_broadcasts(spark):
        actual = collect_spans_by_id(
            BlobScanCache(spark, rules=BASE_RULES).findings(documents(spark, rows))
        )
    assert actual == Counter((doc_id, reference_spans(text)) for doc_id, text in rows)


def test_scans_only_uncached_blob_and_rule_version_pairs(spark, tmp_path):
    def open_cache(rules=BASE_RULES):
        return BlobScanCache(spark, str(tmp_path), rules)

    initial_rows = [
        (1, TEXTS_WITH_SECRETS[0]),
        (2, TEXTS_WITH_SECRETS[0]),
        (3, "clean"),
    ]
    updated_df = documents(spark, [*initial_rows, (1, HEX[:24]), (4, "clean")])
    assert open_cache().scan(documents(spark, initial_rows)) == 2 * 3
    assert open_cache().scan(updated_df) == 3
    assert open_cache().scan(updated_df) == 0

    stricter_rules = [
        replace(BASE_RULES[0], kind="renamed"),
        replace(BASE_RULES[2], min_length=25),
    ]
    assert open_cache(stricter_rules).scan(updated_df) == 3
    spans = ((4, 24, "renamed"), (52, 84, "hex"))
    expected = [(1, spans), (2, spans), (3, ()), (1, ()), (4, ())]
    assert collect_spans_by_id(
        open_cache(stricter_rules).findings(updated_df)
    ) == Counter(expected)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    cases = {
        None: None,
        "clean": "clean",
        HEX: "#",
        f"😀 secret={HEX}\ufeff{ACCESS}{HEX}!": "😀 #\ufeff#!",
        f"{private_key} ghp_{'x' * 36} db://user:madeup@host": "# # db#host",
    }
    findings_df = BlobScanCache(spark).findings(documents(spark, enumerate(cases)))
    redacted_text = redact_spans(col("version.text"), col("spans"), "#")
    assert dict(findings_df.select("version.text", redacted_text).collect()) == cases


def test_empty_input_returns_no_findings(spark):
    assert BlobScanCache(spark).findings(documents(spark, [])).isEmpty()


def test_query_matches_reference_for_every_document(spark, medium_corpus):
    expected = Counter()
    for doc_id, text in read_sample_rows(medium_corpus):
        spans = reference_spans(text)
        counts = (sum(span[2] == kind for span in spans) for kind in REFERENCE_RULES)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        expected[(doc_id, *counts, sha256(serialized_spans.encode()).hexdigest())] += 1
    assert (
        count_row_occurrences(
            queries.secret_findings(spark, medium_corpus).drop("spans")
        )
        == expected
    )
    assert any(row[1] for row in expected)
