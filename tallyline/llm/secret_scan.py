"""Find credentials in every version of every document, scanning each distinct text only once.

A text is identified by its SHA-256 (its *blob*), and a rule by a hash of its definition. The scan
cache has one row per scanned blob and rule version, including scans with no findings. A run scans
only the missing pairs and joins the findings back to every path that contains the blob.
Only built-in Spark functions are used.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    inline,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallyline.llm.documents import text_digest, text_or_empty
from tallyline.llm.spans import gaps, extract_text_ranges
from tallyline.operators.skew import fits_broadcast, skew_aware_join
from tallyline.scratch import materialize, materialize_measuring, temporary_tables
from tallyline.sinks.store import Store
from tallyline.sinks.table import Table


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports the leftmost, non-overlapping matches of a Java regex.

    Matches of ``pattern`` must be non-empty. A match whose ``group`` is shorter than
    ``min_length`` is dropped, and its text is not searched again.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Hash of the fields that affect matching. Renaming the rule does not change it."""
        definition = json.dumps([self.pattern, self.group, self.min_length])
        return hashlib.sha256(definition.encode()).hexdigest()[:16]


# Values assigned to credential-like names, cloud access key ids, and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus PEM private keys, GitHub access tokens, and passwords embedded in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("url_password", r"://[^\s:/@]++:[^\s:/@]++@"),
)

BLOB_SCANS_TABLE = Table(
    "blob_scans",
    "blob binary, rule_version string, spans array<struct<start: int, end: int>> NOT NULL",
    key=("blob", "rule_version"),
)


class BlobScanCache:
    """Cache of scan results, stored under ``root`` or, by default, in a new scratch directory."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        rules: Sequence[Rule] = DEFAULT_RULES,
    ) -> None:
        self._store = Store(spark, root)
        self._rules = {rule.version: rule for rule in rules}
        if not rules or len(self._rules) < len(rules):
            raise ValueError(
                "there must be at least one rule, and no two with one definition"
            )

    def scan(self, versions: DataFrame) -> int:
        """Scan uncached (``text``, rule) pairs, store the results, and return the pair count."""
        rule_versions = lit(list(self._rules))
        cached = (
            self._scans().groupBy("blob").agg(collect_set("rule_version").alias("seen"))
        )
        blobs = versions.select(
            text_digest().alias("blob"), text_or_empty().alias("text")
        )
        missing = (
            blobs.select("blob")
            .distinct()
            .join(cached, "blob", "left")
            .select(
                "blob",
                coalesce(array_except(rule_versions, "seen"), rule_versions).alias(
                    "due"
                ),
            )
            .filter("size(due) > 0")
        )
        with temporary_tables():
            missing, n_pairs = materialize_measuring(
                missing, zeroifnull(F.sum(size("due")))
            )
            if n_pairs:
                if fits_broadcast(missing):
                    blobs = blobs.join(broadcast(missing), "blob", "left_semi")
                pending_blobs = blobs.dropDuplicates(["blob"]).join(missing, "blob")
                self._store.append(
                    BLOB_SCANS_TABLE,
                    _scan_blobs(pending_blobs, list(self._rules.values())),
                )
        return n_pairs

    def findings(
        self,
        versions: DataFrame,
        path_col: str = "doc_id",
        keep: Sequence[str] = ("*",),
    ) -> DataFrame:
        """Update the scan cache and return every row of ``versions`` with its detected secrets.

        Duplicate rows and null paths are preserved. A null or empty text has no findings.

        Args:
            versions: Rows with a ``text`` column, for example one per path and commit.
            path_col: A column that distinguishes rows with the same text, used to reduce join skew
                from heavily duplicated texts.
            keep: The columns to return. Omit ``text`` to avoid shuffling it in the join.

        Returns:
            ``version``, a struct of the ``keep`` columns, and ``spans``, an array of ``start``,
            ``end`` and ``kind`` ordered by start and then by rule. Positions are zero-based code
            point offsets, and the end is exclusive.
        """
        self.scan(versions)
        rank = array_position(lit(list(self._rules)), col("rule_version")).cast("int")
        kinds = lit([rule.kind for rule in self._rules.values()])

        def replace_rank_with_kind(span: Column) -> Column:
            kind = element_at(kinds, span["rank"])
            return span.withField("kind", kind).dropFields("rank")

        sorted_spans = sort_array(collect_list(struct("start", "rank", "end")))
        spans_by_blob = (
            self._scans()
            .select("blob", rank.alias("rank"), inline("spans"))
            .groupBy("blob")
            .agg(transform(sorted_spans, replace_rank_with_kind).alias("spans"))
        )
        keyed_versions = versions.select(text_digest(), path_col, struct(*keep)).toDF(
            "blob", "path", "version"
        )
        joined = skew_aware_join(
            keyed_versions, materialize(spans_by_blob), "blob", "left", spread_by="path"
        )
        return joined.select("version", coalesce("spans", array()).alias("spans"))

    def _scans(self) -> DataFrame:
        return self._store.read(BLOB_SCANS_TABLE).filter(
            col("rule_version").isin(list(self._rules))
        )


def redact_spans(
    text: Column, spans: Column, placeholder: str = "[REDACTED]"
) -> Column:
    """Replace any ``spans`` in ``text`` with ``placeholder``, merging those that overlap or touch."""
    segments = extract_text_ranges(text, gaps(spans, F.length(text)))
    return when(size(spans) > 0, array_join(segments, placeholder)).otherwise(text)


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply the rules listed in each blob's ``due`` column and return the rows to cache.

    Spark does not expose match positions, so they are derived from the lengths of the matches and
    the gaps between them. The input already has the partitioning that the window requires.
    """
    rule_matches = (
        struct(lit(rule.version).alias("rule_version"), _matches(rule).alias("matches"))
        for rule in rules
    )
    running_window = Window.partitionBy("blob", "rule_version").orderBy("number")
    end = F.sum(col("match.gap") + col("match.length")).over(running_window)
    span = struct((col("end") - col("match.length")).alias("start"), "end")
    return (
        blobs.select("blob", "due", inline(array(*rule_matches)))
        .filter("array_contains(due, rule_version)")
        .select(
            "blob", "rule_version", posexplode_outer("matches").alias("number", "match")
        )
        .withColumn("end", end)
        .groupBy("blob", "rule_version")
        .agg(sort_array(collect_list(when(col("match.passes"), span))).alias("spans"))
    )


def _matches(rule: Rule) -> Column:
    """Return each match's preceding ``gap``, ``length``, and minimum-length flag ``passes``."""

    def get_lengths(strings: Column) -> Column:
        return transform(strings, lambda value: F.length(value))

    def get_capture_lengths(group: int) -> Column:
        return get_lengths(regexp_extract_all("text", lit(rule.pattern), group))

    match_info = arrays_zip(
        get_lengths(split("text", rule.pattern)).alias("gap"),
        get_capture_lengths(0).alias("length"),
        transform(
            get_capture_lengths(rule.group), lambda length: length >= rule.min_length
        ).alias("passes"),
    )
    needs_scan = array_contains("due", rule.version)
    return when(needs_scan & col("text").rlike(rule.pattern), match_info)
