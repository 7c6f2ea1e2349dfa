"""Parse raw price and account service responses into candles and account states."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    max_by,
    posexplode_outer,
    struct,
    transform,
    try_variant_get,
    when,
)

from tallyline.functions.money import coins
from tallyline.functions.payloads import json_integer, json_number, parse_json_object
from tallyline.operators.skew import repartition_small_input

_HTTP_OK = 200

_CANDLE_FIELD_TYPES = {
    "low": "decimal(12,8)",
    "high": "decimal(12,8)",
    "open": "decimal(12,8)",
    "close": "decimal(12,8)",
    "volume": "decimal(28,8)",
}
_CANDLE_ELEMENT_SCHEMA = f"struct<{', '.join(f'{name}: variant' for name in ('timestamp', *_CANDLE_FIELD_TYPES))}>"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Explode price pages into one row per history element, with its ``ts`` and ``candle``.

    A page with no elements yields one row. For a failed or unparseable page, ``rejected`` holds
    the original columns and the ``reason``.
    """
    parsed = _add_payload(repartition_small_input(pages, "page_id"), _parse_history())
    elements = parsed.select(
        "pair",
        "page_id",
        _rejected_column(pages, col("payload.history").isNull(), "no_history"),
        "payload.history",
    ).select("*", posexplode_outer("history").alias("position", "element"))
    element = col("element")
    values = (
        json_number(element[name], dtype).alias(name)
        for name, dtype in _CANDLE_FIELD_TYPES.items()
    )
    return elements.select(
        "pair",
        "page_id",
        "rejected",
        explode(array(json_integer(element["timestamp"], "bigint"))).alias("ts"),
        struct("page_id", "position", *values).alias("candle"),
    )


def candles(parsed_pages: DataFrame) -> DataFrame:
    """Deduplicate candles by pair and time, keeping the last element of the highest ``page_id``."""
    return (
        parsed_pages.filter("ts IS NOT NULL")
        .groupBy("ts", "pair")
        .agg(F.max("candle").alias("candle"))
        .select(
            "pair",
            "ts",
            *(f"candle.{name}" for name in (*_CANDLE_FIELD_TYPES, "page_id")),
        )
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each reply's ``units`` and ``status``, setting ``rejected`` as in ``parse_pages``."""
    payload = parse_json_object("body", "status string, balance variant")
    return (
        _add_payload(repartition_small_input(replies, "reply_id"), payload)
        .withColumn("units", json_integer(col("payload.balance"), "decimal(24,0)"))
        .withColumn(
            "rejected", _rejected_column(replies, col("units").isNull(), "no_balance")
        )
        .select(
            "address", "reply_id", "fetched_at", "units", "payload.status", "rejected"
        )
    )


def account_states(parsed_replies: DataFrame) -> DataFrame:
    """Return each address's balance in coins and status from its latest valid reply."""
    state = struct("reply_id", "fetched_at", coins("units").alias("balance"), "status")
    return (
        parsed_replies.filter("units IS NOT NULL")
        .groupBy("address")
        .agg(max_by(state, "reply_id").alias("state"))
        .select("address", "state.*")
    )


def get_rejected_records(parsed: DataFrame, key: str) -> DataFrame:
    """Return the rejected pages or replies, deduplicated by ``key``."""
    return (
        parsed.filter("rejected IS NOT NULL").select("rejected.*").dropDuplicates([key])
    )


def _parse_history() -> Column:
    """Parse a page body so that a malformed element or value does not invalidate the others.

    Struct parsing tolerates duplicate unknown keys but not non-object elements; variant parsing
    does the reverse. A page with both falls back to strings, which round-trips fractional values
    through a double.
    """

    def parse_as(element_type: str, convert: Callable[[Column], Column]) -> Column:
        def convert_history(payload: Column) -> Column:
            return struct(transform(payload["history"], convert).alias("history"))

        return parse_json_object(
            "body", f"history array<{element_type}>", convert_history
        )

    return coalesce(
        parse_json_object("body", f"history array<{_CANDLE_ELEMENT_SCHEMA}>"),
        parse_as(
            "variant",
            lambda element: try_variant_get(element, "$", _CANDLE_ELEMENT_SCHEMA),
        ),
        parse_as("string", lambda element: from_json(element, _CANDLE_ELEMENT_SCHEMA)),
    )


def _add_payload(replies: DataFrame, payload: Column) -> DataFrame:
    # Exploding a one-element array stops the optimizer from inlining the parse into later filters.
    payload_if_ok = when(col("http_status") == _HTTP_OK, payload)
    return replies.withColumn("payload", explode(array(payload_if_ok)))


def _rejected_column(
    replies: DataFrame, is_missing_content: Column, label: str
) -> Column:
    reason = (
        when(col("http_status") != _HTTP_OK, "failed_request")
        .when(col("payload").isNull(), "unreadable_body")
        .otherwise(label)
    )
    record = struct(*replies.columns, reason.alias("reason"))
    return when(is_missing_content, record).alias("rejected")
