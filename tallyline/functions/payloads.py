"""Strict parsing of JSON responses.

By default, ``from_json`` accepts single quotes, trailing content and truncated input, and coerces
strings to numbers. Responses with any of these defects must be treated as malformed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    json_array_length,
    lit,
    regexp_substr,
    to_json,
    when,
)

from tallyline.functions.columns import ColumnOrName, evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_json_object(
    text: ColumnOrName, fields: str, convert: Callable[[Column], Column] = lambda x: x
) -> Column:
    """Parse a JSON object with the declared ``fields`` and apply ``convert``; null if malformed.

    The text is parsed both as a field value and as the only element of an array. These contexts
    allow different tokens after a value, so only input without trailing content passes both.
    """
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    envelope = concat(lit('{"payload":'), text, lit(',"complete":true}'))
    schema = f"payload struct<{fields}>, complete boolean, damage string"

    def convert_if_valid(parsed: Column) -> Column:
        return when(
            parsed["complete"] & parsed["damage"].isNull(), convert(parsed["payload"])
        )

    return when(
        is_single_value,
        evaluate_once(
            from_json(envelope, schema, _STRICT_JSON_OPTIONS), convert_if_valid
        ),
    )


def json_number(value: Column, data_type: str) -> Column:
    """Cast a variant to ``data_type``; null unless it is a JSON number that fits the type."""
    return to_json(value).try_cast(data_type)


def json_integer(value: Column, data_type: str) -> Column:
    """Like ``json_number``, but also return null for numbers with a fractional part."""
    return regexp_substr(to_json(value), lit(r"\A-?[0-9]+\z")).try_cast(data_type)
