"""Strict parsing of JSON payloads with Spark's built-in parser. Malformed input never raises an error.

``from_json`` alone is too permissive for malformed messages: it stops after the first value, accepts single quotes and
treats a single object as an array. Each payload is therefore wrapped in an envelope that ends with a sentinel field,
and is valid only if the parser reaches that sentinel. ``NaN`` and ``Infinity`` are treated as numbers.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    lit,
    regexp_replace,
    substr,
    substring,
    try_validate_utf8,
    when,
)

from sensorlake.functions.labels import all_of, any_of

# Literals that Spark parses as numbers, whether quoted or unquoted.
NON_FINITE_WORDS = ("NaN", "Infinity", "+Infinity", "-Infinity")
SHORT_INFINITIES = ("+INF", "-INF")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "trouble",
}
_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_TAG = "'"
_NUMBER_TOKEN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_BARE_SHORT_INFINITY = r'(?s)\A(?:[^"I]++|I(?!NF)|"(?:[^"\\]++|\\.)*+")*+INF'
# A quote after a word character can only close a string, so when followed by a colon it marks the end of a key.
_NESTED_OBJECT = r'(?<=\w":|\w": )\{[^{}]*+\}'
# Matches an object or array that can only close at the end of the text, ruling out trailing content.
_SINGLE_ROOT_CONTAINER = (
    r"\A(?:\{(?:[^{}]++|" + _NESTED_OBJECT + r")*+\}|\[[^\]]*+\])\s*+\z"
)
_PLAIN_MEMBER_VALUE = (
    r'":(?<=\w":) ?(?:-?(?:0|[1-9]\d*+)(?:\.\d++)?|(?<quote>")[\w :.+-]*+")(?=[,}])'
)


def decode_utf8(payload: Column) -> Column:
    """Decode message bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(payload.cast("string"))


def nullify_short_infinities(text: Column) -> Column:
    """Nullify text containing an unquoted ``+INF`` or ``-INF``, which Spark accepts but is not valid JSON."""
    return when(~(text.contains("INF") & text.rlike(_BARE_SHORT_INFINITY)), text)


def preserve_json_literals(
    text: Column,
    string_keys: Sequence[str],
    numeric_keys: Sequence[str],
    rejected_literals: Sequence[str],
) -> Column:
    """Rewrite values that Spark's parser would coerce. Other types and malformed content are left unchanged.

    Numbers under ``string_keys`` are quoted so that ``1.10`` is not read as ``1.1``. Strings in ``rejected_literals``
    under ``numeric_keys`` are replaced with empty strings so that they are not parsed as numbers. Cheap regex
    prefilters skip the rewrite for nearly all payloads.
    """
    number_pattern = rf'({_build_escapable_pattern(string_keys)}"\s*+:\s*+)({_NUMBER_TOKEN})(?=\s*+[,}}])'
    literal_pattern = rf'({_build_escapable_pattern(numeric_keys)}"\s*+:\s*+)"{_build_escapable_pattern(rejected_literals)}"'
    prefilters = [r"\\u00", *(rf'"{key}"\s*+:\s*+[-\d]' for key in string_keys)]
    prefilters += sorted({f'{literal.lstrip("+-")}"' for literal in rejected_literals})
    rewritten = regexp_replace(
        text, f'"(?:{number_pattern}|{literal_pattern})', '"$1$3"$2"'
    )
    return when(any_of(map(text.rlike, prefilters)), rewritten).otherwise(text)


def _build_escapable_pattern(words: Sequence[str]) -> str:
    """Build a regex matching any of these ASCII words in a JSON string, allowing Unicode-escaped characters."""
    patterns = (
        "".join(rf"(?:{re.escape(char)}|\\u00(?i:{ord(char):02x}))" for char in word)
        for word in words
    )
    return f"(?:{'|'.join(patterns) or '(?!)'})"


def _parse_in_envelope(text: Column, schema: str) -> Column:
    return from_json(
        concat(lit('{"body":'), text, lit(',"end_of_payload":true}')),
        schema,
        _STRICT_JSON_OPTIONS,
    )


def read_json(text: Column, data_type: str) -> Column:
    """Parse text as ``data_type``. Select the result as a separate column, then pass it to :func:`json_body`."""
    return _parse_in_envelope(
        text, f"body {data_type}, end_of_payload boolean, trouble string"
    )


def json_body(envelope: Column, text: Column) -> Column:
    """Return the value :func:`read_json` parsed from ``text``, or null for malformed JSON or a root type mismatch.

    A type mismatch in a field nullifies only that field. The parser recovers from some syntax errors in the same way,
    and a payload can be parsed as multiple envelope fields. The syntax is therefore validated separately unless a
    fast check rules out both cases.
    """
    use_fast_path = envelope["trouble"].isNull() & text.rlike(_SINGLE_ROOT_CONTAINER)
    return when(
        when(use_fast_path, envelope["end_of_payload"]).otherwise(is_json(text)),
        envelope["body"],
    )


def is_json(text: Column) -> Column:
    """Return true if the text is exactly one well-formed JSON value.

    The text could parse as multiple fields in an object or multiple elements in an array, but only a single value
    is valid in both.
    """
    bodies = text, concat(lit("["), text, lit("]"))
    return all_of(
        _parse_in_envelope(body, "end_of_payload boolean")["end_of_payload"].isNotNull()
        for body in bodies
    )


def mask_values(text: Column) -> Column:
    """Mask simple numeric and string field values as ``0`` and ``"0"``, preserving keys, types and syntax errors."""
    return regexp_replace(text, _PLAIN_MEMBER_VALUE, '":${quote}0${quote}')


def tag_strings(text: Column) -> Column:
    """Prefix every JSON string, including keys, with a tag.

    Spark can read any JSON value as a string, but ``412`` and ``"412"`` then look the same. The tag distinguishes them.
    """
    return regexp_replace(text, _STRING_TOKEN, f'"{_STRING_TAG}$1')


def tag_key(key: str) -> str:
    """Prefix a key with the tag used by :func:`tag_strings`."""
    return _STRING_TAG + key


def untag_key(key: Column) -> Column:
    """Strip the tag added by :func:`tag_strings` from a key."""
    return substr(key, lit(len(_STRING_TAG) + 1))


def json_type(value: Column) -> Column:
    """Return the JSON type of a value that was read as a string after :func:`tag_strings`."""
    first_char = substring(value, 1, 1)
    return (
        when(value.isNull(), "null")
        .when(first_char == _STRING_TAG, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
