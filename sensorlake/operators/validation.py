"""Validate raw flat-format messages and repair the rejected ones that are recoverable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from sensorlake import schemas
from sensorlake.functions.labels import all_of, any_of, first_match
from sensorlake.functions.payloads import (
    SHORT_INFINITIES,
    is_json,
    json_type,
    tag_strings,
    tag_key,
)
from sensorlake.operators.decode import with_event_time, with_exact_text, with_json
from sensorlake.operators.frames import with_columns_evaluated_once
from sensorlake.operators.silver import cleaning_checks
from sensorlake.rules import DEFAULT_RULES, Rules

VALID_STATUS = "valid"

# Nested-format paths to fall back on when a flat-format field is missing.
_NESTED_FIELD_PATHS = {
    "noise_db": "noise_dba",
    "temperature_c": "temperature",
    "latitude": "location.lat",
    "longitude": "location.lon",
}
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def _is_valid(rules: Rules) -> Column:
    return isnotnull("event_time") & all_of(cleaning_checks(rules).values())


def _with_strict_json_text(messages: DataFrame) -> DataFrame:
    """Add ``exact_text`` for strict JSON parsing.

    Validation accepts ``NaN`` and ``Infinity`` as numbers but, unlike ingestion, rejects ``+INF`` and ``-INF``.
    """
    numeric_fields = (
        *schemas.MEASURED_COLUMNS,
        *(path.rpartition(".")[2] for path in _NESTED_FIELD_PATHS.values()),
    )
    return with_exact_text(messages, "value", (), numeric_fields, SHORT_INFINITIES)


def validate_messages(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the six decoded columns and a ``status``: the first rejection reason that applies, or ``valid``.

    Valid messages are parsed once. Only invalid ones are parsed again, with a string schema, to classify the error.
    """
    text = col("exact_text")
    string_fields = ", ".join(
        f"`{tag_key(name)}` string" for name in schemas.BRONZE_COLUMNS
    )
    parsed = with_json(
        _with_strict_json_text(messages),
        "reading",
        text,
        f"struct<{schemas.FLAT_PAYLOAD}>",
    )
    decoded = with_event_time(parsed.select(*messages.columns, text, "reading.*"))
    decoded = decoded.withColumn("is_valid", _is_valid(rules))
    reparsed = with_json(
        decoded,
        "sent",
        when(~col("is_valid"), tag_strings(text)),
        f"struct<{string_fields}>",
    )

    raw_values = {name: col("sent")[tag_key(name)] for name in schemas.BRONZE_COLUMNS}
    type_mismatch = any_of(
        raw_values[name].isNotNull() & isnull(name) for name in schemas.MEASURED_COLUMNS
    )
    status = first_match(
        [
            (col("is_valid"), VALID_STATUS),
            (~is_json(text), "malformed"),
            (isnull("sent"), "not_object"),
            (
                type_mismatch
                | ~json_type(raw_values["timestamp"]).isin("null", "string"),
                "type_mismatch",
            ),
            (isnotnull("timestamp") & isnull("event_time"), "bad_timestamp"),
            (
                isnull("timestamp") | ~cleaning_checks(rules)["incomplete"],
                "missing_field",
            ),
        ],
        otherwise="out_of_range",
    )
    return reparsed.select(
        *messages.columns, *schemas.BRONZE_COLUMNS, status.alias("status")
    )


def repair_messages(rejected: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the six repaired Bronze columns and a ``recovered`` flag that is true if they now pass validation.

    Two errors are repaired: a field sent under its nested-format name, and a plain decimal sent as a string.
    """

    def build_schema(data_type: str) -> str:
        fields = ", ".join(
            f"{name} {data_type}"
            for name in (*schemas.MEASURED_COLUMNS, "noise_dba", "temperature")
        )
        return f"struct<timestamp string, {fields}, location struct<lat {data_type}, lon {data_type}>>"

    def parse_number(field: str) -> Column:
        raw_value = col(f"texts.{field}")
        return coalesce(
            f"numbers.{field}",
            when(raw_value.rlike(_DECIMAL_PATTERN), raw_value.try_cast("double")),
        )

    def repair_field(name: str) -> Column:
        if name not in _NESTED_FIELD_PATHS:
            return parse_number(name)
        return when(
            isnull(f"texts.{name}"), parse_number(_NESTED_FIELD_PATHS[name])
        ).otherwise(parse_number(name))

    text = col("exact_text")
    parsed = with_json(
        _with_strict_json_text(rejected), "numbers", text, build_schema("double")
    )
    parsed = with_json(parsed, "texts", text, build_schema("string"))
    values = {name: repair_field(name) for name in schemas.MEASURED_COLUMNS}
    repaired = with_event_time(
        with_columns_evaluated_once(parsed, timestamp=col("texts.timestamp"), **values)
    )
    return repaired.select(
        *rejected.columns, *schemas.BRONZE_COLUMNS, _is_valid(rules).alias("recovered")
    )
