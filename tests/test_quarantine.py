"""Tests for validation, repair and auditing of raw messages. The invalid payloads are synthetic."""

import pytest

from sensorlake.jobs.device_feed import DeviceFeed
from sensorlake.jobs.quarantine import Quarantine
from sensorlake.operators.broker import (
    profile_fields,
    find_missing_offsets,
    count_duplicates,
    find_idle_periods,
)
from sensorlake.operators.validation import validate_messages, repair_messages
from tests.compare import assert_same_rows, records, collect_tuples
from tests.samples import (
    INF,
    NAN,
    SAMPLE_READING,
    naive_time_at,
    make_message,
    messages,
    make_payload,
)
from tests.test_wire_formats import (
    MULTI_VALUE_PAYLOADS,
    generate_malformed_json,
    create_device_messages,
)

NESTED_FORMAT_FIELDS = {
    "noise_dba": "49",
    "temperature": 20,
    "location": {"lat": 51.729, "lon": "5.362"},
}
UNQUOTED_INF_PAYLOAD = make_payload(temperature_c=INF).replace(b"Infinity", b"+INF")
PAYLOADS_BY_STATUS = {
    "valid": [
        make_payload(),
        make_payload(extra=["+INF"]),
        make_payload(temperature_c=INF),
        make_payload(latitude="-Infinity"),
    ],
    "malformed": [
        *(
            None,
            b"",
            b"{oops",
            b"\xff",
            make_payload()[:-1],
            make_payload() + b"x",
            b'{"a":1,}',
            b"{'a':1}",
            b"1,2",
        ),
        *(*MULTI_VALUE_PAYLOADS, UNQUOTED_INF_PAYLOAD),
    ],
    "not_object": [
        b"null",
        b"12",
        b"NaN",
        b'"ping"',
        b"[]",
        b"[" + make_payload() + b"]",
    ],
    "type_mismatch": [
        *(
            make_payload(co2_ppm=value, timestamp="soon")
            for value in ("high", "412", "", True, [1], {})
        ),
        *(make_payload(temperature_c=value) for value in ("+INF", "-INF")),
        *(make_payload(timestamp=value) for value in (1743620328, False, [], {})),
    ],
    "bad_timestamp": [
        make_payload(timestamp="1743620328"),
        make_payload(timestamp=""),
        b'{"timestamp": "soon"}',
    ],
    "missing_field": [
        b"{}",
        make_payload(timestamp=None),
        make_payload(latitude=..., co2_ppm=0),
        make_payload(noise_db=NAN),
    ],
    "out_of_range": [
        make_payload(co2_ppm=0),
        make_payload(co2_ppm=INF),
        make_payload(noise_db=150),
    ],
}
REPAIRABLE_PAYLOADS = [
    make_payload(co2_ppm="399", latitude="51.729"),
    make_payload(
        noise_db=...,
        temperature_c=None,
        latitude=...,
        longitude=...,
        **NESTED_FORMAT_FIELDS,
    ),
]
UNREPAIRABLE_PAYLOADS = [
    *(
        make_payload(co2_ppm=text)
        for text in ("399,0", " 399", "399\n", "3.99e2", "+399", "399.", "-399")
    ),
    make_payload(noise_db=NAN, **NESTED_FORMAT_FIELDS),
    make_payload(noise_db="loud", **NESTED_FORMAT_FIELDS),
    make_payload(co2_ppm="399", timestamp="soon"),
    make_payload(co2_ppm="399")[:-1],
    make_payload(co2_ppm="399") + b',"x":1',
    make_payload(co2_ppm="399", temperature_c="+INF"),
    None,
]


def test_validation_assigns_first_matching_status(spark):
    expected = {
        payload: status
        for status, payloads in PAYLOADS_BY_STATUS.items()
        for payload in payloads
    }
    assert (
        dict(
            collect_tuples(
                validate_messages(messages(spark, *expected)).select("value", "status")
            )
        )
        == expected
    )


def test_invalid_json_is_marked_malformed_and_excluded_from_repair_and_profiling(spark):
    malformed_payloads = generate_malformed_json(
        {"location": {"lat": 1}} | SAMPLE_READING | NESTED_FORMAT_FIELDS
    )
    messages_df = messages(
        spark, *malformed_payloads, *MULTI_VALUE_PAYLOADS, UNQUOTED_INF_PAYLOAD
    )
    assert collect_tuples(
        validate_messages(messages_df).select("status").distinct()
    ) == [("malformed",)]
    assert (
        repair_messages(messages_df).filter("recovered").isEmpty()
        and profile_fields(messages_df).isEmpty()
    )


def test_only_quoted_numbers_and_nested_format_fields_are_repaired(spark):
    recovered_df = (
        repair_messages(messages(spark, *REPAIRABLE_PAYLOADS, *UNREPAIRABLE_PAYLOADS))
        .filter("recovered")
        .select("value", *SAMPLE_READING)
    )
    assert records(recovered_df) == [
        {"value": payload, **SAMPLE_READING} for payload in REPAIRABLE_PAYLOADS
    ]


@pytest.fixture
def quarantine(spark, tmp_path):
    quarantine = Quarantine(spark, str(tmp_path))
    for _ in range(2):
        quarantine.admit(
            messages(
                spark, make_payload(), *REPAIRABLE_PAYLOADS, *UNREPAIRABLE_PAYLOADS
            ),
            load="first",
        )
    return quarantine


def assert_repaired_once(quarantine):
    assert_same_rows(
        quarantine.valid.read().select("msg_offset", "repaired_from", "co2_ppm"),
        [(0, None, 399.0), (1, "type_mismatch", 399.0), (2, "missing_field", 399.0)],
    )
    assert_same_rows(
        quarantine.rejected.read().select("msg_offset", "value"),
        list(enumerate(UNREPAIRABLE_PAYLOADS, 3)),
    )


def test_repair_moves_messages_to_valid_table_and_is_idempotent(quarantine):
    assert quarantine.release_repairable() == len(REPAIRABLE_PAYLOADS)
    versions = quarantine.valid.versions(), quarantine.rejected.versions()
    assert quarantine.release_repairable() == 0
    assert (quarantine.valid.versions(), quarantine.rejected.versions()) == versions
    assert_repaired_once(quarantine)


def test_repair_recovers_from_crash_between_table_writes_without_duplicates(
    quarantine, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(quarantine.rejected, "replace", simulate_crash)
        quarantine.release_repairable()
    quarantine.release_repairable()
    assert_repaired_once(quarantine)


def test_profiling_distinguishes_json_types_and_uses_last_value_of_duplicate_key(spark):
    mixed_payload = b'{"co2_ppm": "412", "noise_db": NaN, "a\\"b": {"x": 1}, "": [], '
    mixed_payload += b'"t": "true", "r": 1, "r": false, "n": null}'
    profile_df = profile_fields(
        messages(
            spark,
            mixed_payload,
            b'{"noise_db": -1e3, "timestamp": "{"}',
            b"[1]",
            b'{"cut": 1',
            None,
        )
    )
    assert_same_rows(
        profile_df.select("field", "json_type", "message_count", "expected"),
        [
            ("co2_ppm", "string", 1, False),
            ("noise_db", "number", 2, True),
            ("timestamp", "string", 1, True),
            ('a"b', "object", 1, False),
            ("", "array", 1, False),
            ("t", "string", 1, False),
            ("r", "boolean", 1, False),
            ("n", "null", 1, False),
        ],
    )


def test_profiling_preserves_keys_containing_json_syntax_and_skips_malformed_values(
    spark,
):
    embedded_syntax_payload = rb'{": 12,": 1, "a\": 34}": "b\": 5,", "x9": "\": 6}"}'
    malformed_payloads = (
        b'{"a": 01}',
        b'{"a": 1.}',
        b'{"a": 1.2.3}',
        b'{"a": -}',
        b'{"a": "x""y"}',
    )
    assert_same_rows(
        profile_fields(
            messages(spark, embedded_syntax_payload, *malformed_payloads)
        ).select("field", "json_type"),
        [(": 12,", "number"), ('a": 34}', "string"), ("x9", "string")],
    )


def test_topic_is_idle_only_when_all_partitions_are_idle(spark):
    arrivals = [(0, 0), (1, 3600), (0, 7200), (0, 7200), (1, 10801)]
    topic_messages = [
        make_message(
            None,
            offset,
            partition_id=partition_id,
            broker_time=naive_time_at(arrival_seconds),
        )
        for offset, (partition_id, arrival_seconds) in enumerate(arrivals)
    ]
    other_topic_message = make_message(
        None, 0, topic="other", broker_time=naive_time_at(9000)
    )
    assert_same_rows(
        find_idle_periods(messages(spark, *topic_messages, other_topic_message)),
        [("sensor-data", naive_time_at(7200), naive_time_at(10801), 3601.0)],
    )


def test_duplicates_match_on_key_and_payload_and_count_on_first_seen_date(spark):
    same_payload_messages = make_message(
        make_payload(), 7, broker_time=naive_time_at(86400)
    ), make_message(make_payload(), 8, msg_key=b"another sender")
    messages_df = messages(
        spark,
        make_payload(),
        make_payload(co2_ppm=1),
        b"null",
        b"null",
        *same_payload_messages,
    )
    assert_same_rows(
        count_duplicates(messages_df),
        [("sensor-data", naive_time_at(0).date(), 3, 1, 0.25)],
    )


def test_missing_offsets_are_detected_per_topic_partition(spark, at_any_size):
    partition_messages = [
        make_message(None, offset, broker_time=naive_time_at(offset))
        for offset in (5, 6, 8, 9, 10, 11, 10**6)
    ]
    other_partition_messages = [
        make_message(None, 7, partition_id=1),
        make_message(None, 7, topic="Sensor-Data"),
    ]
    assert_same_rows(
        find_missing_offsets(
            messages(spark, *partition_messages, *other_partition_messages)
        ),
        [
            ("sensor-data", 0, 7, 7, 1, naive_time_at(6), naive_time_at(8)),
            (
                "sensor-data",
                0,
                12,
                999999,
                999988,
                naive_time_at(11),
                naive_time_at(10**6),
            ),
        ],
    )


def test_device_feed_deduplicates_to_first_delivery_even_if_it_is_invalid(
    spark, tmp_path
):
    nested_fields = {
        "noise_dba": 49,
        "temperature": 20,
        "location": {"lat": 51.729, "lon": 5.362},
    }
    feed = DeviceFeed(spark, str(tmp_path))
    feed.build(
        create_device_messages(
            spark,
            make_payload(co2_ppm=0, **nested_fields),
            make_payload(timestamp="2025-04-03T09:00:00+01:00", **nested_fields),
            *[make_payload(sensor_id="other", **nested_fields)] * 2,
            *[make_payload(timestamp="pending", **nested_fields)] * 2,
        )
    )
    assert feed.bronze.read().count() == 6
    assert_same_rows(
        feed.silver.read().select("sensor_id"),
        [("other",), ("from_topic",), ("from_topic",)],
    )
    assert_same_rows(
        feed.gold.read().select("hour", "record_count"), [(8, 1), (None, 2)]
    )
