"""Tests for wire format decoding and encoding. All malformed payloads here are synthetic."""

import json
import math
from collections import defaultdict
from datetime import timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from sensorlake import schemas
from sensorlake.operators.decode import (
    decode_batch,
    decode_flat,
    decode_nested,
    union_feeds,
)
from sensorlake.operators.encode import encode_batch, encode_flat, encode_nested
from sensorlake.plans import feeds
from sensorlake.sources.captures import load
from sensorlake.sources.messages import LogSink, LogSource
from tests.compare import assert_same_rows, records, collect_tuples
from tests.samples import (
    INF,
    NAN,
    SAMPLE_READING,
    naive_time_at,
    bronze,
    make_fleet_df,
    make_df,
    make_message,
    messages,
    make_payload,
    sent,
)

NULL_MEASUREMENTS = (None,) * 6
# Payloads that would parse if embedded in an enclosing JSON object or array.
MULTI_VALUE_PAYLOADS = [
    *(
        make_payload() + b',"x":1',
        b'1,"body":' + make_payload(),
        make_payload() + b',"end_of_payload":true} junk',
        b'12,"x":1',
    ),
    *(
        make_payload() + b',"body":' + make_payload(),
        make_payload() + b"," + make_payload(),
        make_payload() + b',"x"] junk',
    ),
    *(
        make_payload(note=":{") + b',"end_of_payload":true}',
        make_payload() + b'],"end_of_payload":true}',
    ),
]
NON_OBJECT_PAYLOADS = [
    *MULTI_VALUE_PAYLOADS,
    *(
        None,
        b"",
        b" ",
        b"{reboot",
        b"null",
        b"204",
        b'"ping"',
        b"true",
        b"[]",
        b"[" + make_payload() + b"]",
        b"\xff\x81",
    ),
    *(
        make_payload()[:-1],
        make_payload()[:40],
        make_payload() + b" junk",
        make_payload() + b"}",
        make_payload() * 2,
        make_payload()[:-1] + b",}",
    ),
    *(
        make_payload().replace(b'"', b"'"),
        make_payload(note="?").replace(b"?", b"\xff"),
        make_payload(note="?").replace(b"?", b"\n"),
    ),
]


def create_device_messages(spark, *payloads, topic="town/sensors/air/from_topic"):
    rows = (
        {"message_id": n, "received_at": naive_time_at(n), "payload": payload}
        for n, payload in enumerate(payloads)
    )
    return make_df(
        spark, schemas.DEVICE_MESSAGES, (row | {"topic": topic} for row in rows)
    )


def test_decode_flat_returns_nulls_unless_payload_is_single_json_object(spark):
    assert collect_tuples(decode_flat(messages(spark, *NON_OBJECT_PAYLOADS))) == [
        NULL_MEASUREMENTS
    ] * len(NON_OBJECT_PAYLOADS)


def test_decode_flat_nulls_only_the_invalid_field(spark):
    invalid_values = [..., None, True, "412", "", [512, 514], {"noise_db": 1}]
    decoded_df = decode_flat(
        messages(
            spark, *(make_payload(co2_ppm=value, CO2_PPM=1) for value in invalid_values)
        )
    )
    assert records(decoded_df) == [SAMPLE_READING | {"co2_ppm": None}] * len(
        invalid_values
    )


def test_decode_flat_accepts_non_finite_numbers_and_stringifies_numeric_timestamps(
    spark,
):
    non_finite_fields = {
        "co2_ppm": NAN,
        "noise_db": "NaN",
        "temperature_c": -INF,
        "latitude": "Infinity",
    }
    payload = make_payload(timestamp=1743620328, longitude=5, **non_finite_fields)
    assert_same_rows(
        decode_flat(messages(spark, b"\n" + payload + b"\r\n")),
        [("1743620328", NAN, NAN, -INF, INF, 5.0)],
    )


def test_decode_flat_accepts_abbreviated_infinity_and_fractional_timestamps(spark):
    payload = b'{"timestamp": 1743620328.25, "co2_ppm": +INF, "noise_db": "-INF", "latitude": "+Infinity"}'
    ((timestamp, *measurements),) = collect_tuples(
        decode_flat(messages(spark, payload))
    )
    assert (float(timestamp), measurements) == (
        1743620328.25,
        [INF, -INF, None, INF, None],
    )


def test_decode_nested_preserves_numeric_literals_and_rejects_quoted_numbers(spark):
    expected_by_payload = {
        b'{"sensor_id": 1e3, "timestamp": 1743620328.25, "fw": 1.10}': (
            "1e3",
            "1743620328.25",
            "1.10",
            None,
            None,
        ),
        b'{"sensor_id":7.10,"fw"\n: -0 ,"co2_ppm":NaN}': (
            "7.10",
            None,
            "-0",
            NAN,
            None,
        ),
        rb'{"sensor_id":7.1,"f\u0077":2.50,"co2_ppm":"\u004EaN"}': (
            "7.1",
            None,
            "2.50",
            None,
            None,
        ),
        b'{"sensor_id": "NaN", "co2_ppm": "NaN", "location": {"lat": "Infinity"}}': (
            "NaN",
            None,
            None,
            None,
            None,
        ),
        b'{"sensor_id": "+INF", "co2_ppm": "+INF", "location": {"lat": -Infinity}}': (
            "+INF",
            None,
            None,
            None,
            -INF,
        ),
        rb'{"sensor_id": "\"fw\": 1.10,", "co2_ppm": 1.10}': (
            '"fw": 1.10,',
            None,
            None,
            1.1,
            None,
        ),
    }
    malformed_payloads = [
        *MULTI_VALUE_PAYLOADS,
        b'{"fw": "1", "co2_ppm": +INF}',
        b'{"fw": 01.5}',
        b'{"fw": 1.2.3}',
        b'{"fw": 1.}',
    ]
    decoded_df = decode_nested(
        create_device_messages(spark, *expected_by_payload, *malformed_payloads)
    )
    null_rows = [("from_topic", None, None, None, None)] * len(malformed_payloads)
    columns = "sensor_id", "timestamp", "fw", "co2_ppm", "latitude"
    assert_same_rows(
        decoded_df.select(*columns), [*expected_by_payload.values(), *null_rows]
    )


def test_decode_batch_preserves_numeric_literals_and_rejects_quoted_numbers(spark):
    element = (
        b'{"sensor_id": 7.10, "timestamp": 1E3, "temperature": "NaN", "humidity": NaN}'
    )
    array = b"[" + element + b"]"
    malformed_payloads = (
        array + b',"x":1',
        b'1,"body":' + array,
        array + b"," + array,
        b'[{"humidity": -INF}]',
    )
    decoded_df = decode_batch(
        messages(spark, array, b"[5, " + element + b"]", *malformed_payloads),
        ["msg_offset"],
    )
    assert_same_rows(
        decoded_df, [(0, 0, "7.10", "1E3", None, NAN), (1, 1, "7.10", "1E3", None, NAN)]
    )


json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(10**12), 10**12)
    | st.floats()
    | st.text('ab1 ",:{}[]\\\né🌧', max_size=6),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from(list(SAMPLE_READING)), children, max_size=2),
    max_leaves=4,
)
json_objects = st.dictionaries(
    st.sampled_from([*schemas.MEASURED_COLUMNS, "note"]), json_values
).map(json.dumps)


@st.composite
def maybe_damaged(draw):
    text = draw(json_objects)
    index = draw(st.integers(0, len(text)))
    char = draw(st.sampled_from('",:{}[]x'))
    return draw(
        st.sampled_from(
            [text, text[:index], text[index:], text[:index] + char + text[index:]]
        )
    ).encode()


def decode_with_python(payload):
    try:
        parsed = json.loads(payload)
    except ValueError:
        parsed = None
    measurements = (
        map(parsed.get, schemas.MEASURED_COLUMNS)
        if isinstance(parsed, dict)
        else [None] * 5
    )
    return tuple(
        float(value) if type(value) in (int, float) else None for value in measurements
    )


@settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(maybe_damaged(), min_size=40, max_size=60))
def test_decode_flat_numbers_match_python_json_parser(spark, payloads):
    decoded_df = decode_flat(messages(spark, *payloads), ["value"]).drop("timestamp")
    assert_same_rows(
        decoded_df, [(payload, *decode_with_python(payload)) for payload in payloads]
    )


def generate_malformed_json(content):
    """Yield the invalid JSON variants produced by truncation or one-character deletion or insertion at each position."""
    text = json.dumps(content)
    for index in range(len(text)):
        head, tail = text[:index], text[index:]
        for variant in (
            head,
            tail,
            head + tail[1:],
            *(head + char + tail for char in '",:{}[]x\\'),
        ):
            try:
                json.loads(variant)
            except ValueError:
                yield variant.encode()


def test_decoders_return_no_partial_results_for_malformed_json(spark):
    nested_fields = {"location": {"lat": 5.5, "lon": -6}, "extra": [{"a": None}]}
    reading = {
        "timestamp": "t",
        "co2_ppm": 1,
        "temperature": "warm",
        **nested_fields,
        "humidity": 2,
        "fw": "1.0",
    }
    decoded_dfs = [
        decode_flat(messages(spark, *generate_malformed_json(reading))),
        decode_nested(
            create_device_messages(spark, *generate_malformed_json(reading))
        ).drop("message_id", "received_at", "sensor_id"),
        decode_batch(
            messages(spark, *generate_malformed_json([reading, None, {"humidity": 3}]))
        ),
    ]
    assert [df.dropna(how="all").count() for df in decoded_dfs] == [0, 0, 0]


def test_decode_batch_returns_one_row_per_object_with_array_index(spark):
    valid_reading = {
        "sensor_id": "s",
        "timestamp": "t",
        "temperature": 1.5,
        "humidity": 2,
    }
    mistyped_reading = {"sensor_id": 7, "temperature": "open circuit", "humidity": NAN}
    arrays = [
        [valid_reading, None, mistyped_reading],
        [
            5,
            json.dumps(valid_reading),
            [valid_reading],
            valid_reading,
            mistyped_reading,
        ],
        [],
        valid_reading,
    ]
    truncated_payload = json.dumps([valid_reading, valid_reading]).encode()[:-9]
    messages_df = messages(
        spark,
        *(json.dumps(array).encode() for array in arrays),
        truncated_payload,
        None,
    )
    assert_same_rows(
        decode_batch(messages_df, ["msg_offset"]),
        [
            (0, 0, "s", "t", 1.5, 2.0),
            (0, 2, "7", None, None, NAN),
            (1, 3, "s", "t", 1.5, 2.0),
            (1, 4, "7", None, None, NAN),
        ],
    )


def test_decode_nested_maps_to_bronze_columns_and_falls_back_to_topic_sensor_id(spark):
    valid_reading = {
        "sensor_id": 7,
        "timestamp": "t",
        "temperature": 1,
        "humidity": 2,
        "co2_ppm": 3,
        "noise_dba": 4,
    }
    valid_reading |= {"location": {"lat": 5, "lon": 6}, "battery": 80, "fw": "1.0"}
    invalid_reading = valid_reading | {
        "sensor_id": None,
        "co2_ppm": "3",
        "location": "no fix",
        "battery": 2**31,
    }
    decoded_df = decode_nested(
        create_device_messages(
            spark,
            json.dumps(valid_reading).encode(),
            json.dumps(invalid_reading).encode(),
            b"",
        )
    )
    assert collect_tuples(decoded_df.drop("message_id", "received_at")) == [
        ("7", "t", 3.0, 4.0, 1.0, 5.0, 6.0, 2.0, 80, "1.0"),
        ("from_topic", "t", None, 4.0, 1.0, None, None, 2.0, None, "1.0"),
        ("from_topic", *[None] * 9),
    ]


def test_union_feeds_selects_wire_format_by_feed_not_payload(spark):
    flat_df = messages(spark, make_message(b"[{}]", 0, msg_key="é".encode()))
    batch_df = messages(spark, b'[{"humidity": 2}]', make_payload())
    combined_df = union_feeds(
        flat_df, batch_df, create_device_messages(spark, make_payload(), topic="bare")
    )
    assert_same_rows(
        combined_df.select(
            "wire_format", "sensor_id", "event_time", "co2_ppm", "noise_db", "humidity"
        ),
        [
            ("flat", "é", None, None, None, None),
            ("batch", None, None, None, None, 2.0),
            ("nested", "bare", naive_time_at(0), 399.0, None, None),
        ],
    )


def test_flat_encoding_round_trips_edge_cases_exactly(spark):
    edge_case_reading = {
        "timestamp": 'two\nlines "quoted" \\ 🌧',
        "co2_ppm": NAN,
        "noise_db": -INF,
    }
    edge_case_reading |= {"latitude": 5e-324, "longitude": -0.0}
    bronze_df = bronze(
        spark,
        {},
        {},
        edge_case_reading,
        {"timestamp": "", "co2_ppm": 0.1 + 0.2},
        dict.fromkeys(SAMPLE_READING),
    )
    assert repr(collect_tuples(decode_flat(encode_flat(bronze_df, "any")))) == repr(
        collect_tuples(bronze_df)
    )


def test_flat_replay_round_trips_bronze_readings(spark, data):
    replayed_df = feeds.replay_flat_messages(spark, data)
    original_df = load(spark, data, "bronze_readings")
    assert sorted(map(repr, collect_tuples(replayed_df.drop("value")))) == sorted(
        map(repr, collect_tuples(original_df))
    )
    assert replayed_df.filter(col("value").contains("\n")).isEmpty()


def to_wire_value(value):
    if isinstance(value, dict):
        return {
            name: to_wire_value(field_value)
            for name, field_value in value.items()
            if field_value is not None
        }
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def assert_nested_messages(published_df, readings_df):
    expected = {}
    for row in records(readings_df):
        seq, event_time, _ = (
            row.pop("seq"),
            row.pop("event_time"),
            row.pop("arrival_time"),
        )
        timestamp = event_time and f"{event_time:%Y-%m-%dT%H:%M:%S.%f}Z"
        if row["sensor_id"] is not None:
            expected[seq] = (
                "town/sensors/air/" + row["sensor_id"],
                timestamp,
                to_wire_value(row | {"timestamp": timestamp}),
            )
    assert {
        seq: (topic, timestamp, json.loads(payload))
        for seq, topic, timestamp, payload in collect_tuples(published_df)
    } == expected


def test_nested_encoding_preserves_readings_exactly(spark, data):
    assert_nested_messages(
        feeds.replay_device_messages(spark, data), load(spark, data, "fleet_readings")
    )
    incomplete_reading = sent(None, 0, location=None, humidity=NAN)
    edge_cases_df = make_fleet_df(
        spark, sent(0.25, sensor_id=" A/b"), incomplete_reading, sent(1, sensor_id=None)
    )
    assert_nested_messages(encode_nested(edge_cases_df), edge_cases_df)


@pytest.mark.parametrize(
    ("query", "topic", "value"),
    [
        (feeds.replay_device_messages, "topic", "payload"),
        (feeds.replay_batch_messages, "'sensor-batches'", "value"),
    ],
)
def test_replay_sink_contents_match_returned_rows(
    spark, tiny_data, tmp_path, query, topic, value
):
    returned_df = query(spark, tiny_data, sink=LogSink(str(tmp_path))).selectExpr(
        topic, value
    )
    published_df = (
        LogSource(str(tmp_path), topics=None)
        .read(spark)
        .selectExpr("topic", "string(value)")
    )
    assert not returned_df.isEmpty()
    assert_same_rows(published_df, returned_df)


def assert_batch_messages(published_df, readings_df, size):
    latest_by_window = defaultdict(dict)
    valid_rows = (
        row
        for row in records(readings_df)
        if row["sensor_id"] is not None and row["event_time"] is not None
    )
    for row in sorted(valid_rows, key=lambda row: (row["event_time"], row["seq"])):
        window_start = naive_time_at(0) + (
            row["event_time"] - naive_time_at(0)
        ) // timedelta(minutes=5) * timedelta(minutes=5)
        measurements = {
            name: row[name]
            for name in ("temperature", "humidity")
            if to_wire_value(row[name]) not in (None, "NaN")
        }
        latest_by_window[window_start][row["sensor_id"]] = {
            "sensor_id": row["sensor_id"],
            "timestamp": str(window_start),
            **measurements,
        }
    expected = {}
    for window_start, latest_by_sensor in latest_by_window.items():
        sensor_ids = sorted(latest_by_sensor, key=str.encode)
        for batch_index, start in enumerate(range(0, len(sensor_ids), size)):
            chunk = sensor_ids[start : start + size]
            expected[window_start, batch_index] = (
                len(chunk),
                chunk[0],
                chunk[-1],
                [latest_by_sensor[sensor_id] for sensor_id in chunk],
            )
    assert {
        row[:2]: (*row[2:5], json.loads(row[5])) for row in collect_tuples(published_df)
    } == expected


def test_batch_encoding_keeps_latest_reading_per_sensor_and_window(
    spark, data, at_any_size
):
    assert_batch_messages(
        feeds.replay_batch_messages(spark, data),
        load(spark, data, "fleet_readings"),
        size=65,
    )
    sensor_ids = ["", "B", "a", "￿", "🌧", *(f"s{n}" for n in range(40)), None]
    edge_cases_df = make_fleet_df(
        spark,
        *(sent(-1, sensor_id=sensor_id) for sensor_id in sensor_ids),
        *(
            sent(299, humidity=NAN),
            sent(299, temperature=None),
            sent(300),
            sent(None, 0),
        ),
    )
    assert_batch_messages(encode_batch(edge_cases_df, size=7), edge_cases_df, size=7)
