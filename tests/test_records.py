"""Tests for payload encoding and decoding. The malformed payloads are synthetic."""

import json
import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweir.functions.times import to_seconds
from logweir.operators.counts import windowed_level_counts
from logweir.operators.records import (
    decode_messages,
    encode_logs,
    parse_logs,
    timed_messages,
)
from logweir.plans.topic import publish_logs
from logweir.sources.tables import log_records, get_log_topic
from tests import made_up
from tests.compare import get_physical_plan

NULL_RECORD = (None, None, None)
PAYLOADS = {
    b'{"timestamp":1704067201.1234567,"level":"INFO","message":"a"}': (
        1704067201123456,
        "INFO",
        "a",
    ),
    b' { "message" : "\\u00e9\\n" , "level":"x", "timestamp" : 1e3 } ': (
        10**9,
        "x",
        "é\n",
    ),
    b'{"timestamp":1704067201,"level":7,"message":[1,true]}': (
        1704067201000000,
        "7",
        "[1,true]",
    ),
    b'{"timestamp":0,"ctx":{"level":"ERROR"}}': (0, None, None),
    b'{"timestamp":4294967295.5}': (4294967295500000, None, None),
    b'{"timestamp":4294967296,"level":"INFO"}': (None, "INFO", None),
    b'{"timestamp":-0.001,"level":"INFO"}': (None, "INFO", None),
    b'{"timestamp":"1704067201","level":"INFO"}': (None, "INFO", None),
    b'{"timestamp":"NaN","level":"INFO"}': (None, "INFO", None),
    b'{"timestamp":1e30,"level":"INFO"}': (None, "INFO", None),
    b'{"timestamp":{"level":"ERROR"},"level":"INFO"}': (None, "INFO", None),
    b'{"Timestamp":1.5,"level":"INFO"}': (None, "INFO", None),
    b'[{"timestamp":1.5,"level":"INFO"}]': NULL_RECORD,
    b'{"timestamp":1,"level":"INFO","message":{"a":x}}': NULL_RECORD,
    b'{"timestamp":1,"level":"INFO","message":"a\t}': NULL_RECORD,
    **dict.fromkeys(made_up.MALFORMED_PAYLOADS, NULL_RECORD),
}


def parse_payloads(spark, payloads):
    rows = [
        (None, payload, 0, offset, made_up.at(0), 1)
        for offset, payload in enumerate(payloads)
    ]
    logs_df = parse_logs(made_up.make_df(spark, "topic_messages", rows)).orderBy(
        "msg_offset"
    )
    return [
        tuple(row)
        for row in logs_df.select(
            F.unix_micros("event_time"), "log_level", "message"
        ).collect()
    ]


def test_fields_are_decoded_independently(spark):
    assert parse_payloads(spark, PAYLOADS) == list(PAYLOADS.values())


def test_truncated_payloads_parse_to_null_records(spark):
    payload = '{"timestamp": 12.5, "level": "INFO", "message": "é\\u00e9", "x": {"a": [1]}}'.encode()
    assert set(
        parse_payloads(spark, [payload[:end] for end in range(len(payload))])
    ) == {NULL_RECORD}


def test_nonstandard_json_does_not_fail_parsing(spark):
    payloads = [
        b"{'level':'A'}",
        b'{"timestamp":NaN}',
        b"{} x",
        b'{"level":"A","level":1}',
        b'{"level":"\xff"}',
    ]
    assert len(parse_payloads(spark, payloads)) == len(payloads)


def test_level_counts_parse_json_once_and_prune_message_field(spark, sample_dir):
    plan = get_physical_plan(
        windowed_level_counts(timed_messages(get_log_topic(spark, sample_dir).replay()))
    )
    assert plan.count("from_json") == 1
    assert "StructField(message" not in plan
    assert "ReadSchema: struct<msg_value:binary>" in plan


def test_message_keys_use_plain_decimal_notation(spark):
    expected_keys = {
        12.0: "12.0",
        12.5: "12.5",
        0.0: "0.0",
        1e-7: "0.0",
        1700000000.0: "1700000000.0",
    }
    expected_keys |= {
        1704067201.1234567: "1704067201.123457",
        9.9999999: "10.0",
        -1.0: None,
        1e30: None,
        None: None,
    }
    df = made_up.make_df(
        spark,
        "log_records",
        [(0, i, time, "INFO", "") for i, time in enumerate(expected_keys)],
    )
    encoded_df = (
        encode_logs(df).orderBy("server_id").select(F.col("msg_key").cast("string"))
    )
    assert [key for (key,) in encoded_df.collect()] == list(expected_keys.values())


def to_published_record(timestamp, level, message):
    return (
        timestamp if timestamp is not None and math.isfinite(timestamp) else None,
        level,
        message,
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.none() | st.floats(), st.none() | st.text(), st.none() | st.text()
        ),
        min_size=40,
    )
)
def test_encode_decode_round_trip(spark, records):
    df = made_up.make_df(
        spark, "log_records", [(0, i, *record) for i, record in enumerate(records)]
    )
    decoded_df = (
        decode_messages(encode_logs(df))
        .orderBy("server_id")
        .select("epoch_seconds", "log_level", "message")
    )
    assert [tuple(row) for row in decoded_df.collect()] == [
        to_published_record(*record) for record in records
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_publish_logs_preserves_all_records(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = Counter(
        to_published_record(*row[2:]) for row in log_records(spark, data_dir).collect()
    )
    published = publish_logs(spark, data_dir).collect()
    payloads = [json.loads(row.msg_value) for row in published]
    assert Counter(tuple(row[2:]) for row in published) == expected
    assert (
        Counter(
            (p.get("timestamp"), p.get("level"), p.get("message")) for p in payloads
        )
        == expected
    )
    assert set().union(*payloads) == {"timestamp", "level", "message"}


def test_to_seconds_parses_valid_durations_and_rejects_invalid_ones():
    expected = {
        30: 30,
        "30": 30,
        "1 second": 1,
        "15 minutes": 900,
        "2 Hours": 7200,
        "7days": 604800,
    }
    assert {duration: to_seconds(duration) for duration in expected} == expected
    for invalid_duration in ("soon", -5, 1.5, "3 weeks"):
        with pytest.raises(ValueError):
            to_seconds(invalid_duration)
