"""Builders for small test datasets. All log lines, payloads and corrupt values are synthetic."""

import json
import os
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from logweir.functions.levels import COUNT_COLUMNS, LEVELS
from logweir.sources.topics import FolderTopic

# 2024-10-27 00:00 UTC, the night daylight saving time ends in Europe.
MIDNIGHT = 1_729_987_200
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_LONG = pa.int64()
_INSTANT = pa.timestamp("us", "UTC")
SCHEMAS = {
    "topic_messages": {
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
        "partition_id": _LONG,
        "msg_offset": _LONG,
        "broker_time": _INSTANT,
        "server_id": _LONG,
    },
    "log_records": {
        "record_id": _LONG,
        "server_id": _LONG,
        "epoch_seconds": pa.float64(),
        "log_level": pa.string(),
        "message": pa.string(),
    },
    "log_data": {
        "id": _LONG,
        "window_start": _INSTANT,
        "window_end": _INSTANT,
        **dict.fromkeys(COUNT_COLUMNS, _LONG),
    },
    "wave_labels": {
        "label_id": _LONG,
        "server_id": _LONG,
        "window_start": _INSTANT,
        "is_wave": pa.bool_(),
    },
    "level_aliases": {"spelling": pa.string(), "log_level": pa.string()},
    "events": {"ts": pa.timestamp("us"), "event_type": pa.string()},
}

EDGE_CASE_TIMES = [
    None,
    float("nan"),
    float("inf"),
    -1.0,
    0.0,
    7.5,
    1e30,
    MIDNIGHT * 1000.0,
    2.0**32,
]
EDGE_CASE_LEVELS = [
    None,
    "",
    "error",
    " WARN\t",
    "FATAL",
    "İNFO",
    "ＥＲＲＯＲ",
    "AUDIT",
]
TEXTS = [
    None,
    "",
    "  ",
    "probe passed",
    "probe passed",
    "probe passed",
    "task 3fa9 took 12 ms",
    "task b7 took 1 ms",
    "LEDGER_timeout, ledger again",
    "ledgers timeout",
    "fault 7\r\n\tat ledger.run\n\tat io.Timeout",
    "\nsecond line only",
    'délai "écoulé" \\ 🚀 é9',
    "￿ sorts before 😀",
    "😀 sorts last",
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"oops",
    b"\x1f\x8b\xff",
    b"17",
    b"null",
    b"{}",
    b"[]",
    b'{"timestamp": 17',
]


def at(seconds: float | None) -> datetime | None:
    """Return the UTC timestamp `seconds` after `MIDNIGHT`."""
    return None if seconds is None else EPOCH + timedelta(seconds=MIDNIGHT + seconds)


def table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, using the named input table's schema."""
    schema = pa.schema(SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(table(table_name, rows))


def records(spark: SparkSession, lines: Iterable[tuple]) -> DataFrame:
    """Build log records with sequential IDs from (server, seconds after midnight, level, message) tuples."""
    rows = [
        (n, server, float(MIDNIGHT + time), level, text)
        for n, (server, time, level, text) in enumerate(lines)
    ]
    return make_df(spark, "log_records", rows)


def serving(spark: SparkSession, revisions: Iterable[tuple]) -> DataFrame:
    """Build serving table rows with sequential IDs from (window start, debug, info, warn, error) tuples."""
    rows = [
        (n, at(start), at(start + 30), *counts)
        for n, (start, *counts) in enumerate(revisions, 1)
    ]
    return make_df(spark, "log_data", rows)


def message(
    time: float,
    level: str | None,
    offset: int = 0,
    server: int | None = 1,
    lag: float = 0,
) -> tuple:
    """Build a topic message row for an event logged `time` seconds after midnight."""
    payload = json.dumps(
        {"timestamp": MIDNIGHT + time, "level": level, "message": "text"}
    )
    return (
        str(MIDNIGHT + time).encode(),
        payload.encode(),
        0,
        offset,
        at(time + lag),
        server,
    )


def append_messages(topic: FolderTopic, messages: Iterable[tuple]) -> None:
    """Append messages to a topic as one file, with a later modification time than the previous files."""
    file_index = len(os.listdir(topic.path))
    path = f"{topic.path}/{file_index}.parquet"
    pq.write_table(table("topic_messages", messages), path)
    os.utime(path, (MIDNIGHT + file_index, MIDNIGHT + file_index))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, converting timestamps to seconds after midnight."""
    rows = [
        tuple(
            (value - at(0)).total_seconds() if isinstance(value, datetime) else value
            for value in row.values()
        )
        for row in df.toArrow().to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_data_dir(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the input tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate shuffled tables with server skew, heavy duplication, ties, runs across midnight and edge-case values."""
    rng = random.Random(seed)
    label_values = [True, False, None]
    event_types = ["error", "view", "x", None]
    tables = {
        "log_records": _make_edge_case_records(rng),
        "topic_messages": _make_edge_case_messages(rng),
        "log_data": _make_edge_case_serving_rows(rng),
        "wave_labels": [
            (n, n % 3, at(15 * rng.randint(-20, 20)), rng.choice(label_values))
            for n in range(60)
        ],
        "level_aliases": [
            ("fatal", "ERROR"),
            ("error", "ERROR"),
            ("warn", "WARN"),
            ("info", "INFO"),
        ],
        "events": [
            (at(time), event_type)
            for time in (None, 0, 14.999999, 15, 5400)
            for event_type in event_types
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_edge_case_lines(rng: random.Random) -> list[tuple]:
    lines = []
    for _ in range(1800):
        server = rng.choice([1, 1, 1, 2, 3, 4, 5, None])
        time = rng.choice([0, 0, 86400, 3 * 86400]) + rng.randint(
            -400, 400
        ) * rng.choice([1, 1, 15])
        time += rng.choice([0, 0, 0.25, 0.0000005])
        in_error_burst = (time + 45 + 10 * (server or 0)) // 90 % 4 == 0
        level = rng.choices(
            [*LEVELS, rng.choice(EDGE_CASE_LEVELS)],
            [1, 5, 2, 25 if in_error_burst else 0.5, 1],
        )[0]
        lines.append((server, MIDNIGHT + time, level, rng.choice(TEXTS)))
    lines += [(1, MIDNIGHT + 200.0, "ERROR", "probe passed")] * 700
    lines.append((4, MIDNIGHT + 2 * 86400, "ERROR", "disk melted"))
    lines += [
        (2, time, level, "odd time")
        for time in EDGE_CASE_TIMES
        for level in ("ERROR", None)
    ]
    return [
        (server, None if time is None else float(time), level, text)
        for server, time, level, text in lines
    ]


def _make_edge_case_records(rng: random.Random) -> list[tuple]:
    lines = [
        *_make_edge_case_lines(rng),
        (3, 2.0**32 - 0.5, "WARN", "last usable second"),
    ]
    rows = [
        (record_id, *line)
        for record_id, line in zip(rng.sample(range(10**4), len(lines)), lines)
    ]
    return (
        rows
        + rng.choices(rows, k=100)
        + [(10**4, 1, MIDNIGHT + 3.0, "WARN", "ledger timeout")] * 500
    )


def _make_edge_case_messages(rng: random.Random) -> list[tuple]:
    messages = []
    for server, time, level, text in _make_edge_case_lines(rng):
        fields = {
            "timestamp": time if time is None or abs(time) < 1e99 else "NaN",
            "level": level,
            "message": text,
        }
        schema_drifts = [
            {"timestamp": str(time)},
            {"level": 7},
            {"ctx": {"level": "ERROR"}, "tags": [1], "é": True},
        ]
        fields |= rng.choice(schema_drifts + [{}] * 20)
        payload = json.dumps(
            fields, ensure_ascii=rng.random() < 0.5, sort_keys=rng.random() < 0.5
        )
        payload = (
            payload.replace('"ERROR"', '"\\u0045RROR"')
            if rng.random() < 0.1
            else payload
        )
        event_time = (
            round(time - MIDNIGHT, 3) if time and abs(time - MIDNIGHT) < 10**6 else 0
        )
        broker_time = event_time + rng.choice(
            [0, 0, 0, 0.5, 15, 30, 31, 400, 2 * 86400, -30, -31]
        )
        messages.append(
            (
                rng.choice([None, b"", b"\xff", str(time).encode()]),
                payload.encode(),
                broker_time,
                server,
            )
        )
    messages += [
        (b"k", payload, broker_time, 6)
        for payload in MALFORMED_PAYLOADS
        for broker_time in (5, 4 * 86400)
    ]
    messages += [
        (key, value, broker_time + 50, server)
        for key, value, broker_time, server in rng.choices(messages, k=60)
    ]
    offsets, rows = {0: 2**31, 1: 5, 2: 63}, []
    for key, value, broker_time, server in sorted(messages, key=lambda entry: entry[2]):
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += (
            rng.choices([1, 2, 9, 64, 1000], [90, 4, 3, 2, 1])[0]
            if partition != 1
            else 1
        )
        rows.append(
            (key, value, partition, offsets[partition], at(broker_time), server)
        )
    return rows


def _make_edge_case_serving_rows(rng: random.Random) -> list[tuple]:
    starts = (
        [15 * n for n in range(-100, 100)]
        + [0] * 300
        + [15 * n for n in range(-100, -20)]
    )
    starts += [-9 * 86400 + 15 * n for n in range(30)] + [
        -7 * 86400 + 15 * n for n in range(95, 105)
    ]
    starts += [15 * rng.randint(-120, 99) for _ in range(200)] + [
        -MIDNIGHT - 15,
        -MIDNIGHT,
    ]
    rows = []
    for n, start in enumerate(starts):
        edge_case_bounds = [
            (None, start),
            (start, None),
            (start + 0.5, start + 30.5),
            (start, start + 60),
            (start, start - 30),
        ]
        bounds = (
            rng.choice(edge_case_bounds) if rng.random() < 0.05 else (start, start + 30)
        )
        counts = [
            rng.choice(values)
            for values in ([None, -1, 0, 5], range(80, 91), [79, 80, 80], [3, 3, 3, 90])
        ]
        rows.append(
            (
                3 * n + rng.randint(1, 2),
                *map(at, bounds),
                *([0] * 4 if rng.random() < 0.02 else counts),
            )
        )
    return rows
