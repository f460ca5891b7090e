"""Tests that per-server streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import pyarrow.parquet as pq
import pytest

from logweir.plans import streams
from logweir.streaming.alerts import WaveAlerts
from logweir.streaming.servers import ServerSessions, ServerStatus
from tests.compare import assert_matches_sql
from tests.made_up import (
    make_edge_case_tables,
    append_messages,
    message,
    collect_sorted_rows,
)

SECONDS_PER_DAY = 86400


@pytest.fixture
def feed(spark, topic, progress, tmp_path):
    """Return a function that appends messages, runs a new tracker from the checkpoint and reads its output table."""

    def run_tracker(tracker_type, messages):
        append_messages(topic, messages)
        tracker = tracker_type(spark, str(tmp_path / "table"))
        tracker.follow(topic.subscribe(), progress, every=None).awaitTermination()
        return tracker.read()

    return run_tracker


@pytest.mark.parametrize(
    "tracker_type, sql",
    [
        (WaveAlerts, streams.STREAM_WAVE_ALERTS_SQL),
        (ServerSessions, streams.STREAM_SERVER_SESSIONS_SQL),
        (ServerStatus, streams.STREAM_SILENT_SERVERS_SQL),
    ],
    ids=["alerts", "sessions", "status"],
)
def test_output_matches_sql_after_each_out_of_order_batch(
    feed, tmp_path, tracker_type, sql
):
    messages = make_edge_case_tables(seed=2)["topic_messages"]
    for batch in (messages[:1200], messages[1200:-15], messages[-15:]):
        assert_matches_sql(feed(tracker_type, batch), sql, tmp_path)


def test_alert_stays_open_across_restarts_and_is_revised_by_late_logs(feed):
    def make_burst(time, error_count, info_count, server=1):
        return [
            message(time, level, server=server)
            for level in ["ERROR"] * error_count + ["INFO"] * info_count
        ]

    assert collect_sorted_rows(
        feed(
            WaveAlerts,
            make_burst(1, 3, 3)
            + make_burst(1, 4, 0, server=2)
            + make_burst(1, 5, 0, server=3),
        )
    ) == [
        (1, 15, None),
        (3, 15, None),
    ]
    second_batch = (
        make_burst(SECONDS_PER_DAY, 5, 0)
        + make_burst(SECONDS_PER_DAY + 90, 2, 4)
        + make_burst(2 * SECONDS_PER_DAY, 1, 4)
    )
    assert collect_sorted_rows(feed(WaveAlerts, second_batch)) == [
        (1, 15, 2 * SECONDS_PER_DAY + 15),
        (3, 15, None),
    ]
    assert collect_sorted_rows(feed(WaveAlerts, make_burst(2, 0, 1))) == [
        (1, SECONDS_PER_DAY + 15, 2 * SECONDS_PER_DAY + 15),
        (3, 15, None),
    ]


def test_late_log_merges_sessions_across_midnight(feed):
    assert (
        len(
            collect_sorted_rows(
                feed(
                    ServerSessions,
                    [
                        message(-30, "INFO"),
                        message(30, "ERROR"),
                        message(60.25, "INFO"),
                    ],
                )
            )
        )
        == 3
    )
    assert collect_sorted_rows(feed(ServerSessions, [message(0, "ERROR")])) == [
        (1, -30, 30, 3, 2),
        (1, 60.25, 60.25, 1, 0),
    ]


def test_messages_with_null_server_id_advance_stream_time(feed):
    assert (
        collect_sorted_rows(feed(ServerStatus, [message(1000, "INFO", server=None)]))
        == []
    )
    messages = [message(99, "INFO", server=1), message(100, "INFO", server=2)]
    assert collect_sorted_rows(feed(ServerStatus, messages)) == [
        (1, 1, 99, 99, True),
        (2, 1, 100, 100, False),
    ]


@pytest.mark.parametrize(
    "tracker_type, most_rows", [(WaveAlerts, 3), (ServerSessions, 1)]
)
def test_late_message_writes_only_affected_rows(
    feed, tmp_path, tracker_type, most_rows
):
    def count_written_rows() -> int:
        return sum(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "table").rglob("*.parquet")
        )

    bursts = [
        (server, day * SECONDS_PER_DAY + 600 * i)
        for server in range(20)
        for day in range(3)
        for i in range(1, 6)
    ]
    before = collect_sorted_rows(
        feed(
            tracker_type,
            [message(time, "INFO", server=server) for server, time in bursts] * 5,
        )
    )
    initial_row_count = count_written_rows()
    after = collect_sorted_rows(
        feed(tracker_type, [message(601, "ERROR", server=7)] * 5)
    )
    assert (
        initial_row_count >= len(bursts)
        and count_written_rows() - initial_row_count <= most_rows
    )
    assert {row[0] for row in set(after) ^ set(before)} == {7}


@pytest.mark.parametrize(
    "tracker_type, sql",
    [
        (WaveAlerts, streams.STREAM_WAVE_ALERTS_SQL),
        (ServerSessions, streams.STREAM_SERVER_SESSIONS_SQL),
    ],
    ids=["alerts", "sessions"],
)
def test_compaction_preserves_results(
    feed, topic, tmp_path, monkeypatch, tracker_type, sql
):
    monkeypatch.setattr("logweir.sources.stored._FAN_IN", 3)
    messages = make_edge_case_tables(seed=3)["topic_messages"]
    append_messages(topic, messages[::3])
    append_messages(topic, messages[1::3])
    assert_matches_sql(feed(tracker_type, messages[2::3]), sql, tmp_path)
    assert list((tmp_path / "table").rglob("write-merged-*"))
