"""Tests for queries on small synthetic inputs with hand-computed results. Times are seconds after midnight."""

import pytest

from logweir.catalog import discover_queries
from logweir.functions.levels import COUNT_COLUMNS
from logweir.plans.topic import rebuild_live_changelog
from logweir.sources.serving import WINDOW_COLUMNS, FolderServingTable
from logweir.streaming.live import LiveJob
from tests.made_up import (
    MIDNIGHT,
    at,
    append_messages,
    message,
    collect_sorted_rows,
    write_data_dir,
)

SECONDS_PER_DAY = 86400


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on input tables given as lists of rows."""
    return lambda name, **tables: collect_sorted_rows(
        discover_queries()[name](spark, write_data_dir(tmp_path / "data", tables))
    )


def make_log_records(*entries: tuple) -> list[tuple]:
    """Build log records from (server, time, level[, message]) tuples, with IDs starting at 0."""
    return [
        (record_id, server, float(MIDNIGHT + time), level, *(text or [""]))
        for record_id, (server, time, level, *text) in enumerate(entries)
    ]


def served(*revisions: tuple) -> list[tuple]:
    """Build serving table rows from (start, end, debug, info, warn, error) tuples, with IDs starting at 1."""
    return [
        (row_id, at(start), at(end), *counts)
        for row_id, (start, end, *counts) in enumerate(revisions, 1)
    ]


def test_rebuilt_changelog_matches_live_job_output(spark, topic, progress, tmp_path):
    batches = [
        [(1, "INFO"), (14.5, "ERROR"), (500, "WARN")],
        [(45, "TRACE"), (20, "INFO")],
        [(60, "ERROR")],
        [(-0.5, "DEBUG"), (0, "DEBUG")],
        [(14, "WARN"), (15, "WARN"), (61, "INFO")],
    ]
    for batch_id, batch in enumerate(batches):
        append_messages(
            topic,
            [message(time, level, lag=15 * batch_id - time) for time, level in batch],
        )
    serving_table = FolderServingTable(spark, str(tmp_path / "serving"))
    LiveJob(every=None, lead=30).append_to(
        topic.subscribe(), serving_table, progress
    ).awaitTermination()
    rebuilt = collect_sorted_rows(rebuild_live_changelog(spark, str(tmp_path)))
    assert rebuilt == collect_sorted_rows(
        serving_table.read().selectExpr(
            "15 * batch_id", *WINDOW_COLUMNS, *COUNT_COLUMNS
        )
    )
    assert [row for row in rebuilt if row[0] == 45] == [(45, 0, 30, 1, 2, 0, 1)]


def test_lateness_loss_curve(run):
    arrivals = [
        (100, "INFO", 100),
        (0, "INFO", 100),
        (85, "ERROR", 101),
        (69.5, "ERROR", 102),
        (40, None, 103),
    ]
    rows = [
        message(time, level, lag=arrival - time)
        for time, level, arrival in [*arrivals, (999, "INFO", 99)]
    ]
    expected_losses = [(0, 3, 2, 60), (15, 2, 1, 40), (30, 2, 1, 40)]
    assert run("lateness_loss_curve", topic_messages=rows) == expected_losses + [
        (delay, 0, 0, 0) for delay in (60, 300, 3600, SECONDS_PER_DAY)
    ]


def test_trigger_load(run):
    valid_messages = [message(1, "INFO"), message(-14, "INFO", lag=28.999)]
    rows = [
        *valid_messages,
        (None, b"oops", 1, 0, at(0), 1),
        (None, None, 1, 1, at(15), 1),
    ]
    payload_bytes = sum(len(row[1]) for row in valid_messages) + 4
    assert run("trigger_load", topic_messages=rows) == [
        (0, 3, payload_bytes, 2, 2, 3),
        (15, 1, 0, 1, 0, 0),
    ]


def test_partition_offset_audit(run):
    rows = [(None, b"ab", 0, offset, at(0), 1) for offset in (200, 62, 63, 64, 66)] + [
        (None, None, 1, 2**33, at(0), 1)
    ]
    expected = [(0, 5, 10, 62, 200, 2, 134, 133), (1, 1, 0, 2**33, 2**33, 0, 0, 0)]
    assert run("partition_offset_audit", topic_messages=rows) == expected


def test_payload_field_census(run):
    payloads = [
        b'{"a": 1, "B": {"a": true}}',
        b'{"\\u0061": 2.5, "c": null}',
        b'{"a": "1", "c": []}',
        b"[1]",
        b'{"a"',
    ]
    rows = [
        (None, payload, 0, offset, at(offset), 1)
        for offset, payload in enumerate(payloads)
    ]
    assert run("payload_field_census", topic_messages=rows) == [
        ("B", "object", 1, 0, 0),
        ("a", "number", 2, 0, 1),
        ("a", "string", 1, 2, 2),
        ("c", "array", 1, 2, 2),
        ("c", "null", 1, 1, 1),
    ]


def test_clock_corrected_counts(run):
    rows = [
        message(-599, "ERROR", server=1, lag=600),
        message(2, "INFO", server=2, lag=30),
    ]
    rows += [
        message(3, "WARN", server=None, lag=600),
        message(35, "DEBUG", server=3, lag=-31),
    ]
    assert run("clock_corrected_counts", topic_messages=rows) == [
        (-15, 15, 1, 1, 1, 1),
        (0, 30, 1, 1, 1, 1),
    ]


def test_resend_report(run):
    rows = [message(1, "INFO", lag=lag) for lag in (0, 0, 2.5)] + [
        message(1, "WARN"),
        message(1, "INFO", server=None),
    ]
    assert run("resend_report", topic_messages=rows) == [
        (None, 1, 0, 0, None),
        (1, 4, 2, 50, 2_500_000),
    ]


def test_error_spike_scores(run):
    errors_by_window = {0: 2, 15: 4, 885: -3, 900: 10, 915: 2}
    rows = served(
        *(
            (start, start + 30, 0, 0, 0, count)
            for start, count in errors_by_window.items()
        )
    )
    assert run("error_spike_scores", log_data=rows) == [
        (0, 2, 0, None, None),
        (15, 4, 0, None, None),
        (885, 0, 2, 3, pytest.approx(-3 / 2**0.5)),
        (900, 10, 2, 3, pytest.approx(7 / 2**0.5)),
        (915, 2, 2, 2, 0),
    ]


def test_warnings_before_errors(run):
    rows = make_log_records(
        (1, 0, "WARN"),
        (1, 0, "WARN"),
        (1, 0, "ERROR"),
        (2, 9, "WARN"),
        (1, 30, "ERROR"),
        (1, 30.5, "ERROR"),
    )
    expected = [
        (2, 1, 0, 0, None, None),
        (4, 1, 30, 2, 1, 30_000_000),
        (5, 1, 30.5, 0, 1, 30_500_000),
    ]
    assert run("warnings_before_errors", log_records=rows + rows[:3]) == expected


def test_wave_message_templates(run):
    texts = ["disk 7 full", "disk a9 full\nat main", "b", "a", "B", None]
    rows = make_log_records(
        *((1, 1, "ERROR", text) for text in texts),
        (1, 2, "INFO", "a"),
        (1, 30, "ERROR", "b"),
    )
    expected = [(1, -15, 1, "disk # full", 2), (1, -15, 2, "B", 1), (1, -15, 3, "a", 1)]
    assert run("wave_message_templates", log_records=rows) == expected


def test_level_rollups(run):
    assert run(
        "level_rollups",
        log_records=make_log_records(
            (1, -0.5, "INFO"), (1, 59.5, "info"), (None, 60, "ERROR")
        ),
    ) == [
        ("all", None, 0, 1, 0, 1, 1, 1),
        ("day", -SECONDS_PER_DAY, 0, 1, 0, 0, 0, 1),
        ("day", 0, 0, 0, 0, 1, 1, 1),
        ("hour", -3600, 0, 1, 0, 0, 0, 1),
        ("hour", 0, 0, 0, 0, 1, 1, 1),
        ("minute", -60, 0, 1, 0, 0, 0, 1),
        ("minute", 0, 0, 0, 0, 0, 1, 1),
        ("minute", 60, 0, 0, 0, 1, 0, 0),
    ]


def test_normalized_level_counts(run):
    rows = make_log_records(
        *((1, 15, level) for level in ("WARN", " Fatal\t", "İNFO", "warn", None))
    )
    counts = run(
        "normalized_level_counts",
        log_records=rows,
        level_aliases=[("fatal", "ERROR"), ("info", "INFO")],
    )
    assert counts == [(0, 30, 0, 0, 1, 1, 3), (15, 45, 0, 0, 1, 1, 3)]


def test_new_error_kinds_reports_first_error_after_error_free_days(run):
    info_logs = [(1, day * SECONDS_PER_DAY, "INFO", "all is well") for day in range(5)]
    rows = make_log_records(
        *info_logs,
        *((2, 4 * SECONDS_PER_DAY + i, "ERROR", "disk on fire") for i in range(9)),
    )
    assert [row[1:] for row in run("new_error_kinds", log_records=rows)] == [
        ("disk on fire", 4 * SECONDS_PER_DAY, 2, 9, 1)
    ]


def test_crash_locations(run):
    texts = [
        "at top\n\tAT Main.Run \r\n at É\nat main.run\nat \nattic",
        "oops\n\nat É",
        "at main.run",
        None,
    ]
    rows = make_log_records(
        *((server, 5 * i, "INFO", texts[i]) for i, server in enumerate([1, None, 2, 3]))
    )
    rows += [rows[0], (9, 4, None, None, "no time\nat  É")]
    expected = [
        (" É", 1, 1, 1, None, None),
        ("main.run", 1, 1, 1, 0, 0),
        ("É", 2, 1, 1, 0, 5),
    ]
    assert run("crash_locations", log_records=rows) == expected


def test_request_metrics(run):
    texts = [
        f"GET /Users/{n}/v2/ answered {399 + 10 * n} in {n + 1} ms" for n in range(21)
    ]
    texts += [
        " put\t/7//8 ANSWERED 500\nin 000000009 msec",
        "get /a answered 200 in 1234567890 ms",
        "get a answered",
    ]
    rows = make_log_records(*((None, 3599, "?", text) for text in texts))
    expected = [
        (0, "get", "/users/#/v2/", 21, 10, 10, 11, 20, 21),
        (0, "put", "/#//#", 1, 0, 1, 9, 9, 9),
    ]
    assert run("request_metrics", log_records=rows + rows[:5]) == expected
