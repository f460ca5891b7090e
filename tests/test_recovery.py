"""Tests for erasure, late message capture and the live dashboard across stops and reruns, using synthetic data."""

from pathlib import Path
from threading import Event
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from logweir.functions.levels import COUNT_COLUMNS
from logweir.jobs.erasure import erase, record_archive_table
from logweir.operators.changelog import get_latest_revisions
from logweir.operators.counts import windowed_level_counts
from logweir.operators.records import to_timestamped_logs, with_event_time
from logweir.sources.serving import FolderServingTable
from logweir.streaming.dashboard import LiveDashboard
from logweir.streaming.late import LateMessageCapture
from tests.made_up import (
    MIDNIGHT,
    at,
    append_messages,
    message,
    collect_sorted_rows,
    records,
    serving,
)
from tests.test_live_job import EXPECTED_REVISIONS, INPUT_BATCHES


@pytest.fixture
def served(spark, tmp_path):
    return FolderServingTable(spark, str(tmp_path / "serving"))


@pytest.fixture
def archive(spark, served, tmp_path):
    rows = [
        (1, -1, "INFO", "axb"),
        (1, 1, "WARN", "to\na.b"),
        (1, 600, "INFO", "a.b"),
        (1, 900, "INFO", None),
    ]
    table = record_archive_table(spark, str(tmp_path / "archive"))
    table.append(
        with_event_time(
            records(spark, [*rows, (1, -2 * MIDNIGHT, "INFO", "undated a.b")])
        )
    )
    served.append(windowed_level_counts(to_timestamped_logs(table.read())))
    return table


def test_interrupted_erasure_completes_on_rerun_and_purges_data_files(archive, served):
    with patch.object(archive, "rewrite", side_effect=KeyboardInterrupt), pytest.raises(
        KeyboardInterrupt
    ):
        erase(archive, served, "a.b")
    for _ in range(2):
        assert erase(archive, served, "a.b") == []
        latest_df = get_latest_revisions(served.read()).selectExpr(
            "window_start", "info_count", "warn_count", "revisions > 1"
        )
        revised = [
            (-15, 1, 0, True),
            (0, 0, 0, True),
            (585, 0, 0, True),
            (600, 0, 0, True),
        ]
        assert collect_sorted_rows(latest_df) == [
            (-30, 1, 0, False),
            *revised,
            (885, 1, 0, False),
            (900, 1, 0, False),
        ]
    arrow_tables = [
        pq.ParquetFile(file).read() for file in Path(archive.path).rglob("*.parquet")
    ]
    assert {
        text for table in arrow_tables for text in table["message"].to_pylist()
    } == {"axb", None}


def test_erasure_reports_unpurged_paths_from_previous_runs(spark, archive, served):
    unpurged_paths = erase(record_archive_table(spark, archive.path), served, "undated")
    assert [Path(path).name for path in unpurged_paths] == [
        "day=undated"
    ] and archive.read().count() == 4
    with pytest.raises(ValueError, match="every record"):
        erase(archive, served, "")


def test_late_capture_matches_live_job_after_failed_batch(
    spark, topic, progress, served
):
    for batch in INPUT_BATCHES:
        append_messages(topic, [message(time, level) for time, level in batch])
    capture = LateMessageCapture(spark, f"{progress}-late", served)
    with patch.object(capture.stored, "append", side_effect=OSError), pytest.raises(
        StreamingQueryException
    ):
        capture.follow(topic.subscribe(), progress, every=None).awaitTermination()
    capture.follow(topic.subscribe(), progress, every=None).awaitTermination()
    assert (
        collect_sorted_rows(
            served.read().select("batch_id", "window_start", *COUNT_COLUMNS)
        )
        == EXPECTED_REVISIONS
    )
    assert collect_sorted_rows(
        capture.read().select("event_time", "cutoff", "windows_missed", "msg_value")
    ) == [
        (2, 40, 2, message(2, "ERROR")[1]),
        (20, 40, 1, message(20, "ERROR")[1]),
    ]


def test_dashboard_refresh_shows_recent_windows_with_percentages_for_latest(
    spark, served, tmp_path
):
    served.append(
        serving(spark, [(start, 0, 3, 0, 1) for start in (-60, -30, -15, 15, 30)]).drop(
            "id"
        )
    )
    dashboard = LiveDashboard(spark, str(tmp_path / "shown"), served, span=60, limit=2)
    dashboard.refresh(at(15))
    errors_df = dashboard.read().filter("log_level = 'ERROR'").drop("log_level")
    assert collect_sorted_rows(errors_df) == [(15, -15, 1, None), (15, 15, 1, 25)]

    stop = Event()
    with patch.object(
        dashboard,
        "refresh",
        side_effect=lambda _: refresh.call_count == 3 and stop.set(),
    ) as refresh:
        dashboard.keep_refreshing(stop, every=0)
    assert refresh.call_count == 3
