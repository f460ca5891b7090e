"""Tests for the live streaming job across micro-batches."""

import os
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from logweir.catalog import get_reference_sql
from logweir.functions.levels import COUNT_COLUMNS
from logweir.jobs.serving import bootstrap_window_table
from logweir.operators.changelog import get_latest_revisions
from logweir.plans import streams
from logweir.plans.sql_parts import LEVEL_COUNT_EXPRS, RECORDS_CTE
from logweir.sources.log_files import read_log_file_stream, write_log_files
from logweir.sources.serving import FolderServingTable
from logweir.sources.tables import log_records, read_serving_changelog
from logweir.sources.topics import FolderTopic
from logweir.streaming.live import LiveJob
from logweir.streaming.log_files import MinuteCounts
from logweir.streaming.sinks import await_any
from tests import made_up
from tests.compare import assert_matches_sql
from tests.made_up import MIDNIGHT, append_messages, message, collect_sorted_rows

JOB = LiveJob(every=None)

# Batches of (seconds after midnight, level). The watermark set by the third batch takes effect in the fourth.
INPUT_BATCHES = [
    [(1, "INFO"), (14.5, "ERROR"), (15, "WARN")],
    [(20, "INFO"), (29, "DEBUG"), (30, "TRACE")],
    [(70, "ERROR")],
    [(71, "INFO")],
    [(2, "ERROR"), (20, "ERROR"), (44, "WARN")],
]
# Expected serving table rows: (batch, window start, debug, info, warn, error).
EXPECTED_REVISIONS = [
    (0, -15, 0, 1, 0, 1),
    (0, 0, 0, 1, 1, 1),
    (0, 15, 0, 0, 1, 0),
    (1, 0, 1, 2, 1, 1),
    (1, 15, 1, 1, 1, 0),
    (1, 30, 0, 0, 0, 0),
    (2, 45, 0, 0, 0, 1),
    (2, 60, 0, 0, 0, 1),
    (3, 45, 0, 1, 0, 1),
    (3, 60, 0, 1, 0, 1),
    (4, 15, 1, 1, 2, 1),
    (4, 30, 0, 0, 1, 0),
]


class FlakyServingTable(FolderServingTable):
    """A serving table that fails once on batch 1, either before or after the write."""

    fails = "before"

    def append(self, counts, load=None):
        failure_mode, self.fails = (
            (self.fails, None) if load.number == 1 else (None, self.fails)
        )
        if failure_mode != "before":
            super().append(counts, load)
        if failure_mode:
            raise ConnectionError("no route to the table")


@pytest.fixture
def served(spark, tmp_path):
    return FolderServingTable(spark, str(tmp_path / "serving"))


def append_batches(topic, batches=INPUT_BATCHES):
    for batch in batches:
        append_messages(
            topic,
            [message(*log) for log in batch]
            + [(None, b"not json", 0, 0, made_up.at(0), 1)],
        )


def revisions(serving_table):
    return collect_sorted_rows(
        serving_table.read().select("batch_id", "window_start", *COUNT_COLUMNS)
    )


def test_watermark_applies_per_window_and_ids_follow_arrival_order(
    topic, served, progress, capsys
):
    append_batches(topic)
    replace(JOB, console_rows=20).append_to(
        topic.subscribe(), served, progress
    ).awaitTermination()
    sorted_rows = collect_sorted_rows(
        served.read().select("id", "batch_id", "window_start", *COUNT_COLUMNS)
    )
    assert [row[1:] for row in sorted_rows] == EXPECTED_REVISIONS
    stdout = capsys.readouterr().out
    assert stdout.count("Batch ") == len(INPUT_BATCHES) and stdout.count(
        "\n|2024-10-2"
    ) == len(EXPECTED_REVISIONS)


def test_closed_windows_are_written_once_and_open_windows_survive_restart(
    spark, topic, progress, tmp_path
):
    def run_job():
        JOB.write_closed(
            topic.subscribe(), str(tmp_path / "closed"), progress
        ).awaitTermination()
        return collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "closed")).drop("window_end")
        )

    append_batches(topic)
    assert run_job() == [(-15, 0, 1, 0, 1), (0, 1, 2, 1, 1)]
    append_messages(topic, [message(75, "INFO")])
    assert run_job() == [(-15, 0, 1, 0, 1), (0, 1, 2, 1, 1), (15, 1, 1, 2, 1)]


@pytest.mark.parametrize("fails", ["before", "after"])
def test_failed_write_stops_job_and_recovery_is_exactly_once(
    spark, topic, progress, tmp_path, fails
):
    append_batches(topic, INPUT_BATCHES[:3])
    flaky_table = FlakyServingTable(spark, str(tmp_path / "serving"))
    flaky_table.fails = fails
    with pytest.raises(StreamingQueryException, match="no route to the table"):
        JOB.append_to(topic.subscribe(), flaky_table, progress).awaitTermination()
    for _ in range(2):
        JOB.append_to(topic.subscribe(), flaky_table, progress).awaitTermination()
        assert revisions(flaky_table) == EXPECTED_REVISIONS[:8]


def test_skipped_write_is_logged_and_later_revisions_include_its_records(
    spark, topic, progress, tmp_path, caplog
):
    append_batches(topic)
    flaky_table = FlakyServingTable(spark, str(tmp_path / "serving"))
    replace(JOB, on_error="skip").append_to(
        topic.subscribe(), flaky_table, progress
    ).awaitTermination()
    assert revisions(flaky_table) == [row for row in EXPECTED_REVISIONS if row[0] != 1]
    assert "batch 1: no route to the table" in caplog.text


def test_restart_with_new_checkpoint_appends_duplicates(topic, served, tmp_path):
    append_batches(topic, INPUT_BATCHES[:1])
    for checkpoint in ("first", "second"):
        JOB.append_to(
            topic.subscribe(), served, str(tmp_path / checkpoint)
        ).awaitTermination()
    assert revisions(served) == sorted(EXPECTED_REVISIONS[:3] * 2)
    assert served.read().select("id").distinct().count() == 6


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_restart_preserves_existing_rows_and_appends_windows_with_higher_ids(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    table = streams.stream_restart_from_earliest(spark, data_dir)
    existing_df = table.filter("NOT is_new").drop("is_new")
    new_df = table.filter("is_new").drop("is_new")
    assert collect_sorted_rows(existing_df) == collect_sorted_rows(
        read_serving_changelog(spark, data_dir)
    )
    assert_matches_sql(new_df.drop("id"), streams.STREAM_TOPIC_TO_SERVING_SQL, data_dir)
    new_ids = collect_sorted_rows(new_df.select("id"))
    assert (
        len(set(new_ids)) == len(new_ids)
        and new_ids[0] > collect_sorted_rows(existing_df.select("id"))[-1]
    )


@pytest.mark.parametrize("lead, counted", [(None, 2), (30, 3)])
def test_future_time_guard_prevents_clock_skew_from_closing_windows(
    topic, served, progress, lead, counted
):
    append_messages(topic, [message(1, "INFO"), message(9000, "WARN", lag=-9000)])
    append_messages(topic, [message(2, "INFO", lag=-30)])
    append_messages(topic, [message(3, "INFO")])
    replace(JOB, lead=lead).append_to(
        topic.subscribe(), served, progress
    ).awaitTermination()
    assert (0, counted) in collect_sorted_rows(
        get_latest_revisions(served.read()).select("window_start", "info_count")
    )


@pytest.mark.parametrize(
    "query", [streams.stream_late_data_changelog, streams.stream_future_time_guard]
)
def test_replay_preserves_dates_across_days_without_output(spark, tmp_path, query):
    day = 86400
    rows = [message(n * day, "INFO", n) for n in range(5)] + [
        message(3.5 * day, "WARN", 5, lag=-3.5 * day)
    ]
    # These events fall on the guarded job's late-data boundary on the third day.
    rows += [
        message(time, "ERROR", 100 + time, lag=2 * day + 60) for time in (-46, -45, -31)
    ]
    data_dir = made_up.write_data_dir(tmp_path, {"topic_messages": rows})
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)


def test_future_dated_messages_are_quarantined_unchanged(
    spark, topic, progress, tmp_path
):
    future_message = message(100, "WARN", offset=2, lag=-30.001)
    append_messages(topic, [message(100, "INFO", lag=-30), future_message])
    quarantine = FolderTopic(spark, str(tmp_path / "quarantine"))
    replace(JOB, lead=30).quarantine_future(
        topic.subscribe(), quarantine, progress
    ).awaitTermination()
    assert collect_sorted_rows(quarantine.replay()) == collect_sorted_rows(
        made_up.make_df(spark, "topic_messages", [future_message])
    )


@pytest.mark.parametrize("lateness", [None, 30])
def test_resent_messages_are_deduplicated_across_restarts(
    topic, served, progress, lateness
):
    job, (_, *non_key_fields) = replace(
        JOB, deduplicate=True, lateness=lateness
    ), message(1, "INFO")
    distinct_messages = [
        message(1, "INFO"),
        message(1, "INFO", server=None),
        (None, *non_key_fields),
        (b"", *non_key_fields),
    ]
    for batch in (
        distinct_messages[:2] * 3,
        distinct_messages + [message(1, "INFO", offset=9, lag=5)],
    ):
        append_messages(topic, batch)
        job.append_to(topic.subscribe(), served, progress).awaitTermination()
    assert collect_sorted_rows(
        get_latest_revisions(served.read()).select("window_start", "info_count")
    ) == [(-15, 4), (0, 4)]


def test_upserts_keep_one_row_per_window(spark, topic, progress, tmp_path):
    existing_df = made_up.serving(spark, [(0, 9, 9, 9, 9), (900, 1, None, 1, 1)])
    windows = bootstrap_window_table(existing_df, str(tmp_path / "windows"))
    append_batches(topic, INPUT_BATCHES[:2])
    replace(JOB, levels=["INFO"]).upsert_into(
        topic.subscribe(), windows, progress
    ).awaitTermination()
    assert collect_sorted_rows(
        windows.read().select("window_start", "debug_count", "info_count", "outcome")
    ) == [
        (-15, 0, 1, "streamed"),
        (0, 0, 2, "streamed"),
        (15, 0, 1, "streamed"),
        (30, 0, 0, "streamed"),
        (900, 1, None, "kept"),
    ]


def test_await_any_stops_remaining_queries_when_one_terminates(
    spark, topic, served, tmp_path
):
    append_batches(topic, INPUT_BATCHES[:2])
    long_running_job = replace(JOB, every=1)
    flaky_table = FlakyServingTable(spark, str(tmp_path / "other"))
    healthy_query = long_running_job.append_to(
        topic.subscribe(), served, str(tmp_path / "healthy")
    )
    failing_query = long_running_job.append_to(
        topic.subscribe(), flaky_table, str(tmp_path / "failing")
    )
    with pytest.raises(StreamingQueryException, match="no route to the table"):
        await_any([healthy_query, failing_query])
    assert not healthy_query.isActive


def test_job_leaves_session_config_unchanged(spark, topic, served, progress):
    original_conf = spark.conf.getAll
    replace(JOB, deduplicate=True, state_partitions=2).append_to(
        topic.subscribe(), served, progress
    ).awaitTermination()
    assert spark.conf.getAll == original_conf


def test_log_files_are_read_once_and_malformed_lines_are_skipped(
    spark, progress, tmp_path
):
    log_dir = tmp_path / "logs"
    counts = MinuteCounts(spark, str(tmp_path / "minutes"))

    def run_job():
        counts.follow(
            read_log_file_stream(spark, str(log_dir)), progress, every=None
        ).awaitTermination()
        return collect_sorted_rows(counts.read())

    write_log_files(
        made_up.records(spark, [(1, 59.9, "ERROR", "two\nlines"), (1, 600, "?", None)]),
        str(log_dir),
    )
    # Simulate corruption with invalid bytes and a truncated line.
    (log_dir / "damaged.log").write_bytes(b'\xff\xfe\n{"timestamp": 17\n')
    assert run_job() == [(0, 0, 0, 0, 1), (600, 0, 0, 0, 0)]
    write_log_files(made_up.records(spark, [(1, 0, "INFO", "")]), str(log_dir))
    assert run_job() == [(0, 0, 1, 0, 1), (600, 0, 0, 0, 0)]


def test_late_arriving_files_with_old_modification_times_are_counted(
    spark, topic, tmp_path
):
    (tmp_path / "logs").mkdir()
    sources = {
        "topic": topic.subscribe,
        "logs": lambda: read_log_file_stream(spark, str(tmp_path / "logs")),
    }
    for n, mtime in enumerate([MIDNIGHT, MIDNIGHT - 30 * 86400]):
        append_messages(topic, [message(n, "INFO")])
        (tmp_path / "logs" / f"{n}.log").write_bytes(message(n, "INFO")[1])
        for path in (f"{topic.path}/{n}.parquet", tmp_path / "logs" / f"{n}.log"):
            os.utime(path, (mtime, mtime))
        for name, source in sources.items():
            counts = MinuteCounts(spark, str(tmp_path / f"{name}-counts"))
            counts.follow(
                source(), str(tmp_path / f"{name}-progress"), every=None
            ).awaitTermination()
            assert collect_sorted_rows(counts.read()) == [(0, 0, n + 1, 0, 0)]


def test_minute_counts_for_week_of_log_files_match_sql(
    spark, sample_dir, progress, tmp_path
):
    write_log_files(log_records(spark, sample_dir), str(tmp_path / "logs"))
    counts = MinuteCounts(spark, str(tmp_path / "minutes"))
    counts.follow(
        read_log_file_stream(spark, str(tmp_path / "logs")), progress, every=None
    ).awaitTermination()
    counts_sql = f"SELECT date_trunc('minute', event_time) AS minute_start, {LEVEL_COUNT_EXPRS} FROM logs GROUP BY ALL"
    assert_matches_sql(counts.read(), f"WITH {RECORDS_CTE} {counts_sql}", sample_dir)
