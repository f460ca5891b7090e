from datetime import UTC, datetime
from unittest.mock import patch

import pytest

from logweir.catalog import discover_queries
from logweir.cli import build_parser, main
from logweir.jobs import hourly
from logweir.jobs import serving as upkeep
from logweir.jobs.archive import LogArchive
from logweir.sources.log_files import write_log_files
from logweir.sources.serving import FolderServingTable
from logweir.sources.topics import FolderTopic
from logweir.streaming.dashboard import LiveDashboard
from logweir.streaming.late import LateMessageCapture
from logweir.streaming.log_files import MinuteCounts
from logweir.streaming.servers import ServerStatus
from tests.made_up import append_messages, message, collect_sorted_rows, records


@pytest.fixture
def run(spark, topic, tmp_path, monkeypatch):
    """Return a CLI runner that uses a folder-backed topic and serving table. '~' expands to `tmp_path`."""
    for env_var in ("BOOTSTRAP_SERVERS", "MARIADB_URL"):
        monkeypatch.delenv(env_var, raising=False)
    monkeypatch.setenv("TOPIC_FOLDER", topic.path)
    monkeypatch.setenv("SERVING_FOLDER", str(tmp_path / "serving"))
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def test_maintenance_commands(spark, run, topic, tmp_path):
    append_messages(topic, [message(1, "INFO", 0), message(7201, "WARN", 1)])
    run("live --checkpoint ~/progress --once --lateness none --console-rows 0")
    for command in (
        "compact",
        "backfill",
        "archive",
        "load-hourly 2024-10-27",
        "expire --keep 1hour",
    ):
        run(f"{command} --folder ~/{command.split()[0]}")
    run("track status --folder ~/status --checkpoint ~/tracked --once")
    tables = {
        "compact": upkeep.compacted_table,
        "backfill": upkeep.window_table,
        "load-hourly": hourly.hourly_table,
        "expire": FolderServingTable,
        "serving": FolderServingTable,
        "status": ServerStatus,
    }
    assert [
        table(spark, str(tmp_path / name)).read().count()
        for name, table in tables.items()
    ] == [4, 4, 2, 2, 2, 1]
    assert LogArchive(spark, str(tmp_path / "archive")).logs().count() == 2


def test_forward_and_count_files_commands(spark, run, topic, tmp_path):
    append_messages(topic, [message(1, "INFO", 0), message(2, "ERROR", 1)])
    run("forward ~/errors --checkpoint ~/forwarded --once")
    assert collect_sorted_rows(
        FolderTopic(spark, str(tmp_path / "errors")).replay().select("msg_offset")
    ) == [(1,)]
    write_log_files(records(spark, [(1, 61, "WARN", "")]), str(tmp_path / "logs"))
    run("count-files ~/logs --folder ~/minutes --checkpoint ~/counted --once")
    assert collect_sorted_rows(
        MinuteCounts(spark, str(tmp_path / "minutes")).read()
    ) == [(60, 0, 0, 1, 0)]


def test_live_command_defaults():
    args = build_parser().parse_args(["live", "--checkpoint", "somewhere"])
    assert (args.window, args.slide, args.lateness, args.every, args.on_error) == (
        30,
        15,
        30,
        15,
        "raise",
    )


def test_named_queries_are_listed_and_run(run, sample_dir, capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    help_text = capsys.readouterr().out
    assert all(f"\n{name}: " in help_text for name in discover_queries())
    run(f"query distribution_panel {sample_dir}")
    assert "|Warning " in capsys.readouterr().out


def test_missing_setting_is_a_usage_error(run, monkeypatch, capsys):
    monkeypatch.delenv("SERVING_FOLDER")
    with pytest.raises(SystemExit):
        run("panel timeline")
    assert "MARIADB_URL and SERVING_FOLDER" in capsys.readouterr().err


def test_jobs_on_published_folder_topic_succeed_or_report_error(
    spark, run, topic, tmp_path, capsys
):
    records(
        spark, [(1, 1, "INFO", "now"), (2, 50 * 365 * 86400, "INFO", "ahead")]
    ).write.parquet(str(tmp_path / "in"))
    run("publish ~/in")
    published_at = datetime.fromtimestamp(
        topic.replay().selectExpr("unix_seconds(broker_time)").first()[0], UTC
    )
    run("track status --folder ~/status --checkpoint ~/tracked --once")
    assert collect_sorted_rows(
        ServerStatus(spark, str(tmp_path / "status")).read().select("server_id")
    ) == [(1,), (2,)]
    run("live --checkpoint ~/progress --once --lead 30 --quarantine ~/early")
    assert collect_sorted_rows(
        FolderTopic(spark, str(tmp_path / "early")).replay().select("server_id")
    ) == [(2,)]
    run(f"load-hourly {published_at.date()} --folder ~/hourly")
    assert hourly.hourly_table(spark, str(tmp_path / "hourly")).read().count() == 2
    with pytest.raises(SystemExit):
        run("archive --folder ~/archive")
    assert (
        "error: the archive tells messages apart by partition and offset"
        in capsys.readouterr().err
    )


@pytest.mark.parametrize("command", ["track alerts", "count-files logs"])
def test_stateful_commands_accept_optional_lateness(command):
    argv = f"{command} --folder table --checkpoint progress".split()
    assert [
        build_parser().parse_args(argv + extra_args).lateness
        for extra_args in ([], ["--lateness", "1hour"])
    ] == [None, 3600]


def test_capture_late_dashboard_and_superseded_commands(
    spark, run, topic, tmp_path, capsys
):
    for event_time in (100, 101, 1):
        append_messages(topic, [message(event_time, "INFO")])
    run(
        "capture-late --folder ~/late --checkpoint ~/progress --once --option maxFilesPerTrigger=1"
    )
    serving = FolderServingTable(spark, str(tmp_path / "serving"))
    assert collect_sorted_rows(
        LateMessageCapture(spark, str(tmp_path / "late"), serving)
        .read()
        .select("event_time")
    ) == [(1,)]
    with patch.object(
        LiveDashboard, "refresh", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        run("dashboard --folder ~/shown")
    run("superseded --folder ~/serving --age 0")
    assert "_versions/000000000001.json" in capsys.readouterr().out
