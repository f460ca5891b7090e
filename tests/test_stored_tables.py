"""Tests for stored tables, temporary directories and batch job idempotency."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from logweir.jobs import hourly
from logweir.jobs import serving as upkeep
from logweir.jobs.archive import LogArchive
from logweir.sources import storage
from logweir.sources.serving import SERVING_SCHEMA, FolderServingTable
from logweir.sources.stored import WriteTransaction, StoredTable
from tests.made_up import (
    at,
    make_df,
    append_messages,
    message,
    collect_sorted_rows,
    serving,
)

SECONDS_PER_DAY = 86400


@pytest.fixture
def table(spark, tmp_path):
    """Return a table with two daily partitions of one row each."""
    stored_table = StoredTable(
        spark, str(tmp_path / "table"), SERVING_SCHEMA, "window_start"
    )
    stored_table.append(
        serving(spark, [(0, 1, 1, 1, 1), (9 * SECONDS_PER_DAY, 2, 2, 2, 2)]),
        WriteTransaction("first"),
    )
    return stored_table


def test_writes_skip_already_committed_transaction(spark, table):
    table.append(serving(spark, [(0, 5, 5, 5, 5)]), WriteTransaction("first"))
    table.upsert(serving(spark, [(0, 5, 5, 5, 5)]), ["id"], WriteTransaction("first"))
    assert collect_sorted_rows(table.read().select("id", "info_count")) == [
        (1, 1),
        (2, 2),
    ]


def test_upsert_rewrites_only_affected_partitions_and_preserves_snapshots(spark, table):
    snapshot_df = table.read()
    unaffected_files = table.read({"2024-11-05"}).inputFiles()
    table.upsert(serving(spark, [(0, 5, 5, 5, 5)]), ["id"])
    assert collect_sorted_rows(table.read().select("id", "info_count")) == [
        (1, 5),
        (2, 2),
    ]
    assert collect_sorted_rows(snapshot_df.select("id", "info_count")) == [
        (1, 1),
        (2, 2),
    ]
    assert (
        unaffected_files and table.read({"2024-11-05"}).inputFiles() == unaffected_files
    )
    assert [Path(path).name for path in table.superseded(age=0)] == [
        "000000000001.json",
        "day=2024-10-27",
    ]
    assert table.superseded() == []


def test_failed_rewrite_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="disk on fire"):
        table.rewrite(
            lambda df: df.withColumn(
                "id", F.when(F.col("id") == 2, F.raise_error("disk on fire"))
            )
        )
    assert collect_sorted_rows(table.read().select("id")) == [(1,), (2,)]


def test_rewrite_preserves_concurrent_append_and_fails_on_concurrent_rewrite(
    spark, table
):
    concurrent_writer = StoredTable(spark, table.path, table.schema, table.divided_by)

    def transform_with_concurrent_append(df):
        concurrent_writer.append(serving(spark, [(15, 7, 7, 7, 7)]))
        return df.filter("id = 2")

    def transform_with_concurrent_rewrite(df):
        concurrent_writer.rewrite(lambda current_df: current_df)
        return df.limit(0)

    table.rewrite(transform_with_concurrent_append)
    with pytest.raises(RuntimeError, match="another job"):
        table.rewrite(transform_with_concurrent_rewrite)
    assert collect_sorted_rows(table.read().select("info_count")) == [(2,), (7,)]


def test_create_temp_dir_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert storage.create_temp_dir(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/trial-"
    )
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.create_temp_dir(cluster_spark, "trial")


def test_serving_table_matches_columns_case_insensitively_and_defaults_missing_counts(
    spark, tmp_path
):
    serving_table = FolderServingTable(spark, str(tmp_path))
    counts_df = serving(spark, [(0, 1, 2, 3, 4)])
    serving_table.append(
        counts_df.select(
            "window_start", "window_end", F.col("info_count").alias("INFO_count")
        )
    )
    assert collect_sorted_rows(serving_table.read().drop("id", "batch_id")) == [
        (0, 30, 0, 2, 0, 0)
    ]
    with pytest.raises(ValueError, match="audit_count"):
        serving_table.append(counts_df.withColumnRenamed("id", "audit_count"))
    with pytest.raises(ValueError, match="in use"):
        serving_table.restore(counts_df)


def test_serving_table_compacts_small_writes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("logweir.sources.stored._FAN_IN", 3)
    serving_table = FolderServingTable(spark, str(tmp_path))
    for batch_id in range(4):
        serving_table.append(
            serving(spark, [(0, 0, batch_id, 0, 0)]).drop("id"),
            WriteTransaction("job", batch_id),
        )
    assert [
        count
        for _, count in collect_sorted_rows(
            serving_table.read().select("id", "info_count")
        )
    ] == [0, 1, 2, 3]
    assert serving_table.stored.version().days() == {"2024-10-27": 2}


def test_compaction_is_idempotent(spark, tmp_path):
    target = upkeep.compacted_table(spark, str(tmp_path))
    for _ in range(2):
        upkeep.compact(
            serving(spark, [(-15, 1, 1, 1, 1), (0, 5, 5, 5, 5), (0, None, 2, 2, 2)]),
            target,
        )
        assert collect_sorted_rows(target.read()) == [
            (-15, 15, 1, 1, 1, 1, 1, 1),
            (0, 30, 3, None, 2, 2, 2, 2),
        ]
        assert target.version().days() == {"2024-10-26": 1, "2024-10-27": 1}


def test_backfill_rerun_leaves_counts_unchanged(spark, topic, tmp_path):
    append_messages(topic, [message(1, "INFO"), message(16, "ERROR")])
    serving_df = serving(spark, [(0, None, 1, 0, 0), (15, 1, 0, 0, 0)])
    for expected_outcomes in (["inserted", "updated", "kept"], ["kept"] * 3):
        window_table = upkeep.bootstrap_window_table(
            serving_df, str(tmp_path / "windows")
        )
        upkeep.backfill(topic, window_table)
        rows = collect_sorted_rows(window_table.read().drop("window_end"))
        assert [row[:-1] for row in rows] == [
            (-15, 0, 1, 0, 0),
            (0, 0, 1, 0, 1),
            (15, 1, 0, 0, 0),
        ]
        assert [row[-1] for row in rows] == expected_outcomes


def test_interrupted_expiry_completes_on_rerun(spark, table, tmp_path):
    class InterruptedTable(StoredTable):
        def _write(self, df):
            raise KeyboardInterrupt

    archive = StoredTable(
        spark, str(tmp_path / "archive"), SERVING_SCHEMA, "window_start"
    )
    with pytest.raises(KeyboardInterrupt):
        upkeep.expire(
            InterruptedTable(spark, table.path, table.schema, table.divided_by), archive
        )
    assert (table.read().count(), archive.read().count()) == (2, 1)
    for _ in range(2):
        upkeep.expire(table, archive)
        assert (
            collect_sorted_rows(table.read().select("id")),
            collect_sorted_rows(archive.read().select("id")),
        ) == ([(2,)], [(1,)])


def test_daily_loads_count_late_messages_once_in_any_order(spark, tmp_path):
    messages_df = make_df(
        spark,
        "topic_messages",
        [
            message(5, "INFO"),
            message(6, "ERROR", lag=SECONDS_PER_DAY),
            message(SECONDS_PER_DAY, None),
        ],
    )
    counts_table = hourly.hourly_table(spark, str(tmp_path))
    for day in (28, 27, 28):
        hourly.load_days(
            hourly.filter_by_arrival_date(messages_df, date(2024, 10, day)),
            counts_table,
        )
    assert collect_sorted_rows(counts_table.read()) == [
        (0, 0, 1, 0, 1, 2, date(2024, 10, 28)),
        (SECONDS_PER_DAY, 0, 0, 0, 0, 1, date(2024, 10, 28)),
    ]


def test_archive_deduplicates_messages_across_loads(spark, tmp_path):
    # Synthetic invalid payloads, mapped to their expected quarantine reasons.
    invalid_payloads = {
        b"": "empty",
        b'{"level": "\xff"}': "malformed",
        b"[1]": "malformed",
        b'{"timestamp": "1"}': "bad_time",
    }
    first_batch = [
        message(-1, "INFO", 0, lag=60),
        message(99, "INFO", 1, lag=-31),
        message(1, "info", 2),
    ]
    second_batch = [
        (None, payload, 1, offset, at(0), 1)
        for offset, payload in enumerate(invalid_payloads)
    ] + [message(1, "WARN", 3, lag=-30)]
    archive = LogArchive(spark, str(tmp_path))
    for retained_messages in (first_batch, first_batch + second_batch, second_batch):
        archive.add(make_df(spark, "topic_messages", retained_messages))
    valid_df = archive.logs().select("event_time", "log_level", "message")
    assert collect_sorted_rows(valid_df) == [(-1, "INFO", "text"), (1, "WARN", "text")]
    assert collect_sorted_rows(
        archive.quarantine().select("partition_id", "msg_offset", "msg_value", "reason")
    ) == [
        (0, 1, first_batch[1][1], "future"),
        (0, 2, first_batch[2][1], "bad_level"),
        *(
            (1, offset, payload, reason)
            for offset, (payload, reason) in enumerate(invalid_payloads.items())
        ),
    ]
    assert {Path(file).parent.name for file in archive.logs().inputFiles()} == {
        "day=2024-10-26",
        "day=2024-10-27",
    }


def test_out_of_order_offsets_are_archived_once_without_rereading_input(
    spark, topic, progress
):
    archive = LogArchive(spark, f"{progress}-archive")
    input_row_counts = []
    for offsets in ([10], [5, 10], []):
        if offsets:
            append_messages(topic, [message(1, "INFO", offset) for offset in offsets])
        query = archive.follow(topic.subscribe(), progress)
        query.awaitTermination()
        input_row_counts.append(
            sum(batch.numInputRows for batch in query.recentProgress)
        )
        for file in Path(topic.path).iterdir():
            file.write_text(
                "made-up damage, which a second read of this file would trip over"
            )
    assert collect_sorted_rows(archive.logs().select("msg_offset")) == [(5,), (10,)]
    assert input_row_counts[-1] == 0


def test_expired_partitions_are_deleted_only_by_owning_run_after_grace_period(
    spark, table, tmp_path
):
    def list_partition_dirs() -> list[str]:
        return sorted(path.name for path in Path(table.path).glob("write-*/day=*"))

    upkeep.expire(
        table,
        StoredTable(spark, str(tmp_path / "archive"), SERVING_SCHEMA, "window_start"),
    )
    reopened_table = StoredTable(spark, table.path, table.schema, table.divided_by)
    reopened_table.free_space(grace=0)
    table.free_space(grace="1 hour")
    assert list_partition_dirs() == ["day=2024-10-27", "day=2024-11-05"]
    table.free_space(grace=0)
    assert list_partition_dirs() == ["day=2024-11-05"] and collect_sorted_rows(
        reopened_table.read().select("id")
    ) == [(2,)]
    with pytest.raises(PermissionError):
        storage.OwnedPaths(spark).remove(table.path)


def test_repeated_appends_clean_up_old_data_dirs_and_version_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("logweir.sources.stored._FAN_IN", 2)
    monkeypatch.setattr("logweir.sources.stored._VERSIONS_KEPT", 2)
    writer = FolderServingTable(spark, str(tmp_path), grace=0)
    reader = FolderServingTable(spark, str(tmp_path))
    assert reader.read().count() == 0
    for batch_id in range(5):
        writer.append(
            serving(spark, [(0, 0, batch_id, 0, 0)]).drop("id"),
            WriteTransaction("job", batch_id),
        )
    assert [
        len(list(tmp_path.glob(pattern)))
        for pattern in ("_versions/0*.json", "write-*")
    ] == [2, 2]
    assert [
        count
        for _, count in collect_sorted_rows(reader.read().select("id", "info_count"))
    ] == [0, 1, 2, 3, 4]


@pytest.mark.parametrize(
    "rival_load, rows",
    [(WriteTransaction("job"), 1), (WriteTransaction("other job"), 2)],
)
def test_concurrent_appends_are_idempotent_and_assign_unique_ids(
    spark, tmp_path, monkeypatch, rival_load, rows
):
    writer = FolderServingTable(spark, str(tmp_path))
    concurrent_writer = FolderServingTable(spark, str(tmp_path))
    counts_df = serving(spark, [(0, 1, 1, 1, 1)]).drop("id")
    original_write = writer.stored._write

    def write_after_concurrent_commit(df):
        concurrent_writer.append(counts_df, rival_load)
        return original_write(df)

    monkeypatch.setattr(writer.stored, "_write", write_after_concurrent_commit)
    writer.append(counts_df, WriteTransaction("job"))
    assert (
        writer.read().count() == writer.read().select("id").distinct().count() == rows
    )


def test_read_recent_prunes_partitions_outside_time_range(spark, tmp_path):
    serving_table = FolderServingTable(spark, str(tmp_path))
    assert serving_table.read_recent("15 minutes").count() == 0
    serving_table.append(
        serving(
            spark,
            [
                (start, 1, 1, 1, 1)
                for start in (-2 * SECONDS_PER_DAY, -60, 300, 5 * SECONDS_PER_DAY + 900)
            ],
        ).drop("id")
    )
    for now, partitions in [
        (at(600), {"day=2024-10-26", "day=2024-10-27"}),
        (None, {"day=2024-11-01"}),
    ]:
        assert {
            Path(file).parent.name
            for file in serving_table.read_recent("15 minutes", now).inputFiles()
        } == partitions
