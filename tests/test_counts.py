from collections import Counter

import pytest

from logweir.operators import counts
from logweir.operators.records import to_timestamped_logs
from logweir.plans import level_counts
from tests.compare import get_physical_plan
from tests.made_up import MIDNIGHT, collect_sorted_rows, records


def test_window_end_is_exclusive_and_unknown_levels_yield_zero_counts(spark):
    lines = [
        (1, 1, "INFO", ""),
        (1, 14.5, "ERROR", ""),
        (1, 15, "WARN", ""),
        (1, 90, "info", ""),
        (1, 91, None, ""),
    ]
    assert collect_sorted_rows(
        counts.windowed_level_counts(to_timestamped_logs(records(spark, lines)))
    ) == [
        (-15, 15, 0, 1, 0, 1),
        (0, 30, 0, 1, 1, 1),
        (15, 45, 0, 0, 1, 0),
        (75, 105, 0, 0, 0, 0),
        (90, 120, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("length, slide", [(60, 60), (30, 20), (50, 15), (3600, 300)])
def test_custom_windows_and_levels_match_brute_force(spark, length, slide):
    lines = [
        (1, n * n % 977, ("AUDIT", "ERROR", "INFO")[n % 3], "") for n in range(300)
    ]
    window_counts = Counter(
        (start, level)
        for _, time, level, _ in lines
        for start in range(time - length + 1, time + 1)
        if (MIDNIGHT + start) % slide == 0
    )
    expected = sorted(
        {
            (
                start,
                start + length,
                window_counts[start, "ERROR"],
                window_counts[start, "AUDIT"],
            )
            for start, _ in window_counts
        }
    )
    result = counts.windowed_level_counts(
        to_timestamped_logs(records(spark, lines)), length, slide, ["ERROR", "AUDIT"]
    )
    assert result.columns == [
        "window_start",
        "window_end",
        "error_count",
        "audit_count",
    ]
    assert collect_sorted_rows(result) == expected


def test_local_day_has_25_hours_when_dst_ends(spark):
    hourly_records = records(
        spark, [(1, 3600 * hour, "INFO", "") for hour in range(-26, 47)]
    )
    daily_counts = counts.local_day_counts(
        to_timestamped_logs(hourly_records), "Europe/Paris"
    ).select("local_date", "info_count")
    assert [(str(day), n) for day, n in collect_sorted_rows(daily_counts)] == [
        ("2024-10-26", 24),
        ("2024-10-27", 25),
        ("2024-10-28", 24),
    ]


def test_window_counts_use_one_shuffle_and_read_two_columns(spark, sample_dir):
    plan = get_physical_plan(level_counts.windowed_level_counts(spark, sample_dir))
    assert plan.count(") Exchange") == 1
    assert "ReadSchema: struct<epoch_seconds:double,log_level:string>" in plan
    assert "GreaterThanOrEqual(epoch_seconds,0.0)" in plan
