import pytest

from logweir.operators import panels, trends
from logweir.operators.changelog import build_served_timeline
from tests.made_up import at, collect_sorted_rows, serving


@pytest.fixture(scope="module")
def changelog(spark):
    """Return a changelog of 60 windows at one-minute intervals, followed by a late revision of the first."""
    return serving(
        spark, [(60 * n, 0, n, 0, 1) for n in range(60)] + [(0, 0, None, 3, 1)]
    )


def test_timeline_limit_keeps_oldest_rows_unless_newest_is_set(changelog):
    assert [row[0] for row in collect_sorted_rows(panels.timeline(changelog))] == list(
        range(35, 51)
    )
    assert collect_sorted_rows(panels.timeline(changelog, now=at(7200))) == []
    assert [
        row[0]
        for row in collect_sorted_rows(
            panels.timeline(changelog, limit=4, span="1 minute", newest=True)
        )
    ] == [59, 60]


def test_recent_timeline_applies_time_filter_before_limit(changelog):
    assert collect_sorted_rows(
        panels.recent_timeline(changelog, limit=2, now=at(60))
    ) == [
        (0, 30, 61, 0, None, 3, 1),
        (60, 90, 2, 0, 1, 0, 1),
    ]


def test_distribution_uses_last_non_null_count_per_level(changelog):
    oldest = panels.distribution(changelog)
    assert collect_sorted_rows(oldest) == [
        ("Debug", 0, 0),
        ("Error", 1, 2),
        ("Info", 49, 98),
        ("Warning", 0, 0),
    ]
    newest = panels.distribution(changelog, newest=True).select(
        "level_name", "log_count"
    )
    assert collect_sorted_rows(newest) == [
        ("Debug", 0),
        ("Error", 1),
        ("Info", 59),
        ("Warning", 3),
    ]


def test_distribution_percentages_are_null_when_total_is_zero(spark):
    result = panels.distribution(serving(spark, [(0, 0, None, 2, -2)]))
    assert collect_sorted_rows(result) == [
        ("Debug", 0, None),
        ("Error", -2, None),
        ("Info", None, None),
        ("Warning", 2, None),
    ]


@pytest.mark.parametrize("weight", [0.1, 0.6, 0.99])
def test_smoothing_matches_ewma_recurrence_over_long_runs_of_zeros(spark, weight):
    errors = [10**12] + [0] * 5000 + [n % 13 for n in range(4000)]
    expected = [errors[0]]
    for count in errors[1:]:
        expected.append(weight * count + (1 - weight) * expected[-1])
    windows = build_served_timeline(
        serving(spark, [(45 * n, 0, 0, 0, count) for n, count in enumerate(errors)])
    )
    assert [
        row[2] for row in collect_sorted_rows(trends.smoothed_errors(windows, weight))
    ] == pytest.approx(expected, 1e-9, 1e-300)


def test_multi_day_threshold_breach_produces_one_row(spark):
    starts = range(-15, 2 * 86400 + 15, 15)
    windows = build_served_timeline(
        serving(spark, [(start, 0, 79, 0, 80 + (start == 0)) for start in starts])
    )
    assert collect_sorted_rows(trends.threshold_breaches(windows)) == [
        ("ERROR", -15, 2 * 86400 + 30, len(starts), 81)
    ]
