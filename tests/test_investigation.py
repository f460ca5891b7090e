"""Tests for error analysis, search, sampling and sketches not covered by the reference SQL."""

import bisect
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logweir.operators import errors, messages, sketches, waves
from logweir.operators.records import server_logs, with_event_time
from logweir.plans import error_analysis, message_texts, topic
from logweir.plans.sql_parts import MESSAGES_CTE, RECORDS_CTE
from logweir.session import session_settings
from logweir.sources.tables import log_records
from tests.compare import get_physical_plan, run_sql
from tests.made_up import collect_sorted_rows, records


@pytest.mark.parametrize("lines", [0, 40])
def test_error_context_spans_multiple_slices(spark, lines):
    error_ids = (5, 300, 350, 899)
    logs = server_logs(
        records(
            spark,
            [(1, n, "ERROR" if n in error_ids else "INFO", "") for n in range(900)],
        )
    )
    distances = [
        (n, min(abs(n - error_id) for error_id in error_ids)) for n in range(900)
    ]
    result = errors.get_error_context(logs, lines).select("record_id", "distance")
    assert collect_sorted_rows(result) == [
        (n, distance) for n, distance in distances if distance <= lines
    ]


def test_adjacent_high_error_windows_merge_into_one_wave(spark):
    bursts = [(1, time, "ERROR", "") for time in (-20, 25, 100) for _ in range(5)]
    assert collect_sorted_rows(
        waves.error_waves(server_logs(records(spark, bursts)))
    ) == [(1, -45, 45, 10, 10), (1, 75, 120, 5, 5)]


def test_incident_spans_days_and_excludes_unrelated_waves(spark):
    recurring_errors = [(1, 900 * n, "ERROR", "") for n in range(300)]
    logs = records(
        spark,
        (recurring_errors + [(2, 450, "ERROR", ""), (3, 900 * 299 + 15, "ERROR", "")])
        * 5,
    )
    incidents = (
        waves.incidents(waves.error_waves(server_logs(logs)))
        .drop("wave_start")
        .distinct()
    )
    assert collect_sorted_rows(incidents) == [
        (1, -15, 301, 2),
        (2, 435, 1, 1),
        (3, -15, 301, 2),
    ]


def test_template_is_new_after_absence_of_three_days_with_logs(spark):
    days_seen = {
        "steady": [0, 1, 2, 3, 4, 6],
        "early": [2],
        "often": [0, 3],
        "returns": [0, 4],
        "after a gap": [6],
    }
    rows = [
        (1, day * 86400, "ERROR", template)
        for template, days in days_seen.items()
        for day in days
    ]
    rows += [
        (server, 3 * 86400 + time, "ERROR", "fresh")
        for server, time in [(9, 5), (8, 5), (1, 6), (1, 86400)]
    ]
    logs = server_logs(records(spark, [*rows, (1, 4 * 86400, "ERROR", None)]))
    result = errors.find_new_templates(
        logs.union(logs), logs.select("record_id", F.col("message").alias("template"))
    )
    assert collect_sorted_rows(result.drop("log_date")) == [
        ("fresh", 3 * 86400 + 5, 8, 3, 3),
        ("returns", 4 * 86400, 1, 1, 1),
    ]


def test_new_error_templates_have_no_earlier_occurrence(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    error_logs = server_logs(log_records(spark, data_dir)).filter(
        "log_level = 'ERROR' AND year(event_time) > 2000"
    )
    new_templates = collect_sorted_rows(
        error_analysis.new_error_kinds(spark, data_dir).select("template", "first_seen")
    )
    assert new_templates
    for template, first_seen in new_templates:
        matching_logs = error_logs.filter(
            F.col("message").ilike(template.replace("<*>", "%"))
        )
        assert collect_sorted_rows(matching_logs.agg(F.min("event_time"))) == [
            (first_seen,)
        ]


def test_search_matches_whole_ascii_words(spark):
    texts = [
        "Disk-FULL\ndisk",
        "disks full",
        "full é disk",
        "dis\N{KELVIN SIGN} full",
        None,
    ]
    logs = with_event_time(records(spark, [(1, 0, "INFO", text) for text in texts]))
    assert collect_sorted_rows(
        messages.search(logs, ["DISK", "full", "disk"]).select("record_id", "hits")
    ) == [(0, 3), (2, 2)]
    with pytest.raises(ValueError):
        messages.search(logs, ["a.*"])


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        message_texts.top_messages(spark, sample_dir)
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_sampling_is_unbiased_deterministic_and_keeps_non_routine_logs(
    spark, request, folder
):
    logs = with_event_time(log_records(spark, request.getfixturevalue(folder)))
    all_rows = collect_sorted_rows(logs.select(*messages.LOG_COLUMNS).distinct())
    sampled_rows = collect_sorted_rows(messages.sample_routine(logs))
    routine_rows = [row for row in all_rows if row[3] in ("DEBUG", "INFO")]
    sampled_routine_rows = [row[:-1] for row in sampled_rows if row[-1] == 10]
    assert {row[:-1] for row in sampled_rows if row[-1] == 1} == set(all_rows) - set(
        routine_rows
    )
    assert set(sampled_routine_rows) <= set(routine_rows) and len(
        {row[0] for row in sampled_rows}
    ) == len(sampled_rows)
    for column in (1, 3):
        sample_counts = Counter(row[column] for row in sampled_routine_rows)
        for value, n in Counter(row[column] for row in routine_rows).items():
            assert abs(sample_counts[value] - 0.1 * n) <= 5 + 2 * math.sqrt(n)
    assert (
        collect_sorted_rows(messages.sample_routine(logs.repartition(5)))
        == sampled_rows
    )


@pytest.mark.parametrize("scale", ["sf0.1", None])
def test_distinct_messages_are_estimated_within_five_percent(
    spark, data_root, awkward_dir, scale
):
    data_dir = str(data_root / scale) if scale else awkward_dir
    exact_counts = run_sql(
        f"""WITH {RECORDS_CTE}, periods AS (
            SELECT message, unnest(['hour', 'day', 'all']) AS grain,
                unnest([us // 3600000000 * 3600, us // 86400000000 * 86400, NULL]) AS start
            FROM logs WHERE message IS NOT NULL)
        SELECT grain, start, count(*) AS n, count(DISTINCT message) AS different FROM periods GROUP BY ALL""",
        data_dir,
    ).to_pylist()
    result = message_texts.approx_distinct_messages(spark, data_dir)
    result = result.withColumn("period_start", F.unix_seconds("period_start"))
    estimates = {(grain, start): rest for grain, start, *rest in result.collect()}
    assert len(estimates) == len(exact_counts)
    for period in exact_counts:
        count, estimate = estimates[period["grain"], period["start"]]
        assert (
            count == period["n"]
            and abs(estimate - period["different"]) <= 0.05 * period["different"]
        )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_frequent_messages_match_exact_counts_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = Counter(
        row.message
        for row in log_records(spark, data_dir).collect()
        if row.message is not None
    )
    result = collect_sorted_rows(
        message_texts.approx_frequent_messages(spark, data_dir)
    )
    total = exact_counts.total()
    assert {row[0] for row in result} >= {
        message for message, n in exact_counts.items() if n >= 0.001 * total
    }
    for message, estimate, n in result:
        assert (
            n == total
            and abs(estimate - exact_counts[message])
            <= 0.0005 * total
            <= exact_counts[message]
        )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_frequent_messages_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, adaptive
):
    total = 400_000
    injected_counts = {"": 400, "often": 5000, "seldom": 199, "flood": 130_000}
    message_col = F.col("id").cast("string")
    position = F.col("id") * 7919 % total
    offset = 0
    for message, count in injected_counts.items():
        message_col = F.when(
            position.between(offset, offset + count - 1), message
        ).otherwise(message_col)
        offset = offset + count
    with session_settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        result = collect_sorted_rows(
            sketches.find_frequent_messages(
                spark.range(0, total, 1, 300).select(message_col.alias("message"))
            )
        )
    assert [(message, n) for message, _, n in result] == [
        ("", total),
        ("flood", total),
        ("often", total),
    ]
    assert all(
        0 <= estimate - injected_counts[message] <= 0.00025 * total
        for message, estimate, _ in result
    )


@pytest.mark.parametrize("scale", ["sf0.1", None])
def test_lag_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_root, awkward_dir, scale
):
    data_dir = str(data_root / scale) if scale else awkward_dir
    sql = f"""WITH {MESSAGES_CTE}
    SELECT epoch(date_trunc('hour', broker_time)), list_sort(list(epoch_us(broker_time) - us)) FROM logs GROUP BY ALL"""
    lags = dict(zip(*run_sql(sql, data_dir).to_pydict().values()))
    rows = (
        topic.approx_lag_quantiles(spark, data_dir)
        .withColumn("hour_start", F.unix_seconds("hour_start"))
        .collect()
    )
    assert sorted(row[:2] for row in rows) == sorted(
        (hour, pct) for hour in lags for pct in (50, 95, 99)
    )
    for hour, pct, n, lag in rows:
        min_rank = bisect.bisect_left(lags[hour], lag) + 1
        max_rank = bisect.bisect_right(lags[hour], lag)
        tolerance = 0.002 * n + 1
        assert (
            n == len(lags[hour])
            and min_rank <= max_rank
            and min_rank - tolerance <= n * pct / 100 <= max_rank + tolerance
        )


def test_template_summary_uses_hash_aggregation_and_first_record_as_example(spark):
    logs = with_event_time(
        records(spark, [(1, 9, "INFO", "job 7 done"), (2, 3, "INFO", "job 1 done")])
    )
    result = messages.summarize_message_templates(logs.union(logs))
    assert collect_sorted_rows(result) == [
        ("INFO", "job # done", 4, 2, 3, 9, "job 7 done")
    ]
    assert "SortAggregate" not in get_physical_plan(result)
