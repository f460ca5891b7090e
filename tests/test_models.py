"""Test models against brute-force references, injected patterns and held-out data. Injected messages are synthetic."""

import itertools
import logging
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir.functions.levels import LEVELS
from logweir.models import forecast, level_inference
from logweir.models.change_points import segment_by_error_share
from logweir.models.hidden_waves import WaveModel, wave_probabilities
from logweir.models.regimes import estimate_level_mixes
from logweir.models.templates import learn_templates
from logweir.models.unusual_windows import rank_anomalous_windows
from logweir.models.wave_classifier import score_windows, held_out_auc
from logweir.operators.changelog import build_served_timeline
from logweir.operators.records import server_logs
from logweir.plans import learning
from logweir.plans.sql_parts import (
    IS_KNOWN_LEVEL_EXPR,
    LEVEL_COUNT_EXPRS,
    RECORDS_CTE,
    explode_windows_sql,
)
from logweir.session import session_settings
from logweir.sources import tables
from tests.compare import run_sql
from tests.made_up import (
    MIDNIGHT,
    at,
    make_df,
    message,
    collect_sorted_rows,
    records,
    serving,
)

SECONDS_PER_DAY = 86400


def forward_backward(levels, model):
    emissions = np.array(
        [[model.calm_mix[level], model.wave_mix[level]] for level in levels]
    )
    transitions = np.array(
        [[1 - model.begins, model.begins], [model.ends, 1 - model.ends]]
    )
    forward = np.ones_like(emissions)
    backward = np.ones_like(emissions)
    for t, emission in enumerate(emissions):
        forward[t] = (
            forward[t - 1] @ transitions
            if t
            else np.array([1 - model.at_first, model.at_first])
        ) * emission
        forward[t] /= forward[t].sum()
    for t in reversed(range(len(levels) - 1)):
        backward[t] = transitions @ (emissions[t + 1] * backward[t + 1])
        backward[t] /= backward[t].sum()
    return (forward * backward)[:, 1] / (forward * backward).sum(axis=1)


@pytest.mark.parametrize(
    "folder, model, batch_rows",
    [
        ("sample_dir", WaveModel(), "10000"),
        ("awkward_dir", WaveModel(at_first=0.4, begins=1e-4, ends=1e-3), "7"),
    ],
)
def test_wave_probabilities_match_reference_forward_backward(
    spark, request, folder, model, batch_rows
):
    data_dir, expected = request.getfixturevalue(folder), {}
    sql = f"WITH {RECORDS_CTE} SELECT DISTINCT * FROM server_logs WHERE {IS_KNOWN_LEVEL_EXPR} ORDER BY server_id, us, record_id"
    for server, rows in itertools.groupby(
        run_sql(sql, data_dir).to_pylist(), lambda row: row["server_id"]
    ):
        ids, levels = zip(*((row["record_id"], row["log_level"]) for row in rows))
        expected |= {
            (record_id, server): p
            for record_id, p in zip(ids, forward_backward(levels, model))
        }
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        result = collect_sorted_rows(
            wave_probabilities(server_logs(tables.log_records(spark, data_dir)), model)
        )
    assert [row[:2] for row in result] == sorted(expected)
    np.testing.assert_allclose(
        [row[2] for row in result], [expected[row[:2]] for row in result], rtol=1e-9
    )


def test_wave_probabilities_do_not_underflow_on_a_long_sequence(spark):
    levels = [LEVELS[3 if n // 5000 % 2 else n % 3] for n in range(60_000)]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        result = collect_sorted_rows(
            wave_probabilities(
                server_logs(records(spark, [(1, 0, level, "") for level in levels]))
            )
        )
    np.testing.assert_allclose(
        [row[2] for row in result], forward_backward(levels, WaveModel()), rtol=1e-9
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_level_mixes_match_reference_expectation_maximisation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"""WITH {RECORDS_CTE}
    SELECT {LEVEL_COUNT_EXPRS} FROM server_logs WHERE {IS_KNOWN_LEVEL_EXPR} GROUP BY server_id, us // 30000000"""
    counts = run_sql(sql, data_dir).to_pandas().to_numpy()
    weights = np.array([0.5, 0.5])
    level_probs = np.array([[0.1, 0.6, 0.2, 0.1], [0.05, 0.1, 0.2, 0.65]])
    for _ in range(10):
        log_joint = np.log(weights) + counts @ np.log(level_probs).T
        posteriors = np.exp(
            log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True)
        )
        weights = posteriors.mean(axis=0)
        level_probs = (
            posteriors.T @ counts / (posteriors.T @ counts).sum(axis=1, keepdims=True)
        )
    fitted = collect_sorted_rows(learning.level_mix_estimation(spark, data_dir))
    assert [row[0] for row in fitted] == ["calm", "wave"]
    np.testing.assert_allclose(
        [row[1:] for row in fitted], np.column_stack([weights, level_probs]), rtol=1e-9
    )


def test_level_mixes_handle_missing_levels_and_empty_regime(spark):
    fitted = collect_sorted_rows(
        estimate_level_mixes(
            server_logs(records(spark, [(1, 0, "INFO", "")] * 1000)), iterations=3
        )
    )
    assert fitted == [("calm", 1, 0, 1, 0, 0), ("wave", 0, None, None, None, None)]


def test_wave_classifier_ranks_held_out_windows_without_label_leakage(
    spark, sample_dir
):
    logs = server_logs(tables.log_records(spark, sample_dir))
    labels = tables.wave_labels(spark, sample_dir)
    scored = collect_sorted_rows(score_windows(logs, labels))
    positive_scores, negative_scores = (
        [row[4] for row in scored if row[5] and row[3] is label]
        for label in (True, False)
    )
    assert np.greater.outer(positive_scores, negative_scores).mean() > 0.9
    assert (
        all(0 <= row[4] <= 1 for row in scored)
        and sum(row[2] for row in scored) == 2 * logs.count()
    )

    latest_labels = {
        (server, start): label
        for _, server, start, label in collect_sorted_rows(labels)
        if label is not None
    }
    assert [row[3] for row in scored] == [latest_labels.get(row[:2]) for row in scored]
    flipped_labels = labels.withColumn(
        "is_wave", F.expr("is_wave != (unix_seconds(window_start) div 3600 % 4 = 0)")
    )
    assert [
        row[4] for row in collect_sorted_rows(score_windows(logs, flipped_labels))
    ] == pytest.approx([row[4] for row in scored])


def test_wave_classifier_learns_from_operator_labels(spark):
    # Labels depend on volume rather than errors. Each correct label overrides a wrong one and is followed by a null.
    windows = [(600 * n, n % 3 == 0) for n in range(72)]
    rows = [
        (1, start, None, None)
        for start, is_wave in windows
        for _ in range(20 if is_wave else 2)
    ]
    label_rows = [
        (at(start), label)
        for start, is_wave in windows
        for label in (not is_wave, is_wave, None)
    ]
    labels = make_df(
        spark,
        "wave_labels",
        [(n, 1, *label) for n, label in enumerate([*label_rows, (at(-90), True)])],
    )
    scored = score_windows(server_logs(records(spark, rows)), labels)
    held_out = scored.where("held_out").select(
        "window_start", "is_wave", F.col("wave_score") > 0.5
    )
    assert collect_sorted_rows(held_out) == [
        (start, is_wave, is_wave)
        for start, is_wave in windows
        if start // 3600 % 4 == 0
    ]
    assert held_out_auc(scored) == 1 and scored.count() == 2 * len(windows)


def test_inferred_levels_are_accurate_on_held_out_records(spark, sample_dir):
    logs = tables.log_records(spark, sample_dir)
    predictions = level_inference.infer_levels(logs)
    expected = logs.where(
        f"message IS NOT NULL AND (record_id % 5 = 0 OR NOT {IS_KNOWN_LEVEL_EXPR})"
    ).distinct()
    assert collect_sorted_rows(
        predictions.drop("predicted_level")
    ) == collect_sorted_rows(
        expected.selectExpr("record_id", "log_level", IS_KNOWN_LEVEL_EXPR)
    )
    assert level_inference.evaluate_level_accuracy(predictions).first().accuracy > 0.9


def test_level_model_excludes_held_out_records_from_training(spark):
    rows = [
        (1, 0, "DEBUG" if n % 5 == 0 else "ERROR", "disk gone") for n in range(6)
    ] + [(1, 0, None, "disk gone")]
    rows += [
        (1, 0, "DEBUG" if n % 5 == 0 else "WARN", "disk gone" if n % 5 == 0 else "slow")
        for n in range(7, 100)
    ]
    predictions = level_inference.infer_levels(records(spark, rows))
    assert collect_sorted_rows(
        predictions.select("held_out", "predicted_level").distinct()
    ) == [(False, "ERROR"), (True, "ERROR")]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_outperforms_mean_baseline(spark, data_root, scale):
    forecasts = forecast.backtest(
        tables.get_log_topic(spark, str(data_root / scale)).replay()
    )
    metrics = forecast.forecast_error(forecasts).first()
    assert (
        metrics.hours == 12 * 24 and metrics.forecast_error < metrics.plain_mean_error
    )


def test_forecast_captures_daily_peak_but_not_spikes_or_held_out_day(spark):
    rows = [
        message(day * SECONDS_PER_DAY + 3 * 3600, "INFO")
        for day in range(6)
        for _ in range(100)
    ]
    rows += [message(9 * 3600, "INFO")] * 600 + [
        message(6 * SECONDS_PER_DAY, "INFO")
    ] * 50
    by_hour = {
        row[1] // 3600 % 24: row[2:4]
        for row in collect_sorted_rows(
            forecast.backtest(make_df(spark, "topic_messages", rows))
        )
    }
    assert (
        by_hour[3] == (0, pytest.approx(100))
        and by_hour[9][1] < 5
        and by_hour[0] == (50, 0)
        and len(by_hour) == 24
    )


@pytest.mark.parametrize("traffic, jitter", [(60, 0), (10**6, 0.01)])
def test_segmentation_locates_change_points_and_labels_short_waves_as_blips(
    spark, traffic, jitter
):
    rng, windows = np.random.default_rng(5), []
    for n in range(5000):
        error_rate = 0.8 if n % 97 in (50, 51, 52) else 0.3 if 2046 <= n < 4530 else 0.1
        errors = int(rng.binomial(traffic, rng.normal(error_rate, jitter)))
        windows.append(
            (30 * n + SECONDS_PER_DAY * (n >= 3000), 0, traffic - errors, 0, errors)
        )
    segments = collect_sorted_rows(
        segment_by_error_share(build_served_timeline(serving(spark, windows)))
    )
    changes = [row for row in segments if row[-1] not in ("blip", "steady")]
    assert [row[-1] for row in changes] == ["regression", "recovery"]
    assert [row[0] for row in changes] == pytest.approx(
        [30 * 2046, 30 * 4530 + SECONDS_PER_DAY], abs=60
    )
    assert [row[2] for row in segments if row[-1] == "blip"] == [3] * 52
    totals = [sum(row[column] for row in segments) for column in (2, 3, 4)]
    assert totals == [5000, 5000 * traffic, sum(window[4] for window in windows)]


def test_segmentation_maximises_likelihood(spark):
    counts = [
        (9, 1),
        (40, 4),
        (3, 0),
        (20, 12),
        (1, 1),
        (30, 21),
        (25, 9),
        (25, 8),
        (50, 0),
        (2, 2),
        (45, 3),
    ]

    def log_likelihood(segments):
        outcome_counts = [
            (count, n)
            for n, errors in segments
            for count in (errors, n - errors)
            if count
        ]
        return sum(count * math.log(count / n) for count, n in outcome_counts)

    revisions = [
        (30 * i, None, n - errors, -1, errors) for i, (n, errors) in enumerate(counts)
    ]
    timeline = build_served_timeline(
        serving(
            spark, [(0, 0, 0, 0, 99), (15, 0, 0, 0, 99), (900, 0, 0, 0, 0), *revisions]
        )
    )
    result = [row[3:5] for row in collect_sorted_rows(segment_by_error_share(timeline))]
    candidate_splits = itertools.combinations(range(1, len(counts)), len(result) - 1)
    max_log_likelihood = max(
        log_likelihood(np.add.reduceat(counts, [0, *boundaries]))
        for boundaries in candidate_splits
    )
    assert len(result) > 2 and log_likelihood(result) == pytest.approx(
        max_log_likelihood
    )


def test_short_templates_keep_a_literal_token(spark):
    texts = [
        f"{verb} {noun}"
        for verb in ("open", "shut", "lock", "free")
        for noun in ("disk", "port", "file", "db")
    ]
    templates = learn_templates(
        records(spark, [(1, 0, "INFO", text) for text in texts])
    )
    assert [row[2] for row in collect_sorted_rows(templates)] == [
        text.split()[0] + " <*>" for text in texts
    ]


def test_names_and_hosts_are_learned_as_variables(spark):
    rng = random.Random(2)
    names = ["".join(letters) for letters in itertools.product("bkmt", "aeiou", "lnr")]
    template_by_format = {
        "user {} logged in from {}": "user <*> logged in from <*>",
        "user {} logged out": "user <*> logged out",
        "Cache of {} is cold, warming {}": "cache of <*> is cold, warming <*>",
        "probe passed": "probe passed",
        " PROBE \t passed\r\n": "probe passed",
        "fault in {}\n\tat {} line\n\tat {} line": "fault in <*>\nat <*> line",
        "fault in {}\n\tat {} line": "fault in <*>\nat <*> line",
    }
    cases = [(None, None), ("  ", ""), ("never seen before", "never seen before")]
    for fmt in rng.choices(list(template_by_format), k=2000):
        cases.append(
            (
                fmt.format(*rng.choices(names, [60] + [1] * 59, k=3)),
                template_by_format[fmt],
            )
        )
    logs = records(spark, [(1, 0, "INFO", text) for text, _ in cases])
    result = collect_sorted_rows(
        learn_templates(logs.union(logs.where("record_id > 1900")))
    )
    assert [template for _, _, template in result] == [
        template for _, template in cases
    ]
    assert (
        len({row[1] for row in result})
        == len({row[1:] for row in result})
        == len({row[2] for row in result})
    )


def test_window_anomaly_scores_match_brute_force(spark, awkward_dir):
    sql = f"""WITH {RECORDS_CTE}
    SELECT server_id, epoch(window_start) - {MIDNIGHT}, list(CASE WHEN {IS_KNOWN_LEVEL_EXPR} THEN log_level END),
        list(coalesce(message, ''))
    FROM {explode_windows_sql("server_logs")} GROUP BY ALL ORDER BY ALL"""
    windows = list(zip(*run_sql(sql, awkward_dir).to_pydict().values()))

    def extract_templates(text):
        return set(
            re.split("[\r\n]+", re.sub("[A-Za-z0-9]*[0-9][A-Za-z0-9]*", "#", text))
        )

    def compute_deviances(column):
        baseline, window_counts = Counter(), []
        for values in (window[column] for window in windows):
            counts = Counter(
                values
                if column == 2
                else itertools.chain(*map(extract_templates, values))
            )
            baseline.update(
                {
                    category: n * min(30 / len(values), 1)
                    for category, n in counts.items()
                }
            )
            window_counts.append((counts, len(values)))
        total_weight = sum(min(size, 30) for _, size in window_counts)
        for counts, size in window_counts:
            cells = [
                (counts[category], size * mass / total_weight)
                for category, mass in baseline.items()
            ]
            yield [
                (n > mean, (n * math.log(n / mean) if n else 0) - n + mean)
                for n, mean in cells
            ]

    scored = collect_sorted_rows(learning.unusual_window_scores(spark, awkward_dir))
    assert [row[:3] for row in scored] == [
        (*window[:2], len(window[2])) for window in windows
    ]
    assert [row[3] for row in scored] == pytest.approx(
        [sum(d for _, d in cells) for cells in compute_deviances(2)], abs=1e-5
    )
    assert [row[4] for row in scored] == pytest.approx(
        [max(cells)[1] for cells in compute_deviances(3)], abs=1e-5
    )


def test_burst_of_distinct_templates_is_scored_per_window(spark):
    burst_rows = [
        (1, 1, "INFO", "".join(letters))
        for letters in itertools.product("abcdefgh", repeat=4)
    ]
    burst_rows += [(1, 1, "INFO", "loudest")] * 50
    baseline_rows = [(2, 30 * n, "INFO", "fine") for n in range(500)]
    ranked = rank_anomalous_windows(
        server_logs(records(spark, burst_rows + baseline_rows))
    ).where("server_id = 1")
    assert collect_sorted_rows(ranked.select("place", "records", "odd_template")) == [
        (n, len(burst_rows), "loudest") for n in (1, 2)
    ]


def test_error_waves_volume_spikes_and_new_messages_outrank_normal_windows(spark):
    rng = random.Random(4)
    message_by_level = {
        "INFO": "served 12",
        "DEBUG": "tick 3",
        "WARN": "slow 5",
        "ERROR": "failed 9",
    }
    rows = [
        (n % 9, n, level, message_by_level[level])
        for n, level in enumerate(
            rng.choices(list(message_by_level), [6, 1, 2, 1], k=6000)
        )
    ]
    rows += [(10, 1, "ERROR", "failed 1")] * 8 + [(11, 1, "INFO", "served 1")] * 5000
    rows += [(12, 1, "INFO", "rebooted")] * 3
    rows += [
        (13, 1, level, message_by_level[level])
        for level in ["INFO"] * 6 + ["DEBUG", "WARN", "WARN", "ERROR"]
    ] * 20
    ranked = (
        rank_anomalous_windows(server_logs(records(spark, rows)))
        .orderBy("place")
        .collect()
    )
    ranks_by_server = defaultdict(list)
    for row in ranked:
        ranks_by_server[row.server_id].append(row.place)
    top_anomalies = {(row.server_id, row.odd_template) for row in ranked[:6]}
    assert top_anomalies == {(10, "failed #"), (11, "served #"), (12, "rebooted")}
    assert min(ranks_by_server[13]) > len(ranked) / 2
    assert [row.place for row in ranked] == list(range(1, len(ranked) + 1))
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )


def test_new_continuation_line_is_anomalous_but_deep_stack_trace_is_not(spark):
    rows = [(1, 30 * n, "ERROR", f"failed {n}\n at run:{n}") for n in range(200)]
    rows += [(2, 1, "ERROR", "failed 1\n disk on fire")] * 8 + [
        (3, 1, "ERROR", "failed 1" + "\n at run:7" * 40)
    ] * 8
    scored = rank_anomalous_windows(server_logs(records(spark, rows))).where(
        "server_id > 1"
    )
    unseen_line, deep_stack = collect_sorted_rows(
        scored.select(
            "server_id", "records", "message_score", "odd_template"
        ).distinct()
    )
    assert (
        unseen_line[1] == deep_stack[1] == 8
        and unseen_line[3] == " disk on fire"
        and unseen_line[2] > 10
        and deep_stack[2] < 0.1
    )


def test_volume_spike_caps_can_be_disabled(spark):
    logs = server_logs(
        records(
            spark, [(1, 1, "ERROR", "storm")] * 900 + [(2, 60, "INFO", "calm")] * 20
        )
    )
    assert [
        rank_anomalous_windows(logs, cap).where("place = 1").first().server_id
        for cap in (30, None)
    ] == [1, 2]
    messages = make_df(
        spark,
        "topic_messages",
        [message(0, "INFO")] * 600 + [message(6 * SECONDS_PER_DAY, "INFO")],
    )
    assert collect_sorted_rows(forecast.backtest(messages, storm_factor=None))[0][
        3:
    ] == (pytest.approx(100), 100)


@pytest.mark.parametrize("block_windows", [100, 1024])
def test_segmentation_locates_change_too_small_to_detect_in_one_block(
    spark, block_windows
):
    errors = (
        np.random.default_rng(1)
        .binomial(12, [0.02] * 10_000 + [0.03] * 10_000)
        .tolist()
    )
    timeline = build_served_timeline(
        serving(
            spark, [(30 * n, 0, 12 - count, 0, count) for n, count in enumerate(errors)]
        )
    )
    segments = collect_sorted_rows(
        segment_by_error_share(timeline, block_windows=block_windows)
    )
    assert [row[-1] for row in segments] == ["steady", "regression"]
    assert segments[1][0] / 30 == pytest.approx(10_000, abs=200)


def test_models_log_metrics_on_held_out_data(spark, caplog):
    caplog.set_level(logging.INFO, "logweir")
    rows = [
        (
            1,
            3600 * (n // 2) + 60 * (n % 2),
            *[("INFO", "fine"), ("ERROR", "lost")][n % 2],
        )
        for n in range(20)
    ]
    labels = [
        (n, 1, at(time), level == "ERROR") for n, (_, time, level, _) in enumerate(rows)
    ]
    level_inference.infer_levels(records(spark, rows))
    score_windows(
        server_logs(records(spark, rows)), make_df(spark, "wave_labels", labels)
    )
    forecast.backtest(
        make_df(
            spark,
            "topic_messages",
            [message(0, "INFO"), message(SECONDS_PER_DAY, "INFO")],
        )
    )
    assert [
        record.message for record in caplog.records if record.name.startswith("logweir")
    ] == [
        "level model on the held-out records: {'records': 4, 'accuracy': 1.0}",
        "wave classifier on the held-out windows: area under ROC 1.0",
        "volume forecast on the held-out date: {'hours': 24, 'forecast_error': 0.0, 'plain_mean_error': 0.0}",
    ]
