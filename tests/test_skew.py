"""Tests that skew-handling operators match plain Python reference results and distribute skewed data."""

import itertools
import random
import statistics

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logweir.catalog import discover_queries
from logweir.operators.components import find_components_by_block
from logweir.operators.lookup import BROADCAST_BYTES, lookup
from logweir.operators.ranking import exact_median
from logweir.operators.series import Series, greatest, latest, total
from logweir.session import session_settings
from tests.compare import get_physical_plan
from tests.made_up import collect_sorted_rows


def numbers(spark, rows, *column_names):
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=list(column_names)))


@pytest.fixture(scope="module")
def sequences():
    rng = random.Random(3)
    keys = [0] * 2000 + [rng.randint(-40, 40) for _ in range(1000)]
    values = itertools.chain.from_iterable(
        [rng.choice([None, 1, 5, -2])] * rng.choice([1, 1, 2, 300]) for _ in keys
    )
    return sorted(
        (key, step, value) for step, (key, value) in enumerate(zip(keys, values))
    )


@pytest.mark.parametrize("tasks", ["1", "8", "64"])
def test_running_aggregates_and_runs_are_independent_of_partition_count(
    spark, sequences, tasks
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        series = Series.balanced(
            numbers(spark, sequences, "key", "step", "value"), ["key"], ["step"]
        )
    value_col = F.col("value")
    expected_aggregates = []
    expected_runs = []
    for _, rows in itertools.groupby(sequences, lambda row: row[0]):
        seen = []
        for row in rows:
            expected_aggregates.append(
                (*row, sum(seen), max(seen, default=None), seen[-1] if seen else None)
            )
            seen += [] if row[2] is None else [row[2]]
    for (key, run_value), rows in itertools.groupby(
        sequences, lambda row: (row[0], row[2])
    ):
        steps = [row[1] for row in rows]
        expected_runs.append((key, steps[0], run_value, len(steps)))

    aggregates_df = series.preceding(
        sum=total(value_col), max=greatest(value_col), last=latest(value_col)
    ).rows
    assert (
        collect_sorted_rows(
            aggregates_df.select("key", "step", "value", "sum", "max", "last")
        )
        == expected_aggregates
    )
    runs_df = series.with_columns(size=F.lit(1)).fold_runs(
        lambda window: F.lag(value_col).over(window).eqNullSafe(value_col),
        step=F.min("step"),
        value=F.max(value_col),
        size=F.sum("size"),
    )
    assert collect_sorted_rows(runs_df) == expected_runs


def test_hot_key_with_single_timestamp_is_split_across_slices(spark):
    skewed_key = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 500)
    df = spark.range(90_000).withColumns({"key": skewed_key, "time": skewed_key})
    series = Series.balanced(df, ["key"], ["time", "id"])
    assert (
        series.rows.groupBy(*series.group).count().agg(F.max("count")).first()[0]
        < 90_000 / 16
    )


def test_unskewed_input_uses_plain_window_plan(spark):
    df = spark.range(20_000).select("id", (F.col("id") % 5000).alias("key"))
    plan = get_physical_plan(
        Series.balanced(df, ["key"], ["id"], distinct=True)
        .preceding(n=total(F.lit(1)))
        .rows
    )
    assert plan.count(") Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize("copies, shuffles", [(2, 1), (3000, 2)])
def test_deduplication_adds_shuffle_only_for_heavily_duplicated_rows(
    spark, sequences, copies, shuffles
):
    df = numbers(spark, sequences + sequences[500:501] * copies, "key", "step", "value")
    series = Series.balanced(df, ["key"], ["step"], distinct=True)
    assert collect_sorted_rows(series.rows.select("key", "step", "value")) == sequences
    assert (
        get_physical_plan(
            series.rows.select(F.row_number().over(series.within_slice))
        ).count(") Exchange")
        == shuffles
    )


def test_exact_median_with_skewed_values(spark, sequences):
    rows = [
        (key, step, step % 7 if value is None else value * 10**15)
        for key, step, value in sequences
    ]
    values_by_key = {
        key: [row[2] for row in group]
        for key, group in itertools.groupby(rows, lambda row: row[0])
    }
    expected = [
        (key, len(v), min(v), statistics.median_low(v), max(v))
        for key, v in values_by_key.items()
    ]
    assert (
        collect_sorted_rows(
            exact_median(
                numbers(spark, rows, "key", "step", "value"), "key", "value", "step"
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "limit, join", [(BROADCAST_BYTES, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_distributes_hot_key_with_either_join_strategy(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr("logweir.operators.lookup.BROADCAST_BYTES", limit)
    df = spark.range(0, 9000, 1, 8).select(
        "id", F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id")).alias("key")
    )
    lookup_df = spark.range(600).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = lookup(df, lookup_df, ["key"], ["id"])
        assert join in get_physical_plan(joined_df)
        assert collect_sorted_rows(joined_df) == sorted(
            (key, row_id, -key if key < 600 else None) for row_id, key in df.collect()
        )
        partition_counts_df = (
            joined_df.withColumn("task", F.spark_partition_id())
            .groupBy("task")
            .agg(F.count("value"))
        )
        assert max(count for _, count in partition_counts_df.collect()) < 3000


@pytest.mark.parametrize(
    "name",
    [
        "archive_with_quarantine",
        "clock_corrected_counts",
        "incident_groups",
        "learn_message_templates",
        "unusual_window_scores",
        "wave_message_templates",
    ],
)
def test_query_results_are_unchanged_without_broadcast_lookups(
    spark, awkward_dir, monkeypatch, name
):
    query = discover_queries()[name]
    expected = collect_sorted_rows(query(spark, awkward_dir))
    monkeypatch.setattr("logweir.operators.lookup.BROADCAST_BYTES", -1)
    assert collect_sorted_rows(query(spark, awkward_dir)) == expected


def test_connected_components_of_random_graph(spark):
    rng = random.Random(8)
    edges = [
        (node, node - rng.choice([0, 1, 5, 20, 60]))
        for node in rng.choices(range(-500, 9000), k=9000)
    ]
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for node, neighbor in unconverged_edges:
            labels[node] = labels[neighbor] = min(labels[node], labels[neighbor])
    assert collect_sorted_rows(
        find_components_by_block(numbers(spark, edges, "node", "other"), block=16)
    ) == sorted(labels.items())


def test_connected_components_interleaved_across_blocks(spark):
    # Three chains with a stride of 3. Two connect at their highest nodes, and the third is split by a missing edge.
    nodes = range(-300, 3000)
    edges = [(node, node - 3) for node in nodes[3:] if node != 302] + [
        (2997, 2998),
        (5000, 5000),
    ]
    expected = [
        (node, -300 if node % 3 < 2 else -298 if node < 302 else 302) for node in nodes
    ] + [(5000, 5000)]
    assert (
        collect_sorted_rows(
            find_components_by_block(numbers(spark, edges, "node", "other"), block=10)
        )
        == expected
    )
