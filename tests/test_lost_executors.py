"""Jobs must produce the same results after losing an executor's shuffle files and cached blocks."""

import pytest

from logweir.models.hidden_waves import wave_probabilities
from logweir.operators.changelog import get_latest_revisions
from logweir.operators.messages import collapse_repeats
from logweir.operators.records import server_logs
from logweir.sources.serving import FolderServingTable
from logweir.sources.tables import log_records
from logweir.streaming.live import LiveJob
from tests.made_up import append_messages, message, collect_sorted_rows


def simulate_executor_loss(spark):
    """Unregister the local executor's shuffle outputs and remove its cached RDD blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs().keys():
        spark_env.blockManager().removeRdd(rdd_id)


def with_row_counter(df, accumulator):
    """Pass rows through unchanged, adding their count to `accumulator` each time they are computed."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


@pytest.mark.parametrize("deduplicate, counted", [(False, 4), (True, 2)])
def test_batch_recomputed_after_state_commit_is_counted_once(
    spark, topic, progress, deduplicate, counted
):
    class ExecutorLossServingTable(FolderServingTable):
        def append(self, counts, load=None):
            simulate_executor_loss(spark)
            super().append(counts, load)

    append_messages(topic, [message(1, "INFO"), message(1, "INFO")])
    append_messages(topic, [message(1, "INFO"), message(2, "INFO")])
    serving_table = ExecutorLossServingTable(spark, f"{progress}-serving")
    rows_read = spark.sparkContext.accumulator(0)
    job = LiveJob(every=None, deduplicate=deduplicate)
    job.append_to(
        with_row_counter(topic.subscribe(), rows_read), serving_table, progress
    ).awaitTermination()
    assert rows_read.value > 4
    assert collect_sorted_rows(
        get_latest_revisions(serving_table.read()).select("info_count")
    ) == [(counted,), (counted,)]


@pytest.mark.parametrize("operator", [collapse_repeats, wave_probabilities])
def test_slice_boundaries_are_deterministic_on_recomputation(
    spark, sample_dir, operator
):
    rows_read = spark.sparkContext.accumulator(0)
    result = operator(
        with_row_counter(server_logs(log_records(spark, sample_dir)), rows_read)
    )
    expected = collect_sorted_rows(result)
    rows_read_before_loss = rows_read.value
    simulate_executor_loss(spark)
    assert collect_sorted_rows(result) == expected
    assert rows_read.value > rows_read_before_loss
