"""Checkpoint intermediate results between the steps of a long job."""

from pyspark.sql import DataFrame

from logweir.session import session_settings
from logweir.sources.storage import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(df: DataFrame, step_name: str) -> DataFrame:
    """Write a step's result under `spark.checkpoint.dir`, free the step's shuffle files, and read the result.

    Later steps start from the files, so they survive lost executors, and a job needs the disk of its largest
    step rather than that of all its steps.
    """
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, step_name)
