"""Apply an erasure request to archived records and the serving counts derived from them."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from logweir.functions.levels import count_levels
from logweir.functions.times import WINDOW_LENGTH, add_seconds
from logweir.operators.counts import aggregate_by_window
from logweir.sources.serving import ServingTable
from logweir.sources.storage import materialize
from logweir.sources.stored import StoredTable
from logweir.sources.tables import RECORD_SCHEMA


def record_archive_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of log records with their `event_time`, partitioned by event date."""
    return StoredTable(
        spark, path, f"{RECORD_SCHEMA}, event_time timestamp", "event_time"
    )


def erase(
    archive: StoredTable, serving_table: ServingTable, search_text: str
) -> list[str]:
    """Delete records whose message contains `search_text` and publish corrected counts for the affected windows.

    Only date partitions with a match are rewritten. The counts are published first, so a rerun completes an
    interrupted run. Superseded files are deleted if this run wrote them. The remaining paths are returned, and
    the request is fulfilled only once those files have been deleted.
    """
    if not search_text:
        raise ValueError("an empty text would erase every record")
    is_match = F.coalesce(F.col("message").contains(search_text), F.lit(False))
    erased_times = materialize(
        archive.read().filter(is_match).select("event_time"), "erased-times"
    )
    if affected_days := archive.days_in(erased_times):
        time_bounds = F.explode(
            F.array(
                add_seconds("event_time", -WINDOW_LENGTH),
                add_seconds("event_time", WINDOW_LENGTH),
            )
        )
        candidates_df = archive.read(
            archive.days_in(erased_times.select(time_bounds.alias("event_time")))
            - {archive.undated}
        )
        masked_df = candidates_df.select(
            "event_time",
            F.when(~is_match, F.col("log_level")).alias("log_level"),
            "message",
        )
        counts = aggregate_by_window(
            masked_df, [*count_levels(), F.bool_or(is_match).alias("changed")]
        )
        serving_table.append(counts.filter("changed").drop("changed"))
        archive.rewrite(
            lambda existing_df: existing_df.filter(~is_match), affected_days
        )
    archive.free_space(grace=0)
    return [path for path in archive.superseded(age=0) if not path.endswith(".json")]
