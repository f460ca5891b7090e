"""Detect error waves (periods of high error rate on a server), rank their templates and group them into incidents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions import times
from logweir.functions.levels import is_level
from logweir.functions.text import message_template
from logweir.functions.times import DAY, WINDOW_SLIDE, Duration
from logweir.operators.components import find_components_by_block
from logweir.operators.lookup import lookup
from logweir.operators.ranking import top_per_group
from logweir.operators.series import Series, greatest
from logweir.sources.storage import materialize

# Minimum record count and error rate for a server's window to be part of a wave.
HOT_RECORDS = 5
HOT_SHARE = 0.5


def error_waves(
    logs: DataFrame, min_records: int = HOT_RECORDS, min_error_rate: float = HOT_SHARE
) -> DataFrame:
    """Merge each server's overlapping or adjacent high-error windows into waves, with record and error counts.

    A window consists of two panes, each one slide long. Qualifying windows are split back into panes, so a
    wave is a run of adjacent panes and no record is double counted. The logs are read and shuffled once.
    """
    pane_offsets = (0, 1)
    exploded = logs.withColumn("half", F.explode(F.lit(list(pane_offsets))))
    first_pane = times.time_bucket_index("event_time", WINDOW_SLIDE) - F.col("half")
    windows = exploded.groupBy("server_id", first_pane.alias("first_pane")).agg(
        *(
            F.count_if(F.col("half") == offset).alias(f"records_{offset}")
            for offset in pane_offsets
        ),
        *(
            F.count_if((F.col("half") == offset) & is_level("ERROR")).alias(
                f"errors_{offset}"
            )
            for offset in pane_offsets
        ),
    )
    record_count = F.col("records_0") + F.col("records_1")
    error_count = F.col("errors_0") + F.col("errors_1")
    panes = [
        F.struct(
            times.time_bucket_start(F.col("first_pane") + offset, WINDOW_SLIDE).alias(
                "wave_start"
            ),
            times.time_bucket_start(
                F.col("first_pane") + offset + 1, WINDOW_SLIDE
            ).alias("wave_end"),
            F.col(f"records_{offset}").alias("records"),
            F.col(f"errors_{offset}").alias("errors"),
        )
        for offset in pane_offsets
    ]
    high_error_windows = windows.filter(
        (record_count >= min_records) & (error_count / record_count >= min_error_rate)
    )
    wave_panes = high_error_windows.select(
        "server_id", F.inline(F.array(*panes))
    ).distinct()
    return Series.by_day(wave_panes, "wave_start", ["server_id"]).fold_runs(
        lambda window: F.lag("wave_end").over(window) == F.col("wave_start"),
        wave_start=F.min("wave_start"),
        wave_end=F.max("wave_end"),
        records=F.sum("records"),
        errors=F.sum("errors"),
    )


def wave_templates(logs: DataFrame, waves: DataFrame, limit: int = 3) -> DataFrame:
    """Return the most frequent error message templates in each wave.

    Errors are counted per pane and matched to their wave with an equi-join on the pane, avoiding a range join.
    """
    pane_errors = (
        logs.filter(is_level("ERROR") & F.col("message").isNotNull())
        .groupBy(
            "server_id",
            times.time_bucket_index("event_time", WINDOW_SLIDE).alias("pane"),
            message_template("message").alias("message_template"),
        )
        .agg(F.count("*").alias("errors"))
    )
    panes = F.sequence(
        times.time_bucket_index("wave_start", WINDOW_SLIDE),
        times.time_bucket_index("wave_end", WINDOW_SLIDE) - 1,
    )
    wave_panes = waves.select("server_id", "wave_start", F.explode(panes).alias("pane"))
    template_counts = (
        lookup(
            pane_errors,
            wave_panes,
            ["server_id", "pane"],
            spread_by=["message_template"],
        )
        .filter(F.col("wave_start").isNotNull())
        .groupBy("server_id", "wave_start", "message_template")
        .agg(F.sum("errors").alias("errors"))
    )
    top_templates = top_per_group(
        template_counts,
        ["server_id", "wave_start"],
        [F.desc("errors"), "message_template"],
        limit,
    )
    return top_templates.select(
        "server_id", "wave_start", "place", "message_template", "errors"
    )


def incidents(waves: DataFrame, recurs_within: Duration = "15 minutes") -> DataFrame:
    """Group waves into incidents and return each wave with its incident's start time and size.

    Waves are linked if they start at most one slide apart, or within `recurs_within` on the same server.
    An incident is a connected component of that graph. Waves with the same start are always linked, so the
    nodes are start times rather than waves, and graph size depends on the time range, not the server count.
    """
    max_gap_slides = times.to_seconds(recurs_within) // WINDOW_SLIDE
    waves = waves.select(
        "server_id",
        "wave_start",
        times.time_bucket_index("wave_start", WINDOW_SLIDE).alias("node"),
    )
    waves = materialize(waves, "waves")
    node = F.col("node")

    nodes = waves.select(node).distinct()
    adjacent_edges = nodes.join(
        nodes.select((node + 1).alias("node")), "node"
    ).withColumn("other", node - 1)
    with_previous = (
        Series.by_day(waves, "wave_start", ["server_id"])
        .preceding(other=greatest(node))
        .rows
    )
    edges = (
        with_previous.filter(node - F.col("other") <= max_gap_slides)
        .select(node, "other")
        .union(adjacent_edges)
    )
    components = find_components_by_block(
        edges.union(nodes.select(node, node)), block=DAY // WINDOW_SLIDE
    )

    labeled_waves = lookup(waves, components, ["node"], spread_by=["server_id"])
    incident_stats = labeled_waves.groupBy("component").agg(
        F.min("wave_start").alias("incident_start"),
        F.count("*").alias("incident_waves"),
        F.count_distinct("server_id").alias("incident_servers"),
    )
    return lookup(
        labeled_waves, incident_stats, ["component"], spread_by=["server_id", "node"]
    ).drop("component", "node")
