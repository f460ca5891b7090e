"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its source's
cumulative word count up to and including that document, divided by the source's weight. All queues are
range-sorted together by finish time and truncated at the budget. Every prefix of the mix therefore follows the
weights, and an exhausted source's unused share is redistributed to the others in proportion to their weights.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.frames import (
    WORD_PATTERN,
    deduplicate_by_id,
    text_or_empty,
    with_prefix_sum,
)
from logweir.llm.steps import stored
from logweir.operators.lookup import lookup

_SORT_COLUMNS = ("finish", "epoch", "lot", "doc_id")


@dataclass(frozen=True)
class CorpusMix:
    """A weighted sampling plan for a corpus.

    shares: one row per document: `doc_id`, `size` in words, its source's `source_size` and `target`, and `copies` sampled.
    schedule: one row per sampled copy: `doc_id`, `epoch`, `size` and `position`, its word offset in the mix.
    """

    shares: DataFrame
    schedule: DataFrame

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row of `docs` once per sampled copy, preserving all columns."""
        copy_counts = self.schedule.groupBy("doc_id").agg(
            F.count("*").cast("int").alias("copies")
        )
        rows = (
            deduplicate_by_id(docs)
            .select("doc_id", F.struct("*").alias("row"))
            .join(copy_counts, "doc_id")
        )
        return rows.select(F.inline(F.array_repeat("row", F.col("copies"))))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> CorpusMix:
    """Sample `docs` according to `weights` (`source`, `weight`), up to `budget` times their total word count.

    Documents are sampled whole and at most `max_epochs` times, so a source misses its target by about one document.
    A null source is treated as a regular source. Sources without a positive weight are not sampled, and duplicate
    weight entries are summed. Documents without words have size 0 and are sampled with their neighbours in the
    queue. Rows with a null id are dropped and the rest are deduplicated by id. The result is deterministic for a
    given seed, regardless of row order or partitioning.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "the budget may not be negative, and there must be at least one epoch"
        )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("source").cast("string").alias("source")).alias("queue")
    word_count = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size")
    unique_docs = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), text_or_empty(), "source")
    )
    doc_sizes = stored(
        unique_docs.select("doc_id", source_key, word_count), "document-sizes"
    )

    source_weights = (
        weights.filter("weight > 0")
        .groupBy(source_key)
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = (
        doc_sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "queue", "left")
    )
    sources = stored(
        sources.fillna(0.0, "weight").withColumn(
            "cap", max_epochs * F.col("source_size")
        ),
        "sources",
    )
    word_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    target = F.least(
        F.col("cap").cast("double"),
        F.col("weight") * _compute_fair_share(sources, word_budget),
    )
    queued_docs = lookup(
        doc_sizes, sources.withColumn("target", target), ["queue"], spread_by=["doc_id"]
    )

    schedule = stored(
        _select_within_budget(
            queued_docs.filter("weight > 0"), word_budget, max_epochs, seed
        ),
        "mix-schedule",
    )
    copy_counts = schedule.groupBy("doc_id").agg(F.count("*").alias("copies"))
    shares = queued_docs.select("doc_id", "size", "source_size", "target").join(
        copy_counts, "doc_id", "left"
    )
    return CorpusMix(shares.fillna(0, "copies"), schedule)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, cycling through `pattern` over the sources in code point order, nulls last."""
    sources = (
        docs.select(F.col("source").cast("string"))
        .distinct()
        .withColumn("is_null", F.isnull("source"))
    )
    pattern_index = (F.col("before") % len(pattern)).cast("int")
    weight = F.get(F.lit([float(value) for value in pattern]), pattern_index)
    return with_prefix_sum(sources, F.lit(1), ["is_null", "source"]).select(
        "source", weight.alias("weight")
    )


def _select_within_budget(
    queued_docs: DataFrame, word_budget: float, max_epochs: int, seed: int
) -> DataFrame:
    """Select document copies in fair queueing order, up to `word_budget` words."""
    epochs = F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))).alias("epoch")
    copies = queued_docs.select("doc_id", "queue", "size", "weight", epochs)
    copies = copies.withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
    cumulative_words = F.col("before") + F.col("size")
    finish_times = with_prefix_sum(
        copies, F.col("size"), _SORT_COLUMNS[1:], keys=["queue"]
    )
    finish_times = finish_times.withColumn(
        "finish", cumulative_words / F.col("weight")
    ).select(*_SORT_COLUMNS, "size")
    selected = with_prefix_sum(finish_times, F.col("size"), _SORT_COLUMNS).filter(
        cumulative_words <= word_budget
    )
    return selected.select("doc_id", "epoch", "size", F.col("before").alias("position"))


def _compute_fair_share(sources: DataFrame, word_budget: float) -> float:
    """Compute the words per unit of weight needed to fill `word_budget`, with each source limited to its `cap`.

    Each iteration redistributes the excess allocation of the sources that are capped at the current fair share.
    """
    fair_share = 0.0
    while True:
        is_capped = F.col("cap") <= fair_share * F.col("weight")
        capped_words, remaining_weight = (
            sources.filter("weight > 0")
            .agg(
                F.zeroifnull(F.sum(F.when(is_capped, F.col("cap")))),
                F.sum(F.when(~is_capped, F.col("weight"))),
            )
            .first()
        )
        if (
            not remaining_weight
            or (word_budget - capped_words) / remaining_weight <= fair_share
        ):
            return fair_share
        fair_share = (word_budget - capped_words) / remaining_weight
