"""Pack tokenized documents into as few fixed-length sequences as possible.

Only the histogram of piece lengths is collected to the driver. `packing_plan` turns it into numbered slots in
sequences, and each piece is assigned the slot that matches its rank by length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.llm.frames import with_prefix_sum
from logweir.llm.packing_plan import BinConfiguration, plan_bins
from logweir.llm.steps import stored
from logweir.llm.texts import lengths_to_offsets
from logweir.llm.tokens import ID_TYPE


def split_into_pieces(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split the output of `tokenize` into pieces with `doc_id`, `piece`, `start`, `length` and `ids`.

    Only documents longer than `capacity` tokens are split, and only the last piece may be shorter than `capacity`.
    """
    bytes_per_id = ID_TYPE.itemsize
    starts = F.sequence(F.lit(1), F.length("ids"), F.lit(capacity * bytes_per_id))
    pieces = F.transform(
        starts, lambda start: F.substring("ids", start, capacity * bytes_per_id)
    )
    return tokenized.select(
        "doc_id", F.posexplode(pieces).alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / bytes_per_id).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces, whose `length` must be between 1 and `capacity`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Every row gets its own slot, including
    duplicate rows and rows with a null document id. Pieces of equal length are ranked by a hash of their columns,
    so the result is deterministic. Existing `sequence_id` and `offset` columns are replaced; others pass through.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = pieces.select(
        F.struct("*").alias("piece"), F.zeroifnull("length").alias("length")
    )
    row_hash = F.xxhash64(
        *(F.col("piece")[name] for name, dtype in pieces.dtypes if "map<" not in dtype)
    )
    # The serial number breaks ties between duplicate rows, so a large group can still be ranked across several tasks.
    rows = stored(
        rows.withColumns({"lot": row_hash, "serial": F.monotonically_increasing_id()}),
        "pieces",
    )
    histogram = dict(rows.groupBy("length").count().collect())
    broadcast_slots = pieces.sparkSession.sparkContext.broadcast(
        _places(plan_bins(histogram, capacity))
    )

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_ranks, first_sequences, offsets = broadcast_slots.value
        for batch in batches:
            ranks = batch["before"].to_numpy()
            run_idx = np.searchsorted(first_ranks, ranks, side="right") - 1
            sequence_ids = first_sequences[run_idx] + ranks - first_ranks[run_idx]
            yield pa.record_batch(
                {
                    "piece": batch["piece"],
                    "sequence_id": sequence_ids,
                    "offset": offsets[run_idx],
                }
            )

    ranked = with_prefix_sum(rows, F.lit(1), ["length", "lot", "serial"]).select(
        "piece", "before"
    )
    output_schema = (
        StructType([ranked.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return ranked.mapInArrow(assign_slots, output_schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into sequences with `sequence_id`, `ids`, and the pieces' `doc_ids` and `offsets`."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select("sequence_id", ids.alias("ids"), "pieces.doc_id", "pieces.offset")
        .withColumnsRenamed({"doc_id": "doc_ids", "offset": "offsets"})
    )


def _places(
    bins: Counter[BinConfiguration],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run-length encode all slots, sorted by length. A run covers the same offset in consecutive sequences.

    Returns each run's first slot rank, first sequence id and offset.
    """
    runs, first_sequence = [], 0
    for lengths, count in sorted(bins.items()):
        runs += [
            (length, first_sequence, offset, count)
            for length, offset in zip(lengths, lengths_to_offsets(lengths))
        ]
        first_sequence += count
    _, first_sequences, offsets, counts = (
        np.array(sorted(runs), np.int64).reshape(-1, 4).T
    )
    return lengths_to_offsets(counts), first_sequences, offsets
