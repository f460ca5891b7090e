"""Store token ids as length-delimited binary records, with a separate offset index for shuffled reads.

A dataset is a directory containing `shards/`, files in the format defined by `framing`, and `index/`, a Parquet
table with one row per record: `doc_id`, `shard`, `offset` in bytes and `n_tokens`. Each task attempt writes its
shard under a unique name, and Spark commits the index. Only shards referenced by the index belong to the dataset,
so a retried or speculative task cannot duplicate or corrupt records.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm.frames import text_or_empty, with_prefix_sum
from logweir.llm.framing import encode_frame, read_frame
from logweir.llm.texts import iter_blocks
from logweir.llm.tokens import BLOCK_BYTES, ID_TYPE, broadcast_encoder
from logweir.sources.storage import qualify_path

_INDEX_SCHEMA = "doc_id long, shard string, offset long, n_tokens long"
_BUFFER_BYTES = 2**20


@dataclass(frozen=True)
class TokenRecords:
    """A dataset of token records in `folder`, which must be accessible through pyarrow from every executor."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shards: int | None = None,
    ) -> None:
        """Tokenize every row of `docs`, append `end_id`, and write the records sorted by `doc_id`.

        Null or empty text produces only `end_id`. Null ids sort first, and rows with duplicate ids are all written,
        sorted by text. Token ids are stored in two bytes if the vocabulary fits. If `shards` is not set, Spark
        sizes the shards like shuffle partitions. The write fails if the directory already contains an index.
        """
        encoder = broadcast_encoder(self.spark, tokenizer_path, end_id)
        shards_uri = self._shards

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = iter_blocks(batches, BLOCK_BYTES)
            if (first_block := next(blocks, None)) is None:
                return
            shard = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.records"
            storage_dtype = "<u2" if encoder().largest_id < 2**16 else ID_TYPE
            fs, path = FileSystem.from_uri(shards_uri)
            fs.create_dir(path)
            with fs.open_output_stream(
                f"{path}/{shard}", buffer_size=_BUFFER_BYTES
            ) as file:
                for block in chain([first_block], blocks):
                    offsets, token_counts = [], []
                    for doc_id, encoded in zip(
                        block["doc_id"].to_pylist(), encoder().encode(block["text"])
                    ):
                        ids = np.frombuffer(encoded.as_buffer(), ID_TYPE)
                        offsets.append(file.tell())
                        token_counts.append(len(ids))
                        file.write(encode_frame(doc_id, ids.astype(storage_dtype)))
                    shard_names = [shard] * len(block)
                    yield pa.record_batch(
                        dict(
                            doc_id=block["doc_id"],
                            shard=shard_names,
                            offset=offsets,
                            n_tokens=token_counts,
                        )
                    )

        rows = docs.select(F.col("doc_id").cast("long"), text_or_empty())
        partitioned = (
            rows.repartitionByRange(shards, "doc_id")
            if shards
            else rows.repartitionByRange("doc_id")
        )
        partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
            write_shard, _INDEX_SCHEMA
        ).write.parquet(self._index)

    def index(self) -> DataFrame:
        """Read the offset index. Record order is defined by `shard` and `offset`."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(self._index)

    def read(self) -> DataFrame:
        """Scan and validate all shards, returning `doc_id`, `start` (the global token offset) and 32-bit `ids`."""
        shards_uri = self._shards

        def scan_shards(shards: Iterator[dict]) -> Iterator[tuple]:
            fs, path = FileSystem.from_uri(shards_uri)
            for shard in shards:
                start = shard["before"]
                with fs.open_input_stream(
                    f"{path}/{shard['shard']}", buffer_size=_BUFFER_BYTES
                ) as file:
                    for _ in range(shard["records"]):
                        doc_id, ids = read_frame(file)
                        yield doc_id, start, ids
                        start += len(ids)

        shard_sizes = (
            self.index()
            .groupBy("shard")
            .agg(F.count("*").alias("records"), F.sum("n_tokens").alias("tokens"))
        )
        shards = with_prefix_sum(shard_sizes, F.col("tokens"), ["shard"]).repartition(
            max(shard_sizes.count(), 1)
        )
        return shards.mapInArrow(
            lambda batches: _to_record_batches(
                scan_shards(_iter_dicts(batches)), "start"
            ),
            _record_schema("start"),
        )

    def read_shuffled(self, seed: int) -> DataFrame:
        """Read all records in seeded random order, returning `doc_id`, the ascending sort key `lot` and 32-bit `ids`.

        Only the index is shuffled. Each task fetches its records by offset, one shard at a time.
        """
        shards_uri = self._shards

        def fetch_records(entries: Iterator[dict]) -> Iterator[tuple]:
            fs, path = FileSystem.from_uri(shards_uri)
            for shard, shard_entries in groupby(entries, itemgetter("shard")):
                with fs.open_input_file(f"{path}/{shard}") as file:
                    for entry in shard_entries:
                        file.seek(entry["offset"])
                        doc_id, ids = read_frame(file)
                        yield doc_id, entry["lot"], ids

        # Index rows are much smaller than their records, so use the shard count as the number of partitions.
        n_partitions = max(self.index().select("shard").distinct().count(), 1)
        numbered = with_prefix_sum(
            self.index().select("shard", "offset"), F.lit(1), ["shard", "offset"]
        )
        shuffled = numbered.withColumn(
            "lot", F.xxhash64(F.lit(seed), "before")
        ).repartitionByRange(n_partitions, "lot")
        entries = shuffled.sortWithinPartitions("shard", "offset")
        records = entries.mapInArrow(
            lambda batches: _to_record_batches(
                fetch_records(_iter_dicts(batches)), "lot"
            ),
            _record_schema("lot"),
        )
        return records.sortWithinPartitions("lot")

    @property
    def _index(self) -> str:
        return f"{self.folder}/index"

    @property
    def _shards(self) -> str:
        """The URI of the shard directory, with its scheme normalized for pyarrow."""
        return re.sub(
            r"^s3[an]:", "s3:", qualify_path(self.spark, f"{self.folder}/shards")
        )


def _record_schema(position_col: str) -> str:
    return f"doc_id long, {position_col} long, ids binary"


def _iter_dicts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _to_record_batches(
    records: Iterable[tuple], position_col: str
) -> Iterator[pa.RecordBatch]:
    """Group (doc_id, position, ids) records into Arrow batches of bounded size."""
    record_type = pa.struct(
        {"doc_id": pa.int64(), position_col: pa.int64(), "ids": pa.binary()}
    )
    rows, batch_bytes = [], 0
    for doc_id, position, ids in records:
        rows.append((doc_id, position, ids.astype(ID_TYPE).tobytes()))
        batch_bytes += len(ids) * ID_TYPE.itemsize
        if batch_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, record_type))
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_struct_array(pa.array(rows, record_type))
