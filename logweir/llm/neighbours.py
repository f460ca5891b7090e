"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree (see `kmeans_tree`).

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Queries probe leaves in
best-bin-first order. The number of probes is calibrated to reach a target recall on a sample of the queries,
measured against a brute-force search over all rows. Leaves are stored in shards of bounded size: small leaves
share a shard and large ones span several. Each block of queries is searched in every shard that it probes.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm.frames import cogroup_salted, deduplicate_by_id, find_skewed_keys
from logweir.llm.kmeans_tree import KMeansTree
from logweir.llm.steps import stored
from logweir.llm.texts import lengths_to_offsets, opens_run, ranges

logger = logging.getLogger(__name__)

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_QUERIES_PER_BLOCK = 2**10
_QUERIES_PER_BATCH = 128


def filter_valid_vectors(
    embeddings: DataFrame, dimension: int | None = None
) -> DataFrame:
    """Return `vec_id` and `embedding`, cast to doubles, for the rows that are valid for search.

    Drops rows with a null id and vectors that are null, are all zero, contain a null or non-finite component, or
    do not match `dimension`, which defaults to the most common length. Rows are deduplicated by id.
    """
    vectors = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    vectors = vectors.filter(
        is_finite & F.exists("embedding", lambda value: value != 0)
    )
    if dimension is None:
        length_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
        dimension = length_counts.agg(
            F.max_by("length", F.struct("count", "length"))
        ).first()[0]
    return deduplicate_by_id(
        vectors.filter(F.size("embedding") == F.lit(dimension)), "vec_id", "embedding"
    )


@dataclass(frozen=True)
class VectorIndex:
    """A search index: the k-means `tree`, all `vectors` with their assigned `leaf`, and the vector count per leaf."""

    tree: KMeansTree
    vectors: DataFrame
    leaf_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        sample_size: int = 2**15,
        branching: int = 16,
        leaf_size: int = 64,
        seed: int = 0,
    ) -> "VectorIndex":
        """Index all valid vectors, fitting the tree on at most `sample_size` of them with `leaf_size` per leaf."""
        valid_vectors = filter_valid_vectors(embeddings)
        sample = _sample_vectors(valid_vectors, sample_size, seed)
        tree = KMeansTree.fit(
            _to_matrix(sample) if len(sample) else np.zeros((1, 1)),
            branching,
            leaf_size,
            seed,
        )

        def assign_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                batch.append_column("leaf", pa.array(tree.leaf_of(_to_matrix(batch))))
                for batch in batches
            )

        indexed_vectors = valid_vectors.mapInArrow(
            assign_leaves, "vec_id long, embedding array<double>, leaf long"
        )
        indexed_vectors = stored(indexed_vectors, "vectors")
        leaf_sizes = dict(indexed_vectors.groupBy("leaf").count().collect())
        return cls(
            tree,
            indexed_vectors,
            np.array([leaf_sizes.get(leaf, 0) for leaf in range(tree.leaves)]),
        )

    def nearest(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        calibration_size: int = 256,
    ) -> DataFrame:
        """Run `search` with the number of probes chosen by `calibrate`."""
        return self.search(
            queries, k, self.calibrate(queries, k, recall, calibration_size)
        )

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_size: int, seed: int = 1
    ) -> int:
        """Return the minimum number of leaves to probe to reach the target `recall` on a sample of the queries."""
        sample = _sample_vectors(self._usable(queries), sample_size, seed)
        if not len(sample):
            return 1
        ids = sample["vec_id"].to_numpy()
        query_vectors = _to_matrix(sample)

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                hits
                for batch in batches
                for hits in _search_top_k(
                    ids, query_vectors, None, pa.table(batch), k
                ).to_batches()
            )

        ground_truth = _rank_top_k(
            self.vectors.mapInArrow(search_brute_force, f"{_RESULT_SCHEMA}, leaf long"),
            k,
        ).toArrow()
        leaf_ranks = np.argsort(
            [list(self.tree.best_bins_first(query)) for query in query_vectors], axis=1
        )
        min_probes = (
            leaf_ranks[
                np.searchsorted(ids, ground_truth["query_id"].to_numpy()),
                ground_truth["leaf"].to_numpy(),
            ]
            + 1
        )
        if not len(min_probes):
            return 1
        n_probes = int(np.quantile(min_probes, recall, method="higher"))
        logger.info(
            "%d of %d leaves give a recall of %.3f",
            n_probes,
            self.tree.leaves,
            np.mean(min_probes <= n_probes),
        )
        return n_probes

    def search(
        self, queries: DataFrame, k: int, n_probes: int, shard_size: int = 2**14
    ) -> DataFrame:
        """Return each query's top `k` in its first `n_probes` leaves: `query_id`, 1-based `rank`, `vec_id` and `score`.

        Queries need `vec_id` and `embedding`; invalid queries produce no rows. A query never matches the row with
        its own id, and probes additional leaves until it has `k` candidates or no leaves remain. Scores are exact
        inner products in double precision, and ties are broken by ascending `vec_id`.
        """
        tree, leaf_sizes = self.tree, self.leaf_sizes
        # Concatenate the leaves and split them into shards. A large leaf is hash-partitioned across the shards it fills.
        first_shards = lengths_to_offsets(leaf_sizes)[:-1] // shard_size
        shard_counts = np.maximum(leaf_sizes // shard_size, 1)

        def plan_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _QUERIES_PER_BATCH):
                    block = batch.slice(start, _QUERIES_PER_BATCH)
                    leaves_per_query = [
                        _select_leaves(tree, leaf_sizes, query, n_probes, k + 1)
                        for query in _to_matrix(block)
                    ]
                    leaves = np.concatenate(leaves_per_query)
                    query_idx = np.repeat(
                        np.arange(len(block)),
                        [len(query_leaves) for query_leaves in leaves_per_query],
                    )
                    run_starts = np.flatnonzero(
                        opens_run(query_idx) | opens_run(first_shards[leaves])
                    )
                    columns = {
                        "leaves": pa.ListArray.from_arrays(
                            np.append(run_starts, len(leaves)), leaves
                        ),
                        "first": first_shards[leaves[run_starts]],
                        "count": np.maximum.reduceat(shard_counts[leaves], run_starts),
                    }
                    yield pa.record_batch(
                        dict(
                            zip(
                                block.column_names,
                                block.take(query_idx[run_starts]).columns,
                            )
                        )
                        | columns
                    )

        def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
            probe_mask = np.zeros((len(query_block), tree.leaves), bool)
            leaves = query_block["leaves"].combine_chunks()
            probe_mask[
                pc.list_parent_indices(leaves).to_numpy(), leaves.flatten().to_numpy()
            ] = True
            return _search_top_k(
                query_block["vec_id"].to_numpy(),
                _to_matrix(query_block),
                probe_mask,
                shard,
                k,
            ).drop("leaf")

        probe_schema = "vec_id long, embedding array<double>, leaves array<long>, first long, count long"
        probes = stored(
            self._usable(queries).mapInArrow(plan_probes, probe_schema), "visits"
        )
        probes = probes.withColumn(
            "shard", F.explode(F.sequence("first", F.col("first") + F.col("count") - 1))
        )
        first_shard, shard_count = (
            F.get(F.lit(values), F.col("leaf").cast("int"))
            for values in (first_shards, shard_counts)
        )
        sharded_vectors = self.vectors.withColumn(
            "shard", first_shard + F.pmod(F.xxhash64("vec_id"), shard_count)
        )
        skewed_keys = find_skewed_keys(probes, "shard", F.lit(1), _QUERIES_PER_BLOCK)
        hits = cogroup_salted(
            probes, sharded_vectors, "shard", skewed_keys, "vec_id"
        ).applyInArrow(search_shard, _RESULT_SCHEMA)
        return _rank_top_k(hits, k).select("query_id", "rank", "vec_id", "score")

    def _usable(self, queries: DataFrame) -> DataFrame:
        return filter_valid_vectors(queries, self.tree.root.centres.shape[1])


def _sample_vectors(vectors: DataFrame, size: int, seed: int) -> pa.Table:
    """Sample at most `size` random rows, sorted by id. Only ids are ranked, and only the sampled ids are broadcast."""
    sampled_ids = (
        vectors.select("vec_id")
        .orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id")
        .limit(size)
    )
    return vectors.join(F.broadcast(sampled_ids), "vec_id").toArrow().sort_by("vec_id")


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .reshape(len(rows), -1 if len(rows) else 0)
    )


def _select_leaves(
    tree: KMeansTree,
    leaf_sizes: np.ndarray,
    query: np.ndarray,
    n_probes: int,
    rows_needed: int,
) -> list[int]:
    """Return a query's first `n_probes` leaves, or more to cover `rows_needed` vectors, sorted by leaf id."""
    leaves = []
    for leaf in tree.best_bins_first(query):
        leaves.append(leaf)
        rows_needed -= leaf_sizes[leaf]
        if len(leaves) >= n_probes and rows_needed <= 0:
            break
    return sorted(leaves)


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def _search_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    probe_mask: np.ndarray | None,
    candidates: pa.Table,
    k: int,
) -> pa.Table:
    """Return each query's `k` nearest `candidates`, restricted to the leaves in `probe_mask` if it is given."""
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": pa.float64(),
            "leaf": pa.int64(),
        }
    )
    if not len(candidates) or not len(queries):
        return schema.empty_table()
    candidates = _limit_duplicate_vectors(
        candidates.sort_by([("leaf", "ascending"), ("vec_id", "ascending")]), k + 1
    )
    ids = candidates["vec_id"].to_numpy()
    leaves = candidates["leaf"].to_numpy()
    vectors = _to_matrix(candidates)
    result_batches = []
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch_slice = slice(start, start + _QUERIES_PER_BATCH)
        if probe_mask is None:
            approx_scores = queries[batch_slice] @ vectors.T
        else:
            approx_scores = _products_by_leaf(
                queries[batch_slice], probe_mask[batch_slice], vectors, leaves
            )
        approx_scores[query_ids[batch_slice, None] == ids] = -np.inf
        query_idx, row_idx, scores = _rescore_candidates(
            approx_scores, queries[batch_slice], vectors, k
        )
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        top_k = order[ranges(0, np.bincount(query_idx)) < k]
        columns = [
            query_ids[batch_slice][query_idx[top_k]],
            ids[row_idx[top_k]],
            scores[top_k],
            leaves[row_idx[top_k]],
        ]
        result_batches.append(pa.record_batch(columns, schema=schema))
    return pa.Table.from_batches(result_batches)


def _limit_duplicate_vectors(candidates: pa.Table, max_copies: int) -> pa.Table:
    """Keep the first `max_copies` of each distinct vector, since later duplicates always lose the tie-break."""
    vectors = np.ascontiguousarray(_to_matrix(candidates))
    group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )[1]
    order = np.argsort(group_ids, kind="stable")
    return candidates.take(
        np.sort(order[ranges(0, np.bincount(group_ids)) < max_copies])
    )


def _products_by_leaf(
    queries: np.ndarray, probe_mask: np.ndarray, vectors: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    products = np.full((len(queries), len(vectors)), -np.inf)
    starts = np.flatnonzero(opens_run(leaves)).tolist()
    for start, end in zip(starts, [*starts[1:], len(leaves)]):
        query_idx = np.flatnonzero(probe_mask[:, leaves[start]])
        products[query_idx, start:end] = queries[query_idx] @ vectors[start:end].T
    return products


def _rescore_candidates(
    approx_scores: np.ndarray, queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the (query, row) pairs within rounding error of each query's top `k`, rescored in a fixed summation order.

    Matrix multiplication rounds identical rows differently depending on their position, which would give tied
    vectors different scores.
    """
    kth_score = np.partition(approx_scores, -min(k, len(vectors)), axis=1)[
        :, -min(k, len(vectors))
    ]
    tolerance = 1e-12 * (np.abs(queries) @ np.abs(vectors).max(axis=0))
    query_idx, row_idx = np.nonzero(
        (approx_scores >= (kth_score - tolerance)[:, None]) & (approx_scores > -np.inf)
    )
    scores = np.zeros(len(query_idx))
    for dim in range(vectors.shape[1]):
        scores += queries[query_idx, dim] * vectors[row_idx, dim]
    return query_idx, row_idx, scores
