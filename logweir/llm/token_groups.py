"""Token-group matrix for set similarity search: similar sets are grouped, and each row is a group's token union.

A set's overlap with a group's union is an upper bound on its overlap with any member, so groups that fail this
bound are pruned. The matrix is sparse and its full product is never computed: a query reads only the columns of its
rarest tokens, and is sent only to the groups that contain enough of them.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.frames import cogroup_salted, find_skewed_keys, with_salt
from logweir.llm.steps import stored
from logweir.operators.lookup import lookup

# Each set counts as at least this many tokens, so limiting total weight also limits the number of sets.
_MIN_WEIGHT = 256
_QUERY_TOKENS = 2**20
_RARE_THRESHOLD = 16
_LEVEL_SHIFT = 56


def max_missing_tokens(threshold: Fraction, size: Column) -> Column:
    """Return how many of a set's `size` tokens another set can lack and still meet the similarity threshold."""
    return F.call_function(
        "div",
        size * (threshold.denominator - threshold.numerator),
        F.lit(threshold.denominator),
    )


@dataclass(frozen=True)
class TokenGroups:
    """An index over `sets` (`doc_id`, `size`, `tokens`) for finding pairs with Jaccard similarity >= `threshold`.

    copies: for each `doc_id`, the number of `copies` that its set represents.
    members: each set's `doc_id`, `size`, `prefix` of rarest tokens, `group`, and `page` within that group.
    large: the groups with more than one page, and their page count in `parts`.
    """

    sets: DataFrame
    copies: DataFrame
    threshold: Fraction
    members: DataFrame
    large: DataFrame

    @classmethod
    def of(
        cls,
        sets_df: DataFrame,
        copies_df: DataFrame,
        threshold: Fraction,
        page_tokens: int,
    ) -> "TokenGroups":
        """Partition the sets into groups, and each group into pages of about `page_tokens` tokens or one large set.

        Tokens are ordered by frequency level, which replaces their high bits, and then by hash. The group key is the
        minimum hash in the prefix's most frequent level. As a MinHash, it co-locates similar sets, especially those
        that would otherwise be paired through the longest posting lists.
        """
        size = F.col("size")
        tokens_df = sets_df.select("doc_id", "size", F.explode("tokens").alias("token"))
        frequent_df = (
            tokens_df.groupBy("token").count().filter(F.col("count") > _RARE_THRESHOLD)
        )
        levels_df = frequent_df.select(
            "token", F.ceil(F.log(4.0, "count")).alias("level")
        )
        rank = F.shiftleft(F.zeroifnull("level"), _LEVEL_SHIFT) + F.shiftrightunsigned(
            "token", 64 - _LEVEL_SHIFT
        )
        prefix_length = max_missing_tokens(threshold, size) + _prefix_extension(
            threshold, size
        )
        prefix = F.slice(
            F.sort_array(F.collect_list(rank)), 1, prefix_length.cast("int")
        ).alias("prefix")
        ranked_df = lookup(tokens_df, levels_df, ["token"], spread_by=["doc_id"])
        prefixes_df = stored(
            ranked_df.groupBy("doc_id", "size").agg(prefix), "prefixes"
        )

        top_level = F.shiftleft(
            F.shiftright(F.element_at("prefix", -1), _LEVEL_SHIFT), _LEVEL_SHIFT
        )
        grouped_df = prefixes_df.withColumn(
            "group", F.array_min(F.filter("prefix", lambda token: token >= top_level))
        )
        skewed_df = find_skewed_keys(
            grouped_df, "group", F.greatest(size, F.lit(_MIN_WEIGHT)), page_tokens
        )
        members_df = with_salt(
            grouped_df, skewed_df, "group", ["doc_id"]
        ).withColumnRenamed("part", "page")
        return cls(sets_df, copies_df, threshold, members_df, skewed_df)

    def candidates(self) -> DataFrame:
        """Return `doc_id`, `size` and `group`, pairing each set with every group that may contain a similar set."""
        size = F.col("size")
        probes_df = self.members.select(
            "doc_id", "size", "group", F.explode("prefix").alias("token")
        )
        postings_df = probes_df.groupBy("token", "group").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        hits_df = (
            probes_df.drop("group")
            .join(stored(postings_df, "columns"), "token")
            .filter("doc_id != first OR doc_id != last")
        )
        has_min_overlap = F.col("count") >= _prefix_extension(
            self.threshold, size - max_missing_tokens(self.threshold, size)
        )
        return stored(
            hits_df.groupBy("doc_id", "size", "group")
            .count()
            .filter(has_min_overlap)
            .drop("count"),
            "candidate-groups",
        )

    def search(self, candidates_df: DataFrame) -> DataFrame:
        """Filter the `candidates` by their overlap with the token union of a given `page`, then verify the rest.

        Returns `doc_id`, `partners` and `joins` for each query and page with a match. See `_probe_page`.
        """
        threshold = self.threshold
        row_key = F.xxhash64("group", F.col("page").cast("long")).alias("row")
        candidates_df = candidates_df.select("doc_id", "size", row_key)
        members_df = self.members.select("doc_id", row_key).join(
            candidates_df.select("row").distinct(), "row"
        )
        members_agg = F.collect_list(F.struct("doc_id", "copies", "tokens")).alias(
            "members"
        )
        pages_df = (
            self._with_tokens(members_df.join(self.copies, "doc_id"))
            .groupBy("row")
            .agg(members_agg)
        )
        matrix_df = pages_df.withColumn(
            "union", F.sort_array(F.array_distinct(F.flatten("members.tokens")))
        )

        queries_df = self._with_tokens(
            candidates_df.groupBy("doc_id").agg(F.collect_list("row").alias("row"))
        )
        queries_df = queries_df.select(
            "doc_id", "tokens", F.explode("row").alias("row")
        )
        skewed_df = find_skewed_keys(candidates_df, "row", F.col("size"), _QUERY_TOKENS)
        matches_df = cogroup_salted(
            queries_df, matrix_df, "row", skewed_df, "doc_id"
        ).applyInArrow(
            lambda queries, page: _probe_page(queries, page, threshold),
            "doc_id long, partners long, joins array<long>",
        )
        return stored(matches_df, "links")

    def _with_tokens(self, df: DataFrame) -> DataFrame:
        """Join the token sets to `df` (one row per `doc_id`). The narrow `df` is broadcast unless it is too large."""
        return lookup(self.sets, df, ["doc_id"], spread_by=["doc_id"]).filter(
            "row IS NOT NULL"
        )


def _prefix_extension(threshold: Fraction, size: Column) -> Column:
    """Return the number of tokens by which a prefix extends beyond `max_missing_tokens`.

    The prefixes of two similar sets overlap by at least the smaller of their extensions.
    """
    return F.shiftright(max_missing_tokens(threshold, size), 2) + 1


def _probe_page(queries: pa.Table, page: pa.Table, threshold: Fraction) -> pa.Table:
    """For each query with matches in the page, return their count (`partners`) and the members to link to (`joins`).

    Members already connected by an earlier query need only one edge for their whole component, so `joins` gives the
    same connected components as all matching pairs would, with no more edges than queries plus members.
    """
    schema = pa.schema(
        {"doc_id": pa.int64(), "partners": pa.int64(), "joins": pa.list_(pa.int64())}
    )
    if not len(page):
        return schema.empty_table()
    token_union = page["union"][0].values.to_numpy()
    candidates = []
    for doc_id, token_list in zip(queries["doc_id"].to_pylist(), queries["tokens"]):
        tokens = token_list.values.to_numpy()
        token_idx = np.minimum(
            np.searchsorted(token_union, tokens), len(token_union) - 1
        )
        token_idx = token_idx[token_union[token_idx] == tokens]
        if len(token_idx) >= threshold * len(tokens):
            candidates.append((doc_id, len(tokens), token_idx))
    if not candidates:
        return schema.empty_table()

    member_ids, copies, tokens = page["members"][0].values.flatten()
    member_ids = member_ids.to_numpy()
    copies = copies.to_numpy()
    sizes = tokens.value_lengths().to_numpy().astype(np.int64)
    incidence = np.zeros((len(token_union), len(member_ids)), bool)
    incidence[
        np.searchsorted(token_union, tokens.flatten().to_numpy()),
        pc.list_parent_indices(tokens).to_numpy(),
    ] = True
    component_ids, rows = member_ids.copy(), []
    for doc_id, query_size, token_idx in candidates:
        overlap = incidence[token_idx].sum(axis=0)
        is_similar = (
            overlap * threshold.denominator
            >= (query_size + sizes - overlap) * threshold.numerator
        )
        if num_matches := int(copies[is_similar & (member_ids != doc_id)].sum()):
            matched_components = np.unique(component_ids[is_similar])
            component_ids[np.isin(component_ids, matched_components)] = (
                matched_components[0]
            )
            rows.append(
                {"doc_id": doc_id, "partners": num_matches, "joins": matched_components}
            )
    return pa.Table.from_pylist(rows, schema)
