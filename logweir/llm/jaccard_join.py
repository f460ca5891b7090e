"""An exact Jaccard self-join on word shingles, using a token-group matrix (see `token_groups`).

Documents with identical shingle sets form an equivalence class, represented by its smallest id. A set is pruned if
it overlaps too little with even the union of all other sets. The remaining sets are indexed in groups and then
queried against that index.

A large cluster of near-duplicates forms one group with many pages. Queries search the first page, which usually
connects them to the cluster, and only those still unconnected search the remaining pages.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.components import find_connected_components
from logweir.llm.frames import prepare_texts, deduplicate_by_id, split_by_ids
from logweir.llm.shingles import build_shingle_sets
from logweir.llm.steps import stored
from logweir.llm.token_groups import TokenGroups, max_missing_tokens
from logweir.operators.lookup import lookup


def find_jaccard_components(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    page_tokens: int = 2**17,
) -> DataFrame:
    """Link documents whose sets of `words`-word shingles have a Jaccard similarity of at least `threshold`.

    Returns one row per document: `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected
    component. `count_links` adds `n_links`, the number of other documents it is linked to, which requires every
    member of a cluster to search all of the cluster's pages. Sets come from `build_shingle_sets`; null and blank
    texts are never linked. The threshold is compared using integer arithmetic, so a similarity exactly equal to it
    is a match. Rows with a null id are dropped and rows that share an id are deduplicated.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle has at least one word, and the threshold lies in (0, 1]"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**4)
    texts = prepare_texts(docs)
    sketches = stored(
        build_shingle_sets(texts, words, share=min(2.5 * (1 - threshold) + 0.01, 1)),
        "set-outlines",
    )
    classes = sketches.filter("size > 0").groupBy("digest", "size")
    classes = stored(
        classes.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")),
        "set-classes",
    )

    matchable = stored(
        _prune_unmatchable_sets(sketches, classes, min_similarity), "coverable-sets"
    )
    sets = stored(
        build_shingle_sets(split_by_ids(texts, matchable)[0], words).drop("digest"),
        "sets",
    )
    links, roots = _find_links_and_roots(
        TokenGroups.of(sets, matchable, min_similarity, page_tokens), count_links
    )

    match_counts = links.groupBy("doc_id").agg(F.sum("partners").alias("partners"))
    n_links = F.col("copies") - 1 + F.zeroifnull("partners")
    linked = (
        classes.join(match_counts, "doc_id", "left")
        .join(roots, "doc_id", "left")
        .filter((n_links > 0) | F.col("root").isNotNull())
        .select(
            "digest",
            F.coalesce("root", "doc_id").alias("root"),
            n_links.alias("n_links"),
        )
    )
    return lookup(
        sketches.drop("tokens"), linked, ["digest"], spread_by=["doc_id"]
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "doc_id").alias("component_id"),
        *([F.zeroifnull("n_links").alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each `find_jaccard_components` component, with all its columns."""
    duplicates = find_jaccard_components(docs, words, threshold).filter(
        "doc_id != component_id"
    )
    _, deduplicated = split_by_ids(deduplicate_by_id(docs), duplicates)
    return deduplicated


def _prune_unmatchable_sets(
    sketches: DataFrame, classes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return `doc_id` and `copies` per class, dropping those proven to have too many tokens found in no other set.

    A fixed hash range is enough to prove this for most documents; any set it misses simply remains a candidate.
    """
    owner = F.xxhash64("digest").alias("owner")
    by_token = sketches.select(owner, F.explode("tokens").alias("token")).groupBy(
        "token"
    )
    unique_tokens = by_token.agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last")
    ).filter("owner = last")
    counts = classes.select("*", owner).join(
        unique_tokens.groupBy("owner").count(), "owner", "left"
    )
    return counts.filter(
        F.zeroifnull("count") <= max_missing_tokens(threshold, F.col("size"))
    ).select("doc_id", "copies")


def _find_links_and_roots(
    index: TokenGroups, find_all: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the links and the component `root` of each non-root `doc_id`.

    Unless `find_all` is set, links that would not change the connected components may be omitted.
    """

    def find_roots(links: DataFrame) -> DataFrame:
        return find_connected_components(
            links.select("doc_id", F.explode("joins"))
        ).toDF("doc_id", "root")

    candidates = index.candidates()
    links = index.search(candidates.withColumn("page", F.lit(0)))
    roots = find_roots(links)
    pending = lookup(candidates, index.large, ["group"], spread_by=["doc_id"]).filter(
        "parts > 1"
    )
    if not find_all and not pending.isEmpty():
        pending = stored(
            _filter_unconnected_candidates(pending, index.members, roots),
            "unsettled-queries",
        )
    if pending.isEmpty():
        return links, roots
    links = links.union(
        index.search(
            pending.withColumn(
                "page", F.explode(F.sequence(F.lit(1), F.col("parts") - 1))
            )
        )
    )
    return links, find_roots(links)


def _filter_unconnected_candidates(
    candidates: DataFrame, members: DataFrame, roots: DataFrame
) -> DataFrame:
    """Drop candidates whose query is in the largest component of both its own group and the target group.

    If two linked sets are in different components, at most one of them is dropped, so the other finds the link.
    """
    joined = members.join(roots, "doc_id", "left").select(
        "doc_id", "group", F.coalesce("root", "doc_id").alias("root")
    )
    top_root = F.max_by("root", F.struct("count", "root")).alias("main")
    largest = stored(
        joined.groupBy("group", "root").count().groupBy("group").agg(top_root),
        "main-components",
    )
    in_largest = (
        lookup(joined, largest, ["group"], spread_by=["doc_id"])
        .filter("root = main")
        .select("doc_id", "main")
    )
    return lookup(candidates, largest, ["group"], spread_by=["doc_id"]).join(
        in_largest, ["doc_id", "main"], "anti"
    )
