"""Near-duplicate line removal with an exact set-similarity join, using only DataFrame functions.

Each line is treated as a set of words sorted by ascending frequency. Two similar lines must share one of their first
few words, so only that prefix is joined, and only within a size band. Candidate pairs must then pass a length
filter, a positional filter and a parity-bit filter before their Jaccard similarity is computed from the actual
words. None of the filters produces false negatives.

Three optimisations keep frequent words and lines from making the join quadratic. Identical sets are deduplicated
first. Short lines, which may have no rare word, combine a frequent word with a second word in the join key. Finally,
one earlier match is enough to remove a line, so each line is first compared with the earliest line for each of its
keys, which resolves whole clusters of similar lines.
"""

import json
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm.bloom import BloomFilter
from logweir.llm.frames import WHITESPACE_PATTERN, prepare_texts, split_by_ids
from logweir.llm.steps import stored
from logweir.operators.lookup import lookup
from logweir.session import session_settings

_NUM_COUNTERS = 2**18
_HASH_BITS = 56
_KEY_MASK, _BAND_MASK = 2**48 - 1, 2**5 - 1
# The number of word pairs is quadratic in the prefix length, so lines of 40 or more words join on single words.
_FIRST_UNPAIRED_BAND = 5
# Each word flips one of 64 parity bits. Long lines can differ in most of these and still match, so they also get
# parities for one half and two quarters of their words. Values are (minimum band, hash mask, expected masked value).
_PARITIES = {
    "parity": (0, 0, 0),
    "half": (6, 64, 64),
    "in_half": (7, 192, 192),
    "outside_half": (7, 192, 128),
}
_FILTER_COLUMNS = ("size", "rest", *_PARITIES)

# Each word count task holds and shuffles all counters, regardless of its input size.
_WORD_COUNT_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "18",
    "spark.sql.files.maxPartitionBytes": "128m",
}
_NO_DICTIONARY_ENCODING = {"parquet.enable.dictionary": "false"}
_ADAPTIVE_HASH_JOIN_CONF = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"
}
# The prefix join sorts about a hundred rows per document, so its shuffle partition count is scaled by this factor.
_PREFIX_PARTITIONS = 4


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, frequency_cutoff: int = 512
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least `threshold` with an earlier line.

    Lines are split on line feeds and ordered by `doc_id`, then by position. They are compared against the original
    input, so a removed line can still cause later ones to be removed. The threshold is inclusive, and blank lines
    are always kept.

    Returns one row per document: `doc_id`, `n_lines`, `n_removed` and `text`, which holds the remaining lines
    unchanged. A null text counts as one empty line. Rows with a null id are dropped and rows that share an id are
    deduplicated. Words that occur at least `frequency_cutoff` times are joined in pairs, which affects performance
    but not the result.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError("the threshold must lie in (0.5, 1]")
    min_sim = Fraction(threshold).limit_denominator(10**4)
    texts = prepare_texts(docs)
    with session_settings(docs.sparkSession, _NO_DICTIONARY_ENCODING):
        sets = stored(
            _deduplicate_word_sets(_explode_lines(texts), min_sim), "line-sets"
        )
        candidates = stored(
            _find_candidates(
                _explode_join_keys(sets, min_sim, frequency_cutoff), min_sim
            ),
            "suspects",
        )
        with session_settings(docs.sparkSession, _ADAPTIVE_HASH_JOIN_CONF):
            matched = _find_similar_lines(candidates, _explode_lines(texts), min_sim)

    removed = matched.select("line.doc_id", F.col("line.number").alias("gone"))
    line_numbers = sets.select("line.*").unionByName(removed, allowMissingColumns=True)
    retained_numbers = F.sort_array(
        F.array_except(F.collect_list("number"), F.collect_list("gone"))
    )
    retained = (
        line_numbers.repartition("doc_id")
        .groupBy("doc_id")
        .agg(retained_numbers.alias("kept"))
    )
    joined = lookup(texts, retained, ["doc_id"], spread_by=["doc_id"])
    n_removed = (F.size("lines") - F.size("kept")).cast("long")
    deduplicated_text = F.array_join(
        F.transform("kept", lambda number: F.get("lines", number)), "\n"
    )
    return joined.withColumns(
        {"lines": F.split("text", "\n"), "kept": F.coalesce("kept", F.array())}
    ).select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        n_removed.alias("n_removed"),
        F.when(n_removed == 0, F.col("text"))
        .otherwise(deduplicated_text)
        .alias("text"),
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per line, with `line` (a struct of `doc_id` and `number`) and `content`."""
    numbered = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("number", "content")
    )
    return numbered.select(F.struct("doc_id", "number").alias("line"), "content")


def _split_words(column: str = "content") -> Column:
    """Split a line into words. Consecutive whitespace may produce empty strings."""
    # Splitting on a space is several times faster than on a character class, and most lines have no other whitespace.
    raw_bytes = F.col(column).cast("binary")
    has_other_whitespace = reduce(
        or_, (F.contains(raw_bytes, F.lit(char.encode())) for char in "\t\x0b\x0c\r")
    )
    return F.when(has_other_whitespace, F.split(column, WHITESPACE_PATTERN)).otherwise(
        F.split(column, " ")
    )


def _estimate_log_frequencies(lines: DataFrame) -> Column:
    """Count words in `_NUM_COUNTERS` hash buckets and return the floored log2 counts as a constant array.

    Hash collisions overestimate word frequencies, but the join is exact for any word order that all lines share.
    """
    bucket = F.xxhash64("word").bitwiseAND(_NUM_COUNTERS - 1).alias("counter")
    counts = (
        lines.select(F.explode(_split_words()).alias("word")).groupBy(bucket).count()
    )
    with session_settings(lines.sparkSession, _WORD_COUNT_CONF):
        buckets_by_log_freq = (
            counts.groupBy(F.floor(F.log2("count")))
            .agg(F.collect_list("counter"))
            .collect()
        )
    log_freqs = [0] * _NUM_COUNTERS
    for log_freq, bucket_ids in buckets_by_log_freq:
        for bucket_id in bucket_ids:
            log_freqs[bucket_id] = log_freq
    return F.from_json(
        F.lit(json.dumps(log_freqs, separators=(",", ":"))), "array<long>"
    )


def _max_missing_words(threshold: Fraction) -> Column:
    """Return how many of a line's `size` words may be missing from a matching line."""
    return F.expr(
        f"int(size * {threshold.denominator - threshold.numerator}L div {threshold.denominator})"
    )


def _size_band(size: Column) -> Column:
    """Return the band for a set size. Each band is twice as wide as the previous one; band 2 covers sizes 5 to 9."""
    return F.floor(F.log2((size + 0.25) / 1.25))


def _deduplicate_word_sets(lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the first `line` for each distinct word set, plus all blank lines, with `size`, parities and `prefix`.

    The prefix holds the `_max_missing_words` + 2 rarest words, encoded as integers that sort rarest first.
    """
    log_freqs = _estimate_log_frequencies(lines)

    def to_ranks(words: Column) -> Column:
        return F.transform(
            F.transform(words, lambda word: F.xxhash64(word)), hash_to_rank
        )

    def hash_to_rank(digest: Column) -> Column:
        log_freq = F.zeroifnull(log_freqs[digest.bitwiseAND(_NUM_COUNTERS - 1)])
        return F.shiftleft(log_freq, _HASH_BITS).bitwiseOR(
            F.shiftrightunsigned(digest, 64 - _HASH_BITS)
        )

    ranked = lines.select(
        "line",
        F.sort_array(
            F.array_except(to_ranks(_split_words()), to_ranks(F.lit([""])))
        ).alias("ranks"),
    )
    sets = ranked.withColumn("size", F.size("ranks")).select(
        "line",
        F.xxhash64("ranks").alias("digest"),
        F.when(F.col("size") == 0, F.col("line")).alias("blank"),
        "size",
        *_parity_columns(),
        F.slice("ranks", 1, _max_missing_words(threshold) + 2).alias("prefix"),
    )
    deduplicated = sets.groupBy("digest", "blank", "size", *_PARITIES, "prefix").agg(
        F.min("line").alias("line")
    )
    return deduplicated.drop("digest", "blank")


def _parity_columns() -> Iterator[Column]:
    for name, (min_band, mask, value) in _PARITIES.items():
        subset = (
            f"filter(ranks, rank -> (rank & {mask}) = {value})" if mask else "ranks"
        )
        parity = F.expr(
            f"aggregate({subset}, 0L, (parity, rank) -> parity ^ shiftleft(1L, int(rank & 63)))"
        )
        yield F.when(_size_band(F.col("size")) >= min_band, parity).alias(name)


def _explode_bands(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Emit each set once per `band` that may hold a match of equal or smaller size, with only that band's parities."""
    size, band = F.col("size"), F.col("band")
    # The most similar distinct set is a superset with one extra word.
    can_match = (
        size.cast("long") * (threshold.denominator - threshold.numerator)
        >= threshold.numerator
    )
    band_bounds = {
        "least_band": _size_band(size - _max_missing_words(threshold)),
        "own_band": _size_band(size),
    }
    banded = (
        sets.filter(can_match)
        .withColumns(band_bounds)
        .withColumn("band", F.explode(F.sequence(*band_bounds)))
    )
    parities = {
        name: F.when(band >= min_band, F.col(name)).otherwise(0)
        for name, (min_band, _, _) in _PARITIES.items()
    }
    return banded.withColumns(parities)


def _explode_join_keys(
    sets: DataFrame, threshold: Fraction, frequency_cutoff: int
) -> DataFrame:
    """Return one row per line and join `key`, with `rest`, the number of words from the key's first word onwards.

    A key's low bits encode its band. A row is `indexed` if it can match a line at least as long as its own. The
    shorter of two similar lines always has such a row, so non-indexed rows are never joined with each other.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    size = F.col("size")
    band = F.col("band")
    position = F.col("place")
    prefix = F.posexplode(
        F.slice("prefix", 1, _max_missing_words(threshold) + 1)
    ).alias("place", "word")
    words = (
        _explode_bands(sets, threshold)
        .select("*", prefix)
        .withColumn("rest", size - position)
    )
    max_match_size = F.expr(f"rest * {denominator + numerator}L div {numerator} - size")
    words = words.filter(
        (band == F.col("least_band")) | (band <= _size_band(max_match_size))
    )

    is_frequent = F.shiftright("word", _HASH_BITS) >= frequency_cutoff.bit_length() - 1
    next_words = F.when(
        is_frequent & (band < _FIRST_UNPAIRED_BAND),
        F.slice("prefix", position + 2, F.size("prefix")),
    )
    join_key = (
        F.xxhash64("word", "second").bitwiseAND(_KEY_MASK - _BAND_MASK).bitwiseOR(band)
    )
    is_indexed = (band == F.col("own_band")) & (max_match_size >= size)
    paired = words.withColumn("second", F.explode_outer(next_words))
    return paired.select(
        join_key.alias("key"), is_indexed.alias("indexed"), "line.*", *_FILTER_COLUMNS
    )


def _difference_lower_bound() -> str:
    """Return SQL for a lower bound on the size of the symmetric difference of `this` and `that`.

    The bound is the number of differing parity bits, summed over the four quarters of the hash space.
    """
    full, half, in_half, outside_half = (
        f"this.{name} ^ that.{name}" for name in _PARITIES
    )
    quarters = [
        in_half,
        f"{half} ^ {in_half}",
        outside_half,
        f"{full} ^ {half} ^ {outside_half}",
    ]
    return " + ".join(f"bit_count({bits})" for bits in quarters)


def _join_candidates(
    left: DataFrame,
    right: DataFrame,
    threshold: Fraction,
    condition: str,
    how: str = "inner",
) -> DataFrame:
    """Join `left` (as `this`) to `right` (as `that`) on `key`, with the filters a match's first shared word passes."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    total_size = "(this.size + that.size)"
    parity = f"({_difference_lower_bound()}) * {denominator + numerator}L <= {total_size} * {denominator - numerator}L"
    length = f"least(this.size, that.size) * {denominator}L >= greatest(this.size, that.size) * {numerator}L"
    position = f"least(this.rest, that.rest) * {denominator + numerator}L >= {total_size} * {numerator}L"
    join_condition = F.expr(
        f"this.key = that.key AND {parity} AND {length} AND {position} AND ({condition})"
    )
    return left.alias("this").join(right.alias("that"), join_condition, how)


def _find_candidates(keyed: DataFrame, threshold: Fraction) -> DataFrame:
    """Return keyed rows that pass the filters against another line, with the `previous` key of their line and band."""

    def semi_join(left: DataFrame, right: DataFrame, is_indexed: bool) -> DataFrame:
        is_other_line = "this.doc_id != that.doc_id OR this.number != that.number"
        return _join_candidates(
            left, right, threshold, is_other_line, "semi"
        ).withColumn("indexed", F.lit(is_indexed))

    index, probes = (
        keyed.filter(predicate).drop("indexed")
        for predicate in ("indexed", "NOT indexed")
    )
    num_partitions = _PREFIX_PARTITIONS * int(
        keyed.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    with session_settings(
        keyed.sparkSession, {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        hits = stored(
            semi_join(index, index, True).union(semi_join(probes, index, False)),
            "index-hits",
        )
    probe_hits = hits.filter("NOT indexed")
    filtered_index, _ = BloomFilter.of(probe_hits, "key").split(index, "key")
    candidates = hits.union(semi_join(filtered_index, probe_hits, True))

    candidates = candidates.select(
        "key", "indexed", F.struct("doc_id", "number").alias("line"), *_FILTER_COLUMNS
    )
    band_window = Window.partitionBy(
        "line", F.col("key").bitwiseAND(_BAND_MASK)
    ).orderBy(F.desc("rest"), "key")
    return candidates.withColumn("previous", F.lag("key").over(band_window)).filter(
        "key IS DISTINCT FROM previous"
    )


def _find_similar_lines(
    candidates: DataFrame, lines: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each `line` that is a near-duplicate of an earlier line."""
    contents = stored(
        split_by_ids(lines, candidates.select("line").distinct(), "line")[0],
        "suspect-lines",
    )

    def find_matches(
        left: DataFrame, right: DataFrame, condition: str = "true"
    ) -> DataFrame:
        pairs = _join_candidates(
            left, right, threshold, f"this.line > that.line AND {condition}"
        )
        return _verify_pairs(
            pairs.select("this.line", F.col("that.line").alias("other")),
            contents,
            threshold,
        )

    earliest = candidates.groupBy("key").agg(
        F.min(F.struct("line", *_FILTER_COLUMNS)).alias("earliest")
    )
    matched = find_matches(
        candidates, stored(earliest.select("key", "earliest.*"), "earliest")
    )
    join_sides = F.explode(
        F.when(F.col("indexed"), F.lit([True, False])).otherwise(F.lit([True]))
    )
    unmatched = candidates.join(matched, "line", "anti").withColumn("side", join_sides)
    # Skip pairs that also share the previous key, as they are already compared under that key.
    is_new_pair = (
        "this.side = that.indexed AND coalesce(this.previous != that.previous, true)"
    )
    return matched.union(find_matches(unmatched, candidates, is_new_pair))


def _verify_pairs(
    pairs: DataFrame, contents: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each `line` whose exact Jaccard similarity with a paired `other` line is at least `threshold`."""
    joined = (
        pairs.distinct()
        .join(contents.toDF("other", "other_content"), "other")
        .join(contents, "line")
    )
    word_sets = {
        column: F.array_except(_split_words(column), F.lit([""]))
        for column in ("content", "other_content")
    }
    overlap = F.size(F.array_intersect(*word_sets)).cast("long")
    total_size = F.size("content").cast("long") + F.size("other_content")
    is_similar = (
        overlap * (threshold.denominator + threshold.numerator)
        >= total_size * threshold.numerator
    )
    # Materialise the results before aggregating, so Spark can split the skewed partition of a line with many pairs.
    results = stored(
        joined.withColumns(word_sets).select("line", is_similar.alias("similar")),
        "line-verdicts",
    )
    return results.filter("similar").select("line").distinct()
