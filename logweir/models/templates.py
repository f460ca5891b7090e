"""Mine message templates from logs without predefined rules for recognising variables.

Among lines with the same word count, a template's constant words occur in all of its distinct lines, while each
value of a variable occurs in only some. A word is therefore treated as a variable if it occurs in far fewer
distinct lines than the other words in its line. Frequent values that this test misses are handled by merging
patterns that differ at a single position. Case and whitespace are normalised.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.operators.lookup import lookup
from logweir.sources.storage import materialize

WILDCARD = "<*>"

_SLOT_COLUMNS = ["length", "place", "word"]
# A word is constant if its distinct-line frequency is at least this fraction of the median for its line.
_FIXED_RATIO = 0.5


def learn_templates(
    records: DataFrame, min_records: int = 3, min_variants: int = 4
) -> DataFrame:
    """Return `template_id` and `template` for each distinct record, with variables replaced by `WILDCARD`.

    Each line of a message is matched separately. The message template lists the distinct line templates in order,
    so stack traces match regardless of depth. A word needs `min_records` occurrences to enter the vocabulary, and a
    position with `min_variants` distinct words in otherwise identical patterns is a variable. A null message has a
    null template.
    """
    lines = _explode_lines(
        records.select("record_id", "message").dropDuplicates(["record_id"]),
        "record_id",
        "message",
    )
    lines = materialize(
        lines.withColumn("digest", F.unhex(F.md5("text"))), "record-lines"
    )
    distinct_lines = (
        lines.dropna(subset="text")
        .groupBy("digest", "text")
        .agg(F.count("*").alias("records"))
    )
    distinct_lines = materialize(distinct_lines, "different-lines")
    line_patterns = _extract_line_patterns(
        distinct_lines, _build_vocabulary(distinct_lines, min_records)
    )
    patterns = _concat_lines(
        lookup(lines.drop("text"), line_patterns, ["digest"], ["record_id"]),
        "record_id",
        "pattern",
    )
    patterns = materialize(patterns, "record-patterns")
    pattern_lines = materialize(
        _explode_lines(
            patterns.select("pattern").dropna().distinct(), "pattern", "pattern"
        ),
        "pattern-lines",
    )
    merged = lookup(
        pattern_lines,
        _merge_variants(pattern_lines.select("text").distinct(), min_variants),
        ["text"],
        ["pattern"],
    )
    templates = _concat_lines(merged, "pattern", "template")
    templates = templates.select(
        "pattern", F.xxhash64("template").alias("template_id"), "template"
    )
    return lookup(patterns, templates, ["pattern"], spread_by=["record_id"]).drop(
        "pattern"
    )


def _explode_lines(df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    lines = df.select(
        key_col,
        F.posexplode_outer(F.split(F.lower(text_col), "\n")).alias("line", "text"),
    )
    return lines.withColumn(
        "text", F.trim(F.regexp_replace("text", r"\s{2,}|[^\S ]", " "))
    )


def _concat_lines(lines: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Concatenate each key's distinct non-empty lines in order. The result is null if all its lines are null."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("line", text_col)))[text_col]
    concatenated = F.array_join(
        F.array_distinct(F.array_remove(sorted_lines, "")), "\n"
    )
    return lines.groupBy(key_col).agg(
        F.when(F.count(text_col) > 0, concatenated).alias(text_col)
    )


def _words(df: DataFrame, text_col: str, *keep_cols: str) -> DataFrame:
    tokenized = df.withColumn("words", F.split(text_col, " ")).withColumn(
        "length", F.size("words")
    )
    return tokenized.select(
        *keep_cols, "length", F.posexplode_outer("words").alias("place", "word")
    )


def _build_vocabulary(distinct_lines: DataFrame, min_records: int) -> DataFrame:
    """Count distinct lines (`spread`) for each (line length, position, word) seen at least `min_records` times."""
    grouped = _words(distinct_lines, "text", "records").groupBy(*_SLOT_COLUMNS)
    word_counts = grouped.agg(
        F.count("*").alias("spread"), F.sum("records").alias("records")
    )
    return word_counts.filter(F.col("records") >= min_records).drop("records")


def _extract_line_patterns(
    distinct_lines: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Build a `pattern` for each distinct line by replacing low-frequency words with `WILDCARD`."""
    word_struct = F.struct(
        "place", "word", F.coalesce("spread", F.lit(0)).alias("spread")
    )
    matched = (
        lookup(
            _words(distinct_lines, "text", "digest"),
            vocabulary,
            _SLOT_COLUMNS,
            spread_by=["digest"],
        )
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list(word_struct)).alias("words"))
        .withColumn("spreads", F.sort_array("words.spread", asc=False))
    )
    median = F.element_at("spreads", F.ceil(F.size("spreads") / 2).cast("int"))
    # Out-of-vocabulary words are variables, unless the line has fewer than two known words, making it a one-off.
    threshold = F.greatest(
        _FIXED_RATIO * median, F.least(F.zeroifnull(F.get("spreads", 1)), F.lit(1))
    )
    masked_words = F.transform(
        "words",
        lambda x: F.when(x["spread"] >= F.col("least"), x["word"]).otherwise(WILDCARD),
    )
    return matched.withColumn("least", threshold).select(
        "digest", F.array_join(masked_words, " ").alias("pattern")
    )


def _merge_variants(patterns: DataFrame, min_variants: int) -> DataFrame:
    """Map each line pattern in `text` to its `template`. Iterations only add wildcards, so the loop terminates."""
    mapping = patterns.withColumn("template", F.col("text"))
    while True:
        mapping = materialize(mapping, "line-templates")
        generalized = materialize(
            _generalize_templates(mapping.select("template").distinct(), min_variants),
            "widened-templates",
        )
        if generalized.isEmpty():
            return mapping
        updated_template = F.coalesce("wider", "template").alias("template")
        mapping = lookup(mapping, generalized, ["template"], spread_by=["text"]).select(
            "text", updated_template
        )


def _generalize_templates(templates: DataFrame, min_variants: int) -> DataFrame:
    """Return the templates that have variants at some positions, with the generalized form in `wider`.

    Templates that differ at one position are grouped by a hash of their other words to avoid pairwise comparisons.
    """

    def hash_word(word: Column, position: Column) -> Column:
        return F.xxhash64(word, position)

    words = F.split("template", " ")
    template_hash = F.aggregate(
        F.transform(words, hash_word),
        F.lit(0).cast("long"),
        lambda acc, x: acc.bitwiseXOR(x),
    )
    hashed = templates.withColumn("whole", template_hash)
    is_wildcard = F.col("word") == WILDCARD
    context_hash = F.col("whole").bitwiseXOR(hash_word(F.col("word"), F.col("place")))
    positions = _words(hashed, "template", "whole").withColumn("rest", context_hash)
    is_variable = F.bool_or(is_wildcard) | (F.count("*") >= min_variants)
    variable_positions = (
        positions.groupBy("rest", "place")
        .agg(is_variable.alias("varies"))
        .filter("varies")
    )
    to_mask = F.collect_set(F.when(F.col("varies"), F.col("place")))
    # Keep at least one constant word, or all short lines would collapse into a single template.
    to_mask = F.when(F.count("varies") < F.count("*"), to_mask).otherwise(
        F.array_remove(to_mask, F.min("place"))
    )
    masks = (
        lookup(
            positions.filter(~is_wildcard),
            variable_positions,
            ["rest", "place"],
            spread_by=["whole"],
        )
        .groupBy("whole")
        .agg(to_mask.alias("places"))
        .filter(F.size("places") > 0)
    )
    masked_words = F.transform(
        words,
        lambda word, pos: F.when(F.array_contains("places", pos), WILDCARD).otherwise(
            word
        ),
    )
    return hashed.join(masks, "whole").select(
        "template", F.array_join(masked_words, " ").alias("wider")
    )
