"""Predefined queries that run the operators on a data directory with production settings.

Each query takes `(spark, data_dir)` and summarizes the operator's output with counts and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm import tables
from logweir.llm.byte_cnn import ByteNetwork
from logweir.llm.exact_dedup import find_exact_duplicates
from logweir.llm.jaccard_join import find_jaccard_components
from logweir.llm.line_dedup import remove_similar_lines
from logweir.llm.mixing import CorpusMix, mix_sources, assign_cyclic_weights
from logweir.llm.neighbours import VectorIndex
from logweir.llm.packing import split_into_pieces, pack_pieces
from logweir.llm.quality import fit_quality_classifier, quality_score
from logweir.llm.records import TokenRecords
from logweir.llm.substring_dedup import remove_repeated_passages
from logweir.llm.suffix_dedup import remove_repeated_bytes
from logweir.llm.tokens import ID_TYPE, tokenize, resolve_tokenizer_path
from logweir.sources.storage import create_temp_dir

TOKENIZER_FILENAME = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
SOURCE_WEIGHTS = (3, 1, 2)
QUALITY_THRESHOLD = 0.7


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    flagged_docs = find_exact_duplicates(tables.documents(spark, data_dir))
    return flagged_docs.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_DEDUP_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM hashed
"""


def build_production_mix(docs: DataFrame) -> CorpusMix:
    """Mix sources with cyclic weights 3, 1 and 2, a budget of 150% of the total word count, and at most two epochs."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), budget=1.5, max_epochs=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its source's target and the number of words it contributes to the mix."""
    shares = build_production_mix(tables.documents(spark, data_dir)).shares
    return shares.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def build_production_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents with end token 0 and split them into pieces of at most 2048 tokens, each with a checksum."""
    pieces = split_into_pieces(
        tokenize(docs, resolve_tokenizer_path(TOKENIZER_FILENAME), end_id=0),
        SEQUENCE_LENGTH,
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id and offset of each document piece after packing into 2048-token sequences."""
    return pack_pieces(
        build_production_pieces(tables.documents(spark, data_dir)).drop("ids"),
        SEQUENCE_LENGTH,
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records with end token 2, then read back and summarize each record."""
    dataset = TokenRecords(spark, create_temp_dir(spark, "token-records"))
    dataset.write(
        tables.documents(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        end_id=2,
    )
    n_tokens = (F.length("ids") / ID_TYPE.itemsize).cast("long")
    return dataset.read().select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def _count_removed_units() -> Column:
    return F.expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    ).alias("n_removed")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 35-word passages that occur more than once in the corpus."""
    cleaned = remove_repeated_passages(tables.documents(spark, data_dir), window=35)
    return cleaned.select(
        "doc_id",
        "n_words",
        _count_removed_units(),
        F.sha2("text", 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
repeats AS (SELECT doc_id, word, place, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows),
marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings that occur in an earlier document."""
    cleaned = remove_repeated_bytes(tables.documents(spark, data_dir), length=50)
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        _count_removed_units(),
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that share at least 80% of their words with an earlier line from each document."""
    return remove_similar_lines(tables.documents(spark, data_dir), threshold=0.8)


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, linked by Jaccard similarity >= 0.9 on 3-word shingles."""
    return find_jaccard_components(
        tables.documents(spark, data_dir), words=3, threshold=0.9
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def fit_production_network(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train the quality classifier on a data directory, holding out the labels of a quarter of its documents."""
    return fit_quality_classifier(
        tables.documents(spark, data_dir),
        tables.labels(spark, data_dir).filter(~_is_held_out()),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out of training."""
    score = quality_score(fit_production_network(spark, data_dir))
    scored = tables.documents(spark, data_dir).select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = tables.read_embeddings(spark, data_dir)
    return VectorIndex.build(embeddings).nearest(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )
