"""DataFrame helpers that avoid shuffling document text and spread skewed keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from logweir.llm.bloom import BloomFilter
from logweir.llm.steps import stored
from logweir.operators.lookup import lookup
from logweir.operators.series import earlier

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def split_by_ids(
    df: DataFrame, ids: DataFrame, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` is in `ids` and the rest. Rows a Bloom filter rules out are not shuffled."""
    ids = stored(ids.select(F.col(key).cast(dict(df.dtypes)[key])), "ids")
    candidates, unmatched = BloomFilter.of(ids, key).split(df, key)
    candidates = candidates.select(key, F.struct("*").alias("row"))
    matched, false_positives = (
        candidates.join(ids, key, how).select("row.*") for how in ("semi", "anti")
    )
    return matched, unmatched.union(false_positives)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest `order_col` for each id.

    Ties go to the row whose JSON representation sorts last. If ids are unique, only the id column is read.
    """
    df = df.where(F.col(key).isNotNull())
    duplicate_ids = df.groupBy(key).count().where("count > 1")
    if duplicate_ids.isEmpty():
        return df
    duplicates, unique = split_by_ids(df, duplicate_ids, key)
    row = F.struct("*")
    ranked = duplicates.select(
        key, row.alias("row"), F.struct(order_col, F.to_json(row)).alias("rank")
    )
    return unique.union(
        ranked.groupBy(key).agg(F.max_by("row", "rank").alias("row")).select("row.*")
    )


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Return `doc_id` (cast to long and deduplicated) and `text`, both non-null."""
    return deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), text_or_empty()))


def with_prefix_sum(
    df: DataFrame, value: Column, order_by: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value` within each group of `keys`, ordered by `order_by`.

    Rows are range-partitioned, so a skewed key spans many tasks. Each partition is summed independently, and one
    total per partition and key is carried forward. The partitions are materialised because their bounds are
    sampled. Keys must not be null, but may be structs that contain nulls.
    """
    group_cols = [*keys, "range"]
    partitioned = stored(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "range", F.spark_partition_id()
        ),
        "ranges",
    )
    totals = partitioned.groupBy(*group_cols).agg(F.sum(value).alias("total"))
    partition_offset = F.sum("total").over(
        earlier(Window.partitionBy(*keys).orderBy("range"))
    )
    local_sum = F.sum(value).over(
        earlier(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return (
        partitioned.join(
            totals.select(*group_cols, partition_offset.alias("carried")), group_cols
        )
        .withColumn("before", F.zeroifnull("carried") + F.zeroifnull(local_sum))
        .drop("range", "carried")
    )


def find_skewed_keys(df: DataFrame, key: str, weight: Column, limit: int) -> DataFrame:
    """Return the keys whose total `weight` exceeds `limit`, with `parts`, the number of salt buckets each needs."""
    return (
        df.groupBy(key)
        .agg(F.ceil(F.sum(weight) / limit).alias("parts"))
        .where("parts > 1")
    )


def with_salt(
    df: DataFrame, skewed_keys: DataFrame, key: str, hash_cols: Sequence[str]
) -> DataFrame:
    """Add the salt column `part`: a hash bucket of `hash_cols` for keys in `skewed_keys`, and 0 otherwise."""
    salt = F.pmod(F.xxhash64(*hash_cols), F.coalesce("parts", F.lit(1)))
    return (
        lookup(df, skewed_keys, [key], hash_cols).withColumn("part", salt).drop("parts")
    )


def cogroup_salted(
    queries: DataFrame, index: DataFrame, key: str, skewed_keys: DataFrame, id_col: str
) -> PandasCogroupedOps:
    """Cogroup salted `queries` with `index`, which is replicated to every salt and must have few rows per key."""
    skewed_keys = stored(skewed_keys, "query-blocks")
    all_salts = F.explode(
        F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)
    )
    replicated = (
        lookup(index, skewed_keys, [key], [key])
        .withColumn("part", all_salts)
        .drop("parts")
    )
    return (
        with_salt(queries, skewed_keys, key, [id_col])
        .groupBy(key, "part")
        .cogroup(replicated.groupBy(key, "part"))
    )
