"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "\x00\x00 \x00",
    "a b  c\x85",
    "Größe 日本語 🙂 é",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row block mask word count rank size length digest copies part parts range before start end spans tokens "
    "line lines kept score weight queue lot group piece offset content"
).split()


def words(rng: random.Random, count: int, vocabulary: int = 2000) -> list[str]:
    """Generate random words with a heavily skewed frequency distribution."""
    return [
        f"w{int(vocabulary ** rng.random())}é{rng.randrange(3)}" for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy with random word substitutions, insertions and deletions."""
    edited = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randrange(2)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return edited


def make_repetitive_texts(seed: int, count: int = 120) -> dict[int, str | None]:
    """Generate texts by ID with exact and near duplicates, repeating patterns, edge cases, and boilerplate in a third."""
    rng = random.Random(seed)
    boilerplate = words(rng, 30)
    token_lists = [words(rng, 40)]
    for _ in range(count):
        new = words(rng, rng.randrange(1, 60))
        existing = rng.choice(token_lists)
        variants = [
            new,
            existing,
            apply_random_edits(rng, existing + new[:3], 2),
            new + existing[2:20],
            new[:2] * rng.randrange(1, 40),
        ]
        token_lists.append(
            rng.choice(variants)
            + boilerplate * (rng.random() < 0.33)
            + words(rng, rng.randrange(3))
        )
    texts = [
        "".join(word + rng.choice([" "] * 20 + ["\n", "\t ", "  "]) for word in tokens)[
            :-1
        ]
        for tokens in token_lists
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *texts[:10], "a" * 700, "a" * 90]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def make_docs_df(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns."""
    return spark.createDataFrame(
        list(texts.items()), "doc_id long, text string"
    ).coalesce(3)


def add_dirty_data(docs: DataFrame) -> DataFrame:
    """Add duplicate rows, truncated texts under existing IDs, rows with null IDs, and conflicting column names."""
    sample_df = docs.filter("doc_id % 5 = 0")
    truncated_df = sample_df.filter("length(text) > 1").withColumn(
        "text", F.substring("text", 1, 1)
    )
    dirty_df = (
        docs.union(sample_df)
        .union(truncated_df)
        .union(sample_df.withColumn("doc_id", F.lit(None).cast("long")))
    )
    return with_conflicting_columns(dirty_df.coalesce(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with internal operator columns or contain a dot."""
    return df.withColumns(
        {
            name: F.lit(name)
            for name in [*CONFLICTING_COLUMNS, "dotted.name"]
            if name not in df.columns
        }
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect the given columns into a dict keyed by `doc_id`, asserting that the IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    rows_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
