"""Small synthetic corpora, including the edge cases that every operator must handle."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Zwei  WÖRTER",
    "nul\0 no break \x1c 😀 İ end",
]
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "row",
    "score",
    "salt",
    "fingerprint",
    "matches",
    "findings",
    "size",
    "pattern",
    "rank",
    "toxic",
    "a.b`c",
]


def make_df_with_conflicting_columns(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a DataFrame from the rows and append any `CONFLICTING_COLUMNS` not already in the schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in arrow_schema.names
    ]
    return spark.createDataFrame(table).select("*", *extra_columns)


def make_random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def make_corpus_with_duplicates(seed: int = 0) -> list[tuple[int, str | None]]:
    """Generate exact and near duplicates, shared passages, repetitive texts, a very long text and edge cases, with random IDs."""
    rng = random.Random(seed)
    original = make_random_text(rng, 300)
    passage = make_random_text(rng, 90)
    texts = [
        *EDGE_CASE_TEXTS,
        *[original] * 5,
        *(apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(30)),
        *(
            f"{make_random_text(rng, 30)} {passage[rng.randrange(60) : -rng.randrange(1, 90)]}\n{make_random_text(rng, 9)}"
            for _ in range(40)
        ),
        *(make_random_text(rng, rng.randrange(200)) for _ in range(20)),
        "la " * 400,
        "x" * 900,
        f"{passage}\t{passage}",
        f"{make_random_text(rng, 20_000)} {original}",
    ]
    return list(zip(rng.sample(range(-50, 10**12), len(texts)), texts))
