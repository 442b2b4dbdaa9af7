"""Synthetic text generators and DataFrame helpers for the corpus tests."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import collect_sorted_rows

# Fragments that combine into edge cases for a tokenizer's regex, normaliser and merge rules.
_FRAGMENTS = [
    *(
        "a",
        "aa",
        "l",
        "the",
        "ing",
        "1",
        "=",
        "-",
        "<",
        "'",
        "'s",
        "'re",
        "'ll",
        "\0",
        "\x1c",
    ),
    *(" ", "  ", "\n", "\t", "\x85", "\xa0", "　", "é", "é", "İ", "Σ", "中", "😀"),
    *("<|endoftext|>", "<|startoftext|>"),
]


def random_words(seed: int, n_words: int) -> list[str]:
    """Generate random words with no long repeated sequences."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioubdklmnrsté", k=rng.randint(2, 6)))
        for _ in range(n_words)
    ]


def edge_case_texts() -> list[str | None]:
    """Return null, empty, duplicate, very long and random Unicode texts."""
    rng = random.Random(1)
    code_ranges = range(0x20, 0xD800), range(0xE000, 0x32000), range(0x20, 0x21)
    fragment_texts = [
        "".join(rng.choices(_FRAGMENTS, k=rng.randrange(150))) for _ in range(400)
    ]
    unicode_texts = [
        "".join(chr(rng.choice(rng.choice(code_ranges))) for _ in range(80))
        for _ in range(80)
    ]
    long_texts = [
        "a" * 70_001,
        " b" + "=" * 9_001,
        "abc" * 3_000,
        " " * 999,
        " ".join(random_words(2, 120_000)),
    ]
    return [None, "", "twice", "twice", *fragment_texts, *unicode_texts, *long_texts]


def documents(
    spark: SparkSession, texts: Iterable[str | None], *extra_cols: str
) -> DataFrame:
    """Create documents with ids from 0; each of ``extra_cols`` holds its own name as a literal."""
    return create_df_with_ids(spark, enumerate(texts), *extra_cols)


def create_df_with_ids(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)
    return df.select("*", *(lit(name).alias(name) for name in extra_cols))


def collect_column(df: DataFrame, column: str) -> list:
    """Collect one column's values, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def fetch_sql_rows(statement: str, **tables: pa.Table) -> list[tuple]:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return collect_sorted_rows(pa.table(connection.sql(statement)))
