"""Jobs that run each corpus operator on its full input table with production settings.

Each job takes a Spark session and the directory containing the Parquet tables ``documents``,
``benchmark``, ``pages`` and ``embeddings``. When an operator's output is as large as the corpus,
the job reports sizes and SHA-256 digests that can be used to compare runs.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
    zeroifnull,
)

from linkweave.llm import (
    boilerplate,
    bpe,
    decontamination,
    embedding_duplicates,
    languages,
    near_duplicates,
    repeated_bytes,
    repeated_windows,
    surrogates,
    token_counts,
)
from linkweave.plans.common import Job

log = logging.getLogger(__name__)

SECRET_CONFIG_KEY = "spark.linkweave.surrogates.secret"

JOBS: dict[str, Job] = {}


def _job(function: Job) -> Job:
    JOBS[function.__name__] = function
    return function


def read_table(spark: SparkSession, input_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_root}/{name}.parquet")


def get_tokenizer_path(name: str) -> str:
    """Resolve a tokenizer file name against the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of a tokenizer, or set TOKENIZER_DIR to where {name} is"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the surrogate secret from the session's ``SECRET_CONFIG_KEY``; empty if unset."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, "")
    if not secret:
        log.warning(
            "%s is unset, so anyone can test guesses against surrogates",
            SECRET_CONFIG_KEY,
        )
    return secret


def _sha256(column: Column | str) -> Column:
    return sha2(column, 256)


@_job
def benchmark_leaks(spark: SparkSession, input_root: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matching items."""
    docs, items = (
        read_table(spark, input_root, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, items).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        coalesce(array_max("leaks.score"), lit(0.0)).alias("score"),
    )


@_job
def document_token_counts(
    spark: SparkSession,
    input_root: str,
    tokenizer: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    docs = read_table(spark, input_root, "documents")
    return token_counts.count_tokens(
        docs, tokenizer or get_tokenizer_path("byte_bpe_50k.json")
    ).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


@_job
def bpe_round_trip(
    spark: SparkSession, input_root: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report digests of its token IDs and decoded text."""
    docs = read_table(spark, input_root, "documents")
    return bpe.round_trip(
        docs, tokenizer or get_tokenizer_path("word_bpe_49k.json")
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


@_job
def document_languages(spark: SparkSession, input_root: str) -> DataFrame:
    """Train on a 75% split of the documents and predict the language of all of them."""
    docs = read_table(spark, input_root, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    dictionaries = languages.train_dictionaries(docs.where(~is_held_out))
    return languages.identify_language(docs, dictionaries).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


@_job
def window_deduplication(
    spark: SparkSession, input_root: str, window: int = 35
) -> DataFrame:
    """Remove word n-grams repeated in the corpus, and report word counts and output digests."""
    deduplicated = repeated_windows.remove_repeats(
        read_table(spark, input_root, "documents"), window
    )
    normalized_text = regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256(trim(normalized_text)).alias("kept_sha256"),
    )


@_job
def byte_deduplication(
    spark: SparkSession, input_root: str, min_length: int = 400
) -> DataFrame:
    """Remove long substrings repeated in the corpus, and report byte counts and output digests."""
    deduplicated = repeated_bytes.remove_repeats(
        read_table(spark, input_root, "documents"), min_length
    )
    return deduplicated.select(
        "doc_id",
        (length("kept_bytes") + col("n_removed")).alias("n_bytes"),
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
    )


@_job
def page_texts(spark: SparkSession, input_root: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = boilerplate.extract_main_text(read_table(spark, input_root, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


@_job
def pseudonymised_documents(spark: SparkSession, input_root: str) -> DataFrame:
    """Replace PII and credentials in each document with surrogate values."""
    docs = read_table(spark, input_root, "documents")
    pseudonymised = surrogates.replace_entities(docs, get_surrogate_secret(spark))
    return pseudonymised.select("doc_id", "text", "n_replaced")


@_job
def near_duplicate_documents(spark: SparkSession, input_root: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and mark one per cluster as kept."""
    clustered = near_duplicates.group_near_duplicates(
        read_table(spark, input_root, "documents")
    )
    return clustered.select("doc_id", "class_id", "kept")


@_job
def near_duplicate_embeddings(spark: SparkSession, input_root: str) -> DataFrame:
    """Cluster each label's embeddings by cosine similarity, and mark one per cluster as kept."""
    embeddings = read_table(spark, input_root, "embeddings")
    clustered = embedding_duplicates.group_embeddings(
        embeddings, min_cosine=0.93, within="label"
    )
    return clustered.select("vec_id", "n_links", "component_id", "kept")
