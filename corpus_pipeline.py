"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes the Spark session, the full output of the previous stage, and the input directory.
All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from linkweave.llm import bpe, decontamination, languages, near_duplicates, surrogates
from linkweave.llm.jobs import read_table, get_surrogate_secret, get_tokenizer_path
from linkweave.llm.texts import temp_column_name
from linkweave.sources.scratch import ScratchSpace, materialize

_ROW = temp_column_name()
_COPY = temp_column_name()


def _wrap_input_rows(docs: DataFrame) -> DataFrame:
    """Select the ID and text, and nest the full row in a struct to avoid column name collisions."""
    return docs.select("doc_id", "text", struct("*").alias(_ROW))


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that can't be confidently classified as one of the languages in ``lang``."""
    classified_df = languages.identify_language(
        _wrap_input_rows(docs), languages.train_dictionaries(docs)
    )
    return classified_df.where(~col("rejected")).select(f"{_ROW}.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    grouped_df = near_duplicates.group_near_duplicates(docs.select("doc_id", "text"))
    duplicate_ids_df = grouped_df.where(~col("kept")).select(col("doc_id").alias(_COPY))
    # The anti join and the deduplication are both keyed on the ID, so they share one shuffle.
    canonical_df = docs.join(duplicate_ids_df, col("doc_id") == col(_COPY), "left_anti")
    return near_duplicates.deduplicate_by_id(canonical_df)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item from the ``benchmark`` table."""
    flagged_df = decontamination.find_leaks(
        _wrap_input_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.where(~col("contaminated")).select(f"{_ROW}.*")


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for modified texts."""
    pseudonymized_df = surrogates.replace_entities(
        _wrap_input_rows(docs), get_surrogate_secret(spark)
    )
    row = col(_ROW).withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("n_replaced") > 0, length("text")).otherwise(row["n_chars"])
        row = row.withField("n_chars", n_chars)
    return pseudonymized_df.select(row.alias(_ROW)).select(f"{_ROW}.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded`` (the text as the model will see it)."""
    encoded_df = bpe.round_trip(docs, get_tokenizer_path("word_bpe_49k.json"))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table under ``sf_dir``.

    Each stage's output is materialized as Parquet in the cluster's shared directory and deleted
    once the next stage completes. The first stage drops texts that are null, empty or contain no
    letters; later stages pass such rows through if given any. Empty input yields empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
            scratch.keep_only(docs)
        return materialize(final_stage(spark, docs, sf_dir))
