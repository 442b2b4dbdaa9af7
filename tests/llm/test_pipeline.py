"""Test the corpus pipeline stage by stage and end to end. The email address is fictitious."""

import pandas as pd
from pyspark.sql.functions import lit

import corpus_pipeline
from linkweave.sources.scratch import materialize
from tests.llm.support import random_words
from tests.support import collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, root, rows, benchmark_rows):
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2).write.parquet(
        f"{root}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(benchmark_rows, "item_id long, text string")
    benchmark_df.coalesce(1).write.parquet(f"{root}/benchmark.parquet")
    return str(root)


def test_each_stage_transforms_rows_and_preserves_schema(spark, tmp_path):
    clean_text, benchmark_text, other_text = (
        " ".join(random_words(seed, 80)) for seed in range(3)
    )
    russian_text = "погода была хорошая и дети играли в саду"
    pii_text = f"{other_text} jo@mail.example"
    texts = [
        None,
        "404",
        clean_text,
        f"{clean_text} again",
        f"see {benchmark_text}",
        pii_text,
        russian_text,
    ]
    rows = [
        (n, text, "ru" if n == 6 else "xx", None, 0) for n, text in enumerate(texts)
    ]
    root = write_corpus(spark, tmp_path, [*rows, rows[2]], [(1, benchmark_text)])
    conflicting_cols = [
        "score",
        "rejected",
        "kept",
        "class_id",
        "contaminated",
        "n_replaced",
    ]
    docs_df = spark.read.parquet(f"{root}/documents.parquet")
    docs_df = docs_df.withColumns({name: lit(name) for name in conflicting_cols})

    expected_ids_by_stage = [[2, 2, 3, 4, 5, 6], [2, 4, 5, 6], [2, 5, 6], [2, 5, 6]]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, root))
        assert docs_df.dtypes == input_df.dtypes
        assert collect_sorted_rows(docs_df.select("doc_id", *conflicting_cols)) == [
            (id_, *conflicting_cols) for id_ in expected
        ]
    result_pdf = (
        corpus_pipeline.tokenize(spark, docs_df, root).toPandas().set_index("doc_id")
    )
    assert (result_pdf.text[2], result_pdf.n_chars[2]) == (clean_text, 0)
    assert "jo@mail" not in result_pdf.text[5] and result_pdf.n_chars[5] == len(
        result_pdf.text[5]
    )
    assert (
        result_pdf.n_tokens == result_pdf.token_ids.map(len)
    ).all() and result_pdf.n_tokens.all()


def test_drops_only_duplicate_and_contaminated_documents_from_sample_corpus(
    spark, corpus, corpus_texts
):
    result_pdf = corpus_pipeline.run(spark, corpus).toPandas()
    benchmark_items = pd.read_parquet(f"{corpus}/benchmark.parquet").text
    assert result_pdf.text.is_unique and len(result_pdf) > 0.8 * len(corpus_texts)
    assert not any(item in text for item in benchmark_items for text in result_pdf.text)


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
