"""Tests for language identification on held-out documents and edge cases."""

import zlib

import pandas as pd
import pytest

from linkweave.llm import jobs, languages
from tests.llm.support import documents
from tests.support import collect_sorted_rows

SAMPLES = {
    "en": "it was fine weather and the children were playing in a garden with their friends",
    "de": "das wetter war schön und die kinder spielten mit ihren freunden im garten",
    "ru": "погода была хорошая и дети играли в саду со своими друзьями",
}
DICTIONARIES = {lang: text.encode() for lang, text in SAMPLES.items()}


def predict_languages(spark, texts, dictionaries):
    docs = documents(spark, texts, "lang_pred", "score", "lang")
    rows = (
        languages.identify_language(docs, dictionaries)
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    return [(row["lang_pred"], row["rejected"]) for row in rows]


def test_held_out_accuracy(spark, sample_tables):
    root = sample_tables / "sf0.01"
    result = jobs.document_languages(spark, root).toPandas()
    result = result.merge(pd.read_parquet(root / "documents.parquet"))
    assert (
        result.held_out
        == [zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result.doc_id]
    ).all()
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.98
    # The sample has a few two-word and bilingual texts, which are correctly rejected as ambiguous.
    assert result.rejected.mean() < 0.01


def test_classifies_clear_ambiguous_and_edge_case_texts(spark):
    cases = {
        "THE CHILDREN WERE PLAYING": ("en", False),
        "Die Kinder spielten im Garten. " * 20_000: ("de", False),
        "Дети играли в саду": ("ru", False),
        "這是一種沒有學過的語言": ("de", True),
        "12 + 34 = 46!": ("und", True),
        "": ("und", True),
        None: ("und", True),
    }
    assert (
        predict_languages(spark, [*cases, *cases], DICTIONARIES)
        == [*cases.values()] * 2
    )


def test_handles_fewer_than_two_languages_and_empty_input(spark):
    assert predict_languages(spark, ["anything"], {"en": b"e"}) == [("en", False)]
    assert predict_languages(spark, ["anything"], {}) == [("und", True)]
    assert (
        collect_sorted_rows(
            languages.identify_language(documents(spark, []), DICTIONARIES)
        )
        == []
    )


def test_training_ignores_duplicates_order_and_invalid_rows(spark, monkeypatch):
    rows = [*SAMPLES.items(), (None, "unlabelled"), ("fr", None), ("es", "123")]
    labelled_df = spark.createDataFrame(rows[::-1] * 50, "lang string, text string")
    assert languages.train_dictionaries(labelled_df) == DICTIONARIES
    monkeypatch.setattr(languages, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        languages.train_dictionaries(labelled_df)
