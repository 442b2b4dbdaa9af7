"""Tests for BM25 retrieval against brute-force scoring, and for detecting injected leaks."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from linkweave.llm import bm25, decontamination, jobs
from tests.llm.support import collect_column, documents, random_words
from tests.support import collect_sorted_rows

# These benchmark items are synthetic.
QUESTION = (
    "Which river runs through the old town of Examplia before it reaches the sea?"
)
ANSWER = "The slow green Madeup, which rises in the northern hills."
BENCHMARK_ITEMS = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, "What is two plus two?", "It is four, of course."),
    (3, "哪一条河流经过这座古老的城市", None),
    (4, None, None),
    (5, "Yes", ""),
]
ITEM_SCHEMA = "item_id long, question string, answer string"


def reference_bm25_scores(items, query):
    doc_freq = Counter(term for item in items for term in set(item))
    mean_length = sum(map(len, items)) / len(items)
    for item in items:
        weights = {
            term: math.log(
                1 + (len(items) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * (
                term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(item) / mean_length))
            )
            for term, term_freq in Counter(item).items()
        }
        yield sum(weights.get(term, 0) for term in set(query)) / sum(weights.values())


@pytest.mark.parametrize("block_size", [1, 4, 32])
@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.8])
def test_wand_retrieves_exactly_the_items_above_the_threshold(
    monkeypatch, block_size, threshold
):
    monkeypatch.setattr(bm25, "POSTINGS_PER_BLOCK", block_size)
    rng = random.Random(2)
    zipf_weights = [1 / rank for rank in range(1, 151)]
    items = [
        rng.choices(range(150), zipf_weights, k=rng.randint(1, 25)) for _ in range(200)
    ]
    vocab = sorted({term for item in items for term in item})
    queries = [rng.choices(vocab, k=rng.randint(1, 40)) for _ in range(30)]

    def encode_occurrences(term_lists):
        return np.array(
            [
                (n, vocab.index(term))
                for n, terms in enumerate(term_lists)
                for term in terms
            ]
        ).T

    hits = bm25.retrieve(
        bm25.build_index(*encode_occurrences(items)),
        *encode_occurrences(queries),
        threshold,
    )
    expected = {
        (query_id, item_id): score
        for query_id, terms in enumerate(queries)
        for item_id, score in enumerate(reference_bm25_scores(items, terms))
        if score >= threshold
    }
    assert expected and {hit[:2]: hit[2] for hit in hits} == pytest.approx(expected)


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 250])
def test_detects_injected_leaks_without_false_positives(
    spark, monkeypatch, max_index_bytes
):
    monkeypatch.setattr(decontamination, "MAX_INDEX_BYTES", max_index_bytes)
    shuffled = random.Random(1).sample(QUESTION.split(), len(QUESTION.split()))
    cases = [
        (f"{QUESTION} {ANSWER}", [(1, 1.0, 1.0)]),
        (f"{QUESTION} {ANSWER}", [(1, 1.0, 1.0)]),
        (
            " ".join([*random_words(1, 100_001), QUESTION, *random_words(2, 9)]),
            [(1, 1.0, 0.0)],
        ),
        ("Q: " + QUESTION.upper().replace(" ", " |\n"), [(1, 1.0, 0.0)]),
        (QUESTION.replace("town", "city"), [(1, 13 / 14, 0.0)]),
        (f"They say: {ANSWER}", [(1, 0.0, 1.0)]),
        ("What is two plus two? It is four, of course.", [(2, 1.0, 1.0)]),
        ("请问哪一条河流经过这座古老的城市呢", [(3, 1.0, None)]),
        ("What is two plus two?", []),
        (" ".join(shuffled), []),
        ("Yes", []),
        ("", []),
        (None, []),
    ]
    docs = documents(
        spark, [text for text, _ in cases], "leaks", "contaminated", "item_id"
    )
    items = spark.createDataFrame(BENCHMARK_ITEMS, ITEM_SCHEMA)
    result = decontamination.find_leaks(docs, items, "question", "answer")
    assert result.columns == docs.columns
    rows = result.toArrow().sort_by("doc_id").to_pylist()
    for row, (_, expected) in zip(rows, cases, strict=True):
        leaks = [
            (x["item_id"], x["question_overlap"], x["answer_overlap"])
            for x in row["leaks"]
        ]
        assert (leaks, row["contaminated"]) == (expected, bool(expected))


def test_detects_question_or_answer_regardless_of_other_field_length(spark):
    long_answer = " ".join(random_words(1, 200))
    long_question = " ".join(random_words(2, 200))
    items = [(1, QUESTION, long_answer), (2, long_question, ANSWER)]
    partial_then_full_leak = " ".join(
        [QUESTION, *random_words(3, 1000), QUESTION, long_answer]
    )
    docs = documents(spark, [QUESTION, ANSWER, partial_then_full_leak])
    items = spark.createDataFrame(items, ITEM_SCHEMA)
    leaks = collect_column(
        decontamination.find_leaks(docs, items, "question", "answer"), "leaks"
    )
    assert list(map(len, leaks)) == [1, 1, 1]
    overlaps = [
        (x["item_id"], x["question_overlap"], x["answer_overlap"]) for (x,) in leaks
    ]
    assert overlaps == [(1, 1.0, 0.0), (2, 0.0, 1.0), (1, 1.0, 1.0)]


def test_detects_sufficient_overlap_regardless_of_document_frequency(spark):
    shared_words = random_words(1, 10)
    items = [(n, " ".join(shared_words + random_words(n + 2, 10))) for n in range(40)]
    items = spark.createDataFrame(items, "item_id long, text string")
    texts = [
        shared_words,
        [*shared_words[:5], "gap", *shared_words[5:]],
        shared_words[:9],
    ]
    result = decontamination.find_leaks(documents(spark, map(" ".join, texts)), items)
    assert list(map(len, collect_column(result, "leaks"))) == [40, 40, 0]


def test_detects_item_regardless_of_passage_boundaries(spark):
    item = " ".join(random_words(7, 90))
    docs = documents(
        spark, [" ".join([*random_words(n, n), item, "end"]) for n in range(100, 300)]
    )
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    leaks = collect_column(decontamination.find_leaks(docs, items), "leaks")
    assert {(leak["score"], leak["question_overlap"]) for (leak,) in leaks} == {
        (1.0, 1.0)
    }


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], BENCHMARK_ITEMS), ([QUESTION], []), ([None], BENCHMARK_ITEMS[4:])],
)
def test_empty_tables(spark, texts, items):
    items = spark.createDataFrame(items, ITEM_SCHEMA)
    result = decontamination.find_leaks(documents(spark, texts), items, "question")
    assert collect_column(result, "contaminated") == [False] * len(texts)


def test_detects_leaks_in_sample_corpus(spark, corpus, corpus_texts):
    items = pd.read_parquet(f"{corpus}/benchmark.parquet").text
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in corpus_texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        collect_sorted_rows(
            jobs.benchmark_leaks(spark, corpus).select("doc_id", "contaminated")
        )
        == expected
    )
