"""Test token counts, token IDs and decoded text against the tokenizers library."""

import json
from hashlib import sha256
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from linkweave.llm import bpe, jobs, token_counts
from linkweave.llm.vocabulary import UnsupportedTokenizerError
from tests.llm.support import edge_case_texts, collect_column, documents
from tests.support import collect_sorted_rows

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_ENDS = "word_bpe_49k.json"


def tokenize_with_reference(name, texts):
    """Return the token IDs and decoded texts produced by the tokenizers library."""
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path(name))
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    return ids, [
        tokenizer.decode(token_ids, skip_special_tokens=False) for token_ids in ids
    ]


@pytest.mark.parametrize(
    ("max_states", "chunks_per_scan"), [(300_000, 4096), (500, 257)]
)
def test_edge_case_token_counts_match_reference(
    spark, monkeypatch, max_states, chunks_per_scan
):
    monkeypatch.setattr(token_counts, "MAX_STATES", max_states)
    monkeypatch.setattr(token_counts, "CHUNKS_PER_SCAN", chunks_per_scan)
    texts = edge_case_texts()
    docs_df = documents(spark, texts, "n_tokens", "note")
    counts_df = token_counts.count_tokens(docs_df, jobs.get_tokenizer_path(BYTE_LEVEL))
    assert counts_df.columns == docs_df.columns
    assert collect_column(counts_df, "n_tokens") == list(
        map(len, tokenize_with_reference(BYTE_LEVEL, texts)[0])
    )


def test_count_tokens_rejects_unsupported_tokenizer_pattern(spark):
    with pytest.raises(UnsupportedTokenizerError):
        token_counts.count_tokens(
            documents(spark, []), jobs.get_tokenizer_path(WORD_ENDS)
        )


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_ENDS])
def test_edge_case_round_trip_matches_reference(spark, name):
    texts = edge_case_texts()
    docs_df = documents(spark, texts, "token_ids", "decoded")
    actual = (
        bpe.round_trip(docs_df, jobs.get_tokenizer_path(name))
        .toArrow()
        .sort_by("doc_id")
    )
    assert actual.column_names == docs_df.columns
    assert (
        actual["token_ids"].to_pylist(),
        actual["decoded"].to_pylist(),
    ) == tokenize_with_reference(name, texts)


def test_encode_rejects_tokenizer_whose_tokens_may_span_words(spark, tmp_path):
    spec = json.loads(Path(jobs.get_tokenizer_path(BYTE_LEVEL)).read_text())
    spec["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "unsplit.json").write_text(json.dumps(spec))
    with pytest.raises(UnsupportedTokenizerError, match="white space"):
        bpe.encode(documents(spark, []), tmp_path / "unsplit.json")


def test_byte_level_round_trip_is_lossless(spark):
    texts = edge_case_texts()[:200]
    path = jobs.get_tokenizer_path(BYTE_LEVEL)
    decoded_df = bpe.decode(bpe.encode(documents(spark, texts), path), path)
    assert collect_column(decoded_df, "decoded") == [text or "" for text in texts]


def test_decode_skips_invalid_token_ids(spark):
    id_lists = [None, [], [64, None, -5, 999_999, 65], [127]]
    tokens_df = spark.createDataFrame(
        enumerate(id_lists), "doc_id long, token_ids array<int>"
    ).coalesce(1)
    decoded_df = bpe.decode(tokens_df, jobs.get_tokenizer_path(BYTE_LEVEL))
    assert collect_column(decoded_df, "decoded") == [
        "",
        "",
        "ab",
        "\N{REPLACEMENT CHARACTER}",
    ]


@pytest.mark.parametrize(
    "operator", [token_counts.count_tokens, bpe.encode, bpe.round_trip]
)
def test_empty_input_returns_empty_result(spark, operator):
    assert (
        collect_sorted_rows(
            operator(documents(spark, []), jobs.get_tokenizer_path(BYTE_LEVEL))
        )
        == []
    )


def test_sample_corpus_token_counts_match_reference(spark, corpus, corpus_texts):
    ids, _ = tokenize_with_reference(BYTE_LEVEL, corpus_texts.values())
    assert collect_sorted_rows(jobs.document_token_counts(spark, corpus)) == [
        (doc_id, len(text.encode()), len(token_ids), len(token_ids) > 1024)
        for (doc_id, text), token_ids in zip(corpus_texts.items(), ids)
    ]


def test_sample_corpus_round_trip_digests_match_reference(spark, corpus, corpus_texts):
    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    assert collect_sorted_rows(jobs.bpe_round_trip(spark, corpus)) == [
        (doc_id, len(ids), hash_text(" ".join(map(str, ids))), hash_text(decoded))
        for doc_id, ids, decoded in zip(
            corpus_texts, *tokenize_with_reference(WORD_ENDS, corpus_texts.values())
        )
    ]
