"""Test word-level and byte-level substring deduplication against brute-force window counts."""

import os
import random
from collections import Counter
from hashlib import sha256
from itertools import compress, groupby, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from linkweave.llm import (
    jobs,
    jobs_sql,
    repeated_bytes,
    repeated_windows,
    suffix_arrays,
)
from linkweave.llm.arrays import lengths_to_offsets
from tests.llm.support import (
    documents,
    random_words,
    create_df_with_ids,
    fetch_sql_rows,
)
from tests.support import collect_sorted_rows


def reference_keep_masks(sequences, width):
    """Return a mask per sequence that is True for elements outside every repeated window."""
    windows = [
        [seq[i : i + width] for i in range(len(seq) - width + 1)] for seq in sequences
    ]
    counts = Counter(window for seq_windows in windows for window in seq_windows)
    masks = [np.ones(len(seq), bool) for seq in sequences]
    for mask, seq_windows in zip(masks, windows):
        for i in (i for i, window in enumerate(seq_windows) if counts[window] > 1):
            mask[i : i + width] = False
    return masks


def count_removed_spans(keep_mask):
    return sum(not keep for keep, _ in groupby(keep_mask))


def texts_with_repeats():
    """Return duplicate, overlapping and periodic texts, boilerplate in many contexts, and edge cases."""
    rng = random.Random(3)
    source = random_words(3, 300)
    boilerplate = " ".join(random_words(4, 5))
    excerpt_starts = [rng.randrange(280) for _ in range(25)]
    return [
        *(
            None,
            "",
            " \t\n",
            "short",
            "short",
            " ".join(source[:40]),
            " ".join(source[:40]),
        ),
        *(
            " ".join([*random_words(i, 9), *source[i : i + rng.randrange(14)], "z"])
            for i in excerpt_starts
        ),
        *(
            f"{rng.choice(source[:6])} {boilerplate} {rng.choice(source[:6])} {n}"
            for n in range(70)
        ),
        *(
            "ab" * 2000,
            "la " * 900,
            "é" * 21,
            "one two three four five six seven eight " * 2,
        ),
        "\x0b".join(source[100:130]) + "\xa0end",
        " ".join([*random_words(5, 60_000), *source[200:240]]),
    ]


@pytest.mark.parametrize("max_fan_out", [4096, 3])
def test_repeated_windows_are_removed(spark, monkeypatch, max_fan_out):
    monkeypatch.setattr(repeated_windows, "MAX_FAN_OUT", max_fan_out)
    texts = texts_with_repeats()
    words = [tuple((text or "").encode().split()) for text in texts]
    docs_df = documents(spark, texts, "spans", "n_words", "start", "bucket")
    actual = (
        repeated_windows.remove_repeats(docs_df, 6)
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    for row, doc_words, keep_mask in zip(
        actual, words, reference_keep_masks(words, 6), strict=True
    ):
        assert row["text"].encode().split() == list(compress(doc_words, keep_mask))
        assert (row["n_words"], row["n_removed"]) == (len(doc_words), sum(~keep_mask))
        assert (len(row["spans"]), row["start"]) == (
            count_removed_spans(keep_mask),
            "start",
        )


@pytest.mark.parametrize("max_variants", [1000, 2])
def test_repeated_bytes_are_removed(spark, monkeypatch, max_variants):
    monkeypatch.setattr(repeated_bytes, "MAX_VARIANTS_PER_ANCHOR", max_variants)
    texts = texts_with_repeats()
    encoded = [(text or "").encode() for text in texts]
    docs_df = documents(spark, texts, "spans", "kept_bytes", "start", "anchor")
    actual = (
        repeated_bytes.remove_repeats(docs_df, 36)
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    for row, doc_bytes, keep_mask in zip(
        actual, encoded, reference_keep_masks(encoded, 36), strict=True
    ):
        assert row["kept_bytes"] == bytes(compress(doc_bytes, keep_mask))
        assert row["text"] == row["kept_bytes"].decode(errors="ignore")
        assert (row["n_removed"], len(row["spans"])) == (
            sum(~keep_mask),
            count_removed_spans(keep_mask),
        )
        assert row["anchor"] == "anchor"


@pytest.mark.parametrize(
    ("module", "width"), [(repeated_windows, 3), (repeated_bytes, 12)]
)
def test_duplicate_rows_are_emptied_and_null_id_row_is_unchanged(spark, module, width):
    text = "the same five words again"
    docs_df = create_df_with_ids(
        spark, [(-1, text), (-1, text), (None, text), (2**62, "a\n\nb  c d")]
    )
    result_df = module.remove_repeats(docs_df, width).select("doc_id", "text")
    assert collect_sorted_rows(result_df) == [
        (None, text),
        (-1, ""),
        (-1, ""),
        (2**62, "a\n\nb  c d"),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
@pytest.mark.parametrize("module", [repeated_windows, repeated_bytes])
def test_handles_corpus_with_no_windows(spark, module, texts):
    result_df = module.remove_repeats(documents(spark, texts)).select(
        "text", "n_removed"
    )
    assert collect_sorted_rows(result_df) == [("", 0)] * len(texts)


@pytest.mark.parametrize("seed", range(40))
def test_suffix_and_lcp_arrays_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(0, 60, rng.integers(1, 6))
    limit = rng.integers(1, 12)
    letters = rng.integers(0, rng.integers(1, 4), lengths.sum())
    symbols, _ = suffix_arrays.with_sentinels(letters, lengths_to_offsets(lengths))
    suffix_array, _ = suffix_arrays.build_suffix_array(symbols)
    suffixes = [symbols[start:].tolist() for start in suffix_array]
    assert suffixes == sorted(suffixes) and len(set(suffix_array)) == len(symbols)
    lcp_array = suffix_arrays.build_bounded_lcp_array(
        symbols, suffix_array, len(lengths), limit
    )
    expected = (
        min(len(os.path.commonprefix(pair)), limit) for pair in pairwise(suffixes)
    )
    assert lcp_array.tolist() == [0, *expected]


def test_sample_corpus_window_deduplication_matches_reference_sql(spark, corpus):
    table = pq.read_table(f"{corpus}/documents.parquet")
    expected = fetch_sql_rows(jobs_sql.WINDOW_DEDUPLICATION, documents=table)
    assert collect_sorted_rows(jobs.window_deduplication(spark, corpus)) == expected


def test_sample_corpus_byte_deduplication_matches_reference(
    spark, corpus, corpus_texts
):
    encoded = [text.encode() for text in corpus_texts.values()]
    actual = collect_sorted_rows(jobs.byte_deduplication(spark, corpus))
    masks = reference_keep_masks(encoded, 400)
    for row, doc_id, doc_bytes, keep_mask in zip(
        actual, corpus_texts, encoded, masks, strict=True
    ):
        digest = sha256(bytes(compress(doc_bytes, keep_mask))).hexdigest()
        assert row == (
            doc_id,
            len(doc_bytes),
            sum(~keep_mask),
            count_removed_spans(keep_mask),
            digest,
        )
