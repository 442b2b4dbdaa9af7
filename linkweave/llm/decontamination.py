"""Detect training documents that are contaminated with test set items.

Test items are stored in a BM25 index of word bigrams, with separate entries for the full item, its
question and its answer. Each document passage is used as a query, and block-max WAND retrieves all
entries above a score threshold. Candidates are then verified by the n-gram overlap of their
question and answer with the passage. The corpus is read once and never shuffled.
"""

import math
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    length,
    octet_length,
    pmod,
    regexp_extract,
    size,
    sort_array,
    substr,
    when,
    xxhash64,
)

from linkweave.llm.arrays import (
    interval_mask,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    rolling_hashes,
)
from linkweave.llm.bm25 import (
    InvertedIndex,
    apply_boosts,
    build_index,
    score_lower_bounds,
    retrieve,
    score_item,
)
from linkweave.llm.texts import (
    annotate,
    hash_strings,
    split_words,
    temp_column_name,
    sanitize_text,
)

MAX_INDEX_BYTES = 16 << 20

_TERM_WORDS = 2
_MIN_STRIDE = 64
_ITEM_OVERHEAD_BYTES = 32
_ROUNDING_MARGIN = 1e-6
_LEAK = "struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>"


class LeakCriteria(NamedTuple):
    """Thresholds for flagging a passage as a leak of a test item.

    An item's word overlaps if it is in an n-gram of ``run_words`` words that also occurs in the
    passage. A leak requires an overlap ratio of ``min_overlap`` for the question or the full item.
    A question shorter than ``telling_words`` words is not sufficient without its answer, whereas an
    answer of at least that length is sufficient on its own.

    A passage is a candidate if it reaches ``min_score`` relative to the self-match score of the
    item, its question or its answer. If a sufficient overlap could score less, as with a common
    phrase, the threshold is lowered to that score. There are therefore no false negatives among
    leaks that share a bigram with their item.
    """

    min_score: float = 0.25
    run_words: int = 5
    min_overlap: float = 0.5
    telling_words: int = 8


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    question: str = "text",
    answer: str | None = None,
    criteria: LeakCriteria = LeakCriteria(),
) -> DataFrame:
    """Search each document's full ``text`` for test items and add ``leaks`` and ``contaminated``.

    ``items`` has an integer ``item_id`` and the text columns named by ``question`` and ``answer``.
    Without an answer column, the last sentence of a multi-sentence item is used as its answer. Each
    leak holds the ``item_id``, the best passage's ``score``, and the ratios ``question_overlap``
    and ``answer_overlap`` (null for a part with no words). The score is relative to the full item's
    score, even if only one part leaked. Case and punctuation are ignored.

    Null and empty texts are never flagged, and an empty test set flags nothing. Items with fewer
    than two words never match, duplicate item rows count once, and duplicate documents are checked
    independently. A test set larger than ``MAX_INDEX_BYTES`` is sharded into indexes of about that
    size.
    """
    if answer is None:
        text = sanitize_text(question)
        question_text = regexp_extract(text, r"(?s)^(.*(?:[.?!]\s|\n))(?=\s*\S)", 1)
        question_text = when(question_text != "", question_text).otherwise(text)
        parts = question_text, substr(text, length(question_text) + 1)
    else:
        parts = sanitize_text(question), sanitize_text(answer)
    items = items.select(col("item_id").cast("long"), *parts).toDF(
        "id", "question", "answer"
    )
    item_bytes = (
        octet_length("question") + octet_length("answer") + _ITEM_OVERHEAD_BYTES
    )
    n_shards = math.ceil(
        (items.agg(F.sum(item_bytes)).first()[0] or 1) / MAX_INDEX_BYTES
    )

    all_leaks_col = temp_column_name()
    docs = docs.withColumn(all_leaks_col, array().cast(f"array<{_LEAK}>"))
    for shard_id in range(n_shards):
        shard = items.where(
            pmod(xxhash64(*items.columns), n_shards) == shard_id
        ).distinct()
        docs = _find_leaks_broadcast(docs, shard.toArrow(), criteria)
        docs = docs.withColumn(all_leaks_col, concat(all_leaks_col, "leaks"))
    output_columns = {
        "leaks": sort_array(all_leaks_col),
        "contaminated": size(all_leaks_col) > 0,
    }
    return docs.withColumns(output_columns).drop(all_leaks_col)


def _find_leaks_broadcast(
    docs: DataFrame, items: pa.Table, criteria: LeakCriteria
) -> DataFrame:
    """Add the ``leaks`` column for a test set that is small enough to broadcast."""
    qa_pairs = zip(items["question"].to_pylist(), items["answer"].to_pylist())
    words, offsets = _hash_normalized_words(
        pa.array([text for pair in qa_pairs for text in pair], pa.string())
    )
    index, boosts = _build_item_index(words, offsets, criteria)
    test_set = items["id"].to_pylist(), words, offsets, tuple(index), boosts
    return annotate(
        docs,
        partial(_LeakDetector, criteria=criteria),
        test_set,
        f"leaks array<{_LEAK}>",
    )


def _build_item_index(
    words: np.ndarray, offsets: np.ndarray, criteria: LeakCriteria
) -> tuple[InvertedIndex, np.ndarray]:
    """Return an index of full items, questions and answers (in that order) and per-entry boosts.

    Each boost scales the minimum possible score of a leak of that entry up to ``min_score``.
    """
    item_starts = offsets[:-1:2]
    answer_starts = offsets[1::2]
    item_ends = offsets[2::2]
    starts = np.concatenate([item_starts, item_starts, answer_starts])
    lengths = np.concatenate([item_ends, answer_starts, item_ends]) - starts
    min_words = np.tile(np.minimum(criteria.telling_words, item_ends - item_starts), 3)
    n_terms = np.maximum(lengths - _TERM_WORDS + 1, 0) * (lengths >= min_words)
    occurrences = (
        lengths_to_segment_ids(n_terms),
        rolling_hashes(words, _TERM_WORDS)[concat_ranges(starts, n_terms)],
    )
    index = build_index(*occurrences, n_whole=len(item_starts))

    # Shared bigrams don't cross matching spans. A short question and a short answer are two spans.
    n_words = np.maximum(min_words, np.ceil(criteria.min_overlap * lengths))
    n_spans = np.maximum(np.ceil(n_words / max(criteria.run_words, 1)), 2)
    lower_bounds = score_lower_bounds(
        index, *occurrences, np.maximum(n_words - n_spans * (_TERM_WORDS - 1), 1)
    )
    lower_bounds = np.where(lower_bounds > 0, lower_bounds * (1 - _ROUNDING_MARGIN), 1)
    boosts = np.maximum(criteria.min_score / lower_bounds, 1)
    return apply_boosts(index, boosts), boosts


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the lowercased alphanumeric words and each text's offset into them.

    In scripts written without spaces, each character is treated as a word.
    """
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    normalized = pc.utf8_lower(
        pc.utf8_normalize(encoded.dictionary.cast(pa.string()), "NFKC")
    )
    normalized = pc.replace_substring_regex(
        normalized, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
    )
    tokens = split_words(pc.replace_substring_regex(normalized, r"[^\pL\pM\pN]+", " "))
    dict_indices = encoded.indices.to_numpy()
    n_tokens = np.diff(tokens.offsets)[dict_indices]
    hashes = hash_strings(tokens.values)[
        concat_ranges(tokens.offsets[dict_indices], n_tokens)
    ]
    return hashes, lengths_to_offsets(n_tokens)[words.offsets]


class _LeakDetector:
    """Queries one index with the passages in each batch and verifies the candidate matches."""

    def __init__(
        self,
        ids: list,
        words: np.ndarray,
        offsets: np.ndarray,
        index: tuple,
        boosts: np.ndarray,
        criteria: LeakCriteria,
    ):
        self._ids = ids
        self._words = words
        self._bounds = offsets
        self._criteria = criteria
        self._index = InvertedIndex(*index)
        self._boosts = boosts
        self._terms = pd.Index(self._index.terms)
        # Passages are two strides long, so every occurrence of an item fits within one passage.
        self._stride = np.diff(offsets[::2]).max(initial=_MIN_STRIDE)

    def __call__(self, texts: pa.Array) -> dict[str, pa.Array]:
        words, offsets = _hash_normalized_words(texts)
        n_passages = -(-np.diff(offsets) // self._stride)
        doc_indices = lengths_to_segment_ids(n_passages)
        starts = offsets[doc_indices] + concat_ranges(0, n_passages) * self._stride
        ends = np.minimum(starts + 2 * self._stride, offsets[doc_indices + 1])

        terms = self._terms.get_indexer(rolling_hashes(words, _TERM_WORDS))
        match_positions = np.flatnonzero(terms >= 0)
        lo, hi = np.searchsorted(match_positions, [starts, ends - _TERM_WORDS + 1])
        queries = (
            lengths_to_segment_ids(hi - lo),
            terms[match_positions[concat_ranges(lo, hi - lo)]],
        )
        entries = retrieve(self._index, *queries, self._criteria.min_score)
        hits = []
        for passage, item in {
            (passage, entry % len(self._ids)) for passage, entry, _ in entries
        }:
            score = score_item(
                self._index, item, terms[match_positions[lo[passage] : hi[passage]]]
            )
            hits.append((passage, item, score / float(self._boosts[item])))

        leaks: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for passage, item, score in sorted(hits, key=lambda hit: (-hit[2], hit[0])):
            if item not in leaks[doc_indices[passage]]:
                if overlap_ratios := self._verify(
                    item, words[starts[passage] : ends[passage]]
                ):
                    leaks[doc_indices[passage]][item] = (
                        self._ids[item],
                        round(score, 6),
                        *overlap_ratios,
                    )
        metric_fields = [
            (name, pa.float64())
            for name in ("score", "question_overlap", "answer_overlap")
        ]
        leak_type = pa.struct([("item_id", pa.int64()), *metric_fields])
        return {
            "leaks": pa.array(
                [list(doc_leaks.values()) for doc_leaks in leaks], pa.list_(leak_type)
            )
        }

    def _verify(self, item: int, passage: np.ndarray) -> list[float | None] | None:
        """Return the question and answer overlap ratios, or None if the passage is not a leak."""
        _, ngram_size, min_overlap, min_match_words = self._criteria
        offsets = self._bounds[2 * item : 2 * item + 3]
        words = self._words[offsets[0] : offsets[2]]
        parts = [slice(*part) for part in pairwise(offsets - offsets[0])]
        overlap_mask = _ngram_overlap_mask(words, passage, ngram_size)
        for part in parts:
            overlap_mask[part] |= _ngram_overlap_mask(words[part], passage, ngram_size)
        question_mask, answer_mask = (overlap_mask[part] for part in parts)
        min_words = min(min_match_words, len(words))
        if any(
            x.sum() >= max(min_words, min_overlap * len(x))
            for x in (question_mask, answer_mask, overlap_mask)
        ):
            return [
                float(x.mean()) if len(x) else None
                for x in (question_mask, answer_mask)
            ]
        return None


def _ngram_overlap_mask(
    words: np.ndarray, passage: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return a mask of the ``words`` covered by an n-gram that also occurs in ``passage``.

    A sequence shorter than ``ngram_size`` must match in full.
    """
    width = max(min(ngram_size, len(words)), 1)
    match_starts = np.flatnonzero(
        np.isin(rolling_hashes(words, width), rolling_hashes(passage, width))
    )
    return interval_mask(match_starts, match_starts + width, len(words))
