"""A BM25 inverted index with threshold retrieval using block-max WAND (Ding and Suel, 2011)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from linkweave.llm.arrays import (
    changes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    runs,
)

POSTINGS_PER_BLOCK = 32

# Standard BM25 parameters for term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75
# Tolerance so rounding errors in summed upper bounds don't prune an item exactly at the threshold.
_SLACK = 1e-6
_NO_ITEM = 0xFFFFFFFF


class InvertedIndex(NamedTuple):
    """Concatenated posting lists, each terminated by a ``_NO_ITEM`` sentinel posting.

    A posting is encoded as ``term << 32 | item``. Its weight is its BM25 score normalized by the
    item's score against itself, so that one threshold works for both long and short items.
    """

    terms: np.ndarray
    term_maxima: np.ndarray
    postings: np.ndarray
    weights: np.ndarray
    block_ends: np.ndarray
    block_maxima: np.ndarray


def build_index(
    items: np.ndarray, terms: np.ndarray, n_whole: int = _NO_ITEM
) -> InvertedIndex:
    """Build an index from occurrences of hashed ``terms`` in ``items`` (small integer IDs).

    Items with an ID of ``n_whole`` or higher are excerpts of earlier items. They are excluded from
    the IDF and the average length, so they don't affect the scores of the full items.
    """
    vocabulary, encoded_terms = np.unique(terms, return_inverse=True)
    postings, term_freq = np.unique(encoded_terms << 32 | items, return_counts=True)
    term_ids = postings >> 32
    item_ids = postings & _NO_ITEM
    item_lengths = np.bincount(items[items < n_whole], minlength=1)
    doc_freq = np.bincount(term_ids[item_ids < n_whole])[term_ids]
    idf = np.log1p((len(item_lengths) - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = _K1 * (
        1 - _B + _B * np.bincount(items)[item_ids] / item_lengths.mean()
    )
    weights = idf * term_freq * (_K1 + 1) / (term_freq + length_norm)
    weights /= np.bincount(item_ids, weights)[item_ids]

    sentinels = np.arange(len(vocabulary)) << 32 | _NO_ITEM
    positions = np.searchsorted(postings, sentinels)
    return _build_block_max_index(
        vocabulary,
        np.insert(postings, positions, sentinels),
        np.insert(weights, positions, 0),
    )


def score_lower_bounds(
    index: InvertedIndex, items: np.ndarray, terms: np.ndarray, n_shared: np.ndarray
) -> np.ndarray:
    """Return each item's minimum score for a query sharing ``n_shared`` of its term occurrences."""
    positions = np.searchsorted(
        index.postings, np.searchsorted(index.terms, terms) << 32 | items
    )
    occurrence_weights = index.weights[positions] / np.bincount(positions)[positions]
    order = np.lexsort((occurrence_weights, items))
    bottom_k_idx = order[
        concat_ranges(0, runs(items[order])[1]) < n_shared[items[order]]
    ]
    return np.bincount(
        items[bottom_k_idx], occurrence_weights[bottom_k_idx], len(n_shared)
    )


def apply_boosts(index: InvertedIndex, boosts: np.ndarray) -> InvertedIndex:
    """Return a new index with each item's scores multiplied by its boost factor."""
    weights = index.weights * boosts.take(index.postings & _NO_ITEM, mode="clip")
    return _build_block_max_index(index.terms, index.postings, weights)


def score_item(index: InvertedIndex, item_id: int, terms: np.ndarray) -> float:
    """Score one item against a query whose ``terms`` are indices into ``index.terms``."""
    lookup_keys = np.unique(terms) << 32 | item_id
    positions = np.searchsorted(index.postings, lookup_keys)
    return float(
        index.weights[positions][index.postings[positions] == lookup_keys].sum()
    )


def _build_block_max_index(
    terms: np.ndarray, postings: np.ndarray, weights: np.ndarray
) -> InvertedIndex:
    list_starts, list_lengths = runs(postings >> 32)
    local_block_ids = concat_ranges(0, list_lengths) // POSTINGS_PER_BLOCK
    block_starts, block_lengths = runs(postings >> 32, local_block_ids)
    return InvertedIndex(
        terms=terms,
        term_maxima=np.maximum.reduceat(weights, list_starts),
        postings=postings,
        weights=weights,
        block_ends=postings[block_starts + block_lengths - 1],
        block_maxima=np.maximum.reduceat(weights, block_starts),
    )


def retrieve(
    index: InvertedIndex, queries: np.ndarray, terms: np.ndarray, threshold: float
) -> Iterator[tuple[int, int, float]]:
    """Yield every ``(query, item, score)`` scoring at least ``threshold``, which must be positive.

    ``queries`` and ``terms`` are parallel arrays of query IDs and indices into ``index.terms``.
    Each distinct query term has a cursor into its posting list. WAND steps are vectorized across
    queries, so each step takes a few array operations regardless of the number of queries.
    """
    query_terms = np.sort(queries << 32 | terms)
    query_terms = query_terms[changes(query_terms)]
    query_ids = query_terms >> 32
    cursors = np.searchsorted(index.postings, (query_terms & _NO_ITEM) << 32)
    while len(query_ids):
        order = np.argsort(query_ids << 32 | index.postings[cursors] & _NO_ITEM)
        query_ids = query_ids[order]
        cursors = cursors[order]
        term_ids = index.postings[cursors] >> 32
        item_ids = index.postings[cursors] & _NO_ITEM
        starts, n_cursors = runs(query_ids)
        segment_ids = lengths_to_segment_ids(n_cursors)

        # The pivot is the first item at which the cumulative upper bound reaches the threshold.
        bounds = np.append(0, np.cumsum(index.term_maxima[term_ids]))
        meets_threshold = bounds[1:] - bounds[starts][segment_ids] >= threshold - _SLACK
        pivots = np.minimum.reduceat(
            np.where(meets_threshold, item_ids, _NO_ITEM), starts
        )
        is_active = (pivots[segment_ids] != _NO_ITEM) & (item_ids != _NO_ITEM)
        query_ids = query_ids[is_active]
        cursors = cursors[is_active]
        term_ids = term_ids[is_active]
        item_ids = item_ids[is_active]
        pivots = pivots[pivots != _NO_ITEM]
        n_cursors = runs(query_ids)[1]
        starts = lengths_to_offsets(n_cursors)[:-1]
        segment_ids = lengths_to_segment_ids(n_cursors)
        up_to_pivot = item_ids <= pivots[segment_ids]
        pivot_keys = term_ids << 32 | pivots[segment_ids]

        # Score a pivot only if its block-max upper bound also reaches the threshold.
        block_ids = np.searchsorted(index.block_ends, pivot_keys)
        is_candidate = (
            np.add.reduceat(index.block_maxima[block_ids] * up_to_pivot, starts)
            >= threshold - _SLACK
        )
        scored_idx = np.flatnonzero(is_candidate[segment_ids] & up_to_pivot)
        positions = np.searchsorted(index.postings, pivot_keys[scored_idx])
        weights = index.weights[positions] * (
            index.postings[positions] == pivot_keys[scored_idx]
        )
        scores = np.bincount(segment_ids[scored_idx], weights, len(pivots))
        is_hit = scores >= threshold
        yield from zip(
            query_ids[starts][is_hit].tolist(),
            pivots[is_hit].tolist(),
            scores[is_hit].tolist(),
        )

        # After a pruned pivot, nothing can match until a block ends or the next cursor is reached.
        skip_to = np.where(
            up_to_pivot, (index.block_ends[block_ids] & _NO_ITEM) + 1, item_ids
        )
        next_items = np.where(
            is_candidate, pivots + 1, np.minimum.reduceat(skip_to, starts)
        )
        seek_keys = (
            term_ids[up_to_pivot] << 32
            | np.minimum(next_items, _NO_ITEM)[segment_ids[up_to_pivot]]
        )
        cursors[up_to_pivot] = np.searchsorted(index.postings, seek_keys)
