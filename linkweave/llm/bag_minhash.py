"""Bags of word shingles and their BagMinHash signatures (Ertl, 2018), for use inside tasks.

Every element has a Poisson process for each unit of weight, and each point of a process falls on a
random component of the signature. A component keeps the earliest point among the units that the
bag holds, so the chance that two bags agree in it is their weighted Jaccard similarity.

The units of weight form binary trees over the ranges (0, 1], (1, 2], (2, 4] and so on, and one
process stands for a whole subtree until its next point is early enough to matter. A heavy element
therefore costs little more than a light one, and most elements are done after a point or two.
"""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkweave.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    rolling_hashes,
    runs,
)
from linkweave.llm.texts import hash_strings, split_words

_SPLITMIX_GAMMA = 0x9E3779B97F4A7C15


class Bags(NamedTuple):
    """The distinct elements of ``n_bags`` multisets, bag by bag, with their weights."""

    n_bags: int
    bag: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.bincount(self.bag, self.weight, self.n_bags).astype(np.int64)

    def units(self) -> tuple[np.ndarray, np.ndarray]:
        """The bag and a hash for each unit of weight; as sets, these overlap like the multisets."""
        copy = concat_ranges(0, self.weight).astype(np.uint64)
        return np.repeat(self.bag, self.weight), mix64(
            np.repeat(self.element, self.weight) + copy
        )


def build_shingle_bags(texts: pa.Array, width: int) -> Bags:
    """Each text's runs of ``width`` lower-cased words; a shorter text is its only shingle."""
    words = split_words(pc.utf8_lower(texts))
    n_words = np.diff(words.offsets)
    origins = lengths_to_offsets(np.maximum(n_words, width))
    padded = np.zeros(origins[-1], np.uint64)
    padded[concat_ranges(origins[:-1], n_words)] = hash_strings(
        words.values.dictionary_encode()
    )
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    shingles = mix64(
        rolling_hashes(padded, width)[concat_ranges(origins[:-1], n_shingles)]
    )
    for start, end in pairwise(lengths_to_offsets(n_shingles)):
        shingles[start:end].sort()
    bag = lengths_to_segment_ids(n_shingles)
    firsts, weights = runs(bag, shingles)
    return Bags(len(texts), bag[firsts], shingles[firsts], weights)


def compute_signatures(bags: Bags, size: int) -> np.ndarray:
    """A row of ``size`` components for each bag."""
    earliest = np.full((bags.n_bags, size), np.inf)
    n_trees = np.frexp(bags.weight - 1)[1] + 1
    highs = 1 << concat_ranges(0, n_trees)
    processes = _PoissonProcesses.start(
        bags, lengths_to_segment_ids(n_trees), highs // 2, highs, 0.0
    )
    while len(processes.entry):
        is_leaf = processes.high - processes.low == 1
        leaves = processes.where(is_leaf)
        branches = processes.where(~is_leaf)
        component = ((leaves.state & 0xFFFFFF) * size >> 24).astype(np.int64)
        np.minimum.at(
            earliest.ravel(), bags.bag[leaves.entry] * size + component, leaves.time
        )
        processes = leaves.advanced()
        if len(branches.entry):
            processes = _PoissonProcesses(
                *map(np.concatenate, zip(processes, *branches.split(bags)))
            )

        bag = bags.bag[processes.entry]
        unfinished = np.flatnonzero(np.bincount(bag))
        deadline = np.zeros(bags.n_bags)
        deadline[unfinished] = earliest[unfinished].max(axis=1)
        is_held = processes.low < bags.weight[processes.entry]
        processes = processes.where(is_held & (processes.time < deadline[bag]))
    return earliest.view(np.uint64)


class _PoissonProcesses(NamedTuple):
    """Poisson processes, each for the weights in ``(low, high]`` of one ``entry`` of the bags.

    ``time`` is the next point and ``state`` that of the random generator. Both depend only on the
    element and the range, never on the bag, which is what makes signatures comparable.
    """

    entry: np.ndarray
    low: np.ndarray
    high: np.ndarray
    state: np.ndarray
    time: np.ndarray

    @classmethod
    def start(
        cls,
        bags: Bags,
        entry: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        after: np.ndarray,
    ) -> Self:
        seed = bags.element[entry] ^ mix64((low + high).astype(np.uint64))
        return cls(entry, low, high, seed, after).advanced()

    def advanced(self) -> Self:
        state = mix64(self.state + _SPLITMIX_GAMMA)
        uniform = ((state >> 24).astype(np.int64) + 0.5) / 2**40
        return self._replace(
            state=state, time=self.time - np.log(uniform) / (self.high - self.low)
        )

    def split(self, bags: Bags) -> tuple[Self, Self]:
        """A coin gives the pending point to one half; the other half starts afresh from there."""
        middle = (self.low + self.high) // 2
        to_upper = mix64(self.state ^ middle.astype(np.uint64)) & 1 == 1
        lower = np.stack([self.low, middle])
        upper = np.stack([middle, self.high])
        heir = _PoissonProcesses(
            self.entry, *np.where(to_upper, upper, lower), self.state, self.time
        )
        return heir, self.start(
            bags, self.entry, *np.where(to_upper, lower, upper), self.time
        )

    def where(self, chosen: np.ndarray) -> Self:
        rows = np.flatnonzero(chosen)
        return (
            self
            if len(rows) == len(chosen)
            else _PoissonProcesses(*(column[rows] for column in self))
        )
