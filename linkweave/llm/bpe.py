"""BPE encoding using contiguous rank arrays, and the corresponding decoding.

A short word is stored as an array of token ids plus the merge rank of each adjacent pair. Encoding
merges the lowest-ranked pair and updates the two neighbouring ranks until no merge applies. Words
with the same token count are batched into one matrix, so numpy vectorises each step across
thousands of words. Normalisation and pre-tokenization are delegated to the steps declared in the
tokenizer file, since results must agree with their Unicode tables.
"""

import heapq
import json
import re
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from linkweave.llm.arrays import lengths_to_offsets, concat_ranges
from linkweave.llm.texts import (
    Annotator,
    annotate,
    to_binary_array,
    flatten_to_bytes,
    is_whitespace,
)
from linkweave.llm.vocabulary import (
    UnsupportedTokenizerError,
    Vocabulary,
    byte_alphabet,
    read_vocabulary,
)

SHORT_WORD_BYTES = 96
MAX_CACHED_WORDS = 500_000

# Words are encoded independently, so these must split the same way separately and concatenated.
_PROBE_WORDS = "One.", "\ntwo,", " three ", " 4\n", "\nfive", "\t'six", " seven"


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids`` by encoding the full ``text`` with a byte-level BPE tokenizer file.

    No BOS or EOS token is added, and special token strings in the text are encoded as those tokens.
    Null and empty texts produce no ids. Each row is encoded independently, regardless of its
    length, other columns or duplicates. Ties in merge rank are resolved left to right.
    """

    def build_annotator(*vocabulary: object) -> Annotator:
        encoder = _Encoder(Vocabulary(*vocabulary))
        return lambda texts: {"token_ids": encoder(texts)}

    return annotate(
        docs,
        build_annotator,
        _load_supported_vocabulary(tokenizer_path),
        "token_ids array<int>",
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded`` by decoding ``token_ids`` to text, including special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string. If the tokenizer
    has no decoder, the token strings are joined with spaces.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        tuple(_load_supported_vocabulary(tokenizer_path))
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_Decoder(Vocabulary(*broadcast_vocab.value)), batches)

    return df.withColumn("decoded", arrow_udf(decode_batches, "string")("token_ids"))


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single pass through the Python worker."""

    def build_annotator(*vocabulary: object) -> Annotator:
        encoder = _Encoder(Vocabulary(*vocabulary))
        decoder = _Decoder(Vocabulary(*vocabulary))
        return lambda texts: {
            "token_ids": (ids := encoder(texts)),
            "decoded": decoder(ids),
        }

    schema = "token_ids array<int>, decoded string"
    return annotate(
        docs, build_annotator, _load_supported_vocabulary(tokenizer_path), schema
    )


def _load_supported_vocabulary(path: str) -> Vocabulary:
    vocabulary = read_vocabulary(path)
    pre_tokenizer = vocabulary.pre_tokenizer or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
        raise UnsupportedTokenizerError(
            f"{path} doesn't spell words as their plain bytes"
        )
    if vocabulary.decoder and vocabulary.decoder["type"] != "ByteLevel":
        raise UnsupportedTokenizerError(
            f"{path} has a decoder other than the byte-level one"
        )
    split = _build_pre_tokenizer(vocabulary)
    if split("".join(_PROBE_WORDS)) != list(
        chain.from_iterable(map(split, _PROBE_WORDS))
    ):
        raise UnsupportedTokenizerError(
            f"{path} doesn't split at the white space before a word"
        )
    return vocabulary


def _build_pre_tokenizer(vocabulary: Vocabulary) -> Callable[[str], list[str]]:
    """Return a function that normalises text and splits it into pre-tokens for BPE merging."""
    steps = {
        "normalizer": vocabulary.normalizer,
        "pre_tokenizer": vocabulary.pre_tokenizer,
    }
    empty_model = {"type": "BPE", "vocab": {}, "merges": []}
    tokenizer = Tokenizer.from_str(json.dumps({**steps, "model": empty_model}))
    normalize = tokenizer.normalizer.normalize_str if vocabulary.normalizer else str
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda text: [pre_token for pre_token, _ in split(normalize(text))]


class _Merger:
    """Applies BPE merges to words represented as byte-level token ids."""

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.ids
        self._pairs = {
            ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(vocabulary.merges)
        }
        self._merged = np.array([ids[a + b] for a, b in vocabulary.merges], np.int64)
        self._no_merge = len(self._merged)
        self._index = pd.Index(self._pairs, dtype=np.int64)
        self._indexed_ranks = np.array(
            [*self._pairs.values(), self._no_merge], np.int32
        )

    def __call__(
        self, flat_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-word token counts. Modifies the inputs in place."""
        starts = lengths_to_offsets(lengths)[:-1]
        long_words = np.flatnonzero(lengths > SHORT_WORD_BYTES)
        self._merge_short(flat_ids, starts, lengths)
        for word, start in zip(long_words, starts[long_words]):
            tokens = self._merge_long(flat_ids[start : start + lengths[word]].tolist())
            flat_ids[start : start + len(tokens)], lengths[word] = tokens, len(tokens)
        return flat_ids[concat_ranges(starts, lengths)], lengths

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_indices = self._index.get_indexer((left << 32 | right).ravel())
        return self._indexed_ranks[pair_indices].reshape(left.shape)

    def _merge_short(
        self, flat_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge in batches of decreasing token count; each merge moves a word to the next batch."""
        max_width = min(lengths.max(initial=1), SHORT_WORD_BYTES)
        words = np.empty(0, np.int64)
        tokens = np.empty((0, max_width), np.int64)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_words = np.flatnonzero(lengths == width)
            new_tokens = flat_ids[starts[new_words, None] + np.arange(width)]
            words = np.append(words, new_words)
            tokens = np.vstack([tokens, new_tokens])
            ranks = np.vstack(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(words)), merge_pos]
            can_merge = min_ranks < self._no_merge
            finished = words[~can_merge]
            flat_ids[starts[finished, None] + np.arange(width)] = tokens[~can_merge]
            lengths[finished] = width

            keep_mask = can_merge[:, None] & (np.arange(width) != merge_pos[:, None])
            words = words[can_merge]
            merge_pos = merge_pos[can_merge]
            tokens = tokens[keep_mask].reshape(len(words), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(words), width - 2)
            tokens[np.arange(len(words)), merge_pos] = self._merged[
                min_ranks[can_merge]
            ]
            for boundary in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((boundary >= 0) & (boundary < width - 2))
                cols = boundary[rows]
                ranks[rows, cols] = self._ranks(
                    tokens[rows, cols], tokens[rows, cols + 1]
                )
        flat_ids[starts[words]], lengths[words] = tokens[:, 0], 1

    def _merge_long(self, tokens: list[int | None]) -> list[int]:
        """Merge one long word using a heap, since repeated scans would take quadratic time."""
        tokens = [None, *tokens, None]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))

        def rank_at(left: int) -> int | None:
            if tokens[left] is None or tokens[next_pos[left]] is None:
                return None
            return self._pairs.get(tokens[left] << 32 | tokens[next_pos[left]])

        heap = [
            rank << 32 | pos
            for pos in range(len(tokens))
            if (rank := rank_at(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            if rank == rank_at(left):
                right = next_pos[left]
                tokens[left], tokens[right] = int(self._merged[rank]), None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for pos in (prev_pos[left], left):
                    if (rank := rank_at(pos)) is not None:
                        heapq.heappush(heap, rank << 32 | pos)
        return [token for token in tokens if token is not None]


class _Encoder:
    """Encodes batches of texts, caching the token ids of each word."""

    def __init__(self, vocabulary: Vocabulary):
        self._split = _build_pre_tokenizer(vocabulary)
        self._merge = _Merger(vocabulary)
        self._cache: dict[bytes, bytes] = {}

        # Represent each special token as one placeholder character outside the byte alphabet.
        specials = sorted(vocabulary.specials, key=len, reverse=True)
        self._letters = {special: chr(512 + n) for n, special in enumerate(specials)}
        self._specials = re.compile(f"({'|'.join(map(re.escape, specials)) or '(?!)'})")
        self._inner_ids, self._final_ids = np.zeros((2, 512 + len(specials)), np.int64)
        self._final_ids[512:] = [vocabulary.specials[special] for special in specials]
        for char in byte_alphabet():
            self._inner_ids[ord(char)] = vocabulary.ids[char]
            self._final_ids[ord(char)] = vocabulary.ids[char + vocabulary.word_end]

        # Split only before whitespace that cannot be followed by whitespace or a special token.
        whitespace = (
            chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()
        )
        self._opens_word = np.ones(256, bool)
        self._opens_word[[text.encode()[0] for text in chain(whitespace, specials)]] = (
            False
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = is_whitespace(data[:-1]) & self._opens_word[data[1:]]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._lookup(words.dictionary.to_numpy(zero_copy_only=False)).take(
            words.indices
        )
        token_offsets = ids.offsets.take(np.searchsorted(word_offsets, offsets))
        return pa.ListArray.from_arrays(token_offsets, ids.values)

    def _lookup(self, words: np.ndarray) -> pa.ListArray:
        if len(self._cache) > MAX_CACHED_WORDS:
            self._cache.clear()
        self._learn([word for word in words if word not in self._cache])
        ids, offsets = flatten_to_bytes(
            pa.array(list(map(self._cache.get, words)), pa.binary())
        )
        return pa.ListArray.from_arrays(offsets // 4, ids.view(np.int32))

    def _learn(self, words: list[bytes]) -> None:
        word_splits = [self._pieces(word.decode()) for word in words]
        pre_tokens = list(chain.from_iterable(word_splits))
        codepoints = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, pre_tokens), np.int64)
        byte_ids = self._inner_ids[codepoints]
        last_indices = np.cumsum(lengths) - 1
        byte_ids[last_indices] = self._final_ids[codepoints[last_indices]]
        tokens, lengths = self._merge(byte_ids, lengths)
        offsets = (
            4
            * lengths_to_offsets(lengths)[
                lengths_to_offsets(np.fromiter(map(len, word_splits), np.int64))
            ]
        )
        packed = tokens.astype(np.int32).tobytes()
        self._cache.update(
            zip(words, [packed[a:b] for a, b in pairwise(offsets.tolist())])
        )

    def _pieces(self, word: str) -> list[str]:
        pre_tokens = []
        for part in self._specials.split(word):
            if part in self._letters:
                pre_tokens.append(self._letters[part])
            else:
                pre_tokens += self._split(part)
        return pre_tokens


class _Decoder:
    """Decodes ids by joining token strings, or token bytes if there is a byte-level decoder."""

    def __init__(self, vocabulary: Vocabulary):
        self._separator = b"" if vocabulary.decoder else b" "
        codepoint_to_byte = {
            ord(char): byte for byte, char in enumerate(byte_alphabet())
        }
        id_to_bytes = {
            token_id: (
                token.translate(codepoint_to_byte).encode("latin-1")
                if vocabulary.decoder and token not in vocabulary.specials
                else self._separator + token.encode()
            )
            for token, token_id in (vocabulary.ids | vocabulary.specials).items()
        }
        self._texts = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(-1, max(id_to_bytes) + 2)
            ]
        )

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy().clip(-1, len(self._texts) - 2)
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        tokens = pa.ListArray.from_arrays(offsets, self._texts.take(flat_ids + 1))
        texts = pc.binary_join(tokens, b"").to_numpy(zero_copy_only=False)
        decoded = [
            text.removeprefix(self._separator).decode(errors="replace")
            for text in texts
        ]
        return pa.array(decoded, pa.string())
