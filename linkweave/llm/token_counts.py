"""Exact token counts from a finite-state transducer, without materializing any tokens.

The pre-tokenizer's regex and the BPE merges are compiled into one deterministic transducer that
reads bytes. Each transition is annotated with the number of tokens that it emits. The full
transducer would be enormous, so transitions are compiled lazily on first use.

Texts are split into chunks that all run through the transducer at the same time. A chunk yields a
state map, from each possible entry state to its exit state and token count. A parallel prefix
scan composes these maps, so a long text costs no more sequential steps than a short one.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.normalizers import Replace

from linkweave.llm.texts import annotate, flatten_to_bytes
from linkweave.llm.vocabulary import (
    UnsupportedTokenizerError,
    Vocabulary,
    byte_alphabet,
    read_vocabulary,
)

CHUNK_BYTES = 128
CHUNKS_PER_SCAN = 4096
MAX_STATES = 300_000

_LOOK_BACK = 16
_CACHE_BITS = 22
_LAST_STATE = (1 << 21) - 1
_MAX_TOKEN_BYTES = 250

# An input symbol is a byte plus one of these roles, which encode the regex's lookahead.
_LETTER, _NUMBER, _SIGN, _BLANK, _LAST_BLANK, _LAST_SPACE = range(6)
_BEFORE_ONE_LETTER, _BEFORE_TWO_LETTERS, _TRAILING_BYTE, _SPECIAL, _END = range(6, 11)

# Components of the byte-level pre-tokenizer's regex.
_CLASSES = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _BLANK: r"\s"}
_CONTRACTIONS = b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"

# Sentinels for a special token and for the end of a text. Neither byte occurs in valid UTF-8.
_SPECIAL_BYTE, _END_BYTE = b"\xfe", b"\xff"

State = tuple[int, str, tuple[str, ...], bytes]
_START: State = (_END, "", ("",), b"\0")


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of byte-level BPE tokens in the full ``text``.

    No BOS or EOS token is added, and a special token's string inside a text counts as one
    token. Null and empty texts have 0 tokens. Rows are counted independently, regardless of
    length, other columns or duplicates. Empty input produces empty output.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    required_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if (
        vocabulary.normalizer
        or not required_config.items() <= (vocabulary.pre_tokenizer or {}).items()
    ):
        raise UnsupportedTokenizerError(
            f"{tokenizer_path} doesn't split by the byte-level pattern"
        )
    merged_tokens = {left + right for left, right in vocabulary.merges}
    if (
        len(merged_tokens) < len(vocabulary.merges)
        or max(map(len, merged_tokens), default=0) > _MAX_TOKEN_BYTES
    ):
        raise UnsupportedTokenizerError(
            f"{tokenizer_path} has a token that is overlong or made twice"
        )
    return annotate(
        docs,
        lambda *fields: _TokenCounter(Vocabulary(*fields)),
        vocabulary,
        "n_tokens long",
    )


class _Transducer:
    """The tokenizer as a deterministic transducer whose transitions carry token counts.

    A state holds the pre-tokenizer mode and the ``suffix``, the longest suffix of the current
    pre-token that is a prefix of some token. For each position in the suffix it also holds the
    last token and the pre-token's token count up to there, excluding tokens already emitted.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._alphabet = byte_alphabet()
        self._ranks = {pair: rank for rank, pair in enumerate(vocabulary.merges)}
        self._made_by = {
            left + right: (rank, right) for (left, right), rank in self._ranks.items()
        }
        self._prefixes = {
            token[:n] for token in vocabulary.ids for n in range(len(token))
        }
        self.forget()

    def forget(self) -> None:
        """Clear all compiled states and transitions."""
        self.states = [_START]
        self._numbers = {_START: 0}
        self._transitions: dict[int, int] = {}
        self._cache = np.full(1 << _CACHE_BITS, -1, np.int64)

    def number(self, state: State) -> int:
        state_id = self._numbers.setdefault(state, len(self.states))
        if state_id > _LAST_STATE:
            raise OverflowError("one scan needs too many states; lower CHUNKS_PER_SCAN")
        if state_id == len(self.states):
            self.states.append(state)
        return state_id

    def run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all chunks in lockstep from their entry states; return exit states and token counts.

        A transition is packed into one integer: 21 bits of source state, 12 of symbol, 21 of target
        state and 8 of emitted tokens. A direct-mapped cache serves most lookups within numpy.
        """
        counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            keys = states << 12 | symbols
            slots = (keys * 0x1E3779B97F4A7C15) >> (64 - _CACHE_BITS)
            transitions = self._cache[slots]
            misses = np.flatnonzero(transitions >> 29 != keys)
            if len(misses):
                get_compiled, compile_new = self._transitions.get, self._compile
                transitions[misses] = [
                    get_compiled(key) or compile_new(key)
                    for key in keys[misses].tolist()
                ]
                self._cache[slots[misses]] = transitions[misses]
            states = transitions >> 8 & _LAST_STATE
            counts += transitions & 0xFF
        return states, counts

    def _compile(self, key: int) -> int:
        state = self.states[key >> 12]
        role = key >> 8 & 0xF
        n_emitted = 0
        mode, starts_pre_token = _step_pre_tokenizer(state[0], role)
        if starts_pre_token:
            state, n_emitted = _START, state[3][-1] + (role == _SPECIAL)
        if role not in (_SPECIAL, _END):
            state, n_finalized = self._follow_merges(
                state, mode, self._alphabet[key & 0xFF]
            )
            n_emitted += n_finalized
        transition = self._transitions[key] = (
            key << 29 | self.number(state) << 8 | n_emitted
        )
        return transition

    def _follow_merges(self, state: State, mode: int, char: str) -> tuple[State, int]:
        """Append a byte to the pre-token; return the next state and newly finalized token count."""
        _, suffix, last_tokens, counts = state
        token = char
        while left := self._left_partner(last_tokens[-len(token)], token):
            token = left + token
        suffix += char
        while suffix not in self._prefixes:
            suffix = suffix[1:]
        start = len(last_tokens) - len(suffix)
        counts = (*counts[start:], counts[-len(token)] + 1)
        n_finalized = min(counts)
        return (
            mode,
            suffix,
            (*last_tokens[start:], token),
            bytes([n - n_finalized for n in counts]),
        ), n_finalized

    def _left_partner(self, before: str, token: str) -> str:
        """Return the suffix of the preceding token ``before`` that merges with ``token``, if any.

        A suffix is only available until the rank at which it merges into a longer suffix.
        """
        left, rank_limit = "", len(self._ranks)
        while before:
            if self._ranks.get((before, token), rank_limit) < rank_limit:
                left = before
            rank_limit, before = self._made_by.get(before, (0, ""))
        return left


def _step_pre_tokenizer(mode: int, role: int) -> tuple[int, bool]:
    """Return the pre-tokenizer's next mode and whether a new pre-token starts at this byte."""
    if role == _TRAILING_BYTE:
        return mode, False
    if mode == _BEFORE_TWO_LETTERS:
        return _BEFORE_ONE_LETTER, False
    if mode == _BEFORE_ONE_LETTER:
        return _END, False
    if role in (_BEFORE_ONE_LETTER, _BEFORE_TWO_LETTERS) and mode in (
        _SIGN,
        _LAST_SPACE,
    ):
        return _SIGN, False
    if role in (_LETTER, _NUMBER, _SIGN):
        return role, mode not in (role, _LAST_SPACE)
    return role, not mode == role == _BLANK


class _TokenCounter:
    """Counts tokens in successive batches of texts."""

    def __init__(self, vocabulary: Vocabulary):
        self._machine = _Transducer(vocabulary)
        self._specials = sorted(vocabulary.specials, key=len, reverse=True)
        # Classify characters with the tokenizer's own regex engine so the Unicode tables match.
        self._erasers = {
            role: Replace(Regex(pattern), "") for role, pattern in _CLASSES.items()
        }
        self._character_roles = np.full(0x110000, -1, np.int8)
        self._byte_roles = np.full(256, _TRAILING_BYTE, np.uint16)
        self._byte_roles[:0x80] = self._classify(np.arange(0x80))
        self._byte_roles[[ord(_SPECIAL_BYTE), ord(_END_BYTE)]] = _SPECIAL, _END

    def __call__(self, texts: pa.Array) -> dict[str, np.ndarray]:
        data, offsets = flatten_to_bytes(self._padded(texts))
        chunks = (self._roles(data) << 8 | data).reshape(-1, CHUNK_BYTES)
        running_totals = [np.zeros(1, np.int64)]
        state = _START
        for start in range(0, len(chunks), CHUNKS_PER_SCAN):
            if len(self._machine.states) > MAX_STATES:
                self._machine.forget()
            batch = chunks[start : start + CHUNKS_PER_SCAN]
            entry_state = self._machine.number(state)
            exits, counts = _prefix_scan(
                *_build_state_maps(self._machine, batch, entry_state)
            )
            running_totals.append(running_totals[-1][-1] + counts[:, 0])
            state = self._machine.states[exits[-1, 0]]
        return {
            "n_tokens": np.diff(np.concatenate(running_totals)[offsets // CHUNK_BYTES])
        }

    def _padded(self, texts: pa.Array) -> pa.Array:
        """Replace special tokens with a sentinel and pad each text's last chunk with end bytes."""
        texts = texts.cast(pa.binary())
        for special_token in self._specials:
            texts = pc.replace_substring(texts, special_token, _SPECIAL_BYTE)
        pad_lengths = CHUNK_BYTES - pc.binary_length(texts).to_numpy() % CHUNK_BYTES
        return pc.binary_join_element_wise(
            texts, pc.binary_repeat(_END_BYTE, pad_lengths), b""
        )

    def _roles(self, data: np.ndarray) -> np.ndarray:
        roles = self._byte_roles[data]
        multibyte_idx = np.flatnonzero(roles == _TRAILING_BYTE)
        code_points = np.frombuffer(
            data[multibyte_idx].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        roles[multibyte_idx[data[multibyte_idx] >= 0xC0]] = self._classify(code_points)

        whitespace_idx = np.flatnonzero(roles == _BLANK)
        next_char_idx = (
            whitespace_idx
            + 1
            + (data[whitespace_idx] >= 0xC0)
            + (data[whitespace_idx] >= 0xE0)
        )
        run_end_idx = whitespace_idx[roles[next_char_idx] <= _SIGN]
        roles[run_end_idx] = np.where(
            data[run_end_idx] == ord(" "), _LAST_SPACE, _LAST_BLANK
        )

        apostrophe_idx = np.flatnonzero(data == ord("'"))
        for suffix in _CONTRACTIONS:
            match_idx = apostrophe_idx
            for offset, byte in enumerate(suffix, start=1):
                match_idx = match_idx[data[match_idx + offset] == byte]
            roles[match_idx] = (
                _BEFORE_ONE_LETTER if len(suffix) == 1 else _BEFORE_TWO_LETTERS
            )
        return roles

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(
            code_points[self._character_roles[code_points] < 0]
        ):
            roles = (
                role
                for role, normalizer in self._erasers.items()
                if not normalizer.normalize_str(chr(code_point))
            )
            self._character_roles[code_point] = next(roles, _SIGN)
        return self._character_roles[code_points]


def _build_state_maps(
    transducer: _Transducer, chunks: np.ndarray, initial_state: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map each chunk's entry states to exits and token counts, as two arrays with a row per chunk.

    A chunk's entry states are indexed by lane, and its exits are lanes of the next chunk; the
    last chunk's exits are state IDs. Lane 0 is predicted from the bytes just before the chunk.
    Any exit state of the previous chunk that has no lane is assigned one in all chunks with the
    same prediction. This repeats until every exit has a lane.
    """
    n_chunks = len(chunks)
    predicted, _ = transducer.run(
        chunks[:-1, -_LOOK_BACK:], np.zeros(n_chunks - 1, np.int64)
    )
    predicted = np.append(initial_state, predicted)
    alternatives_by_prediction: dict[int, list[int]] = defaultdict(list)
    pending = [np.broadcast_arrays(np.arange(n_chunks), 0, predicted)]
    results = []
    while pending:
        rows, lanes, entry_states = np.hstack(pending)
        exit_states, counts = transducer.run(chunks[rows], entry_states)
        is_last = rows == n_chunks - 1
        expected = predicted[(rows + 1) % n_chunks]
        exits = np.where(is_last, exit_states, 0)
        pending = []
        for i in np.flatnonzero(~is_last & (exit_states != expected)):
            state = exit_states[i]
            alternatives = alternatives_by_prediction[expected[i]]
            if state not in alternatives:
                alternatives.append(state)
                matching_rows = np.flatnonzero(predicted == expected[i])
                pending.append(
                    np.broadcast_arrays(matching_rows, len(alternatives), state)
                )
            exits[i] = alternatives.index(state) + 1
        results.append((rows, lanes, exits, counts))
    rows, lanes, exits, counts = np.hstack(results)
    state_maps = np.zeros((2, n_chunks, lanes.max() + 1), np.int64)
    state_maps[:, rows, lanes] = exits, counts
    return state_maps[0], state_maps[1]


def _prefix_scan(
    exits: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose each state map with all preceding maps in O(log n) steps (Hillis-Steele scan)."""
    stride = 1
    while stride < len(exits):
        lanes = exits[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], lanes, axis=1
        )
        exits[stride:] = np.take_along_axis(exits[stride:], lanes, axis=1)
        stride *= 2
    return exits, counts
