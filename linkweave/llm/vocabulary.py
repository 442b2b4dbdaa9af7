"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library."""

import json
from pathlib import Path
from typing import Any, NamedTuple


class UnsupportedTokenizerError(ValueError):
    """The tokenizer file requires behaviour that an operator cannot reproduce exactly."""


class Vocabulary(NamedTuple):
    """A BPE vocabulary with tokens encoded in ``byte_alphabet`` and ``merges`` ordered by rank."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    specials: dict[str, int]
    word_end: str
    normalizer: dict[str, Any] | None
    pre_tokenizer: dict[str, Any] | None
    decoder: dict[str, Any] | None


def read_vocabulary(path: str) -> Vocabulary:
    """Read and validate a tokenizer file on the machine that submits the job."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
        raise UnsupportedTokenizerError(f"{path} is not a plain BPE model")
    unsupported_flags = "single_word", "lstrip", "rstrip", "normalized"
    if any(
        any(map(token.get, unsupported_flags)) or len(token["content"].split()) != 1
        for token in added_tokens
    ):
        raise UnsupportedTokenizerError(
            f"{path} has added tokens that depend on their surroundings"
        )
    return Vocabulary(
        ids=model["vocab"],
        merges=[
            tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
        ],
        specials={token["content"]: token["id"] for token in added_tokens},
        word_end=model.get("end_of_word_suffix") or "",
        normalizer=spec["normalizer"],
        pre_tokenizer=spec["pre_tokenizer"],
        decoder=spec["decoder"],
    )


def byte_alphabet() -> str:
    """Return the byte-to-character table: visible Latin-1 as is, the rest from U+0100 onward."""
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return "".join(
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    )
