"""Compression-based language identification.

Each language is represented by a zstandard raw-content dictionary made of plain sample text. A
text compresses best with the dictionary of its own language, and the margin between the two
smallest compressed sizes serves as the confidence score.
"""

import logging
import string
from collections import defaultdict
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from linkweave.llm.texts import annotate, sanitize_text

log = logging.getLogger(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Cap the frame size: a long frame matches itself more than the dictionary, which shrinks margins.
_FRAME_BYTES = 4096
# Without padding, short texts that compress poorly are stored raw, so every language would tie.
_PADDING = bytes(32)
_NO_LETTERS = (string.digits + string.punctuation).encode()


def train_dictionaries(
    labelled_docs: DataFrame, sample_size: int = 400, excerpt_chars: int = 400
) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` from a bounded sample of ``text``.

    Texts are hashed into ``sample_size`` buckets per language. The text with the lowest hash in
    each bucket contributes its middle ``excerpt_chars`` characters, so the sample is independent
    of duplicates and row order. Rows with a null language or no letters are ignored. Raises
    ``ValueError`` for more than ``MAX_LANGUAGES`` languages, which bounds the data collected to
    the driver and broadcast.
    """
    text = sanitize_text()
    text_hash = xxhash64("text")
    start = greatest(floor((length(text) - excerpt_chars) / 2), lit(0)) + 1
    excerpt = struct(
        text_hash, substring(text, start.cast("int"), excerpt_chars).alias("text")
    )
    sample = (
        labelled_docs.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .select(
            "lang", pmod(text_hash, sample_size).alias("slot"), excerpt.alias("excerpt")
        )
        .groupBy("lang", "slot")
        .agg(F.min("excerpt")["text"])
    )
    excerpts = defaultdict(list)
    for lang, _, passage in sorted(
        sample.limit(MAX_LANGUAGES * sample_size + 1).collect()
    ):
        excerpts[lang].append(passage)
    if len(excerpts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return {
        lang: b" ".join(map(_normalize_text, passages))
        for lang, passages in excerpts.items()
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``, based only on each row's full ``text``.

    ``lang_pred`` is the language with the smallest compressed size; ties are broken alphabetically.
    ``score`` is its margin: the fraction of bytes saved relative to the second-best language, or 1
    if there is only one language. A text is ``rejected`` when the margin is below ``min_margin``.
    Texts that are null or have no letters are labelled ``und`` with score 0 and rejected, as are
    all texts if ``dictionaries`` is empty. Duplicate texts get identical results, and empty input
    produces empty output.
    """
    if not dictionaries:
        log.warning("no language has been learned, so every document is rejected")
    predictions = annotate(
        docs, _Classifier, [dict(dictionaries)], "lang_pred string, score double"
    )
    is_rejected = (col("score") < min_margin) | (col("lang_pred") == UNDETERMINED)
    return predictions.withColumn("rejected", is_rejected)


def _normalize_text(text: str) -> bytes:
    """Lowercase and drop digits, punctuation and repeated words, which carry no language signal."""
    return b" ".join(
        dict.fromkeys(text.lower().encode().translate(None, _NO_LETTERS).split())
    )


def _make_compressed_size_fn(content: bytes) -> Callable[[bytes], int]:
    """Return a function computing a frame's compressed size with ``content`` as the dictionary."""
    params = zstandard.ZstdCompressionParameters.from_level(
        3,
        source_size=_FRAME_BYTES,
        dict_size=len(content),
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    overhead = len(compress(2 * _PADDING))
    return lambda text: max(
        len(compress(b" ".join([_PADDING, text, _PADDING]))) - overhead, 1
    )


class _Classifier:
    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._languages = sorted(dictionaries)
        self._compressors = [
            _make_compressed_size_fn(dictionaries[lang]) for lang in self._languages
        ]

    def __call__(self, texts: pa.Array) -> dict[str, list]:
        languages, margins = zip(
            *map(self._judge, texts.to_numpy(zero_copy_only=False))
        )
        return {"lang_pred": list(languages), "score": list(margins)}

    def _judge(self, text: str) -> tuple[str, float]:
        if not self._languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        data = _normalize_text(text)
        frames = [
            data[start : start + _FRAME_BYTES]
            for start in range(0, len(data), _FRAME_BYTES)
        ]
        sizes = [sum(map(size_fn, frames)) for size_fn in self._compressors]
        best_size, second_best_size = sorted([*sizes, np.inf])[:2]
        return self._languages[sizes.index(best_size)], 1 - best_size / second_best_size
