"""Remove repeated word sequences by counting the Rabin-Karp hashes of all sliding word windows.

There is one window per word in the corpus, so one row per window would make the shuffle several
times larger than the text. Instead, windows are serialized into blocks at about ten bytes per
window, with one block per text batch and hash bucket. If that would make the blocks too small,
the windows are partitioned over several shuffles, as in a radix sort.

Each window has two independent hashes: one selects its initial bucket, and 64 bits of the other
identify it within that bucket. Even with 10**13 windows, fewer than one in a billion is removed
because of a hash collision.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64

from linkweave.llm.arrays import (
    interval_mask,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    rolling_hashes,
    runs,
)
from linkweave.llm.spans import merge_intervals, span_mask, with_spans
from linkweave.llm.storage import choose_group_count, working_tables
from linkweave.llm.texts import (
    annotate,
    to_binary_array,
    flatten_to_bytes,
    hash_strings,
    split_batches,
    split_words,
    select_texts_with_id,
)
from linkweave.sources.scratch import materialize

TEXT_BYTES_PER_BUCKET = 8 << 20
MAX_FAN_OUT = 4096

_PARCEL = "bucket long, hashes binary, places binary"


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including those within one document, so no tie-breaking is needed and duplicate rows
    all lose their text. Adds ``n_words``, ``n_removed`` and ``spans``, the maximal intervals of
    removed word indices. Whitespace following a removed word is also removed.

    Null texts become empty strings. Texts shorter than a window are kept intact, as are rows with
    a null ``doc_id``, which are excluded from matching. Rows with the same ID share their spans.
    Texts are never truncated, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    with working_tables(docs.sparkSession):
        starts = _find_repeated_windows(select_texts_with_id(docs), window)
        spans = materialize(
            merge_intervals(starts.withColumn("end", col("start") + window))
        )
    schema = "text string, n_words long, n_removed long"
    return annotate(
        with_spans(docs, spans), lambda: _remove_word_spans, [], schema, "spans"
    )


def _find_repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return ``(doc_id, start)`` for each window whose hash occurs more than once."""
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0]
    n_buckets = choose_group_count(texts.sparkSession, n_bytes, TEXT_BYTES_PER_BUCKET)
    n_levels = math.ceil(math.log(n_buckets, MAX_FAN_OUT))
    fan_out = math.ceil(n_buckets ** (1 / n_levels))

    # Sort within partitions so that a retried task produces identical blocks.
    hash_partition = partial(_hash_windows, window=window, fan_out=fan_out)
    parcels = texts.sortWithinPartitions("doc_id").mapInArrow(hash_partition, _PARCEL)
    for level in range(1, n_levels):
        parcels = _split_buckets(
            parcels, fan_out, level, n_lots=fan_out ** (n_levels - level)
        )
    return parcels.groupBy("bucket").applyInArrow(_count, "doc_id long, start long")


def _hash_windows(
    batches: Iterator[pa.RecordBatch], window: int, fan_out: int
) -> Iterator[pa.RecordBatch]:
    hot_hashes = np.empty(0, np.uint64)
    for batch in split_batches(batches):
        words, doc_ids = split_words(batch["text"]), batch["doc_id"].to_numpy()
        encoded_words = words.values.dictionary_encode()
        n_windows = np.maximum(np.diff(words.offsets) - window + 1, 0)
        doc_idx, start = lengths_to_segment_ids(n_windows), concat_ranges(0, n_windows)
        partition_hashes, fingerprints = (
            mix64(
                rolling_hashes(hash_strings(encoded_words, seed), window)[
                    words.offsets[doc_idx] + start
                ]
            )
            for seed in (1, 2)
        )
        saltable_idx, hot_hashes = _find_saltable_hashes(fingerprints, hot_hashes)
        partition_hashes[saltable_idx] += mix64(doc_ids[:1].astype(np.uint64))
        yield _serialize_hashes(
            partition_hashes % fan_out,
            fingerprints,
            np.stack([doc_ids[doc_idx], start], axis=1),
        )


def _find_saltable_hashes(
    hashes: np.ndarray, prev_hot_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of hot-hash occurrences that can be salted, and the batch's hot hashes.

    Two occurrences of each hot hash must go to its unsalted bucket, unless the hash was already
    hot in the previous batch. The rest are detected as duplicates in whichever bucket they share.
    """
    codes, unique_hashes = pd.factorize(hashes)
    is_hot = np.bincount(codes) >= 4
    hot_idx = np.flatnonzero(is_hot[codes])
    hot_idx = hot_idx[np.argsort(codes[hot_idx], kind="stable")]
    is_saltable = (concat_ranges(0, runs(codes[hot_idx])[1]) >= 2) | np.isin(
        hashes[hot_idx], prev_hot_hashes
    )
    return hot_idx[is_saltable], unique_hashes[is_hot]


def _split_buckets(
    parcels: DataFrame, fan_out: int, level: int, n_lots: int
) -> DataFrame:
    """Split each bucket by the next radix digit of its hashes, in bounded groups of blocks."""

    def split_group(group: pa.Table) -> pa.Table:
        hashes, positions = _deserialize_hashes(group)
        digits = hashes // fan_out ** (level - 1) % fan_out
        return pa.table(
            _serialize_hashes(
                digits, hashes, positions, group["bucket"][0].as_py() * fan_out
            )
        )

    salted_blocks = parcels.withColumn("lot", pmod(xxhash64("places"), n_lots))
    return salted_blocks.groupBy("bucket", "lot").applyInArrow(split_group, _PARCEL)


def _count(parcels: pa.Table) -> pa.Table:
    hashes, positions = _deserialize_hashes(parcels)
    codes, _ = pd.factorize(hashes)
    repeated = positions[np.bincount(codes)[codes] > 1]
    return pa.table({"doc_id": repeated[:, 0], "start": repeated[:, 1]})


def _serialize_hashes(
    digits: np.ndarray, hashes: np.ndarray, places: np.ndarray, bucket_offset: int = 0
) -> pa.RecordBatch:
    """Build one block per digit. Positions are XOR-delta encoded, byte-shuffled and compressed."""
    order = np.argsort(digits.astype(np.uint16), kind="stable")
    digits, hashes, places = (
        digits[order].astype(np.int64),
        hashes[order],
        places[order],
    )
    starts, lengths = runs(digits)
    deltas = places ^ np.roll(places, 1, axis=0)
    deltas[starts] = places[starts]
    compress = zstandard.ZstdCompressor(level=1).compress
    parts = list(map(slice, starts, starts + lengths))
    columns = {
        "bucket": bucket_offset + digits[starts],
        "hashes": pa.array([hashes[part].tobytes() for part in parts], pa.binary()),
        "places": pa.array(
            [compress(deltas[part].view(np.uint8).T.tobytes()) for part in parts],
            pa.binary(),
        ),
    }
    return pa.record_batch(columns)


def _deserialize_hashes(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    positions = []
    for compressed in parcels["places"].to_pylist():
        byte_planes = np.frombuffer(decompress(compressed), np.uint8).reshape(16, -1)
        positions.append(np.bitwise_xor.accumulate(byte_planes.T.copy().view(np.int64)))
    return np.frombuffer(b"".join(parcels["hashes"].to_pylist()), np.uint64), np.vstack(
        positions
    )


def _remove_word_spans(
    texts: pa.Array, spans: pa.ListArray
) -> dict[str, pa.Array | np.ndarray]:
    (data, offsets), words = flatten_to_bytes(texts), split_words(texts)
    n_words = np.diff(words.offsets)
    removed_idx = np.flatnonzero(span_mask(spans, words.offsets))
    doc_idx = lengths_to_segment_ids(n_words)[removed_idx]
    starts = words.starts[removed_idx]
    ends = np.minimum(
        np.append(words.starts, len(data))[removed_idx + 1], offsets[doc_idx + 1]
    )
    n_removed_bytes = np.bincount(doc_idx, ends - starts, len(texts)).astype(np.int64)
    cleaned_texts = to_binary_array(
        data[~interval_mask(starts, ends, len(data))],
        offsets - lengths_to_offsets(n_removed_bytes),
    )
    return {
        "text": cleaned_texts.cast(pa.string()),
        "n_words": n_words,
        "n_removed": np.bincount(doc_idx, minlength=len(texts)),
    }
