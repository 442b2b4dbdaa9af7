"""Aggregate per-shard hash counts across all shards of a host.

A shard has a hash for nearly every word, so one row per hash would be many times larger than the
text. Instead, counts are serialized into blocks, one per shard and bucket, where a bucket is a
range of the host's hashes. A bucket receives one count per shard for each hash, however frequent
the hash is. Buckets are shuffled in several passes so that only some hashes are on disk at a time.

Not every total is needed. Each shard adds the hashes it needs totals for to a small Bloom filter,
and all shards of a host exchange only the hashes that match the host's merged filter.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_count,
    bitmap_or_agg,
    broadcast,
    col,
    octet_length,
    udf,
)

from linkweave.llm.arrays import lengths_to_offsets, runs
from linkweave.sources.scratch import materialize, materialize_with_metrics

SHARDS_PER_BUCKET = 8
MAX_BROADCAST_BYTES = 16 << 20

# The bitmap size used by Spark's bitmap aggregate functions.
_FILTER_BITS = 1 << 15
_MAX_PASSES = 3
_PARCEL = "host string, lot long, shard long, bucket long, hashes binary, counts binary"
_TOTALS = "shard long, bucket long, counts binary"

HashCounter = Callable[[bytes, bytes], tuple[np.ndarray, np.ndarray]]


def build_bloom_filter(hashes: np.ndarray) -> bytes:
    """Build a Bloom filter of the hashes that a shard needs totals for."""
    bits = np.zeros(_FILTER_BITS, bool)
    bits[hashes % _FILTER_BITS] = True
    return np.packbits(bits).tobytes()


def might_contain(hashes: np.ndarray, wanted: bytes) -> np.ndarray:
    """Return a mask of the hashes matching a compressed Bloom filter from ``with_host_filters``."""
    bits = np.unpackbits(np.frombuffer(zstandard.decompress(wanted), np.uint8)).view(
        bool
    )
    return bits[hashes % _FILTER_BITS]


def with_host_filters(shards: DataFrame) -> tuple[DataFrame, float]:
    """Replace each materialized shard's ``wanted`` Bloom filter with its host's merged filter.

    Also returns the estimated fraction of hashes that pass the filters.
    """
    hosts = shards.groupBy("host", "n_shards").agg(
        bitmap_or_agg("wanted").alias("wanted")
    )
    compress = udf(lambda bitmap: zstandard.compress(bitmap), "binary")
    filter_columns = {"n_marks": bitmap_count("wanted"), "wanted": compress("wanted")}
    filters, metrics = materialize_with_metrics(
        hosts.withColumns(filter_columns),
        n_bytes=F.sum(octet_length("host") + octet_length("wanted")),
        share=F.sum(col("n_marks") * col("n_shards"))
        / F.sum("n_shards")
        / _FILTER_BITS,
    )
    shards = shards.drop("wanted")
    filters = filters.select("host", "wanted")
    if metrics["n_bytes"] <= MAX_BROADCAST_BYTES:
        return shards.join(broadcast(filters), "host"), metrics["share"]
    # Key the filters by shard ID first to avoid shuffling all of a host's pages into one task.
    filters = (
        shards.select("host", "shard").join(filters.hint("merge"), "host").drop("host")
    )
    return materialize(shards.join(filters.hint("merge"), "shard")), metrics["share"]


def host_totals(shards: DataFrame, tally: HashCounter, share: float = 1.0) -> DataFrame:
    """Compute host-wide hash counts for each ``shard``, as rows to pass to ``decode_totals``.

    ``shards`` has the columns ``(host, n_shards, lot, shard, pages, wanted)``.
    ``tally(pages, wanted)`` returns a fraction of about ``share`` of a shard's hashes, in ascending
    order, and their counts. Counts are summed across ``lot`` values. Shards with the same ``lot``
    count the same item, so their counts are deduplicated by hash.
    """
    totals = []
    n_passes = math.ceil(_MAX_PASSES * share)
    for pass_number in range(n_passes):
        emit_counts = partial(
            _emit_partial_counts,
            tally=tally,
            pass_number=pass_number,
            n_passes=n_passes,
        )
        partial_counts = shards.mapInArrow(emit_counts, _PARCEL)
        totals.append(
            materialize(
                partial_counts.groupBy("host", "bucket").applyInArrow(
                    _sum_partial_counts, _TOTALS
                )
            )
        )
    return reduce(lambda left, right: left.union(right), totals)


def decode_totals(totals: pa.Table) -> np.ndarray:
    """Return the host-wide count for each hash in a shard, in the order ``tally`` returned them."""
    return np.concatenate(
        list(map(_decompress_counts, totals.sort_by("bucket")["counts"].to_pylist()))
    )


def _emit_partial_counts(
    batches: Iterator[pa.RecordBatch],
    tally: HashCounter,
    pass_number: int,
    n_passes: int,
) -> Iterator[pa.RecordBatch]:
    for shard in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        hashes, counts = tally(shard["pages"], shard["wanted"])
        fill_ratio = might_contain(np.arange(_FILTER_BITS), shard["wanted"]).mean()
        n_buckets = n_passes * math.ceil(
            fill_ratio * shard["n_shards"] / SHARDS_PER_BUCKET / n_passes
        )
        buckets = (hashes >> 32) * n_buckets >> 32
        shard_keys = {name: shard[name] for name in ("host", "lot", "shard")}
        blocks = []
        for start, length in zip(*runs(buckets)):
            if buckets[start] % n_passes == pass_number:
                part = slice(start, start + length)
                payload = {
                    "hashes": hashes[part].tobytes(),
                    "counts": _compress_counts(counts[part]),
                }
                blocks.append({**shard_keys, "bucket": int(buckets[start]), **payload})
        if blocks:
            yield pa.RecordBatch.from_pylist(blocks)


def _sum_partial_counts(parcels: pa.Table) -> pa.Table:
    counts = list(map(_decompress_counts, parcels["counts"].to_pylist()))
    lengths = list(map(len, counts))
    hash_codes, _ = pd.factorize(
        np.frombuffer(b"".join(parcels["hashes"].to_pylist()), np.uint64)
    )
    group_codes = np.repeat(pd.factorize(parcels["lot"].to_numpy())[0], lengths)
    _, unique_idx = np.unique(hash_codes << 32 | group_codes, return_index=True)
    totals = np.bincount(hash_codes[unique_idx], np.concatenate(counts)[unique_idx])[
        hash_codes
    ]
    compressed = list(
        map(_compress_counts, np.split(totals, lengths_to_offsets(lengths)[1:-1]))
    )
    return parcels.select(["shard", "bucket"]).append_column(
        "counts", pa.array(compressed)
    )


def _compress_counts(counts: np.ndarray) -> bytes:
    """Byte-shuffle and compress the counts. Most are small, so their high bytes compress well."""
    return zstandard.compress(
        counts.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_counts(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return byte_planes.T.copy().view(np.int64).ravel()
