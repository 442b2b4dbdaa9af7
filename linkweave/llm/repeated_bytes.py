"""Remove long repeated byte substrings using suffix arrays and the Burrows-Wheeler transform (BWT).

The corpus is too large to index on one machine, so it is split into segments and partitioned so
that identical substrings land in the same small shard. A substring's *anchor* is its minimizer,
the lowest hash among its k-grams, and a *segment* covers consecutive substrings with the same
anchor. Segments whose anchor occurs only once can't contain repeats and are filtered out.
Identical segments are indexed once, with an occurrence count. Only the remaining segments are
shuffled as text. In each shard, a breadth-first search over the BWT computes longest common prefix
(LCP) values in increasing order and stops at the minimum match length.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    count_if,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
)

from linkweave.llm.arrays import (
    changes,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    rolling_hashes,
    runs,
)
from linkweave.llm.spans import merge_intervals, span_mask, with_spans
from linkweave.llm.storage import choose_group_count, working_tables
from linkweave.llm.suffix_arrays import (
    build_bounded_lcp_array,
    build_suffix_array,
    with_sentinels,
)
from linkweave.llm.texts import (
    annotate,
    flatten_to_bytes,
    split_batches,
    select_texts_with_id,
)
from linkweave.operators.skew import Lookup, salted_join
from linkweave.sources.scratch import ScratchSpace, materialize

SHARD_BYTES = 256 << 10
MAX_VARIANTS_PER_ANCHOR = 1000

_MAX_STRINGS_PER_SEGMENT = 1024
_SCAN_BYTES = 256 << 10
_SEGMENT = "id long, n_copies long, start long, length long, anchor long, n_anchors long, digest long"
_VARIANT = ["digest", "anchor"]


def remove_repeats(docs: DataFrame, min_length: int = 400) -> DataFrame:
    """Remove all bytes of ``text`` covered by a repeated substring of ``min_length`` bytes.

    Matches never cross document boundaries. All occurrences are removed, including overlapping
    ones and those within one document, so no tie-breaking is needed and duplicate rows both lose
    their text. Adds ``n_removed``, ``spans`` (the maximal removed byte intervals) and
    ``kept_bytes``. ``text`` is replaced with the decoded ``kept_bytes``, dropping any incomplete
    UTF-8 characters.

    Null texts become empty strings. Texts shorter than ``min_length`` are unchanged, as are rows
    with a null ``doc_id``, which are excluded from matching. Rows with the same ID share their
    spans. Texts are processed without truncation, and empty input produces empty output.
    """
    if min_length < 1:
        raise ValueError(f"a repeat needs at least one byte, not {min_length}")
    texts = select_texts_with_id(docs).selectExpr(
        "doc_id AS id", "1L AS n_copies", "binary(text) AS text"
    )
    anchor_lengths = sorted({min_length // 6, min_length * 7 // 8, min_length} - {0})
    with working_tables(docs.sparkSession) as scratch:
        repeat_offsets = _find_repeat_offsets(texts, anchor_lengths, scratch)
        intervals = repeat_offsets.select("id", "first", col("last") + min_length)
        spans = materialize(merge_intervals(intervals.toDF("doc_id", "start", "end")))
    schema = "text string, kept_bytes binary, n_removed long"
    return annotate(
        with_spans(docs, spans), lambda: _remove_byte_spans, [], schema, "spans"
    )


def _find_repeat_offsets(
    texts: DataFrame, anchor_lengths: list[int], scratch: ScratchSpace
) -> DataFrame:
    """Return ``(id, first, last)`` ranges of repeat start offsets in ``(id, n_copies, text)`` rows.

    An anchor shared by many distinct segments, such as a common phrase, is a hot key that would
    overload its shard. Those segments are searched recursively with the next anchor length. The
    last anchor length equals the match length, so only identical substrings then share an anchor.
    """
    segments = scratch.save(_find_candidate_segments(texts, anchor_lengths, scratch))
    variants = segments.groupBy(*_VARIANT, "crowded").agg(
        F.sum("n_copies").alias("n_copies"),
        F.min("id").alias("id"),
        min_by("start", "id").alias("start"),
        F.min("length").alias("length"),
    )
    variants, metrics = scratch.save_measured(
        _attach_excerpts(texts, variants).withColumn(
            "id", monotonically_increasing_id()
        ),
        n_bytes=F.sum("length"),
        n_crowded=count_if("crowded"),
    )
    n_shards = choose_group_count(texts.sparkSession, metrics["n_bytes"], SHARD_BYTES)

    def search_shard(shard: pa.Table) -> pa.Table:
        return _find_repeats_in_shard(shard, min_length=anchor_lengths[-1])

    repeats = (
        variants.where(~col("crowded"))
        .select(*_VARIANT, "n_copies", "text", pmod("anchor", n_shards).alias("shard"))
        .groupBy("shard")
        .applyInArrow(search_shard, "digest long, anchor long, first long, last long")
    )
    if metrics["n_crowded"]:
        skewed_variants = variants.where("crowded")
        skewed_repeats = _find_repeat_offsets(
            skewed_variants.select(*texts.columns), anchor_lengths[1:], scratch
        )
        repeats = repeats.unionByName(
            skewed_repeats.join(skewed_variants, "id").select(*repeats.columns)
        )
    return salted_join(segments, Lookup(scratch.save(repeats), _VARIANT)).select(
        "id", *((col("start") + col(name)).alias(name) for name in ("first", "last"))
    )


def _find_candidate_segments(
    texts: DataFrame, anchor_lengths: list[int], scratch: ScratchSpace
) -> DataFrame:
    """Return segments whose anchor occurs more than once, flagging hot anchors as ``crowded``."""
    split_fn = partial(
        _split_into_segments,
        min_length=anchor_lengths[-1],
        anchor_length=anchor_lengths[0],
    )
    segments = scratch.save(texts.mapInArrow(split_fn, _SEGMENT))
    is_hot_key = approx_count_distinct("digest", 0.25) > MAX_VARIANTS_PER_ANCHOR
    anchor_stats = segments.groupBy("anchor").agg(
        F.sum(col("n_anchors") * col("n_copies")).alias("n"),
        (is_hot_key & (len(anchor_lengths) > 1)).alias("crowded"),
    )
    repeated_anchors = scratch.save(anchor_stats.where(col("n") > 1).drop("n"))
    return salted_join(segments, Lookup(repeated_anchors, ["anchor"])).drop("n_anchors")


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], min_length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Split texts where the anchor changes; ``n_anchors`` counts its occurrences per segment."""
    hashes_per_window = min_length - anchor_length + 1
    for batch in split_batches(batches):
        data, offsets = flatten_to_bytes(batch["text"])
        for chunk_start in range(0, len(data) - min_length + 1, _SCAN_BYTES):
            chunk = data[chunk_start : chunk_start + _SCAN_BYTES + min_length - 1]
            bounds = (offsets - chunk_start).clip(0, len(chunk))
            n_windows = np.maximum(np.diff(bounds) - min_length + 1, 0)
            row_ids, starts = lengths_to_segment_ids(n_windows), concat_ranges(
                bounds[:-1], n_windows
            )
            hashes = mix64(rolling_hashes(chunk, anchor_length)).view(np.int64)
            anchors = _sliding_minimum(hashes, hashes_per_window)[starts]

            split_ids = (
                concat_ranges(0, runs(row_ids, anchors)[1]) // _MAX_STRINGS_PER_SEGMENT
            )
            run_starts, n_windows = runs(row_ids, anchors, split_ids)
            row_ids, starts, anchors = (
                row_ids[run_starts],
                starts[run_starts],
                anchors[run_starts],
            )
            lengths, n_hashes = (
                n_windows + min_length - 1,
                n_windows + hashes_per_window - 1,
            )
            is_anchor = hashes[concat_ranges(starts, n_hashes)] == np.repeat(
                anchors, n_hashes
            )
            digests = [
                xxhash.xxh3_64_intdigest(chunk[start:end])
                for start, end in zip(starts, starts + lengths)
            ]
            columns = {
                "id": batch["id"].take(row_ids),
                "n_copies": batch["n_copies"].take(row_ids),
                "start": chunk_start + starts - offsets[row_ids],
                "length": lengths,
                "anchor": anchors,
                "n_anchors": np.add.reduceat(
                    is_anchor, lengths_to_offsets(n_hashes)[:-1], dtype=np.int64
                ),
                "digest": np.array(digests, np.uint64).view(np.int64),
            }
            yield pa.record_batch(columns)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _attach_excerpts(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Add the ``text`` slice for each ``(id, start, length)``, shuffling each full text once."""

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows = pa.RecordBatch.from_struct_array(batch["places"].flatten())
            full_texts = batch["text"].to_numpy(zero_copy_only=False)
            full_texts = np.repeat(full_texts, batch["places"].value_lengths())
            bounds = zip(
                full_texts, rows["start"].to_numpy(), rows["length"].to_numpy()
            )
            excerpts = [text[start : start + length] for text, start, length in bounds]
            yield rows.append_column("text", pa.array(excerpts, pa.binary()))

    ranges_by_id = places.groupBy("id").agg(
        collect_list(struct(*places.columns)).alias("places")
    )
    schema = places.schema.toNullable().add("text", "binary")
    return (
        texts.select("id", "text")
        .join(ranges_by_id, "id")
        .mapInArrow(extract_excerpts, schema)
    )


def _find_repeats_in_shard(shard: pa.Table, min_length: int) -> pa.Table:
    """Find start-offset ranges of substrings whose suffix array interval has multiple copies."""
    symbols, offsets = with_sentinels(*flatten_to_bytes(shard["text"].combine_chunks()))
    suffix_array, _ = build_suffix_array(symbols)
    lcp = build_bounded_lcp_array(symbols, suffix_array, len(shard), min_length)
    interval_ids = np.cumsum(lcp < min_length)
    segment_ids = lengths_to_segment_ids(np.diff(offsets))
    n_copies = np.bincount(
        interval_ids, shard["n_copies"].to_numpy()[segment_ids[suffix_array]]
    )
    starts = np.sort(suffix_array[n_copies[interval_ids] > 1])
    starts = starts[starts + min_length < offsets[segment_ids[starts] + 1]]

    is_run_start = changes(starts - np.arange(len(starts)))
    run_starts = starts[is_run_start]
    run_ends = starts[np.roll(is_run_start, -1)]
    repeats = shard.select(_VARIANT).take(segment_ids[run_starts])
    base_offsets = offsets[segment_ids[run_starts]]
    return repeats.append_column("first", [run_starts - base_offsets]).append_column(
        "last", [run_ends - base_offsets]
    )


def _remove_byte_spans(texts: pa.Array, spans: pa.ListArray) -> dict[str, list]:
    data, offsets = flatten_to_bytes(texts)
    keep_mask = ~span_mask(spans, offsets)
    kept_bytes = [
        data[doc][keep_mask[doc]].tobytes()
        for doc in map(slice, offsets[:-1], offsets[1:])
    ]
    return {
        "text": [text.decode(errors="ignore") for text in kept_bytes],
        "kept_bytes": kept_bytes,
        "n_removed": np.diff(offsets) - list(map(len, kept_bytes)),
    }
