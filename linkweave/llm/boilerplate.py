"""Extract the main text of web pages by removing boilerplate shared across a host's pages.

The token streams of a host's pages are concatenated and indexed in a suffix array. An interval of
suffixes that share a token prefix and come from enough distinct pages is part of the host's
template. Blocks covered by these repeats are removed, and unique content is kept.

Repetition can't detect reader comments, rotating ads or the navigation of a single-page host, so
blocks that the HTML markup identifies as boilerplate are removed as well.

Large hosts are sharded, with one suffix array per shard. Before any block is classified, each
interval's page count is summed across shards, keyed on a 64-bit hash of its tokens. Only intervals
whose total could affect a block's classification are aggregated.
"""

import json
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from linkweave.llm.arrays import (
    changes,
    interval_mask,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    rolling_hashes,
)
from linkweave.llm.html_blocks import Block, Page, parse_page
from linkweave.llm.shard_counts import (
    build_bloom_filter,
    host_totals,
    might_contain,
    decode_totals,
    with_host_filters,
)
from linkweave.llm.storage import working_tables
from linkweave.llm.suffix_arrays import build_suffix_array, with_sentinels
from linkweave.llm.texts import hash_strings, split_batches, split_words, sanitize_text
from linkweave.operators.skew import Lookup, salted_join
from linkweave.sources.scratch import count_rows, materialize

SHARD_BYTES = 1 << 20
MIN_PAGES_PER_SHARD = 32

_HOST = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_PAGE_OVERHEAD_BYTES = 256
_PAGES_PER_SAMPLE = 16


class TemplateConfig(NamedTuple):
    """Thresholds for detecting a host's template.

    A repeat is a sequence of ``min_tokens`` tags and words found on at least two distinct pages. A
    block is removed if repeats cover at least ``min_cover`` of its words. Articles often quote each
    other, so between unique blocks or inside article markup, a repeat counts only if it appears on
    at least ``min_article_share`` of the distinct pages, with a minimum of four.
    """

    min_tokens: int = 6
    min_article_share: float = 0.75
    min_cover: float = 0.66


def extract_main_text(
    pages_df: DataFrame,
    config: TemplateConfig = TemplateConfig(),
    trust_markup: bool = True,
) -> DataFrame:
    """Return ``(page_id, url, text)`` for each ``(page_id, url, html)``, dropping other columns.

    ``text`` has one line per retained block, in page order, with whitespace collapsed to single
    spaces. If ``trust_markup`` is false, boilerplate is detected by repetition alone. Large hosts
    are hash-partitioned into shards of about ``SHARD_BYTES``, but repeats and pages are always
    counted across the whole host.

    Null or empty HTML yields empty text, and long pages are never truncated. Pages with identical
    content are counted once, so duplicate rows and mirrored articles keep their text. Pages whose
    URL is null or has no host are grouped together. Empty input yields empty output.
    """
    host = regexp_extract(lower(sanitize_text("url")), _HOST, 1)
    pages_df = pages_df.select(
        "page_id", "url", sanitize_text("html").alias("html"), host.alias("host")
    )
    schema = pages_df.schema[:2].toNullable().add("text", "string")
    host_sizes_df = pages_df.groupBy("host").agg(
        _n_shards(octet_length("html")).alias("n_shards")
    )
    large_hosts_df = materialize(host_sizes_df.where(col("n_shards") > 1))
    pages_df = salted_join(pages_df, Lookup(large_hosts_df, ["host"], "left"))

    def extract_host_texts(table: pa.Table) -> pa.Table:
        parsed_pages = _parse_pages(table["html"], trust_markup)
        repeat_index = _RepeatIndex(parsed_pages, config.min_tokens)
        texts = _extract_main_texts(parsed_pages, repeat_index, config)
        return table.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )

    def count_repeats(payload: bytes, wanted: bytes) -> tuple[np.ndarray, np.ndarray]:
        return _RepeatIndex(_deserialize_pages(payload), config.min_tokens).tally(
            wanted
        )

    def extract_shard_texts(shard: pa.Table, totals: pa.Table) -> pa.Table:
        (payload,) = shard["pages"].to_pylist()
        parsed_pages = _deserialize_pages(payload)
        repeat_index = _RepeatIndex(parsed_pages, config.min_tokens)
        repeat_index.adopt(shard["wanted"][0].as_py(), decode_totals(totals))
        texts = _extract_main_texts(parsed_pages, repeat_index, config)
        table = pa.Table.from_struct_array(shard["rows"][0].values)
        return table.append_column("text", pa.array(texts, pa.string()))

    unsharded_texts_df = (
        pages_df.where(isnull("n_shards"))
        .groupBy("host")
        .applyInArrow(extract_host_texts, schema)
    )
    if not count_rows(large_hosts_df):
        return unsharded_texts_df
    with working_tables(pages_df.sparkSession):
        shards_df = materialize(
            _build_shards(pages_df.where(isnotnull("n_shards")), config, trust_markup)
        )
        shards_df, share = with_host_filters(shards_df)
        totals_df = host_totals(shards_df, count_repeats, share)
    cogrouped = shards_df.groupBy("shard").cogroup(totals_df.groupBy("shard"))
    return cogrouped.applyInArrow(extract_shard_texts, schema).union(unsharded_texts_df)


def _n_shards(page_bytes: Column, pages_per_row: int = 1) -> Column:
    shards_by_size = F.sum(page_bytes + _PAGE_OVERHEAD_BYTES) / SHARD_BYTES
    return floor(
        pages_per_row * least(shards_by_size, count("*") / MIN_PAGES_PER_SHARD)
    )


def _build_shards(
    pages_df: DataFrame, config: TemplateConfig, trust_markup: bool
) -> DataFrame:
    """Build one row per shard, with its parsed ``pages`` and their IDs and URLs in ``rows``.

    ``wanted`` is the shard's Bloom filter of the intervals that need a host-wide count.

    Pages are bucketed by content hash (the ``lot`` column), so no page is counted in two buckets.
    Each bucket is one shard, except that heavily duplicated content gets its own bucket, salted
    across several shards. These hot keys are detected by sampling, which affects only the
    partitioning, never the result.
    """
    pages_df = pages_df.withColumn("n_bytes", octet_length("html")).withColumnRenamed(
        "html", "text"
    )
    schema = (
        pages_df.drop("text")
        .schema.toNullable()
        .add("content", "long")
        .add("page", "binary")
    )
    key_cols = ["host", "n_shards", "lot", "shard"]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            parsed_pages = _parse_pages(batch["text"], trust_markup)
            content_hashes = hash_strings(
                pa.array(list(map(_get_content_text, parsed_pages)))
            ).view(np.int64)
            result = batch.drop_columns(["text"]).append_column(
                "content", pa.array(content_hashes)
            )
            yield result.append_column(
                "page", pa.array(list(map(_serialize_page, parsed_pages)))
            )

    def aggregate_shard(table: pa.Table) -> pa.Table:
        page_keys = pa.ListArray.from_arrays(
            [0, len(table)], table["row"].combine_chunks()
        )
        payload = zstandard.compress(
            b"".join(map(zstandard.decompress, table["page"].to_pylist()))
        )
        shard = table.select(key_cols).slice(0, 1).append_column("rows", page_keys)
        parsed_pages = _deserialize_pages(payload)
        bloom_filter = build_bloom_filter(
            _RepeatIndex(parsed_pages, config.min_tokens).decisive(parsed_pages, config)
        )
        shard = shard.append_column("pages", pa.array([payload]))
        return shard.append_column("wanted", pa.array([bloom_filter]))

    sample_df = pages_df.sample(1 / _PAGES_PER_SAMPLE, seed=0).mapInArrow(
        parse_batches, schema
    )
    n_parts = _n_shards(col("n_bytes"), _PAGES_PER_SAMPLE).alias("n_parts")
    hot_keys_df = materialize(
        sample_df.groupBy("host", "content").agg(n_parts).where(col("n_parts") > 1)
    )
    bucket = when(isnull("n_parts"), pmod("content", "n_shards")).otherwise(
        col("content")
    )
    salt = pmod(xxhash64("page_id", "url"), coalesce("n_parts", lit(1)))
    sharded_df = (
        pages_df.mapInArrow(parse_batches, schema)
        .join(hot_keys_df, ["host", "content"], "left")
        .withColumns({"lot": bucket, "shard": xxhash64("host", bucket, salt)})
        .select(*key_cols, struct("page_id", "url").alias("row"), "page")
    )
    output_schema_df = sharded_df.select(
        *key_cols, array("row").alias("rows"), col("page").alias("pages")
    )
    output_schema_df = output_schema_df.withColumn("wanted", lit(b""))
    # Grouping by host too would reuse the join's partitioning and keep a host's shards in one task.
    return sharded_df.groupBy("shard").applyInArrow(
        aggregate_shard, output_schema_df.schema.toNullable()
    )


def _serialize_page(page: Page) -> bytes:
    """Serialize a page as a compressed JSON line, omitting block text already in the stream."""
    line = json.dumps(
        [page.stream, [block[1:] for block in page.blocks]], ensure_ascii=False
    )
    return zstandard.compress(f"{line}\n".encode())


def _deserialize_pages(payload: bytes) -> list[Page]:
    pages = []
    for stream, blocks in map(json.loads, zstandard.decompress(payload).splitlines()):
        tokens = stream.split(" ")
        pages.append(
            Page(stream, [Block(" ".join(tokens[b[0] : b[1]]), *b) for b in blocks])
        )
    return pages


def _parse_pages(html: pa.Array | pa.ChunkedArray, trust_markup: bool) -> list[Page]:
    pages = map(parse_page, html.to_pylist())
    return list(pages if trust_markup else map(_clear_markup_flags, pages))


def _clear_markup_flags(page: Page) -> Page:
    blocks = [
        block._replace(in_article=False, is_furniture=False) for block in page.blocks
    ]
    return Page(page.stream, blocks)


def _get_content_text(page: Page) -> str:
    return "\n".join(block.text for block in page.blocks if not block.is_furniture)


class _RepeatIndex:
    """A suffix array index over a set of pages, with the distinct page count of each interval."""

    def __init__(self, pages: list[Page], min_tokens: int):
        content_to_id: dict[str, int] = {}
        content_ids = np.array(
            [
                content_to_id.setdefault(_get_content_text(page), len(content_to_id))
                for page in pages
            ]
        )
        tokens = split_words(
            pa.array([page.stream for page in pages], pa.large_string())
        )
        self._tokens = tokens.values.dictionary_encode()
        self._width = min_tokens
        symbols, self.offsets = with_sentinels(
            self._tokens.indices.to_numpy(), tokens.offsets
        )
        _, self._interval = build_suffix_array(symbols, depth=min_tokens)
        occurrences = np.sort(
            self._interval << 32
            | content_ids[lengths_to_segment_ids(np.diff(self.offsets))]
        )
        self._counts = np.bincount(occurrences[changes(occurrences)] >> 32)

        # Interval IDs start at 1; ID 0 is reserved for the empty repeat, which every page contains.
        self._counts[0] = len(content_to_id)

    def spread(self) -> tuple[np.ndarray, int]:
        """Return the document frequency of each position's n-gram, and the distinct page count."""
        return self._counts[self._interval], self._counts[0]

    def decisive(self, pages: list[Page], config: TemplateConfig) -> np.ndarray:
        """Return the hashes of intervals whose host-wide count may affect a block's classification.

        A repeat found on a given fraction of a host's pages reaches that fraction in at least one
        shard. Rarer repeats only determine the main text boundaries on pages that have content
        outside an article.
        """
        is_candidate = self._counts >= int(
            min(config.min_article_share, 1) * self._counts[0]
        )
        has_unmarked_blocks = [
            any(not (b.in_article or b.is_furniture) for b in page.blocks)
            for page in pages
        ]
        is_candidate[
            self._interval[np.repeat(has_unmarked_blocks, np.diff(self.offsets))]
        ] = True
        return self._hashes()[is_candidate]

    def tally(self, wanted: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hashes and page counts of intervals in the ``wanted`` Bloom filter."""
        hashes, intervals = self._hashed_intervals(wanted)
        return hashes, self._counts[intervals]

    def adopt(self, wanted: bytes, totals: np.ndarray) -> None:
        """Overwrite the shard-local counts reported by ``tally`` with the host-wide totals."""
        self._counts[self._hashed_intervals(wanted)[1]] = totals

    def _hashed_intervals(self, wanted: bytes) -> tuple[np.ndarray, np.ndarray]:
        hashes = self._hashes()
        intervals = np.append(
            0, np.flatnonzero((hashes != 0) & might_contain(hashes, wanted))
        )
        intervals = intervals[np.argsort(hashes[intervals])]
        return hashes[intervals], intervals

    def _hashes(self) -> np.ndarray:
        """Return the hash of each interval, or 0 if it has too few tokens."""
        n_windows = np.maximum(np.diff(self.offsets) - self._width, 0)
        positions = concat_ranges(self.offsets[:-1], n_windows)
        window_hashes = rolling_hashes(hash_strings(self._tokens), self._width)
        hashes = np.zeros(len(self._counts), np.uint64)
        # Unlike token indices, positions include one sentinel for each preceding page.
        hashes[self._interval[positions]] = window_hashes[
            positions - lengths_to_segment_ids(n_windows)
        ]
        return hashes


def _extract_main_texts(
    pages: list[Page], repeat_index: _RepeatIndex, config: TemplateConfig
) -> list[str]:
    doc_freq, n_pages = repeat_index.spread()

    def compute_cumulative_coverage(min_pages: float) -> np.ndarray:
        starts = np.flatnonzero(doc_freq >= min_pages)
        return lengths_to_offsets(
            interval_mask(starts, starts + config.min_tokens, len(doc_freq))
        )

    def has_low_coverage(block: Block, coverage: np.ndarray) -> bool:
        n_covered = coverage[block.end] - coverage[block.start]
        return n_covered < config.min_cover * (block.end - block.start)

    repeat_coverage = compute_cumulative_coverage(2)
    frequent_coverage = compute_cumulative_coverage(
        max(4, config.min_article_share * n_pages)
    )
    texts = []
    for page, offset in zip(pages, repeat_index.offsets):
        blocks = [block for block in page.blocks if not block.is_furniture]
        unique_starts = [
            block.start
            for block in blocks
            if has_low_coverage(block, repeat_coverage[offset:])
        ]
        body_range = (
            range(unique_starts[0], unique_starts[-1] + 1) if unique_starts else ()
        )
        blocks = [
            block for block in blocks if block.in_article or block.start in body_range
        ]
        texts.append(
            _build_article_text(
                [
                    block
                    for block in blocks
                    if has_low_coverage(block, frequent_coverage[offset:])
                ]
            )
        )
    return texts


def _build_article_text(blocks: list[Block]) -> str:
    """Join the blocks; keep only the article and title if the article is 25% or more of the text."""
    n_article_chars = sum(len(block.text) for block in blocks if block.in_article)
    if 4 * n_article_chars >= sum(len(block.text) for block in blocks):
        has_title = any(block.in_article and block.is_title for block in blocks)
        blocks = [b for b in blocks if b.in_article or (b.is_title and not has_title)]
    return "\n".join(block.text for block in blocks)
