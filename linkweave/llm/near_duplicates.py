"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

BagMinHash signatures are split into LSH bands, and documents that match in a band share a bucket.
Candidate pairs within a bucket are verified on their full shingle multisets (bags) unless they are
already known to be connected. This takes three steps, none of which materializes a bucket's pairs:

1. Documents with identical bags are linked directly, and only one representative is processed
   further.
2. Each document is compared with its *leader*, the best-connected document in any of its buckets.
   This resolves a large cluster of near duplicates with one comparison per document.
3. In buckets that still span several clusters, the remaining pairs are compared in tiles of
   bounded size. Each tile returns only a spanning forest of its edges.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    row_number,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)

from linkweave.llm.arrays import mix64, find_component_roots
from linkweave.llm.bag_minhash import Bags, build_shingle_bags, compute_signatures
from linkweave.llm.storage import working_tables
from linkweave.llm.texts import annotate, select_texts_with_id, temp_column_name
from linkweave.operators.components import connected_components
from linkweave.operators.skew import Lookup, blocked_join, salted_join
from linkweave.sources.scratch import ScratchSpace

SHINGLES_PER_BLOCK = 400_000
DOCUMENTS_PER_BLOCK = 500

_MATRIX_COLUMNS = 4096
_BAG = ["bag", "bag_check"]


class SimilarityConfig(NamedTuple):
    """Similarity and LSH settings. The defaults miss about 1 in 14,000 pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 24
    band_size: int = 5


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id``, the cluster's smallest ``doc_id``, and ``kept``, true for that document.

    Texts are split on whitespace and compared case-insensitively, without truncation. A text
    shorter than one shingle only matches texts with the same words. The threshold is inclusive.
    Null, empty and blank texts match nothing. Rows with a null ID are excluded from matching and
    kept with a null ``class_id``. Rows with the same ID count as one document. Empty input
    produces empty output.
    """
    texts = select_texts_with_id(docs)
    with working_tables(docs.sparkSession) as scratch:
        schema = "bag long, bag_check long, size long, buckets array<long>"
        signatures = annotate(
            texts,
            lambda: partial(_compute_lsh_buckets, similarity=similarity),
            [],
            schema,
        )
        signatures = scratch.save(signatures.drop("text").where(col("size") > 0))
        exact_edges = scratch.save(_link_identical_bags(signatures, scratch))
        representatives = signatures.join(
            exact_edges.select(col("src").alias("doc_id")), "doc_id", "left_anti"
        )
        members = scratch.save(_find_candidate_buckets(representatives, scratch))

        candidates = scratch.save(
            _assign_leaders(members).join(texts, "doc_id").distinct()
        )
        leader_edges = scratch.save(
            _verify(_build_leader_tiles(candidates, scratch), similarity)
        )
        tiles = _build_remaining_tiles(members, candidates, leader_edges, scratch)
        remaining_edges = scratch.save(_verify(tiles, similarity))
        components = connected_components(
            exact_edges.union(leader_edges).union(remaining_edges)
        )

    clustered = docs.drop("class_id").join(
        components.toDF("doc_id", "class_id"), "doc_id", "left"
    )
    class_id = coalesce("class_id", "doc_id")
    return clustered.withColumns(
        {"class_id": class_id, "kept": class_id.eqNullSafe(col("doc_id"))}
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the first row per ``doc_id``, ordered by text. Null IDs are deduplicated by text."""
    dedup_keys = col("doc_id"), when(col("doc_id").isNull(), sha2("text", 256))
    rank_col = temp_column_name()
    window = Window.partitionBy(*dedup_keys).orderBy("text")
    return (
        docs.withColumn(rank_col, row_number().over(window))
        .where(col(rank_col) == 1)
        .drop(rank_col)
    )


def _compute_lsh_buckets(
    texts: pa.Array, similarity: SimilarityConfig
) -> dict[str, pa.Array | np.ndarray]:
    """Compute each text's 128-bit bag digest, bag size and LSH bucket for each band."""
    _, shingle_words, n_bands, band_size = similarity
    bags = build_shingle_bags(texts, shingle_words)
    digests = np.zeros((2, len(texts)), np.uint64)
    for salt, digest in enumerate(digests):
        np.add.at(
            digest, bags.bag, mix64(bags.element + salt) * bags.weight.astype(np.uint64)
        )
    bands = compute_signatures(bags, n_bands * band_size).reshape(
        -1, n_bands, band_size
    )
    buckets = mix64(bands).sum(axis=2).view(np.int64).ravel()
    return {
        **dict(zip(_BAG, digests.view(np.int64))),
        "size": bags.sizes(),
        "buckets": pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * n_bands, buckets
        ),
    }


def _link_identical_bags(signatures: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``(src, dst)`` edges from each duplicate to the smallest ID with the same bag."""
    bags = signatures.groupBy(*_BAG).agg(
        F.min("doc_id").alias("dst"), F.max("doc_id").alias("last")
    )
    duplicate_bags = scratch.save(bags.where(col("dst") < col("last")))
    edges = salted_join(signatures, Lookup(duplicate_bags, _BAG)).select(
        col("doc_id").alias("src"), "dst"
    )
    return edges.where(col("src") != col("dst"))


def _find_candidate_buckets(signatures: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``(bucket, doc_id, size, n_members)`` for buckets with more than one document."""
    members = scratch.save(
        signatures.select("doc_id", "size", explode("buckets").alias("bucket"))
    )
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("n_members"))
    return salted_join(
        members, Lookup(scratch.save(bucket_sizes.where("n_members > 1")), ["bucket"])
    )


def _assign_leaders(members: DataFrame) -> DataFrame:
    """Return ``(doc_id, size, leader)``, choosing leaders by the total size of their buckets.

    This favors the original of a set of near duplicates, which tends to have the most collisions.
    """
    doc_scores = members.groupBy("doc_id").agg(
        F.sum("n_members").alias("standing"), collect_set("bucket").alias("buckets")
    )
    by_bucket = doc_scores.withColumn("bucket", explode("buckets")).groupBy("bucket")
    bucket_leaders = by_bucket.agg(F.max(struct("standing", "doc_id")).alias("best"))
    return (
        salted_join(members, Lookup(bucket_leaders, ["bucket"]))
        .groupBy("doc_id")
        .agg(F.max("size").alias("size"), F.max("best")["doc_id"].alias("leader"))
    )


def _assign_blocks(
    docs: DataFrame, group: list[str], scratch: ScratchSpace
) -> DataFrame:
    """Add a salted ``block`` key that splits each ``group`` into blocks of bounded size."""
    load = greatest(col("size") / SHINGLES_PER_BLOCK, lit(1 / DOCUMENTS_PER_BLOCK))
    large_groups = (
        docs.groupBy(*group)
        .agg(ceil(F.sum(load)).alias("n_blocks"))
        .where("n_blocks > 1")
    )
    salt = pmod(xxhash64("doc_id"), coalesce("n_blocks", lit(1)))
    with_block_counts = salted_join(
        docs, Lookup(scratch.save(large_groups), group, "left")
    )
    return with_block_counts.withColumn("block", xxhash64(*group, salt)).drop(
        "n_blocks"
    )


def _build_leader_tiles(candidates: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Build tiles with a leader on the left and a block of its assigned documents on the right."""
    blocks = _assign_blocks(
        candidates.where(col("doc_id") != col("leader")), ["leader"], scratch
    )
    leaders = blocks.select("leader", "block", col("leader").alias("doc_id")).distinct()
    leaders = leaders.join(candidates.select("doc_id", "text"), "doc_id")
    columns = struct("leader", "block").alias("tile"), "doc_id", "text"
    left_flag, right_flag = (lit(is_left).alias("is_left") for is_left in (True, False))
    return leaders.select(*columns, left_flag).union(
        blocks.select(*columns, right_flag)
    )


def _build_remaining_tiles(
    members: DataFrame,
    candidates: DataFrame,
    leader_edges: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Build tiles covering all document pairs that share a bucket but not a verified leader.

    A *cell* is a ``(bucket, block)`` group, and ``party`` is the cluster ID after leader
    verification. Cells in a bucket's largest cluster need not be compared with each other, so the
    cost scales with the number of documents outside that cluster.
    """
    clusters = candidates.drop("text").join(
        leader_edges.toDF("doc_id", "party"), "doc_id", "left"
    )
    clusters = clusters.withColumn("party", coalesce("party", "doc_id"))
    clusters = scratch.save(
        clusters.withColumn("is_stray", col("party") != col("leader"))
    )
    blocks = _assign_blocks(clusters, ["leader", "is_stray"], scratch).select(
        "doc_id", "party", "block"
    )
    cell_members = scratch.save(
        members.select("doc_id", "bucket").join(blocks, "doc_id")
    )

    single_cluster_id = when(F.min("party") == F.max("party"), F.min("party"))
    cells = cell_members.groupBy("bucket", "block").agg(
        single_cluster_id.alias("party"), count("*").alias("n")
    )
    bucket_stats = cells.groupBy("bucket").agg(
        max_by("party", when(col("party").isNotNull(), struct("n", "party"))).alias(
            "main"
        ),
        (single_cluster_id.isNull() | bool_or(col("party").isNull())).alias(
            "is_divided"
        ),
    )
    cells = scratch.save(cells.join(bucket_stats.where("is_divided"), "bucket"))
    minority_cells = cells.where(col("party").isNull() | (col("party") != col("main")))
    other_cells = cells.select(
        "bucket", col("block").alias("other"), col("party").alias("rival")
    )
    cell_pairs = blocked_join(minority_cells, other_cells, ["bucket"]).where(
        coalesce(col("party") != col("rival"), lit(True))
    )
    tile = sort_array(array("block", "other"))
    tile_assignments = cell_pairs.select(
        "bucket", tile.alias("tile"), explode(tile).alias("block")
    )
    return (
        cell_members.join(tile_assignments.distinct(), ["bucket", "block"])
        .select("tile", "doc_id", (col("block") == col("tile")[0]).alias("is_left"))
        .distinct()
        .join(candidates.select("doc_id", "text"), "doc_id")
    )


def _verify(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Verify candidate pairs and return edges from documents to their component root in each tile.

    Left documents are compared with right documents, or with each other if the right side is empty.
    """

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_left", "descending"), ("doc_id", "ascending")])
        n_left = tile["is_left"].to_numpy().sum()
        right_start = n_left % len(tile)
        bags = build_shingle_bags(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        intersections = _compute_intersection_sizes(bags, n_left, right_start)
        sizes = bags.sizes()
        jaccard = intersections / (
            sizes[:n_left, None] + sizes[right_start:] - intersections
        )
        left, right = np.nonzero(jaccard >= similarity.threshold)
        ids = tile["doc_id"].to_numpy()
        roots = ids[find_component_roots(left, right + right_start, len(tile))]
        return pa.table({"src": ids[ids != roots], "dst": roots[ids != roots]})

    return tiles.groupBy("tile").applyInArrow(
        build_spanning_forest, "src long, dst long"
    )


def _compute_intersection_sizes(
    bags: Bags, n_left: int, right_start: int
) -> np.ndarray:
    """Return the matrix of multiset intersection sizes between the left and right bags."""
    bag_ids, units = bags.units()
    unit_ids, unique_units = pd.factorize(units)
    left_counts, right_counts, total_counts = (
        np.bincount(unit_ids, mask, len(unique_units))
        for mask in (bag_ids < n_left, bag_ids >= right_start, None)
    )
    is_shared = (left_counts > 0) & (right_counts > 0) & (total_counts > 1)
    bag_ids, unit_ids = bag_ids[is_shared[unit_ids]], unit_ids[is_shared[unit_ids]]
    chunk_ids, columns = np.divmod(np.cumsum(is_shared)[unit_ids] - 1, _MATRIX_COLUMNS)
    intersections = np.zeros((n_left, bags.n_bags - right_start))
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        incidence = np.zeros((bags.n_bags, columns.max() + 1), np.float32)
        incidence[bag_ids[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]] = 1
        intersections += incidence[:n_left] @ incidence[right_start:].T
    return intersections
