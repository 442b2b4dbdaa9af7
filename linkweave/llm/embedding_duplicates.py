"""Group near-duplicate embeddings using sorted random-projection LSH passes (Charikar, 2002).

Each pass sorts the vectors by a key of concatenated random-hyperplane bits, which tends to make
similar vectors adjacent. The sorted vectors are split into blocks, and each block is compared with
itself and the next in one matrix product. If a bucket (vectors sharing a key prefix) exceeds that
window, all its blocks are compared pairwise so that dense regions lose no links. Members of a dense
cluster are contiguous within their bucket and are compared only with non-members, since links
within the cluster are already known.

Each pair is counted in the first pass that compares it, which a task determines from the vectors'
block assignments in earlier passes. This deduplicates pairs without materialising them.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from linkweave.llm.arrays import find_component_roots
from linkweave.llm.embedding_crowds import (
    count_dense_cluster_links,
    assign_dense_clusters,
    normalize_embeddings,
)
from linkweave.llm.storage import working_tables
from linkweave.operators.components import connected_components
from linkweave.operators.skew import (
    Lookup,
    running_row_count,
    add_running_aggregates,
    salted_join,
)
from linkweave.sources.scratch import ScratchSpace, materialize

PASSES_PER_SHUFFLE = 2

_KEY_BITS = 48


def group_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    within: str | None = None,
    window: int = 256,
    recall: float = 0.999,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows of ``(vec_id, embedding)``.

    Two vectors are linked if their double-precision cosine similarity is at least ``min_cosine``.
    Enough passes are run to find a pair at that threshold with probability ``recall``; closer pairs
    have higher recall. ``component_id`` is the minimum id in the connected component, and the
    vector with that id is kept.

    Only vectors of equal dimension are compared and, if ``within`` names a column, only those with
    the same non-null value in it. Vectors that are null, empty or zero, contain non-finite values
    or have a null id get no links and are kept. Identical vectors are linked, rows with the same id
    count as one vector, and empty input produces empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "min_cosine and recall must lie between 0 and 1, and window above 0"
        )
    with working_tables(vectors.sparkSession) as scratch:
        valid_vectors = scratch.save(
            _select_valid_vectors(vectors, col(within) if within else lit(0))
        )
        dedup_keys = ["digest", "scope", "embedding"]
        unique_vectors = scratch.save(
            valid_vectors.groupBy(*dedup_keys).agg(
                F.min("vec_id").alias("id"), count("*").alias("n_copies")
            )
        )
        matches = _find_similar_vectors(
            unique_vectors.drop("digest"), min_cosine, window, recall, scratch
        )
        id_mapping = scratch.save(
            salted_join(valid_vectors, Lookup(unique_vectors, dedup_keys)).drop(
                *dedup_keys
            )
        )
        edges = (
            matches.select("id", "root")
            .union(id_mapping.select("vec_id", "id"))
            .toDF("src", "dst")
        )
        components = connected_components(edges.where(col("src") != col("dst")))
        match_counts = scratch.save(
            matches.groupBy("id").agg(F.sum("n_links").alias("n_others"))
        )
        n_links = col("n_copies") - 1 + zeroifnull("n_others")
        linked = materialize(
            salted_join(id_mapping, Lookup(match_counts, ["id"], "left"))
            .select("vec_id", n_links.alias("n_links"))
            .join(components.toDF("vec_id", "component_id"), "vec_id")
        )
    component_id = coalesce("component_id", "vec_id")
    output_columns = {
        "n_links": zeroifnull("n_links"),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(col("vec_id")),
    }
    return (
        vectors.drop(*output_columns)
        .join(linked, "vec_id", "left")
        .withColumns(output_columns)
    )


def _select_valid_vectors(vectors: DataFrame, label: Column) -> DataFrame:
    """Return valid ``(vec_id, scope, embedding, digest)`` rows; links never cross a ``scope``."""
    embedding = col("embedding")
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & exists(embedding, lambda x: x != 0)
    scope = struct(label.alias("label"), size(embedding).alias("size")).alias("scope")
    return (
        vectors.where(col("vec_id").isNotNull() & label.isNotNull() & is_valid)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(struct(scope, embedding)).alias("vector"))
        .select("vec_id", "vector.*", xxhash64("vector").alias("digest"))
    )


def _find_similar_vectors(
    unique_vectors: DataFrame,
    min_cosine: float,
    window: int,
    recall: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Run passes in small batches, since each shuffles every vector twice; see ``_compare_blocks``.

    A bucket (the ``run`` column) holds vectors sharing a key prefix long enough to split the
    largest scope into window-sized groups. Vectors in the same bucket are always compared, so the
    collision probability determines the number of passes.
    """
    max_scope_size = (
        unique_vectors.groupBy("scope").count().agg(F.max("count")).first()[0] or 1
    )
    prefix_bits = max(math.ceil(math.log2(max_scope_size / window)), 0)
    miss_prob = 1 - (1 - math.acos(min_cosine) / math.pi) ** prefix_bits
    passes = range(math.ceil(math.log(1 - recall, miss_prob)) if miss_prob else 1)
    clustered = assign_dense_clusters(unique_vectors, min_cosine, 3 * window, scratch)
    assignments = _assign_blocks(clustered, len(passes), prefix_bits, window, scratch)
    assigned_vectors = scratch.save(clustered.join(assignments, "id"))
    matches = (
        scratch.save(
            _compare_blocks(
                assigned_vectors, passes[start:][:PASSES_PER_SHUFFLE], min_cosine
            )
        )
        for start in passes[::PASSES_PER_SHUFFLE]
    )
    return reduce(DataFrame.union, matches, count_dense_cluster_links(clustered))


def _assign_blocks(
    vectors: DataFrame,
    n_passes: int,
    prefix_bits: int,
    window: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``(id, places)`` with each vector's ``block`` and its bucket's block range per pass.

    ``first`` and ``last`` are set only if the bucket spans more than two blocks. ``crowd_first``
    and ``crowd_last`` are set only if the vector's dense cluster within that bucket does.
    """
    keys = arrow_udf(lambda batch: _compute_sort_keys(batch, n_passes), "array<long>")(
        "embedding"
    )
    entries = vectors.select(
        "id", "scope", "crowd", posexplode(keys).alias("pass", "key")
    )
    key_prefix = shiftright("key", _KEY_BITS - prefix_bits)
    order_by = [key_prefix, "crowd", "key", "id"]
    ranked = add_running_aggregates(
        entries, ["scope", "pass"], order_by, rank=running_row_count()
    )
    bucket = xxhash64("scope", "pass", key_prefix).alias("run")
    block = floor((col("rank") - 1) / window).cast("int").alias("block")
    blocks = scratch.save(ranked.select("id", "pass", "crowd", bucket, block))
    bucket_ranges = _find_long_block_ranges(blocks, ["run"], "first", "last")
    members = blocks.where(col("crowd").isNotNull())
    cluster_ranges = _find_long_block_ranges(
        members, ["run", "crowd"], "crowd_first", "crowd_last"
    )
    assignment = struct("pass", "block", "first", "last", "crowd_first", "crowd_last")
    blocks_with_ranges = salted_join(blocks, bucket_ranges, cluster_ranges)
    return blocks_with_ranges.groupBy("id").agg(
        sort_array(collect_list(assignment)).alias("places")
    )


def _find_long_block_ranges(
    blocks: DataFrame, keys: list[str], first_col: str, last_col: str
) -> Lookup:
    """Return a lookup of the first and last block of each group spanning more than two blocks."""
    spans = blocks.groupBy(*keys).agg(
        F.min("block").alias(first_col), F.max("block").alias(last_col)
    )
    return Lookup(spans.where(col(last_col) - col(first_col) > 1), keys, "left")


def _compute_sort_keys(embeddings: pa.ListArray, n_passes: int) -> pa.ListArray:
    keys = np.zeros((len(embeddings), n_passes), np.int64)
    dims = embeddings.value_lengths().to_numpy()
    bit_values = 1 << np.arange(_KEY_BITS)
    for dim in np.unique(dims):
        unit_vectors = normalize_embeddings(embeddings.filter(dims == dim))
        for pass_index in range(n_passes):
            hyperplanes = np.random.default_rng([dim, pass_index]).standard_normal(
                (dim, _KEY_BITS)
            )
            keys[dims == dim, pass_index] = (
                unit_vectors @ hyperplanes > 0
            ) @ bit_values
    return pa.ListArray.from_arrays(np.arange(len(keys) + 1) * n_passes, keys.ravel())


def _visits(placed: DataFrame, passes: range) -> DataFrame:
    """Replicate each vector to every tile (``left``/``right`` block pair) it is compared in."""
    block = col("block")
    min_block = least("first", block - 1)
    max_block = greatest("last", block + 1)
    is_cluster_interior = (col("crowd_first") < block) & (block < col("crowd_last"))
    non_interior_blocks = concat(
        sequence(min_block, "crowd_first"), sequence("crowd_last", max_block)
    )
    candidate_blocks = when(is_cluster_interior, non_interior_blocks).otherwise(
        sequence(min_block, max_block)
    )
    return (
        placed.select("*", inline(F.slice("places", passes.start + 1, len(passes))))
        .withColumn("partner", explode(candidate_blocks))
        .where((col("partner") != block) & (col("partner") >= 0))
        .select(
            *("scope", "pass", "id", "n_copies", "crowd", "embedding"),
            least(block, "partner").alias("left"),
            greatest(block, "partner").alias("right"),
            F.slice("places.block", 1, col("pass") + 1).alias("blocks"),
            F.slice("places.first", 1, col("pass") + 1).alias("runs"),
        )
    )


def _compare_blocks(placed: DataFrame, passes: range, min_cosine: float) -> DataFrame:
    """Return ``(id, n_links, root)``: each vector's new link count and component root per tile."""

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, min_cosine)

    tiles = _visits(placed, passes).groupBy("scope", "pass", "left", "right")
    return tiles.applyInArrow(compare, "id long, n_links long, root long")


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    blocks, buckets = (
        tile[name]
        .combine_chunks()
        .flatten()
        .fill_null(-1)
        .to_numpy()
        .reshape(len(tile), -1)
        .T
        for name in ("blocks", "runs")
    )
    left_block = tile["left"][0].as_py()
    right_block = tile["right"][0].as_py()
    is_left = blocks[-1] == left_block
    unit_vectors = normalize_embeddings(tile["embedding"].combine_chunks())
    a, b = np.nonzero(unit_vectors[is_left] @ unit_vectors.T >= min_cosine)
    a = np.flatnonzero(is_left)[a]
    # Count pairs within a block only in the tile it shares with the next block.
    should_count = ~is_left[b] | ((a < b) & (right_block == left_block + 1))
    cluster_ids = tile["crowd"].fill_null(-1).to_numpy()
    should_count &= (cluster_ids[a] != cluster_ids[b]) | (cluster_ids[a] < 0)
    a, b = a[should_count], b[should_count]
    for block, bucket in zip(blocks[:-1], buckets[:-1]):
        already_compared = (np.abs(block[a] - block[b]) <= 1) | (
            (bucket[a] == bucket[b]) & (bucket[a] >= 0)
        )
        a, b = a[~already_compared], b[~already_compared]

    ids = tile["id"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    n_links = np.bincount(np.append(a, b), n_copies[np.append(b, a)], len(tile)).astype(
        np.int64
    )
    matches = pa.table(
        {
            "id": ids,
            "n_links": n_links,
            "root": ids[find_component_roots(a, b, len(tile))],
        }
    )
    return matches.filter(n_links > 0)
