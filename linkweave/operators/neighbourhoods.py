"""Shared-neighbour operators: triangle counts, link suggestions and near-duplicate link sets.

Enumerating all pairs of a vertex's neighbours is quadratic in a hub's degree. Each operator here is
exact and avoids that by starting from the low-degree side: vertices are ordered by degree, and hubs
are only probed, never expanded. Where even the rarest neighbour has a high degree, vertices are
joined on a composite key of several neighbours instead.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    size,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from linkweave.operators.graphs import (
    join_vertex_attributes,
    join_endpoint_attributes,
    add_reverse_edges,
    compute_degrees,
    might_contain,
    get_neighbours,
    vertex_bloom_filter,
    drop_self_loops,
)
from linkweave.operators.skew import (
    Lookup,
    blocked_join,
    running_row_count,
    add_running_aggregates,
    salted_join,
    top_k_per_group,
)
from linkweave.sources.scratch import (
    materialize,
    materialize_with_metrics,
    with_cached_count,
)

CROWD = 32


def _compute_out_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("src").alias("vertex")).agg(count("*").alias("degree"))


def _build_neighbour_filters(pairs: DataFrame) -> DataFrame:
    """Materialize ``(vertex, degree, bits)``, where ``bits`` is a Bloom filter of the neighbours."""
    by_vertex = get_neighbours(pairs).groupBy(col("src").alias("vertex"))
    filters = by_vertex.agg(
        count("*").alias("degree"), vertex_bloom_filter("dst").alias("bits")
    )
    return materialize(filters)


def count_shared_neighbours(
    candidates: DataFrame, edges: DataFrame, out_degrees: DataFrame
) -> DataFrame:
    """Return ``(src, dst, src_degree, dst_degree, n_shared)`` for pairs that share neighbours.

    ``candidates`` must be distinct, and ``edges`` and their ``(vertex, degree)`` materialized. Only
    the lower-degree endpoint is expanded; each of its neighbours is then looked up among the other
    endpoint's. If ``out_degrees`` has the neighbours' ``vertex_bloom_filter`` as ``bits``, lookups
    that it rules out are dropped before the shuffle.
    """
    if "bits" not in out_degrees.columns:
        out_degrees = out_degrees.withColumn("bits", lit(-1).cast("long"))
    src, dst = col("src"), col("dst")
    src_is_smaller = col("src_degree") <= col("dst_degree")
    oriented = join_vertex_attributes(
        join_vertex_attributes(candidates, "src", out_degrees), "dst", out_degrees
    ).withColumns(
        {
            "smaller": when(src_is_smaller, src).otherwise(dst),
            "larger": when(src_is_smaller, dst).otherwise(src),
            "common_bits": col("src_bits").bitwiseAND(col("dst_bits")),
        }
    )
    edges = edges.select("src", "dst")
    return (
        oriented.where("common_bits != 0")
        .join(edges.toDF("smaller", "neighbour"), "smaller")
        .where(might_contain("common_bits", "neighbour"))
        .join(edges.toDF("larger", "neighbour"), ["larger", "neighbour"], "left_semi")
        .groupBy("src", "dst", "src_degree", "dst_degree")
        .agg(count("*").alias("n_shared"))
    )


def count_shared_mutual_neighbours(
    candidates: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return ``(src, dst, n_shared)`` for the candidates that share neighbours in ``pairs``.

    ``candidates`` must be distinct, and ``pairs`` must be materialized.
    """
    shared_counts = count_shared_neighbours(
        candidates, get_neighbours(pairs), _build_neighbour_filters(pairs)
    )
    return shared_counts.select("src", "dst", "n_shared")


def count_triangles(pairs: DataFrame) -> DataFrame:
    """Return ``(vertex, degree, n_triangles, clustering)`` for materialized ``pairs``.

    Each pair is oriented towards its higher-degree endpoint. With ``m`` pairs no vertex then has
    more than ``sqrt(2m)`` successors, so these fit in an array, and each triangle is found once
    by intersecting the arrays of its two lowest-ranked vertices.
    """
    degrees = materialize(compute_degrees(pairs))
    ranked = join_endpoint_attributes(pairs, degrees)
    ranked = ranked.select(
        "src", "dst", (col("src_degree") <= col("dst_degree")).alias("up")
    )
    oriented = add_reverse_edges(ranked).where(col("forward") == col("up"))
    successors = materialize(
        oriented.groupBy(col("src").alias("vertex")).agg(
            collect_list("dst").alias("above")
        )
    )
    base_edges = successors.where(size("above") > 1).withColumn(
        "middle", explode("above")
    )
    third_vertex = explode(array_intersect("above", "middle_above")).alias("top")
    triangles = join_vertex_attributes(base_edges, "middle", successors).select(
        "vertex", "middle", third_vertex
    )
    triangle_vertices = triangles.select(
        explode(array("vertex", "middle", "top")).alias("vertex")
    )
    n_triangles = zeroifnull("count")
    max_triangles = col("degree") * (col("degree") - 1.0) / 2
    return degrees.join(
        triangle_vertices.groupBy("vertex").count(), "vertex", "left"
    ).select(
        "vertex",
        "degree",
        n_triangles.alias("n_triangles"),
        zeroifnull(try_divide(n_triangles, max_triangles)).alias("clustering"),
    )


def _generate_blocking_keys(elements: DataFrame, frequency_col: str) -> DataFrame:
    """Return rows with a blocking ``key``, such that members with enough overlap share a key.

    ``elements`` has ``(member, element, position, needed)`` and any extra columns. ``position``
    ranks a member's elements in one global order, most frequent first, and ``needed`` is the
    member's minimum overlap. Two members match on their rarest common element. The key of an
    oversized block is extended with the next rarest common element, for as long as that at least
    halves the candidate pairs. Each returned row is that of the key's last element, and its
    ``needed`` counts from that element.

    ``frequency_col`` is an upper bound on the number of members that have the element. Only
    frequent elements produce oversized blocks, and only the elements ranked before them extend the
    key, so key extension skips all others.
    """
    n_rows = count("*").cast("double")
    in_prefix = col("position") >= col("needed")
    is_frequent = col(frequency_col) > CROWD
    elements, stats = materialize_with_metrics(
        elements.where(in_prefix | is_frequent), n_meetings=count_if(in_prefix)
    )
    current_level = elements.where(in_prefix).withColumn("key", xxhash64("element"))
    current_level = with_cached_count(current_level, stats["n_meetings"])
    finished_levels = []
    while True:
        hot_keys, stats = materialize_with_metrics(
            current_level.where(is_frequent)
            .groupBy("key")
            .agg(
                n_rows.alias("n"),
                F.min("needed").alias("least_needed"),
                F.sum(col("position") - col("needed") + 1).alias("n_longer"),
            )
            .where(f"n > {CROWD} AND least_needed > 1 AND 4 * n_longer < n * n")
            .select("key", "n")
        )
        if not stats["n_rows"]:
            break
        next_position = explode(sequence(col("needed") - 1, col("position") - 1))
        extended, _ = materialize_with_metrics(
            salted_join(current_level, Lookup(hot_keys, ["key"]))
            .select("member", "key", "n", col("needed") - 1, next_position)
            .toDF("member", "parent", "n", "needed", "position")
            .join(elements.where(is_frequent).drop("needed"), ["member", "position"])
            .withColumn("key", xxhash64("parent", "element"))
        )
        keys_to_split, stats = materialize_with_metrics(
            extended.groupBy("parent", "n", "key")
            .agg((n_rows * n_rows).alias("n_couples"))
            .groupBy("parent", "n")
            .agg(F.sum("n_couples").alias("n_couples"))
            .where("2 * n_couples <= n * n")
            .select("parent")
        )
        if not stats["n_rows"]:
            break
        finished_levels.append(
            salted_join(
                current_level, Lookup(keys_to_split.toDF("key"), ["key"], "left_anti")
            )
        )
        current_level = salted_join(extended, Lookup(keys_to_split, ["parent"])).drop(
            "parent", "n"
        )
    return reduce(DataFrame.unionByName, finished_levels, current_level)


def suggest_links(
    pairs: DataFrame, existing_edges: DataFrame, min_shared: int, k: int
) -> DataFrame:
    """Return ``(src, place, dst, n_shared)``: the top ``k`` new edges per vertex by shared neighbours.

    ``pairs`` and the distinct, directed ``existing_edges`` must be materialized. A suggestion shares
    at least ``min_shared`` neighbours and isn't an existing edge; ties go to the smaller ``dst``.

    Vertices are joined only on their rarest common neighbours, which allows two pruning rules:

    * The rarest is never among either vertex's ``min_shared - 1`` highest-degree neighbours.
    * Members of a block with identical higher-degree neighbours are interchangeable within it.
      Among such peers only the first few ids can make a vertex's top ``k``: ``k``, plus one for
      itself and one for each of its existing edges. This keeps the work linear even where many
      pages share the same few hubs.
    """
    neighbour_filters = _build_neighbour_filters(pairs)
    memberships = get_neighbours(pairs).toDF("member", "element")
    # A neighbour of degree 1 can't be shared.
    memberships = join_vertex_attributes(
        memberships, "element", neighbour_filters.where("degree > 1").drop("bits")
    )
    # Two independent 64-bit digests identify the set of neighbours up to and including this one.
    ranked_neighbours = add_running_aggregates(
        memberships,
        ["member"],
        [desc("element_degree"), "element"],
        position=running_row_count(),
        digest_1=(bit_xor, xxhash64(lit(1), "element")),
        digest_2=(bit_xor, xxhash64(lit(2), "element")),
    )
    blocking_keys = _generate_blocking_keys(
        ranked_neighbours.withColumn("needed", lit(min_shared)), "element_degree"
    )
    peer_cols = ["key", "digest_1", "digest_2"]
    blocking_keys = add_running_aggregates(
        blocking_keys.select("member", *peer_cols),
        peer_cols,
        ["member"],
        peer_no=running_row_count(),
    )
    blocking_keys = materialize(blocking_keys)

    targets = blocking_keys.select(
        "key",
        col("member").alias("dst"),
        "peer_no",
        _log2_bucket(col("peer_no")).alias("tier"),
    )
    max_peer_rank = zeroifnull("member_degree") + k + 1
    sources = join_vertex_attributes(
        blocking_keys,
        "member",
        materialize(_compute_out_degrees(existing_edges)),
        "left",
    ).select(
        "key",
        col("member").alias("src"),
        max_peer_rank.alias("reach"),
        explode(sequence(lit(0), _log2_bucket(max_peer_rank))).alias("tier"),
    )
    joined = blocked_join(sources, targets, ["key", "tier"])
    candidates = drop_self_loops(
        joined.where(col("peer_no") <= col("reach")).select("src", "dst")
    )
    candidates = candidates.distinct().join(existing_edges, ["src", "dst"], "left_anti")
    scored = count_shared_neighbours(
        candidates, get_neighbours(pairs), neighbour_filters
    )
    scored = scored.where(col("n_shared") >= min_shared)
    top_k = top_k_per_group(scored, ["src"], [desc("n_shared"), "dst"], k)
    return top_k.select("src", "place", "dst", "n_shared")


def _log2_bucket(number: Column) -> Column:
    """Bucket a positive number on a log2 scale, to turn ``peer_no <= reach`` into a join key."""
    return floor(log2(ceil(number / 16)))


def find_similar_sets(edges: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Return ``(src, dst, similarity)`` for all vertex pairs with near-duplicate successor sets.

    ``edges`` must be distinct and materialized. Sets must have at least ``min_size`` elements and a
    Jaccard index of at least ``threshold``. This is a prefix-filtering join (Xiao et al., "Efficient
    Similarity Joins for Near Duplicate Detection", 2008): two sets that similar share one of their
    few rarest elements, so frequent elements produce no candidates. Set sizes and a 64-bit parity
    bitmap, whose Hamming distance never exceeds the size of the sets' symmetric difference, reject
    most candidates before the exact count.
    """
    ratio = Fraction(str(threshold))
    numerator = ratio.numerator
    denominator = ratio.denominator
    bit = call_function("shiftleft", lit(1).cast("long"), F.hash("dst"))
    signatures = materialize(
        edges.groupBy(col("src").alias("vertex"))
        .agg(count("*").alias("degree"), bit_xor(bit).alias("parity"))
        .where(col("degree") >= min_size)
    )
    frequencies = materialize(edges.groupBy(col("dst").alias("vertex")).count())
    elements = join_vertex_attributes(edges, "dst", frequencies)
    ranked = add_running_aggregates(
        elements, ["src"], [desc("dst_count"), "dst"], position=running_row_count()
    )
    memberships = join_vertex_attributes(ranked, "src", signatures)

    src_size = col("src_degree")
    dst_size = col("dst_degree")
    min_overlap = expr(
        f"(src_degree * {numerator} + {denominator - 1}) div {denominator}"
    )
    memberships = memberships.withColumnsRenamed({"src": "member", "dst": "element"})
    blocking_keys = materialize(
        _generate_blocking_keys(
            memberships.withColumn("needed", min_overlap), "dst_count"
        )
    )
    columns = "key", col("member").alias("src"), "src_degree", "src_parity"
    # The smaller set of a pair must share a larger fraction of its elements, so its prefix is shorter.
    max_overlap = col("position") + min_overlap - col("needed")
    smaller_side = blocking_keys.where(
        max_overlap * (denominator + numerator) >= src_size * 2 * numerator
    ).select(*columns)
    smaller_side = smaller_side.toDF("key", "dst", "dst_degree", "dst_parity")
    hamming_distance = bit_count(col("src_parity").bitwiseXOR(col("dst_parity")))
    candidates = blocked_join(
        blocking_keys.select(*columns), smaller_side, ["key"]
    ).where(
        (array(dst_size, "dst") < array(src_size, "src"))
        & (dst_size * denominator >= src_size * numerator)
        & (
            hamming_distance * (denominator + numerator)
            <= (src_size + dst_size) * (denominator - numerator)
        )
    )

    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    overlaps = count_shared_neighbours(
        candidates.select(*endpoints).distinct(), edges, signatures.drop("parity")
    )
    intersection_size = col("n_shared")
    union_size = src_size + dst_size - intersection_size
    return overlaps.where(
        intersection_size * denominator >= union_size * numerator
    ).select("src", "dst", (intersection_size / union_size).alias("similarity"))
