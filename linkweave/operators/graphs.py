"""Basic operations on edge tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    bool_or,
    call_function,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from linkweave.operators.skew import JoinType, Lookup, salted_join


def drop_null_edges(edges: DataFrame) -> DataFrame:
    """Drop edges with a null endpoint."""
    return edges.where(col("src").isNotNull() & col("dst").isNotNull())


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Keep only edges between two different vertices."""
    return edges.where(col("src") != col("dst"))


def make_self_loops(vertex_df: DataFrame) -> DataFrame:
    """Create a self-loop for each vertex in a vertex table."""
    return vertex_df.select(col("vertex").alias("src"), col("vertex").alias("dst"))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the endpoints of every edge, preserving other columns."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge (flagged ``forward``) and its reverse in one pass, preserving other columns."""
    swapped = col("dst").alias("src"), col("src").alias("dst")
    directions = array(
        struct("src", "dst", lit(True).alias("forward")),
        struct(*swapped, lit(False).alias("forward")),
    )
    return edges.select(inline(directions), *edges.drop("src", "dst").columns)


def get_neighbours(pairs: DataFrame) -> DataFrame:
    """Return ``(src, dst)`` for each vertex and each of its neighbours."""
    return add_reverse_edges(pairs).drop("forward")


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return distinct non-null edges with ``src <= dst``, keeping self-loops to preserve vertices."""
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return drop_null_edges(edges).select(*endpoints).distinct()


def symmetrize(edges: DataFrame) -> DataFrame:
    """Return the distinct non-null edges in both directions; a self-loop appears once."""
    return to_directed(to_undirected(edges))


def to_directed(edges: DataFrame) -> DataFrame:
    """Expand undirected edges into both directions; a self-loop appears once."""
    once_per_loop = col("forward") | (col("src") != col("dst"))
    return add_reverse_edges(edges).where(once_per_loop).select("src", "dst")


def _ends(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("src", "dst")).alias("vertex"))


def vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct vertices, ignoring edges with a null endpoint."""
    return _ends(drop_null_edges(edges)).distinct()


def compute_degrees(pairs: DataFrame) -> DataFrame:
    """Return ``(vertex, degree)``, counting the pairs incident to each vertex."""
    return _ends(pairs).groupBy("vertex").agg(count("*").alias("degree"))


def vertex_bloom_filter(vertex_col: str) -> Column:
    """Return an aggregate expression that builds a 64-bit Bloom filter of vertices."""
    return bit_or(_hash_bit(vertex_col))


def might_contain(bloom_filter_col: str, vertex_col: str) -> Column:
    """Test membership in a ``vertex_bloom_filter``; may give false positives, never negatives."""
    return col(bloom_filter_col).bitwiseAND(_hash_bit(vertex_col)) != 0


def _hash_bit(vertex_col: str) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), F.hash(col(vertex_col).cast("long"))
    )


def dyads(edges: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per pair of adjacent vertices, ``src <= dst``, with edge direction flags.

    ``ascends`` flags an edge from ``src`` to ``dst`` and ``descends`` flags the reverse edge.
    A single aggregation replaces a self-join: the edges are scanned once, and duplicates are
    combined before the shuffle instead of multiplying after it. Additional ``aggregates`` also
    include edges with a null endpoint, which count towards neither direction.
    """
    src, dst = col("src"), col("dst")
    canonical_edges = (edges if aggregates else drop_null_edges(edges)).withColumns(
        {
            "src": least(src, dst),
            "dst": greatest(src, dst),
            "ascends": src <= dst,
            "descends": src >= dst,
        }
    )
    return canonical_edges.groupBy("src", "dst").agg(
        bool_or("ascends").alias("ascends"),
        bool_or("descends").alias("descends"),
        *aggregates,
    )


def two_way(dyad_df: DataFrame) -> DataFrame:
    """Return ``(src, dst)`` for the ``dyads`` that have edges in both directions."""
    return dyad_df.where(col("ascends") & col("descends")).select("src", "dst")


def filter_one_way_edges(dyad_df: DataFrame) -> DataFrame:
    """Return the directed edges in ``dyads`` that have no reverse edge."""
    candidates = add_reverse_edges(dyad_df.where(col("ascends") != col("descends")))
    return candidates.where(col("forward") == col("ascends")).select("src", "dst")


def find_mutual_pairs(edges: DataFrame) -> DataFrame:
    """Return the pairs of different vertices that have edges in both directions."""
    return two_way(dyads(drop_self_loops(edges)))


def _lookup(join_key: str, vertex_df: DataFrame, how: JoinType) -> Lookup:
    column_names = [
        join_key if column == "vertex" else f"{join_key}_{column}"
        for column in vertex_df.columns
    ]
    return Lookup(vertex_df.toDF(*column_names), [join_key], how)


def join_vertex_attributes(
    df: DataFrame, join_key: str, vertex_df: DataFrame, how: JoinType = "inner"
) -> DataFrame:
    """Join a vertex table on ``join_key``, adding its attributes as ``<join_key>_<column>``."""
    return df.join(*_lookup(join_key, vertex_df, how))


def join_endpoint_attributes(
    edges: DataFrame, vertex_df: DataFrame, how: JoinType = "inner"
) -> DataFrame:
    """Join a vertex table to both endpoints of materialized edges, salting high-degree vertices."""
    return salted_join(
        edges, _lookup("src", vertex_df, how), _lookup("dst", vertex_df, how)
    )


def fingerprint_edges(distinct_edges: DataFrame) -> str:
    """Return a short fingerprint of an edge set, independent of row order and partitioning."""
    n_edges, digest = distinct_edges.agg(
        count("*"), bit_xor(xxhash64("src", "dst"))
    ).first()
    return f"{n_edges}:{digest or 0}"


def diff_pairs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``(src, dst, effect)`` for the pairs ``gained`` or ``lost`` in ``after``."""
    deltas = after.withColumn("vote", lit(1)).unionByName(
        before.withColumn("vote", lit(-1))
    )
    net_changes = (
        deltas.groupBy("src", "dst")
        .agg(F.sum("vote").alias("net"))
        .where(col("net") != 0)
    )
    effect = when(col("net") > 0, "gained").otherwise("lost")
    return net_changes.select("src", "dst", effect.alias("effect"))
