"""Directed reachability: shortest paths, strongly connected components (SCCs), bow-tie regions."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, max_by, when, xxhash64

from linkweave.operators import graphs
from linkweave.operators.component_reports import (
    get_largest_components,
    with_component_sizes,
)
from linkweave.operators.components import (
    between_components,
    connected_components,
    relabel,
)
from linkweave.operators.graphs import (
    join_vertex_attributes,
    join_endpoint_attributes,
    add_reverse_edges,
)
from linkweave.operators.messaging import MessagePassingGraph, own_value
from linkweave.sources.scratch import (
    ScratchSpace,
    materialize,
    materialize_with_metrics,
)

_FIRST_RANK = -(2**63)
_JOBS_BEFORE_SHORTCUTS = 3


def shortest_paths(
    edges: DataFrame, vertices: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return materialized ``(vertex, distance, previous)`` from a multi-source breadth-first search.

    ``previous`` is the smallest predecessor on a shortest path. Both it and ``distance`` are null
    for vertices that are unreachable from ``sources``.
    """
    initial_state = sources.select(
        "vertex",
        lit(0).cast("long").alias("distance"),
        lit(None).cast("long").alias("previous"),
        lit(True).alias("changed"),
    )
    # Only visited vertices have a row, so one with no message from itself is newly discovered.
    is_new = own_value("distance").isNull()
    with MessagePassingGraph(edges, vertices) as graph:
        step = graph.step(
            coalesce(own_value("distance"), F.min("distance") + 1).alias("distance"),
            when(is_new, F.min("src"))
            .otherwise(own_value("previous"))
            .alias("previous"),
            is_new.alias("changed"),
            only_if=col("changed"),
        )
        visited = graph.until_stable(graph.load(initial_state), step).drop("changed")
        return graph.unload(graph.vertices.join(visited, "vertex", "left"))


def weakly_connected_components(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return materialized ``(vertex, component_id)``, ignoring direction and keeping isolated vertices."""
    return connected_components(
        edges.select("src", "dst").union(graphs.make_self_loops(vertices))
    )


def strongly_connected_components(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return materialized ``(vertex, component_id)``, labelling each SCC by its smallest vertex id.

    ``edges`` must be materialized. Vertices joined by mutual edges are contracted first, which
    removes most of a wiki graph's size and depth. The minimum upstream and downstream ranks are
    then propagated to every vertex. Where the two are equal, the vertex's component is resolved;
    an edge whose endpoints differ on either lies on no cycle. The few remaining edges go into the
    next iteration. The highest-degree vertex gets the minimum rank, so that the largest component
    is resolved in the first iteration.
    """
    return build_condensation(edges, vertices)[0]


def build_condensation(
    edges: DataFrame, vertices: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ``strongly_connected_components`` and the edges between them, with duplicates.

    The edges come from the graph left after contracting mutual edges, avoiding a second full scan.
    """
    mutual_groups = connected_components(graphs.find_mutual_pairs(edges))
    contracted, edge_metrics = materialize_with_metrics(
        between_components(edges, mutual_groups).distinct()
    )
    remaining = contracted
    is_resolved = col("upstream") == col("downstream")
    same_upstream = col("src_upstream") == col("dst_upstream")
    same_downstream = col("src_downstream") == col("dst_downstream")
    resolved = []
    with ScratchSpace(edges.sparkSession) as scratch:
        while edge_metrics["n_rows"]:
            degrees, pivot = scratch.save_measured(
                graphs.compute_degrees(remaining), vertex=max_by("vertex", "degree")
            )
            ranks = _propagate_min_ranks(remaining, degrees, pivot["vertex"])
            members = ranks.where(is_resolved)
            component_ids = members.groupBy("upstream").agg(
                F.min("vertex").alias("component_id")
            )
            resolved.append(
                members.join(scratch.save(component_ids), "upstream").select(
                    *mutual_groups.columns
                )
            )
            remaining = join_endpoint_attributes(remaining, ranks.where(~is_resolved))
            remaining = remaining.where(same_upstream & same_downstream)
            remaining, edge_metrics = scratch.save_measured(
                remaining.select("src", "dst")
            )
        labels = relabel(
            vertices.withColumn("component_id", col("vertex")), mutual_groups
        )
        labels = materialize(
            relabel(labels, reduce(DataFrame.union, resolved)) if resolved else labels
        )
    return labels, between_components(contracted, labels)


def find_spider_traps(labels: DataFrame, condensed_edges: DataFrame) -> DataFrame:
    """Return ``(vertex, component_id, component_size)`` for the vertices in spider traps.

    A spider trap is an SCC from ``build_condensation`` with multiple vertices and no outgoing edge.
    """
    non_sinks = condensed_edges.select(col("src").alias("component_id"))
    cyclic = with_component_sizes(labels).where(col("component_size") > 1)
    traps = cyclic.join(materialize(non_sinks.distinct()), "component_id", "left_anti")
    return traps.select(*cyclic.columns)


def classify_bow_tie_regions(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return ``(vertex, region)`` relative to the largest SCC of materialized ``edges``.

    A region is ``core``, ``in`` (reaches the core), ``out`` (reachable from it), ``attached``
    (otherwise weakly connected to it) or ``disconnected``. The searches run on the condensation
    graph, in which the core is a single vertex.
    """
    labels, condensed_edges = build_condensation(edges, vertices)
    core = get_largest_components(labels, 1).first()
    if core is None:
        return labels.select("vertex", lit("core").alias("region"))
    condensed_edges = materialize(condensed_edges.distinct())
    components = labels.where(col("vertex") == col("component_id"))
    wcc_labels = weakly_connected_components(condensed_edges, components).toDF(
        "vertex", "island"
    )
    core_wcc_id = wcc_labels.where(col("vertex") == core.component_id).first().island
    region = (
        when(col("vertex") == core.component_id, "core")
        .when(col("downstream") == _FIRST_RANK, "in")
        .when(col("upstream") == _FIRST_RANK, "out")
        .when(col("island") == core_wcc_id, "attached")
        .otherwise("disconnected")
    )
    reachability = _propagate_min_ranks(
        condensed_edges, components, core.component_id
    ).join(wcc_labels, "vertex")
    regions = materialize(
        reachability.select("vertex", region).toDF("component_id", "region")
    )
    return labels.join(regions, "component_id").select("vertex", "region")


def _propagate_min_ranks(
    edges: DataFrame, vertices: DataFrame, pivot: int
) -> DataFrame:
    """Return ``(vertex, upstream, downstream)``: the minimum ancestor and descendant ranks.

    The ``pivot`` has the minimum rank. The other ranks are pseudo-random, and distinct because
    xxHash is a permutation of the 64-bit values.
    """
    seed = lit(pivot).cast("long")
    rank = (
        xxhash64(seed, "vertex")
        .bitwiseXOR(xxhash64(seed, seed))
        .bitwiseXOR(_FIRST_RANK)
    )
    upstream = F.min(when(col("is_own") | col("forward"), col("upstream")))
    downstream = F.min(when(col("is_own") | ~col("forward"), col("downstream")))
    with MessagePassingGraph(add_reverse_edges(edges), vertices) as graph:
        step = graph.step(
            upstream.alias("upstream"),
            downstream.alias("downstream"),
            (
                (upstream < own_value("upstream"))
                | (downstream < own_value("downstream"))
            ).alias("changed"),
            only_if=col("changed"),
        )
        initial_columns = {"upstream": rank, "downstream": rank, "changed": lit(True)}
        state = graph.vertices.withColumns(initial_columns)
        for n_jobs in count(1):
            state, metrics = graph.advance(state, step, n_changed=count_if("changed"))
            if not metrics["n_changed"]:
                return graph.unload(state.drop("changed"))
            if n_jobs >= _JOBS_BEFORE_SHORTCUTS:
                state = graph.load(_apply_pointer_doubling(graph.unload(state), rank))


def _apply_pointer_doubling(state: DataFrame, rank: Column) -> DataFrame:
    """Update each vertex with the ranks held by its minimum-rank ancestor and descendant.

    Pointer doubling avoids taking one step per edge on long paths.
    """
    by_rank = state.withColumn("vertex", rank)
    return join_vertex_attributes(
        join_vertex_attributes(state, "upstream", by_rank), "downstream", by_rank
    ).select(
        "vertex",
        col("upstream_upstream").alias("upstream"),
        col("downstream_downstream").alias("downstream"),
        lit(True).alias("changed"),
    )
