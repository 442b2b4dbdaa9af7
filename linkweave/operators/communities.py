"""Community detection by parallel agglomerative modularity optimisation.

Each *level* is a weighted graph of the current communities: ``(src, dst, weight)`` counts the pairs
between two communities, or within one as a self-loop. A community's volume is the sum of its
members' degrees.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from linkweave.operators.components import relabel
from linkweave.operators.graphs import (
    join_vertex_attributes,
    join_endpoint_attributes,
    get_neighbours,
    vertices,
    drop_self_loops,
)
from linkweave.operators.pointers import find_forest_roots
from linkweave.operators.skew import Lookup, salted_join
from linkweave.sources.scratch import ScratchSpace, count_rows, materialize

log = logging.getLogger(__name__)


def detect_communities(pairs: DataFrame) -> DataFrame:
    """Return ``(vertex, community_id)`` for materialized pairs.

    A community's id is its smallest vertex id. At each level, every community selects the neighbour
    with the highest modularity gain as its merge target. These selections form trees, each rooted
    at two communities that selected each other. If merging a whole tree increases modularity, it
    becomes one community in the next, much smaller, level; otherwise only those two are merged.
    Iteration stops when no merge has a positive gain, so the result never has lower modularity than
    the connected components.
    """
    n_pairs = max(count_rows(pairs), 1)
    level_edges = pairs.withColumn("weight", lit(1))
    level_merges = []
    with ScratchSpace(pairs.sparkSession) as scratch:
        while True:
            by_vertex = get_neighbours(level_edges).groupBy(col("src").alias("vertex"))
            volumes = scratch.save(
                by_vertex.agg(F.sum("weight").cast("double").alias("volume"))
            )
            merge_targets, metrics = scratch.save_measured(
                _select_merge_targets(level_edges, volumes, n_pairs)
            )
            log.info("%(n_rows)d communities would gain from a merger", metrics)
            if not metrics["n_rows"]:
                break
            forest = scratch.save(_build_merge_forest(merge_targets))
            roots = find_forest_roots(forest.drop("is_mutual"), scratch).toDF(
                "vertex", "component_id"
            )
            merges = roots.join(
                _compute_modularity_gains(level_edges, volumes, roots, n_pairs),
                "component_id",
            )
            merges = merges.join(forest, "vertex").where(
                (col("gain") > 0) | col("is_mutual")
            )
            level_merges.append(scratch.save(merges.select("vertex", "component_id")))
            level_edges = scratch.save(_coarsen_graph(level_edges, level_merges[-1]))

        initial_labels = vertices(pairs).withColumn("component_id", col("vertex"))
        labels = scratch.save(reduce(relabel, level_merges, initial_labels))
        community_ids = labels.groupBy("component_id").agg(
            F.min("vertex").alias("community_id")
        )
        assignments = salted_join(labels, Lookup(community_ids, ["component_id"]))
        return materialize(assignments.select("vertex", "community_id"))


def _build_merge_forest(merge_targets: DataFrame) -> DataFrame:
    """Build a forest from the merge targets, rooted at the smaller id of each mutual selection."""
    with_next_target = join_vertex_attributes(
        merge_targets, "dst", merge_targets.toDF("vertex", "pick")
    )
    is_mutual = col("dst_pick") == col("src")
    target = when(is_mutual, least("src", "dst")).otherwise(col("dst"))
    return with_next_target.select("src", target, is_mutual).toDF(
        "vertex", "target", "is_mutual"
    )


def _select_merge_targets(
    level_edges: DataFrame, volumes: DataFrame, n_pairs: int
) -> DataFrame:
    """Return an edge from each community to the neighbour with the highest positive merge gain."""
    excess_weight = col("weight") - col("src_volume") * col("dst_volume") / (
        2 * n_pairs
    )
    candidates = join_endpoint_attributes(drop_self_loops(level_edges), volumes).select(
        "src",
        "dst",
        excess_weight.alias("surplus"),
        xxhash64("src", "dst").alias("tie_break"),
    )
    best_target = max_by("dst", struct("surplus", "tie_break")).alias("dst")
    return (
        get_neighbours(candidates.where(col("surplus") > 0))
        .groupBy("src")
        .agg(best_target)
    )


def _compute_modularity_gains(
    level_edges: DataFrame, volumes: DataFrame, groups: DataFrame, n_pairs: int
) -> DataFrame:
    """Return ``(component_id, gain)``, the change in modularity from merging each group."""
    internal_edges = join_endpoint_attributes(drop_self_loops(level_edges), groups)
    internal_edges = internal_edges.where(
        col("src_component_id") == col("dst_component_id")
    )
    internal_edges = internal_edges.select(
        col("src_component_id").alias("component_id"), "weight"
    )
    volume_fraction = col("volume") / (2 * n_pairs)
    expected_fraction = F.sum(volume_fraction) ** 2 - F.sum(volume_fraction**2)
    return (
        internal_edges.unionByName(
            groups.join(volumes, "vertex"), allowMissingColumns=True
        )
        .groupBy("component_id")
        .agg((F.sum("weight") / n_pairs - expected_fraction).alias("gain"))
    )


def _coarsen_graph(level_edges: DataFrame, merges: DataFrame) -> DataFrame:
    endpoints = coalesce("src_component_id", "src"), coalesce("dst_component_id", "dst")
    return (
        join_endpoint_attributes(level_edges, merges, "left")
        .groupBy(least(*endpoints).alias("src"), greatest(*endpoints).alias("dst"))
        .agg(F.sum("weight").alias("weight"))
    )
