"""Cohesion measures for undirected graphs: k-core decomposition and bridge detection."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_xor,
    col,
    collect_list,
    count_if,
    create_map,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    map_zip_with,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from linkweave.operators.components import connected_components
from linkweave.operators.graphs import (
    join_vertex_attributes,
    get_neighbours,
    to_undirected,
    vertices,
)
from linkweave.operators.messaging import MessagePassingGraph
from linkweave.operators.reachability import shortest_paths
from linkweave.sources.scratch import ScratchSpace, materialize

# Joining the state to its own messages squares the planner's size estimate, and checkpoints
# preserve it. Materializing the state periodically resets the estimate before it grows too large.
_STEPS_PER_CHECKPOINT = 8


def compute_core_numbers(pairs: DataFrame) -> DataFrame:
    """Compute ``(vertex, degree, core_number)`` from materialized pairs.

    Starting from the degree, each estimate drops to the largest ``h`` for which ``h`` neighbours
    have estimates of at least ``h`` (Montresor et al., "Distributed k-Core Decomposition", 2013).
    Each vertex keeps a histogram of its neighbours' estimates, so only changed estimates are sent.
    Messages are aggregated before the shuffle, and with ``m`` pairs even a hub's histogram has
    fewer than ``2 * sqrt(m) + 1`` entries.
    """
    delta_entries = array(
        struct(col("core_number").alias("estimate"), lit(1).alias("n")),
        struct(col("before").alias("estimate"), lit(-1).alias("n")),
    )
    delta_map = map_from_entries(collect_list(struct("estimate", "n"))).alias("shifts")
    updated_counts = map_zip_with(
        "tally", "shifts", lambda _, n, delta: zeroifnull(n) + zeroifnull(delta)
    )
    has_updates = isnotnull("shifts")
    histogram = when(
        has_updates, map_filter(updated_counts, lambda _, n: n > 0)
    ).otherwise(col("tally"))
    estimate = when(has_updates, _h_index("tally")).otherwise(col("before"))
    has_changed = ~col("core_number").eqNullSafe(col("before"))

    def run_superstep(state: DataFrame) -> DataFrame:
        updates = (
            graph.send(state.where(has_changed))
            .where(~col("is_own"))
            .select("vertex", inline(delta_entries))
            .dropna()
            .groupBy("vertex", "estimate")
            .agg(F.sum("n").alias("n"))
            .groupBy("vertex")
            .agg(delta_map)
        )
        with_updates = state.withColumn("before", col("core_number")).join(
            updates, "vertex", "left"
        )
        return (
            with_updates.withColumn("tally", histogram)
            .withColumn("core_number", estimate)
            .drop("shifts")
        )

    initial_cols = {
        "core_number": col("degree"),
        "before": lit(None).cast("long"),
        "tally": create_map().cast("map<long, long>"),
    }
    with MessagePassingGraph(get_neighbours(pairs), vertices(pairs)) as graph:
        state = graph.out_degrees().withColumns(initial_cols)
        for n_steps in count(1):
            state, metrics = graph.advance(
                state, run_superstep, 1, n_changed=count_if(has_changed)
            )
            if not metrics["n_changed"]:
                return graph.unload(state.select("vertex", "degree", "core_number"))
            if n_steps % _STEPS_PER_CHECKPOINT == 0:
                state = graph.load(state)


def _h_index(tally: str) -> Column:
    """Return the largest ``h`` such that the counts for map keys ``>= h`` sum to at least ``h``."""

    def accumulate(acc: Column, entry: Column) -> Column:
        n = acc["n"] + entry["value"]
        return struct(
            n.alias("n"), greatest(acc["h"], least(entry["key"], n)).alias("h")
        )

    zero = lit(0).cast("long")
    entries_desc = sort_array(map_entries(tally), asc=False)
    return aggregate(
        entries_desc, struct(zero.alias("n"), zero.alias("h")), accumulate
    )["h"]


def find_bridges(pairs: DataFrame) -> DataFrame:
    """Return ``(src, dst, n_cut_off)`` for each bridge (edge on no cycle) in materialized pairs.

    ``n_cut_off`` is the size of the smaller component left by removing the bridge.

    A bridge is a spanning tree edge that no other edge bypasses. Every non-tree edge tags both
    endpoints with the same 128-bit hash. Within a subtree the hashes of internal edges cancel, so
    the XOR is zero exactly when no non-tree edge leaves it, with error probability 2^-128
    (Pritchard and Thurimella, "Fast Computation of Small Cuts via Cycle Space Sampling", 2011).
    """
    labels = connected_components(pairs)
    roots = labels.where(col("vertex") == col("component_id"))
    tree = shortest_paths(get_neighbours(pairs), labels, roots).select(
        "vertex", "previous"
    )
    non_tree_edges = pairs.join(
        to_undirected(tree.toDF("src", "dst")), ["src", "dst"], "left_anti"
    )
    hash_cols = {f"mark_{seed}": xxhash64(lit(seed), "src", "dst") for seed in (1, 2)}
    endpoint_hashes = get_neighbours(non_tree_edges.withColumns(hash_cols)).select(
        col("src").alias("vertex"), *hash_cols
    )

    subtrees = _aggregate_subtrees(tree, endpoint_hashes)
    zero_xor_subtrees = subtrees.where((col("mark_1") == 0) & (col("mark_2") == 0))
    bridges = tree.dropna().join(zero_xor_subtrees, "vertex").join(labels, "vertex")
    return join_vertex_attributes(
        bridges, "component_id", subtrees.select("vertex", "size")
    ).select(
        least("vertex", "previous").alias("src"),
        greatest("vertex", "previous").alias("dst"),
        least("size", col("component_id_size") - col("size")).alias("n_cut_off"),
    )


def _aggregate_subtrees(tree: DataFrame, endpoint_hashes: DataFrame) -> DataFrame:
    """Return the size of each vertex's subtree and the XOR of its hashes, materialized.

    Uses pointer jumping: after iteration ``k`` a vertex holds the totals of the top ``2^k`` levels
    of its subtree and points to the ancestor that many levels up, which receives them next.
    """
    hash_cols = endpoint_hashes.drop("vertex").columns

    def merge_updates(state: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            state.unionByName(updates, allowMissingColumns=True)
            .groupBy("vertex")
            .agg(
                F.max("ancestor").alias("ancestor"),
                F.sum("size").alias("size"),
                *(
                    zeroifnull(bit_xor(hash_col)).alias(hash_col)
                    for hash_col in hash_cols
                ),
            )
        )

    state = merge_updates(
        tree.toDF("vertex", "ancestor").withColumn("size", lit(1)), endpoint_hashes
    )
    with ScratchSpace(tree.sparkSession) as scratch:
        while True:
            state, metrics = scratch.save_measured(state, n_open=F.count("ancestor"))
            scratch.keep_only(state)
            if not metrics["n_open"]:
                return materialize(state.drop("ancestor"))
            active = state.where(col("ancestor").isNotNull())
            contributions = active.select(
                col("ancestor").alias("vertex"), "size", *hash_cols
            )
            next_ancestors = join_vertex_attributes(active, "ancestor", state).select(
                "vertex", "ancestor_ancestor"
            )
            state = merge_updates(
                state.drop("ancestor").unionByName(contributions),
                next_ancestors.toDF("vertex", "ancestor"),
            )
