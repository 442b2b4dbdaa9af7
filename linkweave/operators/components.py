"""Connected components by graph contraction.

In each iteration, every vertex takes its smallest neighbour as its parent, if that neighbour has a
smaller id. Pointer jumping finds the root of each resulting tree, and only the edges between
different roots remain. Every vertex with an edge merges within two iterations, so the iteration
count is logarithmic regardless of graph diameter, and the graph shrinks with each iteration.

Iterations, their label changes and their snapshots depend only on the graph. No step collects a
vertex's neighbours or a component's members in a single task.
"""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    count_if,
    element_at,
    get,
    least,
)

from linkweave.operators.graphs import (
    join_vertex_attributes,
    get_neighbours,
    to_undirected,
    vertices,
    drop_self_loops,
)
from linkweave.operators.pointers import find_forest_roots
from linkweave.operators.skew import Lookup, salted_join
from linkweave.sources.scratch import ScratchSpace, materialize, observed
from linkweave.sources.snapshots import SnapshotStore

log = logging.getLogger(__name__)


def connected_components(
    edges: DataFrame, snapshots: SnapshotStore | None = None, resume: bool = False
) -> DataFrame:
    """Return materialized ``(vertex, component_id)``: each vertex and its smallest reachable id.

    Edge direction, duplicates and edges with a null endpoint are ignored. If ``snapshots`` is
    given, the labels are checkpointed periodically, and ``resume`` continues from the latest
    snapshot. The number of changed labels is logged for every iteration, including the final one,
    which has no remaining edges and changes no labels.
    """
    checkpoint = snapshots.newest() if resume and snapshots else None
    if checkpoint and checkpoint.converged:
        return snapshots.labels(checkpoint.iteration)

    with ScratchSpace(edges.sparkSession) as scratch:
        edges = edges.select(col("src").cast("long"), col("dst").cast("long"))
        edges, n_edges = _materialize_edges(edges, scratch)
        if checkpoint:
            labels, iteration = (
                snapshots.labels(checkpoint.iteration),
                checkpoint.iteration,
            )
            edges, n_edges = _materialize_edges(
                between_components(edges, labels), scratch
            )
        else:
            labels, iteration = (
                vertices(edges).withColumn("component_id", col("vertex")),
                0,
            )

        pending_merges: dict[int, DataFrame] = {}
        for iteration, merges in enumerate(
            _iter_contractions(edges, n_edges, scratch), iteration + 1
        ):
            pending_merges[iteration] = merges
            if snapshots and iteration % snapshots.interval == 0:
                labels, pending_merges = (
                    _apply_pending_merges(labels, pending_merges, snapshots, iteration),
                    {},
                )
        labels = _apply_pending_merges(labels, pending_merges, snapshots, iteration + 1)
    log.info("iteration %d changed 0 labels", iteration + 1)
    return labels


def _materialize_edges(
    edges: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Materialize the distinct edges with ``src <= dst`` and count those that aren't self-loops."""
    n_non_loop_edges = count_if(col("src") != col("dst"))
    edges, metrics = scratch.save_measured(
        to_undirected(edges), n_proper=n_non_loop_edges
    )
    return edges, metrics["n_proper"]


def _iter_contractions(
    edges: DataFrame, n_edges: int, scratch: ScratchSpace
) -> Iterator[DataFrame]:
    """Yield ``(vertex, component_id)`` per iteration, mapping each remaining vertex to its root."""
    while n_edges:
        min_vertex = F.min(least("src", "dst")).alias("target")
        parents = (
            get_neighbours(edges).groupBy(col("src").alias("vertex")).agg(min_vertex)
        )
        merges = find_forest_roots(scratch.save(parents), scratch).toDF(
            "vertex", "component_id"
        )
        yield merges
        edges, n_edges = _materialize_edges(between_components(edges, merges), scratch)


def between_components(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace the endpoints of materialized edges with their labels and drop self-loops.

    An unlabelled vertex keeps its own id.
    """

    def relabel_endpoint(df: DataFrame, endpoint: str) -> DataFrame:
        # Overwrite the endpoint with its label so that the next shuffle carries only the label.
        return df.withColumn(endpoint, coalesce("label", endpoint)).drop("label")

    endpoints, labels = ["src", "dst"], labels.select("vertex", "component_id")
    lookups = (
        Lookup(labels.toDF(endpoint, "label"), [endpoint], "left")
        for endpoint in endpoints
    )
    return drop_self_loops(
        salted_join(edges, *lookups, after=relabel_endpoint).select(*endpoints)
    )


def relabel(labels: DataFrame, merges: DataFrame) -> DataFrame:
    """Map each label through ``merges``, leaving unmatched labels unchanged."""
    joined = join_vertex_attributes(
        labels.withColumnRenamed("component_id", "old"), "old", merges, "left"
    )
    return joined.select(
        "vertex", coalesce("old_component_id", "old").alias("component_id")
    )


def _apply_pending_merges(
    labels: DataFrame,
    pending_merges: dict[int, DataFrame],
    snapshots: SnapshotStore | None,
    iteration: int,
) -> DataFrame:
    """Apply ``pending_merges`` to all labels and materialize the result as of ``iteration``.

    The merge tables are joined in reverse order, smallest first, so the full label table is joined
    only once. ``history`` lists a vertex's label before and after each pending iteration.
    """
    # The first iteration's merges cover every vertex, so they need no base labels.
    base_tables = [] if 1 in pending_merges else [labels]
    label_history = None
    for mapping in reversed([*base_tables, *pending_merges.values()]):
        later_labels = array("component_id")
        if label_history is not None:
            mapping = join_vertex_attributes(
                mapping, "component_id", label_history, "left"
            )
            later_labels = coalesce("component_id_history", later_labels)
        label_history = mapping.select(
            "vertex", array_prepend(later_labels, col("vertex")).alias("history")
        )
    change_counts = {
        str(iteration_no): count_if(get("history", index) != get("history", index + 1))
        for index, iteration_no in enumerate(pending_merges, start=len(base_tables))
    }
    label_history, observation = observed(label_history, **change_counts)
    latest_labels = label_history.select(
        "vertex", element_at("history", -1).alias("component_id")
    )
    converged = iteration not in pending_merges
    saved_labels = (
        snapshots.store(latest_labels, iteration, converged)
        if snapshots
        else materialize(latest_labels)
    )
    for iteration_no in pending_merges:
        log.info(
            "iteration %d changed %d labels",
            iteration_no,
            observation.get[str(iteration_no)],
        )
    return saved_labels
