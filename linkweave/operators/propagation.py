"""Connected components by synchronous label propagation.

After iteration ``i`` a vertex's label is the smallest id within ``i`` hops, so every snapshot and
change count is well defined. The cost is one iteration per level of graph depth; if only the final
labels are needed, ``operators.components`` is faster.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, least, lit, shiftleft

from linkweave.operators.graphs import (
    join_vertex_attributes,
    drop_null_edges,
    get_neighbours,
    vertices,
    drop_self_loops,
)
from linkweave.operators.messaging import (
    STEPS_PER_JOB,
    MessagePassingGraph,
    Step,
    own_value,
)
from linkweave.sources.snapshots import SnapshotStore

log = logging.getLogger(__name__)


class IterationLimitError(RuntimeError):
    """Raised when the labels have not converged within the iteration limit."""


@dataclass(frozen=True)
class PropagationResult:
    """The final labels and iteration history of a completed run."""

    labels: DataFrame
    changes: dict[int, int]
    snapshot_iterations: list[int]
    resumed_from: int


def initialize_labels(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, component_id)`` with every vertex labelled by its own id."""
    return vertices(edges).withColumn("component_id", col("vertex"))


def propagate_once(edges: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Synchronously assign each vertex the smallest label among itself and its neighbours.

    Without ``labels`` each vertex starts from its own id, which avoids a join.
    """
    neighbours = get_neighbours(drop_null_edges(edges))
    if labels is None:
        candidates = neighbours.select("dst", least("src", "dst"))
    else:
        labels = labels.select("vertex", "component_id")
        candidates = (
            join_vertex_attributes(neighbours, "src", labels)
            .select("dst", "src_component_id")
            .union(labels)
        )
    candidates = candidates.toDF("vertex", "component_id")
    return candidates.groupBy("vertex").agg(F.min("component_id").alias("component_id"))


def propagate_until_stable(
    edges: DataFrame,
    snapshots: SnapshotStore | None = None,
    resume: bool = False,
    max_iterations: int | None = None,
    report: Callable[[int, int, DataFrame, bool], None] | None = None,
) -> PropagationResult:
    """Propagate labels over materialized ``edges`` until an iteration changes no label.

    With ``snapshots`` the labels are saved at each interval and on convergence, and the run
    continues from the saved copy; ``resume`` starts from the latest snapshot. A run that would
    exceed ``max_iterations`` raises ``IterationLimitError`` rather than return partial labels.
    ``report`` is called after each iteration with the iteration number, the change count, the
    labels and whether a snapshot was saved.
    """
    latest = snapshots.newest() if resume and snapshots else None
    if latest and latest.converged:
        return PropagationResult(
            snapshots.labels(latest.iteration), {}, [], latest.iteration
        )
    iteration = resumed_from = latest.iteration if latest else 0
    changes: dict[int, int] = {}
    snapshot_iterations: list[int] = []

    with MessagePassingGraph(
        get_neighbours(drop_self_loops(edges)), vertices(edges)
    ) as graph:
        initial_labels = graph.vertices.withColumn("component_id", col("vertex"))
        state = _mark_all_changed(
            snapshots.labels(iteration) if latest else initial_labels
        )
        while True:
            n_steps = _steps_to_next_stop(iteration, snapshots, max_iterations)
            state, counts = _run_iterations(graph, state, 1 if report else n_steps)
            for iteration, n_changed in enumerate(counts, start=iteration + 1):
                changes[iteration] = n_changed
                log.info("iteration %d changed %d labels", iteration, n_changed)
            converged = counts[-1] == 0
            if snapshots and (converged or iteration % snapshots.interval == 0):
                state = _mark_all_changed(snapshots.store(state, iteration, converged))
                snapshot_iterations.append(iteration)
            if report:
                report(iteration, counts[-1], state, iteration in snapshot_iterations)
            if converged:
                labels = state.select("vertex", "component_id")
                labels = labels if snapshots else graph.unload(labels)
                return PropagationResult(
                    labels, changes, snapshot_iterations, resumed_from
                )


def _mark_all_changed(labels: DataFrame) -> DataFrame:
    """Mark all labels as changed, so that the next iteration sends all of them."""
    return labels.withColumn("history", lit(1))


def _steps_to_next_stop(
    n_completed: int, snapshots: SnapshotStore | None, max_iterations: int | None
) -> int:
    step_limits = [STEPS_PER_JOB]
    if snapshots:
        step_limits.append(snapshots.interval - n_completed % snapshots.interval)
    if max_iterations is not None:
        step_limits.append(max_iterations - n_completed)
    if min(step_limits) < 1:
        raise IterationLimitError(
            f"labels were still changing after iteration {n_completed}"
        )
    return min(step_limits)


def _make_propagation_step(graph: MessagePassingGraph) -> Step:
    """Build a step that sends only the labels that changed in the previous iteration.

    Bit ``k`` of ``history`` records whether a label changed ``k`` iterations ago. Counting these
    bits in a job's final stage keeps the counts exact when earlier stages are retried.
    """
    label_decreased = (F.min("component_id") < own_value("component_id")).cast("int")
    return graph.step(
        F.min("component_id").alias("component_id"),
        shiftleft(own_value("history"), 1).bitwiseOR(label_decreased).alias("history"),
        only_if=_label_changed(0),
    )


def _label_changed(iterations_ago: int) -> Column:
    return expr(f"getbit(history, {iterations_ago}) = 1")


def _run_iterations(
    graph: MessagePassingGraph, state: DataFrame, n_steps: int
) -> tuple[DataFrame, list[int]]:
    """Run ``n_steps`` iterations as one job and count their changes, up to the first zero."""
    count_exprs = {
        f"ago_{k}": count_if(_label_changed(k)) for k in reversed(range(n_steps))
    }
    state, metrics = graph.advance(
        state, _make_propagation_step(graph), n_steps, **count_exprs
    )
    counts = [metrics[name] for name in count_exprs]
    return state, counts[: counts.index(0) + 1] if 0 in counts else counts
