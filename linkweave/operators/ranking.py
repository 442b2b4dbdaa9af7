"""Link-based importance scores: PageRank and HITS (hubs and authorities)."""

from collections.abc import Callable
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from linkweave.operators.matrices import (
    BACKWARD,
    FORWARD,
    LinkMatrix,
    Step,
    VertexBlock,
)
from linkweave.operators.messaging import STEPS_PER_JOB

DAMPING = 0.85

# Visit counts are shuffled at reduced precision. The rounding error is bounded by these fractions
# of the latest step's change and of the tolerance.
_ROUNDING_OF_CHANGE = 1e-6
_ROUNDING_OF_TOLERANCE = 1e-4

# Walks from a few sources converge sooner, leaving fewer steps for early rounding error to decay.
_RESTART_ROUNDING_RATIO = 1e-9

# Relative changes below this threshold are double-precision floating-point noise.
_NOISE_FLOOR = 2.0**-48


def pagerank(
    edges: DataFrame,
    vertices: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return ``(vertex, score)``, where each score has a relative error of at most ``tolerance``.

    If step ``k`` adds at most a fraction ``x`` to the visits of any vertex, then all remaining
    steps together add at most a fraction ``x * (k + 1)`` of its final visits.
    """
    max_residual = tolerance / (1 + tolerance)

    def compute_residual(
        n_steps: int, metrics: dict[str, float]
    ) -> tuple[float, float]:
        return metrics["largest_share"], max_residual / (n_steps + 1)

    seeds = vertices.select("vertex")
    return _compute_random_walk_scores(
        edges, seeds, damping, _ROUNDING_OF_TOLERANCE * tolerance, compute_residual
    )


def personalised_pagerank(
    edges: DataFrame,
    vertices: DataFrame,
    sources: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return ``(vertex, score)`` for random walks that restart at the distinct ``sources``.

    The total absolute error is at most ``tolerance``. A vertex that no source reaches scores
    exactly 0, and the result is empty if none of the sources is in ``vertices``.
    """

    def compute_residual(_: int, metrics: dict[str, float]) -> tuple[float, float]:
        return (
            damping * metrics["fresh"] / metrics["total"],
            tolerance * (1 - damping) / 2,
        )

    def sum_visits(visits: np.ndarray) -> np.ndarray:
        # Visit counts never decrease, so the sum of their changes equals the change in their sum.
        return visits.sum(keepdims=True)

    restart_weights = sources.select("vertex", lit(1.0).alias("weight"))
    seeds = (
        vertices.select("vertex")
        .join(restart_weights, "vertex", "left")
        .fillna({"weight": 0.0})
    )
    max_rounding_error = _RESTART_ROUNDING_RATIO * tolerance
    return _compute_random_walk_scores(
        edges, seeds, damping, max_rounding_error, compute_residual, sum_visits
    )


def _compute_random_walk_scores(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float,
    max_rounding_error: float,
    residual_fn: Callable[[int, dict[str, float]], tuple[float, float]],
    summary_fn: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DataFrame:
    """Sum the expected visits of walks that stop instead of teleporting, normalized to sum to 1.

    Teleports, including those from dangling vertices, follow the initial distribution, so they
    only scale the result. Omitting them avoids a global aggregation in each step. ``residual_fn``
    takes the step count and metrics, and returns the last step's relative change in visits and the
    convergence threshold. Changes are measured on the output of ``summary_fn`` for each block:
    either the per-vertex visits or their total.
    """

    def compute_contributions(block: VertexBlock, state: np.ndarray) -> np.ndarray:
        return state / np.maximum(block.out_degree, 1)

    def update_visits(
        block: VertexBlock, incoming: np.ndarray, _: np.ndarray | None
    ) -> np.ndarray:
        return block.weight + damping * incoming

    def update_visits_with_deltas(
        block: VertexBlock, incoming: np.ndarray, previous: np.ndarray
    ) -> np.ndarray:
        visits = update_visits(block, incoming, previous)
        current = summary_fn(visits)
        rel_change = np.divide(
            np.abs(current - previous),
            current,
            out=np.zeros_like(current),
            where=current > 0,
        )
        return np.hstack([visits, visits * rel_change * (rel_change > _NOISE_FLOOR)])

    def finalize_block(state: np.ndarray) -> tuple[np.ndarray, list[float]]:
        visits, deltas = state[state[:, 0] > 0].T
        return state[:, :1], [
            visits.sum(),
            deltas.sum(),
            np.max(deltas / visits, initial=0),
        ]

    steps = [Step(FORWARD, compute_contributions, update_visits)] * (STEPS_PER_JOB - 1)
    steps.append(
        Step(
            FORWARD,
            compute_contributions,
            update_visits_with_deltas,
            remembers=True,
            summary=summary_fn,
        )
    )
    with LinkMatrix(edges, seeds) as matrix:
        state, residual = matrix.weights(), 1.0
        for n_steps in count(STEPS_PER_JOB, STEPS_PER_JOB):
            rounding_error = min(_ROUNDING_OF_CHANGE * residual, max_rounding_error)
            state, metrics = matrix.advance(
                state,
                steps,
                finalize_block,
                rounding_error,
                total=F.sum,
                fresh=F.sum,
                largest_share=F.max,
            )
            residual, threshold = (
                residual_fn(n_steps, metrics) if metrics["total"] else (0.0, 0.0)
            )
            if residual <= threshold:
                score = try_divide(col("vector")[0], lit(metrics["total"])).alias(
                    "score"
                )
                return matrix.unload(state).select("vertex", score).dropna()


def hubs_and_authorities(
    edges: DataFrame, vertices: DataFrame, n_iterations: int
) -> DataFrame:
    """Return ``(vertex, hub, authority)`` after ``n_iterations`` of HITS, each normalized to sum to 1."""
    if n_iterations <= 0:
        return vertices.select(
            "vertex", lit(1.0).alias("hub"), lit(0.0).alias("authority")
        )

    def build_iteration(hub_total: float) -> list[Step]:
        return [
            Step(
                FORWARD,
                lambda _, scores: scores[:, :1] / hub_total,
                lambda _, sums, __: sums,
            ),
            Step(
                BACKWARD,
                lambda _, scores: scores,
                lambda _, *scores: np.hstack(scores),
                True,
            ),
        ]

    seeds = vertices.select("vertex")
    with LinkMatrix(edges, seeds) as matrix:
        state, totals = matrix.weights(), {"hub": 1.0, "authority": 1.0}
        # Normalization commutes with the sums, so it is applied once per job of two iterations.
        for n_completed in range(0, n_iterations, 2):
            steps = build_iteration(totals["hub"]) + (
                build_iteration(1.0) if n_completed + 1 < n_iterations else []
            )
            state, sums = matrix.advance(
                state,
                steps,
                lambda scores: (scores, scores.sum(axis=0)),
                hub=F.sum,
                authority=F.sum,
            )
            totals = {name: sums[name] or 1.0 for name in totals}
        normalized = {
            name: col("vector")[i] / totals[name] for i, name in enumerate(totals)
        }
        return matrix.unload(state).withColumns(normalized).drop("vector")
