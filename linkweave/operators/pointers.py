"""Pointer doubling on tables in which each ``vertex`` has one ``target``.

Each iteration self-joins the table, doubling the distance that a pointer covers, so a chain of any
length is traversed in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, least, lit, zeroifnull

from linkweave.operators.graphs import join_vertex_attributes
from linkweave.sources.scratch import ScratchSpace, materialize

JUMPS_PER_PASS = 3


def find_forest_roots(pointers: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Set ``target`` to each vertex's root in a materialized forest whose roots are self-loops."""
    active = pointers
    resolved = pointers.limit(0).withColumn("is_open", lit(False))
    while True:
        for _ in range(JUMPS_PER_PASS):
            active = join_vertex_attributes(active, "target", pointers).select(
                "vertex",
                col("target_target").alias("target"),
                (col("target_target") != col("target")).alias("is_open"),
            )
        pointers, metrics = scratch.save_measured(
            active.union(resolved), n_open=count_if("is_open")
        )
        if not metrics["n_open"]:
            return pointers.drop("is_open")
        active = pointers.where("is_open")
        resolved = pointers.where(~col("is_open"))


def resolve_pointer_chains(pointers: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Follow materialized pointers until they reach a vertex with no outgoing pointer.

    Returns ``(vertex, target, n_hops, ended)``, saved in ``scratch``. Where ``ended`` is false,
    the chain leads into a cycle and ``target`` is undefined.
    """
    paths = pointers.select(
        "vertex",
        "target",
        lit(1).cast("long").alias("n_hops"),
        lit(False).alias("ended"),
    )
    prev_n_open = None
    while True:
        extended = join_vertex_attributes(
            paths.where(~col("ended")), "target", paths, "left"
        ).select(
            "vertex",
            coalesce("target_target", "target").alias("target"),
            (col("n_hops") + zeroifnull("target_n_hops")).alias("n_hops"),
            coalesce("target_ended", lit(True)).alias("ended"),
        )
        paths, metrics = scratch.save_measured(
            extended.unionByName(paths.where("ended")), n_open=count_if(~col("ended"))
        )
        # Each iteration resolves at least one vertex of any unfinished finite chain, so no
        # progress means that only cycles remain.
        if metrics["n_open"] in (0, prev_n_open):
            return paths
        prev_n_open = metrics["n_open"]


def find_cycles(pointers: DataFrame) -> DataFrame:
    """Find the cycle that each vertex reaches, given materialized pointers that never terminate.

    Returns ``(vertex, cycle_id, cycle_length, on_cycle)``; a cycle's id is its smallest vertex.
    """
    paths = pointers.select("vertex", "target", col("target").alias("lowest"))
    with ScratchSpace(pointers.sparkSession) as scratch:
        n_targets = None
        while True:
            extended = join_vertex_attributes(paths, "target", paths).select(
                "vertex",
                col("target_target").alias("target"),
                least("lowest", "target_lowest").alias("lowest"),
                (col("target_lowest") < col("lowest")).alias("fell"),
            )
            paths, metrics = scratch.save_measured(extended, n_fell=count_if("fell"))
            scratch.keep_only(paths)
            # The set of targets shrinks on every iteration until only cycle vertices remain.
            prev_n_targets, n_targets = (
                n_targets,
                paths.select("target").distinct().count(),
            )
            if n_targets in (0, prev_n_targets) and not metrics["n_fell"]:
                break
        cycle_vertices = paths.select(
            col("target").alias("vertex"), lit(True).alias("on_cycle")
        )
        assignments = materialize(
            join_vertex_attributes(paths, "target", paths)
            .select("vertex", col("target_lowest").alias("cycle_id"))
            .join(cycle_vertices.distinct(), "vertex", "left")
            .fillna(False)
        )
    lengths = assignments.groupBy("cycle_id").agg(
        count_if("on_cycle").alias("cycle_length")
    )
    return assignments.join(materialize(lengths), "cycle_id").select(
        "vertex", "cycle_id", "cycle_length", "on_cycle"
    )
