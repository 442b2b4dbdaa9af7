"""Reports on a materialized component assignment, ``labels``: ``(vertex, component_id)``.

One component usually contains most of the graph, so no report collects a component in one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    min_by,
    shiftright,
    sort_array,
    struct,
)

from linkweave.operators.components import connected_components
from linkweave.operators.graphs import (
    join_endpoint_attributes,
    drop_null_edges,
    compute_degrees,
    make_self_loops,
    vertices,
)
from linkweave.operators.skew import running_row_count, add_running_aggregates
from linkweave.sources.scratch import materialize, materialize_with_metrics


class InvalidAssignmentError(ValueError):
    """Raised when a component assignment is inconsistent with its graph."""


def sizes(labels: DataFrame) -> DataFrame:
    """Return the vertex count of each component as ``(component_id, count)``."""
    return labels.groupBy("component_id").count()


def get_largest_components(labels: DataFrame, k: int) -> DataFrame:
    """Return the ``sizes`` of the ``k`` largest components, breaking ties by smallest id."""
    return sizes(labels).orderBy(desc("count"), "component_id").limit(k)


def get_largest_component_members(labels: DataFrame) -> DataFrame:
    """Filter ``labels`` to the largest component."""
    largest = get_largest_components(labels, 1).first()
    return (
        labels
        if largest is None
        else labels.where(col("component_id") == largest.component_id)
    )


def with_component_sizes(labels: DataFrame) -> DataFrame:
    """Add each vertex's component size, returning ``(vertex, component_id, component_size)``."""
    component_sizes = materialize(
        sizes(labels).withColumnRenamed("count", "component_size")
    )
    return labels.join(component_sizes, "component_id").select(
        "vertex", "component_id", "component_size"
    )


def compute_size_histogram(labels: DataFrame) -> DataFrame:
    """Return the component size histogram as ``(component_size, n_components, page_share)``.

    The unpartitioned window runs over the histogram, which has fewer than ``sqrt(2n)`` rows for
    ``n`` vertices.
    """
    by_size = sizes(labels).groupBy(col("count").alias("component_size"))
    n_pages = col("component_size") * col("n_components")
    return by_size.agg(count("*").alias("n_components")).withColumn(
        "page_share", n_pages / F.sum(n_pages).over(Window.partitionBy())
    )


def chunk_members(labels: DataFrame, chunk_size: int) -> DataFrame:
    """Return ``(component_id, chunk_no, members)``: sorted members in chunks of ``chunk_size``."""
    numbered = add_running_aggregates(
        labels, ["component_id"], ["vertex"], position=running_row_count()
    )
    chunk_no = floor((col("position") - 1) / chunk_size).alias("chunk_no")
    return numbered.groupBy("component_id", chunk_no).agg(
        sort_array(collect_list("vertex")).alias("members")
    )


def profile_components(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(component_id, n_pages, n_pairs, density, hub_id, hub_degree)`` per component."""
    n_pages = count("*")
    return (
        labels.join(compute_degrees(pairs), "vertex")
        .groupBy("component_id")
        .agg(
            n_pages.alias("n_pages"),
            shiftright(F.sum("degree"), 1).alias("n_pairs"),
            (F.sum("degree") / (n_pages * (n_pages - 1.0))).alias("density"),
            min_by("vertex", struct(-col("degree"), "vertex")).alias("hub_id"),
            F.max("degree").alias("hub_degree"),
        )
    )


def count_cross_component_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(from_component, to_component, n_edges, n_sources)`` for distinct directed edges."""
    src_component = col("src_component_id")
    dst_component = col("dst_component_id")
    return (
        join_endpoint_attributes(edges, labels)
        .where(src_component != dst_component)
        .groupBy(
            src_component.alias("from_component"), dst_component.alias("to_component")
        )
        .agg(count("*").alias("n_edges"), count_distinct("src").alias("n_sources"))
    )


def index_members(labels: DataFrame) -> DataFrame:
    """Return ``(vertex, vertex_no)``, indexing each component's members from 0 by ascending id."""
    numbered = add_running_aggregates(
        labels, ["component_id"], ["vertex"], position=running_row_count()
    )
    return numbered.select("vertex", (col("position") - 1).alias("vertex_no"))


def compute_components_without_hubs(pairs: DataFrame, hub_percent: int) -> DataFrame:
    """Compute the connected components of materialized pairs after removing hub vertices.

    Hubs are the top ``hub_percent`` of vertices by degree, rounded up; ties go to the smaller id.
    """
    degrees, metrics = materialize_with_metrics(compute_degrees(pairs))
    n_hubs = (metrics["n_rows"] * hub_percent + 99) // 100
    ranked = add_running_aggregates(
        degrees, [], [desc("degree"), "vertex"], place=running_row_count()
    )
    non_hubs = materialize(ranked.where(col("place") > n_hubs).select("vertex"))
    non_hub_edges = join_endpoint_attributes(pairs, non_hubs, "left_semi").select(
        "src", "dst"
    )
    return connected_components(non_hub_edges.union(make_self_loops(non_hubs)))


def collect_labels_per_vertex(labels: DataFrame) -> DataFrame:
    """Return ``(vertex, members)`` with a sorted list of all labels assigned to each vertex."""
    return labels.groupBy("vertex").agg(
        sort_array(collect_list("component_id")).alias("members")
    )


def validate_assignment(edges: DataFrame, labels: DataFrame) -> None:
    """Raise ``InvalidAssignmentError`` unless each vertex has one label, matching its neighbours."""
    per_vertex, metrics = materialize_with_metrics(
        labels.unionByName(vertices(edges), allowMissingColumns=True)
        .groupBy("vertex")
        .agg(
            count("component_id").alias("n_labels"),
            F.min("component_id").alias("label"),
        ),
        n_unlabelled=count_if(col("n_labels") == 0),
        n_ambiguous=count_if(col("n_labels") > 1),
    )
    if metrics["n_unlabelled"] or metrics["n_ambiguous"]:
        raise InvalidAssignmentError(
            f"{metrics['n_unlabelled']} vertices have no label and {metrics['n_ambiguous']} several"
        )
    labelled_edges = join_endpoint_attributes(drop_null_edges(edges), per_vertex)
    if n_mismatched := labelled_edges.where(
        col("src_label") != col("dst_label")
    ).count():
        raise InvalidAssignmentError(
            f"{n_mismatched} edges have ends with different labels"
        )
