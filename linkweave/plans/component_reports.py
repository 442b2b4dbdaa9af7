"""Jobs that report on and export the connected components of the mutual link graph."""

from pyspark.sql import DataFrame, SparkSession

from linkweave.operators import component_reports, graphs, links
from linkweave.operators.articles import get_page_titles
from linkweave.operators.components import connected_components
from linkweave.plans.common import (
    to_graph_columns,
    to_page_columns,
    job,
    build_mutual_pairs,
    read_mutual_graph,
)
from linkweave.sources.inputs import Dump
from linkweave.sources.scratch import materialize
from linkweave.sources.workspace import Workspace


def _compute_component_labels(spark: SparkSession, input_root: str) -> DataFrame:
    return connected_components(build_mutual_pairs(Dump.read(spark, input_root)))


@job
def component_sizes(spark: SparkSession, input_root: str) -> DataFrame:
    """Count the pages in every component."""
    return component_reports.sizes(_compute_component_labels(spark, input_root))


@job
def largest_components(
    spark: SparkSession, input_root: str, top: int = 20
) -> DataFrame:
    """Rank the largest components without writing any output dataset."""
    return component_reports.get_largest_components(
        _compute_component_labels(spark, input_root), top
    )


@job
def component_size_distribution(spark: SparkSession, input_root: str) -> DataFrame:
    """Compute the number of components and their share of pages for each component size."""
    return component_reports.compute_size_histogram(
        _compute_component_labels(spark, input_root)
    )


@job
def component_members(
    spark: SparkSession, input_root: str, chunk_size: int = 1000
) -> DataFrame:
    """List each component's sorted members, chunked to limit row size for large components."""
    return component_reports.chunk_members(
        _compute_component_labels(spark, input_root), chunk_size
    )


@job
def component_profiles(spark: SparkSession, input_root: str) -> DataFrame:
    """Report each component's size, density and highest-degree page."""
    dump = Dump.read(spark, input_root)
    pairs = materialize(build_mutual_pairs(dump))
    profiles = component_reports.profile_components(pairs, connected_components(pairs))
    titles = get_page_titles(dump.page).toDF("hub_id", "hub_title")
    return profiles.join(titles, "hub_id", "left").select(
        *profiles.columns, "hub_title"
    )


@job
def component_directory(
    spark: SparkSession, input_root: str, workspace: str | None = None
) -> DataFrame:
    """Write a lookup table with each main-namespace page's title and component, if any."""
    dump = Dump.read(spark, input_root)
    labels = component_reports.with_component_sizes(
        connected_components(build_mutual_pairs(dump))
    )
    lookup = (
        get_page_titles(dump.page)
        .join(labels, "vertex", "left")
        .fillna(0, ["component_size"])
    )
    return Workspace(spark, workspace).store(
        "component_directory", to_page_columns(lookup)
    )


@job
def component_link_graph(spark: SparkSession, input_root: str) -> DataFrame:
    """Count one-way links between pairs of components, which a single backlink would merge."""
    edges = graphs.drop_self_loops(links.resolved_edges(Dump.read(spark, input_root)))
    dyads = materialize(graphs.dyads(edges))
    labels = connected_components(graphs.two_way(dyads))
    return component_reports.count_cross_component_edges(
        graphs.filter_one_way_edges(dyads), labels
    )


@job
def giant_component_export(
    spark: SparkSession, input_root: str, workspace: str | None = None
) -> DataFrame:
    """Export the largest component with zero-based vertex indices for use in other graph tools.

    Writes the ``giant_vertices`` and ``giant_edges`` datasets and returns ``giant_vertices``.
    """
    dump = Dump.read(spark, input_root)
    outputs = Workspace(spark, workspace)
    pairs = materialize(build_mutual_pairs(dump))
    giant_component = component_reports.get_largest_component_members(
        connected_components(pairs)
    )
    members = (
        component_reports.index_members(giant_component)
        .join(get_page_titles(dump.page), "vertex", "left")
        .join(graphs.compute_degrees(pairs), "vertex")
    )
    saved_vertices = outputs.store("giant_vertices", to_page_columns(members))
    indexed_edges = graphs.join_endpoint_attributes(
        pairs, to_graph_columns(saved_vertices)
    ).select("src_vertex_no", "dst_vertex_no")
    outputs.store("giant_edges", indexed_edges.toDF("vertex_a", "vertex_b"))
    return saved_vertices


@job
def components_without_hubs(
    spark: SparkSession, input_root: str, hub_percent: int = 1
) -> DataFrame:
    """Recompute components after removing the highest-degree pages, such as index pages."""
    pairs = read_mutual_graph(spark, input_root)
    full_labels = connected_components(pairs).withColumnRenamed(
        "component_id", "full_component_id"
    )
    return to_page_columns(
        component_reports.compute_components_without_hubs(pairs, hub_percent).join(
            full_labels, "vertex"
        )
    )
