"""Jobs that profile the raw link table without resolving targets to pages."""

from pyspark.sql import DataFrame, SparkSession

from linkweave.operators import graphs, neighbourhoods, sketches
from linkweave.plans.common import to_page_columns, job
from linkweave.sources.inputs import read_input
from linkweave.sources.scratch import materialize

QUANTILES = (0.5, 0.9, 0.99, 0.999)


@job
def approx_inlink_counts(spark: SparkSession, input_root: str) -> DataFrame:
    """Estimate the number of distinct pages that link to each target."""
    return sketches.estimate_distinct_sources(
        read_input(spark, input_root, "wiki_pagelinks")
    )


@job
def approx_outlink_quantiles(spark: SparkSession, input_root: str) -> DataFrame:
    """Estimate the median and upper quantiles of page out-degree in each namespace."""
    return sketches.estimate_out_degree_quantiles(
        read_input(spark, input_root, "wiki_pagelinks"), QUANTILES
    )


@job
def heavy_link_targets(
    spark: SparkSession, input_root: str, min_share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter targets that account for at least ``min_share`` of link rows."""
    return sketches.find_heavy_hitter_targets(
        read_input(spark, input_root, "wiki_pagelinks"), min_share
    )


@job
def similar_pages_by_links(
    spark: SparkSession, input_root: str, threshold: float = 0.7, min_targets: int = 5
) -> DataFrame:
    """Find candidate pages for merging by the Jaccard similarity of their link targets."""
    links = read_input(spark, input_root, "wiki_pagelinks").select(
        "pl_from", "pl_target_id"
    )
    edges = materialize(graphs.drop_null_edges(links.toDF("src", "dst")).distinct())
    return to_page_columns(
        neighbourhoods.find_similar_sets(edges, threshold, min_targets)
    )
