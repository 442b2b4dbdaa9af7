"""Jobs that resolve a dump's links and find the pages that link to each other."""

import logging

from pyspark.sql import DataFrame, SparkSession

from linkweave.operators import graphs, links, multiplicities, redirects
from linkweave.operators.links import LinkResolver
from linkweave.operators.multiplicities import CountedLinks
from linkweave.operators.skew import replicate_rows
from linkweave.plans.common import to_page_columns, job, build_mutual_pairs
from linkweave.sources.inputs import Dump, read_input
from linkweave.sources.schemas import PAIRS
from linkweave.sources.scratch import new_temp_folder, observed
from linkweave.sources.workspace import Workspace

log = logging.getLogger(__name__)


@job
def mutual_links(
    spark: SparkSession, input_root: str, workspace: str | None = None
) -> DataFrame:
    """Find and store the pairs of articles that link to each other after resolving redirects."""
    dump = Dump.read(spark, input_root)
    dump.report_empty()
    return Workspace(spark, workspace).store(
        "mutual_links", to_page_columns(build_mutual_pairs(dump))
    )


@job
def mutual_links_chained(
    spark: SparkSession, input_root: str, workspace: str | None = None
) -> DataFrame:
    """Find and store mutual links, resolving redirect chains to their final targets.

    Pages whose redirects lead to a cycle are left unresolved.
    """
    dump = Dump.read(spark, input_root)
    chains = redirects.chain_ends(redirects.get_valid_hops(dump.redirect, dump.page))
    pairs = graphs.find_mutual_pairs(
        LinkResolver.of(dump, hops=chains).edges(dump.pagelinks)
    )
    return Workspace(spark, workspace).store(
        "mutual_links_chained", to_page_columns(pairs)
    )


@job
def mutual_links_directed(
    spark: SparkSession, input_root: str, output_path: str | None = None
) -> DataFrame:
    """Store the mutual links of all namespaces in both directions, including self-links.

    Logs the row count at each stage of link resolution.
    """
    output_path = str(
        output_path or new_temp_folder(spark, "mutual_links_directed").uri
    )

    def write_pairs(adjacency: DataFrame) -> int:
        pairs, observation = observed(
            to_page_columns(graphs.to_directed(graphs.two_way(adjacency)))
        )
        pairs.write.parquet(output_path, mode="overwrite")
        return observation.get["n_rows"]

    counted_links = CountedLinks(Dump.read(spark, input_root), any_namespace=True)
    for stage, n_rows in counted_links.stage_sizes(write_pairs).items():
        log.info("%s: %s rows", stage, "over 2^63" if n_rows is None else n_rows)
    return spark.read.schema(PAIRS).parquet(output_path)


@job
def backlink_index(
    spark: SparkSession, input_root: str, workspace: str | None = None
) -> DataFrame:
    """Store an ordered index of each page's backlinks, including those via redirects."""
    index = links.build_backlink_lists(Dump.read(spark, input_root))
    return Workspace(spark, workspace).store("backlink_index", index)


@job
def main_namespace_pages(spark: SparkSession, input_root: str) -> DataFrame:
    """List the page rows of the main namespace, where the articles are."""
    return links.filter_main_namespace_pages(read_input(spark, input_root, "wiki_page"))


@job
def link_targets(spark: SparkSession, input_root: str) -> DataFrame:
    """Resolve link target IDs to main-namespace pages; duplicate join keys fan out."""
    return replicate_rows(*_materialize_target_counts(spark, input_root))


@job
def link_edges(spark: SparkSession, input_root: str) -> DataFrame:
    """Return edges between page IDs before redirect resolution; duplicate join keys fan out."""
    targets, max_copies = _materialize_target_counts(spark, input_root)
    matched_links = links.join_targets(
        read_input(spark, input_root, "wiki_pagelinks"), targets
    )
    edges = replicate_rows(
        matched_links.select("pl_from", "page_id", "n_copies"), max_copies
    )
    return edges.toDF("source_id", "target_id")


@job
def resolved_edges(spark: SparkSession, input_root: str) -> DataFrame:
    """Return edges with both endpoints resolved by one redirect hop; duplicate join keys fan out."""
    edges = CountedLinks(Dump.read(spark, input_root)).repeated_edges()
    return edges.toDF("source_final", "target_final")


def _materialize_target_counts(
    spark: SparkSession, input_root: str
) -> tuple[DataFrame, int | None]:
    linktarget = read_input(spark, input_root, "wiki_linktarget")
    targets = multiplicities.count_link_targets(
        linktarget, main_namespace_pages(spark, input_root)
    )
    return multiplicities.materialize_with_max_copies(targets)
