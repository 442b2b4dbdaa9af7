"""Jobs that map, resolve and audit redirects."""

from pyspark.sql import DataFrame, SparkSession

from linkweave.operators import graphs, links, multiplicities, redirects
from linkweave.operators.skew import replicate_rows
from linkweave.plans.common import to_page_columns, job, build_mutual_pairs
from linkweave.sources.inputs import Dump, read_input, read_tables


def _read_redirect_hops(spark: SparkSession, input_root: str) -> DataFrame:
    return redirects.get_valid_hops(*read_tables(spark, input_root, "redirect", "page"))


@job
def redirect_titles(spark: SparkSession, input_root: str) -> DataFrame:
    """Register the temp view ``redirect`` and query it for each redirect's target title."""
    read_input(spark, input_root, "wiki_redirect").createOrReplaceTempView("redirect")
    return spark.sql(
        "SELECT DISTINCT rd_from AS redirect_id, rd_title AS target_id FROM redirect"
    )


@job
def main_namespace_redirects(spark: SparkSession, input_root: str) -> DataFrame:
    """Return the redirect rows whose target is in the main namespace."""
    return links.filter_main_namespace_redirects(
        read_input(spark, input_root, "wiki_redirect")
    )


@job
def redirect_map(spark: SparkSession, input_root: str) -> DataFrame:
    """Map each redirect to its main-namespace target page; duplicate join keys fan out."""
    hops = multiplicities.count_redirect_hops(
        *read_tables(spark, input_root, "redirect", "page")
    )
    return replicate_rows(*multiplicities.materialize_with_max_copies(hops))


@job
def redirect_chains(spark: SparkSession, input_root: str) -> DataFrame:
    """Resolve each redirect chain to its final target page."""
    return redirects.chain_ends(_read_redirect_hops(spark, input_root))


@job
def redirect_cycles(spark: SparkSession, input_root: str) -> DataFrame:
    """Return the redirects that lead to a cycle, each with the cycle that needs repair."""
    return redirects.find_redirect_cycles(_read_redirect_hops(spark, input_root))


@job
def redirect_audit(spark: SparkSession, input_root: str) -> DataFrame:
    """Return each redirect's validation status and its page's redirect flag."""
    return redirects.audit_redirects(
        *read_tables(spark, input_root, "redirect", "page")
    )


@job
def redirect_usage(spark: SparkSession, input_root: str) -> DataFrame:
    """Count the pages that link through each redirect to identify unused redirects."""
    dump = Dump.read(spark, input_root)
    return redirects.compute_redirect_usage(
        redirects.get_valid_hops(dump.redirect, dump.page),
        links.build_unredirected_edges(dump),
    )


@job
def redirect_effect_on_pairs(spark: SparkSession, input_root: str) -> DataFrame:
    """Return the mutual pairs that are gained or lost by resolving redirects."""
    dump = Dump.read(spark, input_root)
    unredirected_pairs = graphs.find_mutual_pairs(links.build_unredirected_edges(dump))
    return to_page_columns(
        graphs.diff_pairs(unredirected_pairs, build_mutual_pairs(dump))
    )
