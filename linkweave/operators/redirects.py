"""Redirect analysis: chain resolution, cycle detection, auditing and usage counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from linkweave.operators.graphs import drop_null_edges
from linkweave.operators.links import (
    MAIN_NAMESPACE,
    NAME_KEY,
    select_destination_names,
    distinct_names,
    filter_main_namespace_pages,
    select_page_names,
    resolve_redirect_hops,
)
from linkweave.operators.pointers import find_cycles, resolve_pointer_chains
from linkweave.sources.scratch import ScratchSpace, materialize


def get_valid_hops(redirect: DataFrame, page: DataFrame) -> DataFrame:
    """Return the distinct ``(rd_source, rd_target)`` pairs in which neither id is null."""
    hops = resolve_redirect_hops(
        distinct_names(redirect), distinct_names(filter_main_namespace_pages(page))
    )
    return hops.dropna().distinct()


def _build_redirect_pointers(hops: DataFrame) -> DataFrame:
    """Build one pointer per redirect page, choosing the smallest target id if there are several."""
    by_source = hops.groupBy(col("rd_source").alias("vertex"))
    return materialize(by_source.agg(F.min("rd_target").alias("target")))


def chain_ends(hops: DataFrame) -> DataFrame:
    """Return materialized ``(rd_source, rd_target, n_hops)`` for redirects whose chains terminate."""
    with ScratchSpace(hops.sparkSession) as scratch:
        resolved = resolve_pointer_chains(
            _build_redirect_pointers(hops), scratch
        ).where("ended")
        return materialize(
            resolved.drop("ended").toDF("rd_source", "rd_target", "n_hops")
        )


def find_redirect_cycles(hops: DataFrame) -> DataFrame:
    """Return ``(rd_source, cycle_id, cycle_length, on_cycle)`` for redirects that reach a cycle."""
    pointers = _build_redirect_pointers(hops)
    with ScratchSpace(hops.sparkSession) as scratch:
        unresolved = resolve_pointer_chains(pointers, scratch).where(~col("ended"))
        cycles = find_cycles(
            scratch.save(pointers.join(unresolved, "vertex", "left_semi"))
        )
    return cycles.withColumnRenamed("vertex", "rd_source")


def audit_redirects(redirect: DataFrame, page: DataFrame) -> DataFrame:
    """Return ``(page_id, status, flagged)`` for each page with a redirect row or redirect flag."""
    page = page.where(col("page_id").isNotNull())
    destinations = select_destination_names(redirect).where(col("rd_from").isNotNull())
    target_exists = col("page_id").isNotNull()
    redirects = materialize(
        destinations.distinct()
        .join(select_page_names(distinct_names(page)), NAME_KEY, "left")
        .groupBy("rd_from")
        .agg(
            F.min("page_id").alias("first"),
            F.max("page_id").alias("last"),
            bool_or(target_exists & (col("namespace") == MAIN_NAMESPACE)).alias(
                "in_main"
            ),
        )
    )
    redirect_sources = redirects.select(
        col("rd_from").alias("first"), lit(True).alias("redirects_again")
    )
    flagged = page.where(col("page_is_redirect") == "true").select("page_id").distinct()
    status = (
        when(col("rd_from").isNull(), "no_redirect_row")
        .when(col("first").isNull(), "broken")
        .when(col("first") != col("last"), "ambiguous")
        .when(col("first") == col("rd_from"), "self")
        .when(~col("in_main"), "other_namespace")
        .when(col("redirects_again"), "double")
        .otherwise("ok")
    )
    return (
        redirects.join(redirect_sources, "first", "left")
        .join(flagged, col("rd_from") == col("page_id"), "full")
        .select(
            coalesce("rd_from", "page_id").alias("page_id"),
            status.alias("status"),
            col("page_id").isNotNull().alias("flagged"),
        )
    )


def compute_redirect_usage(hops: DataFrame, unredirected_edges: DataFrame) -> DataFrame:
    """Count, per hop, the pages that link to the redirect and those that also link to its target.

    ``unredirected_edges`` are the links before any redirect is applied.
    """
    hops = materialize(hops)
    links = materialize(drop_null_edges(unredirected_edges).distinct())
    direct_links = links.select(
        "src", col("dst").alias("rd_target"), lit(True).alias("is_direct")
    )
    redirect_links = (
        links.withColumnRenamed("dst", "rd_source")
        .join(hops, "rd_source")
        .join(direct_links, ["src", "rd_target"], "left")
    )
    return (
        redirect_links.unionByName(hops, allowMissingColumns=True)
        .groupBy("rd_source", "rd_target")
        .agg(
            count("src").alias("n_linking_pages"),
            count("is_direct").alias("n_also_direct"),
        )
    )
