"""Link resolution: convert the raw tables of a dump into edges between page ids.

A link references a link target, which is joined to a page by title. Titles must match exactly and
within the same namespace, and nulls never match. A link endpoint that redirects to a main-namespace
page is then replaced by that page, following one hop only. Join keys are not assumed to be unique:
an id or title with multiple matches produces every combination.

The lookup tables grow with the wiki, so none has a broadcast hint; Spark broadcasts those that are
small enough. Skewed target and source keys are salted.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    when,
)

from linkweave.operators.skew import (
    Lookup,
    running_row_count,
    add_running_aggregates,
    salted_join,
)
from linkweave.sources.inputs import Dump
from linkweave.sources.scratch import materialize

MAIN_NAMESPACE = 0
NAME_KEY = ["namespace", "title"]


def filter_main_namespace_pages(page: DataFrame) -> DataFrame:
    return page.where(col("page_namespace") == MAIN_NAMESPACE)


def filter_main_namespace_redirects(redirect: DataFrame) -> DataFrame:
    """Keep redirects that point into the main namespace, regardless of their source namespace."""
    return redirect.where(col("rd_namespace") == MAIN_NAMESPACE)


def select_page_names(page: DataFrame) -> DataFrame:
    """Select each page's name as ``(page_id, namespace, title)``."""
    return page.select("page_id", "page_namespace", "page_title").toDF(
        "page_id", *NAME_KEY
    )


def select_target_names(linktarget: DataFrame) -> DataFrame:
    """Select each link target's name as ``(lt_id, namespace, title)``."""
    return linktarget.select("lt_id", "lt_namespace", "lt_title").toDF(
        "lt_id", *NAME_KEY
    )


def select_destination_names(redirect: DataFrame) -> DataFrame:
    """Select each redirect's destination name as ``(rd_from, namespace, title)``."""
    return redirect.select("rd_from", "rd_namespace", "rd_title").toDF(
        "rd_from", *NAME_KEY
    )


def resolve_link_targets(linktarget: DataFrame, page: DataFrame) -> DataFrame:
    """Join link targets to pages on namespace and title, returning ``(lt_id, page_id)``."""
    return (
        select_target_names(linktarget)
        .join(select_page_names(page), NAME_KEY)
        .select("lt_id", "page_id")
    )


def resolve_redirect_hops(redirect: DataFrame, page: DataFrame) -> DataFrame:
    """Join redirects to their main-namespace destinations, returning ``(rd_source, rd_target)``."""
    matched = select_destination_names(filter_main_namespace_redirects(redirect)).join(
        select_page_names(page), NAME_KEY
    )
    return matched.select(
        col("rd_from").alias("rd_source"), col("page_id").alias("rd_target")
    )


def join_targets(pagelinks: DataFrame, targets: DataFrame) -> DataFrame:
    """Join materialized links to a target lookup table keyed by ``lt_id``."""
    lookup = targets.withColumnRenamed("lt_id", "pl_target_id")
    return salted_join(pagelinks, Lookup(lookup, ["pl_target_id"]))


def build_link_edges(pagelinks: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``(src, dst)`` for each materialized link and each page its target resolves to."""
    return (
        join_targets(pagelinks, targets).select("pl_from", "page_id").toDF("src", "dst")
    )


def distinct_names(table: DataFrame) -> DataFrame:
    """Reduce a page, link target or redirect table to its distinct ids and names.

    When only the set of edges matters, this prevents join fan-out from duplicate rows.
    """
    return table.drop(
        "page_content_model", "page_is_redirect", "rd_fragment"
    ).distinct()


@dataclass(frozen=True)
class LinkResolver:
    """Resolves raw links to edges using two lookup tables, applying redirects to both endpoints.

    ``targets`` is ``(lt_id, page_id)`` with redirects already applied, because it is several times
    smaller than the link table. ``hops`` is ``(rd_source, rd_target)`` and remaps the sources; an
    unmatched source is left unchanged, or is dropped if ``only_listed_sources`` is set.
    """

    targets: DataFrame
    hops: DataFrame
    only_listed_sources: bool = False

    @classmethod
    def of(cls, dump: Dump, hops: DataFrame | None = None) -> Self:
        """Build a resolver for links to main-namespace pages; ``hops`` overrides the redirects."""
        tables = filter_main_namespace_pages(dump.page), dump.linktarget, dump.redirect
        page, linktarget, redirect = map(distinct_names, tables)
        hops = resolve_redirect_hops(redirect, page) if hops is None else hops
        hops = hops.select("rd_source", "rd_target").where(isnotnull("rd_source"))
        targets = (
            resolve_link_targets(linktarget, page)
            .join(hops, col("page_id") == col("rd_source"), "left")
            .select("lt_id", coalesce("rd_target", "page_id").alias("page_id"))
        )
        return cls(targets, hops)

    def stored(self) -> Self:
        """Return a copy of this resolver with its lookup tables materialized for reuse.

        Both depend on the same title joins, so materializing them as one table shares that work.
        """
        targets = self.targets.withColumn("is_hop", lit(False))
        hops = self.hops.withColumn("is_hop", lit(True))
        combined = materialize(targets.unionByName(hops, allowMissingColumns=True))
        return replace(
            self,
            targets=combined.where(~col("is_hop")).select(*self.targets.columns),
            # Materialize the hops separately so Spark sees their actual size and may broadcast them.
            hops=materialize(combined.where("is_hop").select(*self.hops.columns)),
        )

    def edges(self, pagelinks: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Resolve materialized links to ``(src, dst)`` plus ``passthrough_cols``.

        Duplicates, self-loops and null endpoints are kept. Extra columns of ``hops`` can also be
        passed through.
        """
        how = "inner" if self.only_listed_sources else "left"
        links = salted_join(
            pagelinks,
            Lookup(self.targets.toDF("pl_target_id", "dst"), ["pl_target_id"]),
            Lookup(
                self.hops.toDF("pl_from", "hop", *self.hops.columns[2:]),
                ["pl_from"],
                how,
            ),
        )
        return links.select(
            coalesce("hop", "pl_from").alias("src"), "dst", *passthrough_cols
        )

    def within(self, vertices: DataFrame) -> Self:
        """Return a resolver restricted to edges with both endpoints in materialized ``vertices``.

        Filtering the lookup tables instead of the links avoids an extra join on the link table.
        """
        vertex_ids = vertices.select("vertex")
        unredirected = vertex_ids.join(
            self.hops, col("vertex") == col("rd_source"), "left_anti"
        )
        redirected = self.hops.join(
            vertex_ids, coalesce("rd_target", "rd_source") == col("vertex"), "left_semi"
        )
        return type(self)(
            self.targets.join(vertex_ids, col("page_id") == col("vertex"), "left_semi"),
            redirected.union(unredirected.select("vertex", "vertex")),
            only_listed_sources=True,
        )


def resolved_edges(dump: Dump) -> DataFrame:
    """Build edges from the dump's links to main-namespace pages, redirecting both endpoints."""
    return LinkResolver.of(dump).edges(dump.pagelinks)


def build_unredirected_edges(dump: Dump) -> DataFrame:
    """Build edges from the dump's links to main-namespace pages, without applying redirects."""
    pages = distinct_names(filter_main_namespace_pages(dump.page))
    return build_link_edges(
        dump.pagelinks, resolve_link_targets(distinct_names(dump.linktarget), pages)
    )


def build_backlink_lists(dump: Dump) -> DataFrame:
    """Return main-namespace pages' backlinks: ``(page_id, place, source_id, source_title, via_id)``.

    A link to a redirect is listed under the redirect and also under its destination, with the
    redirect as ``via_id``. ``place`` ranks all of a page's backlinks by source title, regardless
    of list size.
    """
    # Use the same filter for both title joins so that the pages are scanned and shuffled only once.
    pages = distinct_names(filter_main_namespace_pages(dump.page)).where(
        isnotnull("page_id")
    )
    direct_targets = resolve_link_targets(distinct_names(dump.linktarget), pages)
    hops = resolve_redirect_hops(distinct_names(dump.redirect), pages).where(
        "rd_source != rd_target"
    )
    # Add a null destination so that the link is also listed under the redirect itself.
    destinations = explode(array(lit(None), "rd_target")).alias("rd_target")
    hops = hops.select(col("rd_source").alias("page_id"), destinations).distinct()
    targets = direct_targets.join(hops, "page_id", "left").select(
        "lt_id",
        coalesce("rd_target", "page_id").alias("page_id"),
        when(isnotnull("rd_target"), col("page_id")).alias("via_id"),
    )
    titles = dump.page.groupBy(col("page_id").alias("source_id"))
    titles = materialize(titles.agg(F.min("page_title").alias("source_title")))
    backlinks = (
        join_targets(dump.pagelinks, targets)
        .select("page_id", col("pl_from").alias("source_id"), "via_id")
        .dropna(subset="source_id")
        .distinct()
        .join(titles, "source_id", "left")
    )
    sort_keys = asc_nulls_last("source_title"), "source_id", "via_id"
    ranked = add_running_aggregates(
        backlinks, ["page_id"], sort_keys, place=running_row_count()
    )
    return ranked.select("page_id", "place", "source_id", "source_title", "via_id")
