"""Link resolution for jobs in which duplicate rows fan out through joins.

Duplicates are collapsed into an ``n_copies`` count before any join, and the joins multiply these
counts instead of the rows. A heavily duplicated title therefore neither skews a join nor has to be
expanded in order to be counted. A count that overflows 64 bits becomes null.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    raise_error,
    row_number,
    try_multiply,
    try_sum,
    when,
)

from linkweave.operators.graphs import dyads
from linkweave.operators.links import (
    NAME_KEY,
    select_destination_names,
    filter_main_namespace_pages,
    filter_main_namespace_redirects,
    select_page_names,
    select_target_names,
)
from linkweave.operators.skew import Lookup, replicate_rows, salted_join
from linkweave.session import run_concurrently
from linkweave.sources.inputs import Dump
from linkweave.sources.scratch import materialize_with_metrics, observed


def count_link_targets(linktarget: DataFrame, page: DataFrame) -> DataFrame:
    """Return ``(lt_id, page_id, n_copies)`` for link targets joined to pages by name."""
    return _count_page_matches(select_target_names(linktarget), page).toDF(
        "lt_id", "page_id", "n_copies"
    )


def count_redirect_hops(redirect: DataFrame, page: DataFrame) -> DataFrame:
    """Return ``(rd_source, rd_target, n_copies)`` for redirects to main-namespace pages."""
    names = select_destination_names(filter_main_namespace_redirects(redirect))
    return _count_page_matches(names, page).toDF("rd_source", "rd_target", "n_copies")


def materialize_with_max_copies(df: DataFrame) -> tuple[DataFrame, int | None]:
    """Materialize ``df`` and return it with its maximum ``n_copies``, for ``replicate_rows``."""
    materialized, stats = materialize_with_metrics(df, most=F.max("n_copies"))
    return materialized, stats["most"]


def _count_page_matches(names: DataFrame, page: DataFrame) -> DataFrame:
    name_counts, page_counts = (
        df.groupBy(*df.columns).count() for df in (names, select_page_names(page))
    )
    matched = name_counts.withColumnRenamed("count", "n_naming").join(
        page_counts, NAME_KEY
    )
    return matched.select(names.columns[0], "page_id", col("n_naming") * col("count"))


def _checked_sum(column: str) -> Column:
    """Sum ``column``, returning null if the sum or any of its terms has overflowed."""
    n_terms = count("*")
    return when(n_terms == 0, 0).when(count(column) == n_terms, try_sum(column))


class CountedLinks:
    """A dump's links with duplicate counts, to main-namespace pages unless ``any_namespace``."""

    def __init__(self, dump: Dump, any_namespace: bool = False):
        page = dump.page if any_namespace else filter_main_namespace_pages(dump.page)
        # When redirect hops fan a link out into several edges, count it only on the first hop.
        hop_number = row_number().over(
            Window.partitionBy("rd_source").orderBy("rd_target")
        )
        hops = count_redirect_hops(dump.redirect, page).withColumn(
            "is_first", hop_number == 1
        )
        metrics = {"total": _checked_sum("n_copies"), "most": F.max("n_copies")}
        self._pagelinks = dump.pagelinks
        (self._targets, self._target_sizes), (self._hops, self._hop_sizes) = (
            run_concurrently(
                page.sparkSession,
                lambda lookup: materialize_with_metrics(lookup, **metrics),
                [count_link_targets(dump.linktarget, page), hops],
            )
        )

    def repeated_edges(self) -> DataFrame:
        """Return ``(src, dst)`` with redirects resolved at both ends, once per row combination."""
        max_copies = (self._target_sizes["most"] or 1) * (
            self._hop_sizes["most"] or 1
        ) ** 2
        n_copies = coalesce("n_edges", raise_error(lit("a link has over 2^63 edges")))
        edges = self._edges().select("src", "dst", n_copies.alias("n_copies"))
        return replicate_rows(edges, max_copies)

    def stage_sizes(
        self, write_pairs: Callable[[DataFrame], int]
    ) -> dict[str, int | None]:
        """Return the row count at each resolution stage, computed in one pass over the links.

        ``write_pairs`` receives the ``dyads`` of the edges, runs the only action that reads them,
        and returns the number of pairs it produced.
        """
        totals = {name: _checked_sum(name) for name in ("n_links", "n_edges")}
        edge_dyads = dyads(
            self._edges(), *(total.alias(name) for name, total in totals.items())
        )
        edge_dyads, observation = observed(edge_dyads, **totals)
        n_pairs = write_pairs(edge_dyads)
        return {
            "targets": self._target_sizes["total"],
            "links": observation.get["n_links"],
            "hops": self._hop_sizes["total"],
            "edges": observation.get["n_edges"],
            "pairs": n_pairs,
        }

    def _edges(self) -> DataFrame:
        """Return ``(src, dst, n_links, n_edges)``: each joined row's share of both stage counts."""
        hop_cols = "hop", "n_hops", "is_first"
        fan_out_counts = {
            "n_links": when(~col("is_first"), 0).otherwise(col("n_links")),
            "n_edges": try_multiply("n_edges", coalesce("n_hops", lit(1))),
        }
        targets = (
            self._targets.withColumns(
                {"n_links": col("n_copies"), "n_edges": col("n_copies")}
            )
            .join(self._hops.toDF("page_id", *hop_cols), "page_id", "left")
            .withColumns({"dst": coalesce("hop", "page_id"), **fan_out_counts})
            .select(col("lt_id").alias("pl_target_id"), "dst", *fan_out_counts)
        )
        links = salted_join(
            self._pagelinks,
            Lookup(targets, ["pl_target_id"]),
            Lookup(self._hops.toDF("pl_from", *hop_cols), ["pl_from"], "left"),
        )
        edges = links.withColumns({"src": coalesce("hop", "pl_from"), **fan_out_counts})
        return edges.select("src", "dst", *fan_out_counts)
