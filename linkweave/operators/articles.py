"""The directed graph between articles, and its degree statistics.

An article is a main-namespace page that doesn't redirect to a main-namespace page.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    desc,
    row_number,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from linkweave.operators.graphs import (
    join_endpoint_attributes,
    add_reverse_edges,
    dyads,
    two_way,
    drop_self_loops,
)
from linkweave.operators.links import LinkResolver, filter_main_namespace_pages
from linkweave.sources.inputs import Dump
from linkweave.sources.scratch import materialize


@dataclass(frozen=True)
class ArticleGraph:
    """The articles of a dump, as materialized ``vertices``, and the links between them."""

    dump: Dump
    vertices: DataFrame
    resolver: LinkResolver

    @classmethod
    def of(cls, dump: Dump) -> Self:
        resolver = LinkResolver.of(dump).stored()
        page_ids = (
            filter_main_namespace_pages(dump.page)
            .select(col("page_id").alias("vertex"))
            .dropna()
        )
        vertices = materialize(
            page_ids.distinct().join(
                resolver.hops, col("vertex") == col("rd_source"), "left_anti"
            )
        )
        return cls(dump, vertices, resolver.within(vertices))

    def resolve(self, pagelinks: DataFrame, *extra_cols: str) -> DataFrame:
        """Resolve raw links to article edges ``(src, dst, *extra_cols)``, dropping self-loops."""
        return drop_self_loops(self.resolver.edges(pagelinks, *extra_cols))

    def links(self) -> DataFrame:
        """Return the dump's links between different articles, including duplicates."""
        return self.resolve(self.dump.pagelinks)

    def edges(self) -> DataFrame:
        """Return the deduplicated ``links``."""
        return self.links().distinct()

    def dyads(self) -> DataFrame:
        """Aggregate ``links`` to one row per pair of adjacent articles; see ``graphs.dyads``."""
        return dyads(self.links())


def get_page_titles(page: DataFrame) -> DataFrame:
    """Return ``(vertex, page_title)`` per main-namespace page, taking the minimum title."""
    pages = filter_main_namespace_pages(page).where(col("page_id").isNotNull())
    return pages.groupBy(col("page_id").alias("vertex")).agg(
        F.min("page_title").alias("page_title")
    )


def compute_directed_degrees(dyads_df: DataFrame, vertices: DataFrame) -> DataFrame:
    """Compute ``(vertex, in_degree, out_degree, mutual_degree)`` for all vertices from dyads."""
    forward = col("forward")
    ascends = col("ascends")
    descends = col("descends")
    endpoints = add_reverse_edges(dyads_df).select(
        col("src").alias("vertex"),
        when(forward, descends).otherwise(ascends).alias("incoming"),
        when(forward, ascends).otherwise(descends).alias("outgoing"),
    )
    return (
        endpoints.unionByName(vertices, allowMissingColumns=True)
        .groupBy("vertex")
        .agg(
            count_if("incoming").alias("in_degree"),
            count_if("outgoing").alias("out_degree"),
            count_if(col("incoming") & col("outgoing")).alias("mutual_degree"),
        )
    )


def compute_degree_histogram(degrees: DataFrame) -> DataFrame:
    """Return ``(direction, degree, n_articles, share_at_least)`` from ``compute_directed_degrees``.

    The windows run over the histogram, which for ``m`` edges has under ``sqrt(2m) + 1`` rows per
    direction.
    """
    degree_cols = [
        col(f"{name}_degree").alias(name) for name in ("in", "out", "mutual")
    ]
    histogram = (
        degrees.unpivot([], degree_cols, "direction", "degree")
        .groupBy("direction", "degree")
        .agg(count("*").alias("n_articles"))
    )
    window = Window.partitionBy("direction")
    cumulative_count = F.sum("n_articles").over(window.orderBy(desc("degree")))
    return histogram.withColumn(
        "share_at_least", cumulative_count / F.sum("n_articles").over(window)
    )


def find_poorly_linked(degrees: DataFrame) -> DataFrame:
    """Return ``(vertex, problem)`` for each ``orphan``, ``dead_end`` and ``isolated`` article."""
    no_incoming = col("in_degree") == 0
    no_outgoing = col("out_degree") == 0
    problem = (
        when(~no_outgoing, "orphan")
        .when(~no_incoming, "dead_end")
        .otherwise("isolated")
    )
    return degrees.where(no_incoming | no_outgoing).select(
        "vertex", problem.alias("problem")
    )


def top_k_by_in_degree(edges: DataFrame, k: int) -> DataFrame:
    """Return ``(vertex, in_degree, place)`` for the ``k`` vertices with the highest in-degree."""
    sort_keys = desc("in_degree"), "vertex"
    in_degrees = edges.groupBy(col("dst").alias("vertex")).agg(
        count("*").alias("in_degree")
    )
    rank = row_number().over(Window.orderBy(*sort_keys)).cast("long")
    return in_degrees.orderBy(*sort_keys).limit(k).withColumn("place", rank)


def summary(dyads_df: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return one row with the size, reciprocity and degree assortativity of materialized dyads."""
    degrees = materialize(compute_directed_degrees(dyads_df, vertices))
    size_stats = degrees.agg(
        count("*").alias("n_articles"),
        F.sum("out_degree").alias("n_edges"),
        F.max("mutual_degree").alias("max_mutual_degree"),
    )
    endpoint_degrees = join_endpoint_attributes(two_way(dyads_df), degrees).select(
        "src_mutual_degree", "dst_mutual_degree"
    )
    # With reverse edges added, both endpoints have equal variance, so this is their correlation.
    pair_stats = add_reverse_edges(endpoint_degrees.toDF("src", "dst")).agg(
        count_if("forward").alias("n_pairs"),
        try_divide(covar_pop("src", "dst"), var_pop("src")).alias("assortativity"),
    )
    return size_stats.unionByName(pair_stats, allowMissingColumns=True).agg(
        F.max("n_articles").alias("n_articles"),
        zeroifnull(F.max("n_edges")).alias("n_edges"),
        F.max("n_pairs").alias("n_pairs"),
        try_divide(2 * F.max("n_pairs"), F.max("n_edges")).alias("reciprocity"),
        zeroifnull(F.max("max_mutual_degree")).alias("max_mutual_degree"),
        F.max("assortativity").alias("assortativity"),
    )
