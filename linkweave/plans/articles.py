"""Jobs on the directed article graph: degrees, centrality and reachability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, try_divide

from linkweave.operators import (
    articles,
    component_reports,
    neighbourhoods,
    ranking,
    reachability,
)
from linkweave.operators.articles import ArticleGraph
from linkweave.operators.graphs import filter_one_way_edges, two_way
from linkweave.plans.common import to_article_columns, job, read_article_graph
from linkweave.sources.inputs import read_input
from linkweave.sources.scratch import materialize


def _compute_degrees(graph: ArticleGraph) -> DataFrame:
    return articles.compute_directed_degrees(graph.dyads(), graph.vertices)


@job
def article_degrees(spark: SparkSession, input_root: str) -> DataFrame:
    """Compute the in-degree, out-degree, mutual degree and reciprocity of each article."""
    degrees = _compute_degrees(read_article_graph(spark, input_root))
    reciprocity = try_divide("mutual_degree", "out_degree")
    return to_article_columns(degrees.withColumn("reciprocity", reciprocity))


@job
def degree_distribution(spark: SparkSession, input_root: str) -> DataFrame:
    """Compute the in-degree, out-degree and mutual degree distributions of the article graph."""
    return articles.compute_degree_histogram(
        _compute_degrees(read_article_graph(spark, input_root))
    )


@job
def orphans_and_dead_ends(spark: SparkSession, input_root: str) -> DataFrame:
    """List articles with no incoming links or no outgoing links."""
    graph = read_article_graph(spark, input_root)
    titles = articles.get_page_titles(graph.dump.page)
    return to_article_columns(
        titles.join(articles.find_poorly_linked(_compute_degrees(graph)), "vertex")
    )


@job
def most_linked_articles(
    spark: SparkSession, input_root: str, top: int = 100
) -> DataFrame:
    """Rank the top articles by in-degree, including links through redirects."""
    graph = read_article_graph(spark, input_root)
    ranked = materialize(articles.top_k_by_in_degree(graph.edges(), top))
    pages = graph.dump.page.join(to_article_columns(ranked), "page_id", "left_semi")
    with_titles = ranked.join(articles.get_page_titles(pages), "vertex").orderBy(
        "place"
    )
    return to_article_columns(
        with_titles.select("place", "vertex", "page_title", "in_degree")
    )


@job
def graph_summary(spark: SparkSession, input_root: str) -> DataFrame:
    """Summarize the article graph in one row: size, reciprocity and degree assortativity."""
    graph = read_article_graph(spark, input_root)
    return articles.summary(materialize(graph.dyads()), graph.vertices)


@job
def missing_backlinks(spark: SparkSession, input_root: str) -> DataFrame:
    """List backlink candidates: one-way links between articles that share mutual neighbours."""
    dyads = materialize(read_article_graph(spark, input_root).dyads())
    return to_article_columns(
        neighbourhoods.count_shared_mutual_neighbours(
            filter_one_way_edges(dyads), two_way(dyads)
        )
    )


@job
def weak_components(spark: SparkSession, input_root: str) -> DataFrame:
    """Find the weakly connected components, which reveal isolated groups of articles."""
    graph = read_article_graph(spark, input_root)
    labels = reachability.weakly_connected_components(graph.links(), graph.vertices)
    return to_article_columns(component_reports.with_component_sizes(labels))


@job
def strong_components(spark: SparkSession, input_root: str) -> DataFrame:
    """Find the strongly connected components of the article graph."""
    graph = read_article_graph(spark, input_root)
    labels = reachability.strongly_connected_components(
        materialize(graph.links()), graph.vertices
    )
    return to_article_columns(component_reports.with_component_sizes(labels))


@job
def link_traps(spark: SparkSession, input_root: str) -> DataFrame:
    """List spider traps: groups of articles that link only to each other and absorb PageRank."""
    graph = read_article_graph(spark, input_root)
    labels, condensation = reachability.build_condensation(
        materialize(graph.links()), graph.vertices
    )
    return to_article_columns(reachability.find_spider_traps(labels, condensation))


@job
def bow_tie_regions(spark: SparkSession, input_root: str) -> DataFrame:
    """Classify articles by bow-tie region, relative to the largest strongly connected component."""
    graph = read_article_graph(spark, input_root)
    return to_article_columns(
        reachability.classify_bow_tie_regions(
            materialize(graph.links()), graph.vertices
        )
    )


@job
def click_paths(spark: SparkSession, input_root: str) -> DataFrame:
    """Find the shortest path to each article from the article with the highest out-degree."""
    graph = read_article_graph(spark, input_root)
    edges = materialize(graph.edges())
    vertex_counts = graph.vertices.union(edges.select("src")).groupBy("vertex").count()
    source = vertex_counts.orderBy(desc("count"), "vertex").limit(1)
    paths = reachability.shortest_paths(edges, graph.vertices, source)
    return paths.toDF("page_id", "n_clicks", "previous_id")


@job
def pagerank(
    spark: SparkSession, input_root: str, tolerance: float = 0.01
) -> DataFrame:
    """Compute the PageRank score of each article."""
    graph = read_article_graph(spark, input_root)
    return to_article_columns(
        ranking.pagerank(graph.edges(), graph.vertices, tolerance=tolerance)
    )


@job
def topic_pagerank(
    spark: SparkSession, input_root: str, topic: str = "sport", tolerance: float = 0.01
) -> DataFrame:
    """Compute personalised PageRank for each article, using a topic's articles as the seed set."""
    graph = read_article_graph(spark, input_root)
    topic_pages = read_input(spark, input_root, "page_topics").where(
        col("topic") == topic
    )
    sources = topic_pages.select(col("page_id").alias("vertex")).distinct()
    return to_article_columns(
        ranking.personalised_pagerank(
            graph.edges(), graph.vertices, sources, tolerance=tolerance
        )
    )


@job
def hubs_and_authorities(
    spark: SparkSession, input_root: str, iterations: int = 10
) -> DataFrame:
    """Compute the HITS hub and authority scores of each article."""
    graph = read_article_graph(spark, input_root)
    return to_article_columns(
        ranking.hubs_and_authorities(graph.edges(), graph.vertices, iterations)
    )
