"""Shared job utilities: the job registry, graph readers and output column mappings."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkweave.operators import graphs, links
from linkweave.operators.articles import ArticleGraph
from linkweave.sources.inputs import Dump, read_input
from linkweave.sources.scratch import materialize

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a command-line job."""
    JOBS[function.__name__] = function
    return function


def build_mutual_pairs(dump: Dump) -> DataFrame:
    """Return pairs of main-namespace pages that link to each other after redirect resolution."""
    return graphs.find_mutual_pairs(links.resolved_edges(dump))


def read_mutual_graph(spark: SparkSession, input_root: str) -> DataFrame:
    """Read the dump under ``input_root`` and materialize its mutual pairs."""
    return materialize(build_mutual_pairs(Dump.read(spark, input_root)))


def read_article_graph(spark: SparkSession, input_root: str) -> ArticleGraph:
    return ArticleGraph.of(Dump.read(spark, input_root))


def read_edge_list(spark: SparkSession, input_root: str) -> DataFrame:
    """Read the user-supplied ``related_pairs`` edge list without filtering or deduplication."""
    return to_graph_columns(read_input(spark, input_root, "related_pairs"))


def to_page_columns(df: DataFrame) -> DataFrame:
    """Rename internal graph columns to the output names used for undirected graphs."""
    return df.withColumnsRenamed({"vertex": "pageid", "src": "page_a", "dst": "page_b"})


def to_graph_columns(df: DataFrame) -> DataFrame:
    """Rename page columns to the internal graph names; the inverse of ``to_page_columns``."""
    return df.withColumnsRenamed({"pageid": "vertex", "page_a": "src", "page_b": "dst"})


def to_article_columns(df: DataFrame) -> DataFrame:
    """Rename internal graph columns to the output names used for directed graphs."""
    return df.withColumnsRenamed(
        {"vertex": "page_id", "src": "source_id", "dst": "target_id"}
    )
