"""Test that building the article graph resolves redirects only once."""

from linkweave.plans.common import read_article_graph
from tests.messy_wiki import generate_messy_tables
from tests.support import (
    query_article_graph,
    collect_sorted_rows,
    write_inputs,
    written_plans,
)


def test_articles_and_links_reuse_resolved_redirects(spark, tmp_path):
    input_root = write_inputs(tmp_path, **generate_messy_tables(seed=1))
    with written_plans() as plans:
        graph = read_article_graph(spark, input_root)
    assert (
        collect_sorted_rows(graph.edges()),
        [v for (v,) in collect_sorted_rows(graph.vertices)],
    ) == query_article_graph(input_root)
    assert sum("rd_title" in plan for plan in plans) == 1
