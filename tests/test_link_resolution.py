"""Test each link resolution rule on a few pages with hand-computed expected results."""

import logging

import pytest
from pyspark.sql.functions import spark_partition_id

from linkweave.operators import redirects
from linkweave.plans import articles, components, links
from linkweave.plans.common import build_mutual_pairs
from linkweave.sources.inputs import Dump
from tests import brute_force
from tests.support import (
    create_materialized_df,
    collect_sorted_rows,
    write_inputs,
    written_plans,
)

PAGES = {
    1: ("A", 0),
    2: ("B", 0),
    3: ("C", 0),
    4: ("D", 0),
    5: ("To_C", 0),
    6: ("To_To_C", 0),
    7: ("A", 1),
    8: ("E", 0),
    9: ("F", 0),
    10: ("Shortcut", 4),
    11: ("Broken", 0),
    12: ("G", 0),
    13: ("To_Talk", 0),
    14: ("Loop1", 0),
    15: ("Loop2", 0),
    16: ("Lonely", 0),
    17: ("H", 0),
}
REDIRECTS = {
    5: (0, "C"),
    6: (0, "To_C"),
    10: (0, "E"),
    11: (0, "Nowhere"),
    13: (1, "A"),
    14: (0, "Loop2"),
    15: (0, "Loop1"),
}
# The link target id for page n is n + 100.
LINKS = {
    "a plain pair with a repeated link": [(1, 102), (1, 102), (2, 101)],
    "a target reached through a redirect": [(2, 105), (3, 102)],
    "a chain of two redirects": [(4, 106), (3, 104)],
    "the same title in another namespace": [(1, 107), (7, 101)],
    "a source outside the main namespace that redirects into it": [(10, 109), (9, 108)],
    "a redirect to a missing page": [(11, 112), (12, 111)],
    "a redirect out of the main namespace": [(13, 112), (12, 113)],
    "a cycle of two redirects": [(17, 114), (14, 117)],
    "self-links, direct and made by a redirect": [(16, 116), (5, 103)],
    "a title that differs in case": [(4, 198), (1, 104)],
    "a missing page, an unknown target and null ends": [
        (1, 199),
        (1, 999),
        (None, 101),
        (2, None),
    ],
}
TABLES = {
    "wiki_page": [(id_, *name, "markup", "false") for id_, name in PAGES.items()],
    "wiki_linktarget": [
        *((id_ + 100, *name) for id_, name in PAGES.items()),
        (198, "a", 0),
        (199, "Red", 0),
    ],
    "wiki_redirect": [
        (id_, *destination, None) for id_, destination in REDIRECTS.items()
    ],
    "wiki_pagelinks": [
        (source, 0, target) for case in LINKS.values() for source, target in case
    ],
}
EXPECTED_PAIRS = [(1, 2), (2, 3), (8, 9), (11, 12), (12, 13), (15, 17)]


@pytest.fixture(scope="module")
def wiki(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("wiki"), **TABLES)


def test_mutual_links_resolve_one_redirect_hop_at_both_endpoints(spark, wiki):
    assert collect_sorted_rows(links.mutual_links(spark, wiki)) == EXPECTED_PAIRS


def test_chained_links_resolve_full_redirect_chains_and_skip_cycles(spark, wiki):
    expected = {*EXPECTED_PAIRS, (3, 4), (14, 17)} - {(15, 17)}
    assert collect_sorted_rows(links.mutual_links_chained(spark, wiki)) == sorted(
        expected
    )


def test_directed_links_cover_all_namespaces_and_log_stage_counts(
    spark, wiki, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "linkweave")
    links.mutual_links_directed(spark, wiki, tmp_path / "out")
    bidirectional_edges = [
        edge for pair in [*EXPECTED_PAIRS, (1, 7)] for edge in (pair, pair[::-1])
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == sorted(
        [*bidirectional_edges, (3, 3), (16, 16)]
    )
    counts = {"targets": 17, "links": 21, "hops": 5, "edges": 21, "pairs": 16}
    assert set(caplog.messages) == {f"{stage}: {n} rows" for stage, n in counts.items()}


def test_cycles_without_mutual_links_form_no_component(spark, tmp_path):
    edges = [*brute_force.cycle_edges([1, 2, 3]), *brute_force.cycle_edges([6, 7, 8])]
    edges += [*brute_force.cycle_edges([4, 5]), *brute_force.cycle_edges([9, 10])]
    root = write_inputs(
        tmp_path,
        wiki_page=[(n, f"Page_{n}", 0, "markup", "false") for n in range(1, 11)],
        wiki_linktarget=[(n, f"Page_{n}", 0) for n in range(1, 11)],
        wiki_redirect=[(n, 0, f"Gone_{n}", None) for n in range(1, 11, 2)],
        wiki_pagelinks=[(source, 0, target) for source, target in edges],
    )
    assert collect_sorted_rows(components.connected_components(spark, root)) == [
        (4, 4),
        (5, 4),
        (9, 9),
        (10, 9),
    ]


@pytest.mark.parametrize("table", TABLES)
def test_empty_table_is_logged_without_raising(spark, tmp_path, caplog, table):
    root = write_inputs(tmp_path, **{**TABLES, table: []})
    pairs_without_redirects = [(1, 2), (11, 12), (12, 13), (14, 17)]
    expected = pairs_without_redirects if table == "wiki_redirect" else []
    assert collect_sorted_rows(links.mutual_links(spark, root)) == expected
    assert caplog.messages == [f"input {table.removeprefix('wiki_')} is empty"]


def test_redirect_to_null_page_id_keeps_links_but_is_not_an_article(spark, tmp_path):
    null_id_page = (None, "Nowhere", 0, "markup", "false")
    root = write_inputs(
        tmp_path, **{**TABLES, "wiki_page": [*TABLES["wiki_page"], null_id_page]}
    )
    assert collect_sorted_rows(links.mutual_links(spark, root)) == EXPECTED_PAIRS
    article_ids = [
        row[0] for row in collect_sorted_rows(articles.article_degrees(spark, root))
    ]
    assert article_ids == [1, 2, 3, 4, 8, 9, 12, 13, 16, 17]


def write_duplicated_inputs(root, n_copies):
    return write_inputs(
        root, **{name: rows * n_copies for name, rows in TABLES.items()}
    )


@pytest.mark.parametrize("job", [links.mutual_links_directed])
def test_stage_row_counts_do_not_rescan_links(spark, wiki, job):
    with written_plans() as plans:
        job(spark, wiki).write.save(format="noop", mode="overwrite")
    assert "".join(plans).count("ReadSchema: struct<pl_from") == 1


def test_join_on_hot_title_is_spread_across_partitions(spark, tmp_path, as_if_large):
    pages = [(1, "Hot", 0, "markup", "false")] * 40
    targets = [(2, "Hot", 0)] * 50
    root = write_inputs(tmp_path, wiki_page=pages, wiki_linktarget=targets)
    result_df = links.link_targets(spark, root)
    assert collect_sorted_rows(result_df) == [(2, 1)] * 2000
    assert (
        max(
            n_rows
            for _, n_rows in collect_sorted_rows(
                result_df.groupBy(spark_partition_id()).count()
            )
        )
        < 500
    )


def test_plan_scans_links_once_without_python_udfs(spark, wiki, capsys):
    build_mutual_pairs(Dump.read(spark, wiki)).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("ReadSchema: struct<pl_from") == 1
    assert "ReadSchema: struct<pl_from:bigint,pl_target_id:bigint>" in plan
    assert all(
        f"EqualTo({table}_namespace,0)" in plan for table in ("page", "lt", "rd")
    )
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "Python")
    )


def test_resolves_long_redirect_chains_and_detects_cycles(spark, as_if_large):
    chain = brute_force.path(range(300, -1, -1))
    cycle = brute_force.cycle_edges(range(1000, 1037))
    tail = brute_force.path([*range(500, 600), 1005])
    hops = [*chain, *cycle, *tail, (2000, 2000), (1999, 2000)]
    hops = create_materialized_df(spark, hops, "rd_source long, rd_target long")
    assert collect_sorted_rows(redirects.chain_ends(hops)) == [
        (n, 0, n) for n in range(1, 301)
    ]
    assert collect_sorted_rows(redirects.find_redirect_cycles(hops)) == [
        *((n, 1000, 37, False) for n in range(500, 600)),
        *((n, 1000, 37, True) for n in range(1000, 1037)),
        (1999, 2000, 1, False),
        (2000, 2000, 1, True),
    ]
