"""Tests that incremental updates match a full recomputation, even after partial or repeated runs."""

from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql.functions import col

from linkweave.operators import changes
from linkweave.operators.links import LinkResolver
from linkweave.plans import updates, updates_sql
from linkweave.sources.folders import Location
from linkweave.sources.inputs import read_input
from linkweave.sources.keyed_table import DELETED, KeyedTable
from linkweave.sources.releases import ReleaseStore
from linkweave.sources.workspace import Workspace
from tests import brute_force
from tests.brute_force import path
from tests.messy_wiki import generate_messy_tables
from tests.support import (
    assert_matches_sql,
    create_edge_df,
    query_mutual_pairs,
    run_sql,
    stages_run,
    create_materialized_df,
    collect_sorted_rows,
    write_inputs,
)


@pytest.fixture(scope="module")
def wiki(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("wiki"), **generate_messy_tables(seed=3)
    )


@contextmanager
def crashing_at(suffix):
    """Inject and expect an ``OSError`` on the first write to a path ending in ``suffix``."""
    original_write_parquet = Location.write_parquet

    def crash_or_write(location, *args):
        if location.uri.endswith(suffix):
            raise OSError("a crash made up for the test")
        original_write_parquet(location, *args)

    with mock.patch.object(Location, "write_parquet", crash_or_write), pytest.raises(
        OSError
    ):
        yield


def test_full_change_log_supersedes_partial_log(spark, wiki, tmp_path):
    changed_pairs = {
        row[:2]
        for row in collect_sorted_rows(
            run_sql(wiki, updates_sql.MUTUAL_LINKS_INCREMENTAL)
        )
    }
    expected_pairs = sorted(
        changed_pairs.symmetric_difference(query_mutual_pairs(wiki))
    )
    graph = updates.StoredLinkGraph(spark, wiki, Workspace(spark, tmp_path))
    changes_df = read_input(spark, wiki, "link_changes")
    assert not graph.apply(
        changes_df.where(col("change_id") < 100), with_components=False
    ).isEmpty()
    assert {
        row[:2] for row in collect_sorted_rows(graph.apply(changes_df))
    } == changed_pairs
    assert collect_sorted_rows(graph.pairs.read()) == expected_pairs
    assert collect_sorted_rows(graph.components.read()) == sorted(
        brute_force.components(expected_pairs).items()
    )


@pytest.mark.parametrize(
    ("name", "folder", "keys"),
    [
        ("pagelinks_merge", "pagelinks_table", changes.LINK_KEY),
        ("page_upsert", "page_table", ["page_id"]),
        ("mutual_links_incremental", "mutual_links_table", ["page_a", "page_b"]),
        ("components_incremental", "components_table", ["pageid"]),
        ("component_merges_and_splits", "mutual_links_table", ["page_a", "page_b"]),
    ],
)
def test_rerun_does_not_roll_back_or_rewrite_base_snapshot(
    spark, wiki, tmp_path, name, folder, keys
):
    job = getattr(updates, name)
    table = KeyedTable(Location(spark, f"{tmp_path}/{folder}"), keys)
    job(spark, wiki, tmp_path)
    merged_rows = collect_sorted_rows(table.read())
    base_files = sorted(tmp_path.glob("*/base-*/part-*"))
    with crashing_at("patch"):
        job(spark, wiki, tmp_path)
    assert collect_sorted_rows(table.read()) == merged_rows
    assert_matches_sql(
        job(spark, wiki, tmp_path), wiki, getattr(updates_sql, name.upper())
    )
    assert collect_sorted_rows(table.read()) == merged_rows
    assert base_files and sorted(tmp_path.glob("*/base-*/part-*")) == base_files


def test_new_dump_and_its_change_log_are_committed_atomically(spark, wiki, tmp_path):
    new_wiki = write_inputs(tmp_path / "other", **generate_messy_tables(seed=9))
    merged_rows = collect_sorted_rows(updates.page_upsert(spark, wiki, tmp_path))
    with crashing_at("patch"):
        updates.page_upsert(spark, new_wiki, tmp_path)
    table = KeyedTable(Location(spark, f"{tmp_path}/page_table"), ["page_id"])
    assert collect_sorted_rows(table.read()) == merged_rows
    assert_matches_sql(
        updates.page_upsert(spark, new_wiki, tmp_path),
        new_wiki,
        updates_sql.PAGE_UPSERT,
    )


def test_refreshed_pairs_and_components_are_published_atomically(spark, wiki, tmp_path):
    pairs = [
        row[:2]
        for row in collect_sorted_rows(
            updates.link_graph_refresh_job(spark, wiki, tmp_path)
        )
    ]
    releases = ReleaseStore(Location(spark, f"{tmp_path}/link_graph"))
    with crashing_at("components"):
        releases.publish(mutual_links=spark.range(1), components=spark.range(1))
    assert collect_sorted_rows(releases.read("mutual_links")) == pairs
    assert collect_sorted_rows(releases.read("components")) == sorted(
        brute_force.components(pairs).items()
    )


def test_timeline_overwrites_all_partitions_and_ends_with_current_components(
    spark, wiki, tmp_path
):
    spark.range(1).write.parquet(f"{tmp_path}/daily_components/day=1999-12-31")
    days = [
        row[0]
        for row in collect_sorted_rows(
            updates.component_timeline(spark, wiki, tmp_path)
        )
    ]
    daily_df = spark.read.parquet(f"{tmp_path}/daily_components")
    assert collect_sorted_rows(daily_df.select("day").distinct()) == list(zip(days))
    transitions = collect_sorted_rows(run_sql(wiki, updates_sql.COMPONENTS_INCREMENTAL))
    current_components = [
        (page_id, new_id) for page_id, _, new_id in transitions if new_id is not None
    ]
    assert (
        collect_sorted_rows(daily_df.where(col("day") == days[-1]).drop("day"))
        == current_components
    )


def test_component_patch_contains_only_changed_rows(spark):
    pairs = [*path([1, 2, 3, 4]), (10, 11), (20, 21), (30, 31), (40, 41)]
    pair_updates = [
        (2, 3, "lost"),
        (30, 31, "lost"),
        (4, 10, "gained"),
        (0, 21, "gained"),
    ]
    patch_df = changes.build_component_patch(
        create_materialized_df(
            spark,
            brute_force.components(pairs).items(),
            "vertex long, component_id long",
        ),
        create_edge_df(spark, pairs),
        create_materialized_df(
            spark, pair_updates, "src long, dst long, effect string"
        ),
    )
    new_labels = {0: 0, 20: 0, 21: 0, 3: 3, 4: 3, 10: 3, 11: 3, 30: None, 31: None}
    assert collect_sorted_rows(patch_df) == sorted(
        (vertex, label, label is None) for vertex, label in new_labels.items()
    )


def test_links_of_unaffected_pairs_are_not_shuffled(spark):
    page_ids = range(100)
    link_schema = "pl_from long, pl_target_id long"
    links = [
        (source, target)
        for source in page_ids
        for target in page_ids
        if source != target
    ]
    resolver = LinkResolver(
        create_materialized_df(
            spark, zip(page_ids, page_ids), "lt_id long, page_id long"
        ),
        create_materialized_df(spark, [], "rd_source long, rd_target long"),
    )
    tombstones = [(page_id, page_id + 1, True) for page_id in page_ids[::2]]
    pairs_df = create_edge_df(spark, brute_force.clique_edges(page_ids))
    pagelinks_df = create_materialized_df(spark, links, link_schema)
    patch_df = create_materialized_df(
        spark, tombstones, f"{link_schema}, {DELETED} boolean"
    )
    with stages_run(spark) as stages:
        pair_updates = collect_sorted_rows(
            changes.compute_pair_updates(pairs_df, resolver, pagelinks_df, patch_df)
        )
    assert pair_updates == [(page_id, page_id + 1, "lost") for page_id in page_ids[::2]]
    assert max(stage.shuffleWriteRecords() for stage in stages) < len(links) / 10


def test_initial_update_resolves_titles_once(spark, wiki):
    with mock.patch.object(LinkResolver, "of", wraps=LinkResolver.of) as resolver_spy:
        result_df = updates.mutual_links_incremental(spark, wiki)
    assert_matches_sql(result_df, wiki, updates_sql.MUTUAL_LINKS_INCREMENTAL)
    assert resolver_spy.call_count == 1
