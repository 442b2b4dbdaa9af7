"""Tests for input readers, workspaces, scratch storage and keyed tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from linkweave.operators import messaging
from linkweave.plans import articles, components
from linkweave.sources import scratch
from linkweave.sources.folders import Location
from linkweave.sources.inputs import (
    Dump,
    MissingColumnError,
    MissingDatasetError,
    read_input,
)
from linkweave.sources.keyed_table import DELETED, KeyedTable
from linkweave.sources.schemas import PAGELINKS
from linkweave.sources.workspace import Workspace
from tests.support import (
    create_edge_df,
    settings,
    collect_sorted_rows,
    create_vertex_df,
)

ROW_SCHEMA = "key long, value string"
PATCH_SCHEMA = f"{ROW_SCHEMA}, {DELETED} boolean"


def test_read_input_accepts_plain_directory_with_int_ids_and_extra_columns(
    spark, tmp_path
):
    schema = "pl_target_id int, note string, pl_from int, pl_from_namespace int"
    spark.createDataFrame([(2, "x", 1, 0)], schema).write.parquet(
        f"{tmp_path}/pagelinks"
    )
    pagelinks_df = read_input(spark, tmp_path, "wiki_pagelinks")
    assert (pagelinks_df.schema, collect_sorted_rows(pagelinks_df)) == (
        PAGELINKS,
        [(1, 0, 2)],
    )


def test_read_input_reports_missing_columns_and_datasets(spark, tmp_path):
    spark.range(1).toDF("page_a").write.parquet(f"{tmp_path}/related_pairs")
    with pytest.raises(MissingColumnError, match="related_pairs lacks page_b"):
        read_input(spark, tmp_path, "related_pairs")
    with pytest.raises(MissingDatasetError, match="wiki_redirect"):
        read_input(spark, tmp_path, "wiki_redirect")


def test_views_are_cached_only_on_request(spark, small_wiki):
    dump = Dump.read(spark, small_wiki)
    dump.as_views()
    assert not spark.catalog.isCached("page")
    dump.as_views(cache=True)
    assert all(map(spark.catalog.isCached, Dump._fields))
    spark.catalog.clearCache()


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_save_modes(spark, tmp_path, file_format):
    workspace = Workspace(spark, tmp_path, file_format)
    workspace.store("ids", spark.range(5))
    assert workspace.store("ids", spark.range(2)).count() == 2
    assert workspace.store("ids", spark.range(1), "append").count() == 3
    assert workspace.store("ids", spark.range(9), "ignore").count() == 3
    with pytest.raises(AnalysisException):
        workspace.store("ids", spark.range(9), "errorifexists")


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark, tmp_path):
    (tmp_path / "not ours").write_text("keep")
    checkpoint_conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with settings(spark, checkpoint_conf), scratch.scratch_scope(spark):
        with scratch.ScratchSpace(spark) as scratch_space:
            temp_file = Path(
                urlparse(scratch_space.save(spark.range(3)).inputFiles()[0]).path
            )
            materialized_df = scratch.materialize(spark.range(3))
        assert temp_file.is_relative_to(tmp_path) and not temp_file.exists()
        assert materialized_df.count() == 3
    assert [entry.name for entry in tmp_path.iterdir()] == ["not ours"]


def test_iterative_job_retains_at_most_two_checkpoints_and_cleans_up(
    spark, small_wiki, monkeypatch
):
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    original_checkpoint = scratch.ScratchSpace.checkpoint
    checkpoint_counts = []

    def checkpoint_and_count(*args, **metrics):
        result = original_checkpoint(*args, **metrics)
        checkpoint_counts.append(len(list(checkpoint_dir.iterdir())))
        return result

    monkeypatch.setattr(scratch.ScratchSpace, "checkpoint", checkpoint_and_count)
    with scratch.scratch_scope(spark):
        assert not articles.pagerank(spark, small_wiki).isEmpty()
    assert len(checkpoint_counts) > 2 == max(checkpoint_counts) and not list(
        checkpoint_dir.iterdir()
    )


def test_job_does_not_modify_session_config(spark, small_wiki):
    session = spark.newSession()
    original_conf = session.conf.getAll
    components.link_graph_job(session, small_wiki).collect()
    assert session.conf.getAll == original_conf


def test_partition_count_scales_with_message_size(spark):
    edges_df = create_edge_df(spark, [(1, 2), (2, 3)])
    for message_bytes, expected_partitions in [
        (8, 1),
        (4 * messaging.MAX_MESSAGE_BYTES_PER_TASK, 20),
    ]:
        with messaging.MessagePassingGraph(
            edges_df, create_vertex_df(spark, [1, 2, 3]), message_bytes
        ) as graph:
            assert min(graph.vertices.rdd.getNumPartitions(), 20) == expected_partitions


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_temp_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "table"
        )


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = KeyedTable(Location(spark, str(tmp_path)), ["key"], max_patches=2)
        table.replace(
            spark.createDataFrame(
                [(1, "a"), (1, "b"), (2, "c"), (None, "d")], ROW_SCHEMA
            )
        )
        return table

    def test_patches_are_applied_in_order_and_compacted(self, spark, table, tmp_path):
        steps = [
            (
                [(2, None, True), (3, "e", False)],
                [(None, "d"), (1, "a"), (1, "b"), (3, "e")],
            ),
            (
                [(1, "f", False), (3, None, True), (9, None, True)],
                [(None, "d"), (1, "f")],
            ),
            ([(None, "g", False), (2, "h", False)], [(None, "g"), (1, "f"), (2, "h")]),
            ([(None, None, True)], [(1, "f"), (2, "h")]),
        ]
        for changes, expected in steps:
            table.patch(spark.createDataFrame(changes, PATCH_SCHEMA))
            assert collect_sorted_rows(table.read()) == expected
        version_types = [
            entry.name.partition("-")[2] for entry in sorted(tmp_path.iterdir())
        ]
        assert version_types == ["whole", "patch", "patch", "patch", "whole", "patch"]

    def test_failed_write_preserves_previous_version(self, spark, table):
        original_rows = collect_sorted_rows(table.read())
        failing_col = when(col("id") < 90, "new").otherwise(
            raise_error(lit("stopped halfway"))
        )
        with pytest.raises((PySparkException, Py4JJavaError)):
            table.patch(
                spark.range(100).select(
                    col("id").alias("key"), failing_col.alias("value")
                )
            )
        assert (table.version, collect_sorted_rows(table.read())) == (0, original_rows)
        table.patch(spark.createDataFrame([(1, "z")], ROW_SCHEMA))
        assert collect_sorted_rows(table.read()) == [(None, "d"), (1, "z"), (2, "c")]

    def test_committed_version_cannot_be_overwritten(self, table):
        with pytest.raises(ValueError, match="already at version 0"):
            table.replace(table.read(), version=0)
