"""Tests for streaming jobs, including crash recovery without data loss or duplicates."""

import shutil
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linkweave.cli import get_all_jobs
from linkweave.session import run_concurrently
from linkweave.sources.folders import Location
from linkweave.sources.keyed_table import KeyedTable
from linkweave.sources.schemas import LINK_CHANGES, PAIRS
from linkweave.streaming import edits, graph
from linkweave.streaming.history import ChangeHistory
from linkweave.streaming.replay import run_available_now, read_file_stream
from linkweave.streaming.sinks import BatchLog
from tests.messy_wiki import generate_messy_tables
from tests.support import (
    assert_matches_sql,
    get_job_queries,
    run_sql,
    collect_sorted_rows,
    write_inputs,
)

STREAMING_JOBS = {
    name: job for name, job in get_all_jobs().items() if name.startswith("stream_")
}
STREAMING_INPUTS = [
    f"{name}.parquet"
    for name in ("dump_lines", "link_changes", "related_pairs", "wiki_pagelinks")
]
NOON = datetime(2024, 3, 5, 12, tzinfo=UTC)


@pytest.fixture(scope="module")
def wiki(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("wiki"), **generate_messy_tables(seed=4)
    )


class ManualStream:
    """A file stream that lets tests write and process one micro-batch at a time."""

    def __init__(self, spark, root_dir, schema):
        self.root = Location(spark, str(root_dir))
        self._schema = schema
        self.stream = read_file_stream(self.root / "input", schema, n_partitions=2)

    def deliver(self, query, *rows):
        batch_df = self.root.spark.createDataFrame(rows, self._schema).coalesce(1)
        batch_df.write.parquet((self.root / "input").uri, mode="append")
        run_available_now(query, self.root / "progress")


def edit(change_id, change_type, offset_minutes):
    changed_at = NOON + timedelta(minutes=offset_minutes)
    return change_id, changed_at, changed_at, change_type, 1, 0, 2


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_recovers_from_crash_between_sink_write_and_checkpoint_commit(
    spark, wiki, tmp_path, monkeypatch, name
):
    original_write_parquet = Location.write_parquet

    def write_then_crash(location, *args):
        original_write_parquet(location, *args)
        if location.uri.endswith(("01-patch", "pairs/batch=1", "pagelinks/batch=1")):
            raise OSError("a crash made up for the test")

    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patcher.setattr(Location, "write_parquet", write_then_crash)
        STREAMING_JOBS[name](spark, wiki, tmp_path)
    for _ in range(2):
        assert_matches_sql(
            STREAMING_JOBS[name](spark, wiki, tmp_path), wiki, get_job_queries()[name]
        )


def test_rerun_ingests_new_files(spark, wiki, tmp_path):
    input_dir = shutil.copytree(
        wiki, tmp_path / "wiki", ignore=lambda *_: STREAMING_INPUTS
    )
    for part_index, row_slice in enumerate([slice(0, 40), slice(40, None)]):
        for dataset in STREAMING_INPUTS:
            (input_dir / dataset).mkdir(exist_ok=True)
            new_rows = pq.read_table(f"{wiki}/{dataset}")[row_slice]
            pq.write_table(new_rows, input_dir / dataset / f"{part_index}.parquet")
        results = run_concurrently(
            spark, lambda job: job(spark, input_dir, tmp_path), STREAMING_JOBS.values()
        )
    for name, result_df in zip(STREAMING_JOBS, results):
        assert_matches_sql(result_df, wiki, get_job_queries()[name])


def test_rerun_ingests_lines_appended_to_plain_file(spark, tmp_path):
    for n_lines in (3, 5):
        (tmp_path / "pagelinks.jsonl").write_text('{"pl_from": 7}\n' * n_lines)
        loaded_rows = collect_sorted_rows(
            STREAMING_JOBS["stream_json_ingest"](spark, tmp_path, tmp_path / "out")
        )
        assert [(row[0] % 2**32, row[1]) for row in loaded_rows] == [
            (n + 1, 7) for n in range(n_lines)
        ]


def test_every_line_is_loaded_quarantined_or_blank(spark, wiki, tmp_path):
    loaded_df = STREAMING_JOBS["stream_json_ingest"](spark, wiki, tmp_path)
    quarantined_df = spark.read.parquet(f"{tmp_path}/json_ingest/quarantine")
    non_blank_sql = "SELECT line_id FROM dump_lines WHERE dataset = 'pagelinks' AND raw_line ~ '.*\\S.*'"
    line_ids_df = loaded_df.select("line_id").union(quarantined_df.select("line_id"))
    assert collect_sorted_rows(line_ids_df) == collect_sorted_rows(
        run_sql(wiki, non_blank_sql)
    )


def test_mutual_pair_is_emitted_once_when_reverse_edge_arrives(spark, tmp_path):
    source = ManualStream(spark, tmp_path, "src long, dst long")
    pairs_sink = BatchLog(source.root / "pairs")
    query = graph.emit_mutual_pairs(source.stream, pairs_sink)
    source.deliver(query, (1, 2), (1, 2), (3, 4), (4, 3), (5, 5))
    assert collect_sorted_rows(pairs_sink.read()) == [(3, 4)]
    source.deliver(query, (2, 1), (4, 3), (5, 5))
    assert collect_sorted_rows(pairs_sink.read()) == [(1, 2), (3, 4)]


def test_mutual_pairs_use_one_stateful_operator_and_ignore_uncommitted_output(
    spark, tmp_path
):
    source = ManualStream(spark, tmp_path, "src long, dst long")
    pairs_sink = BatchLog(source.root / "pairs")
    query = graph.emit_mutual_pairs(source.stream, pairs_sink)
    source.deliver(query, (1, 2), (3, 4), (4, 3))
    uncommitted_dir = tmp_path / "pairs" / "batch=1"
    uncommitted_dir.mkdir()
    pq.write_table(
        spark.createDataFrame([(1, 2)], PAIRS).toArrow(),
        uncommitted_dir / "part.parquet",
    )
    source.deliver(query, (2, 1), (3, 4), (4, 3))
    assert collect_sorted_rows(pairs_sink.read()) == [(1, 2), (3, 4)]
    assert [
        state_dir.name for state_dir in (tmp_path / "progress" / "state").iterdir()
    ] == ["0"]


def test_components_are_correct_after_each_batch(spark, tmp_path):
    source = ManualStream(spark, tmp_path, PAIRS)
    table = KeyedTable(source.root / "table", ["pageid"], max_patches=1)
    query = graph.track_components(source.stream, table)
    source.deliver(query, (5, 6), (8, 7), (9, None))
    assert collect_sorted_rows(table.read()) == [(5, 5), (6, 5), (7, 7), (8, 7)]
    source.deliver(query, (6, 8), (9, 9))
    assert collect_sorted_rows(table.read()) == [(5, 5), (6, 5), (7, 5), (8, 5), (9, 9)]
    source.deliver(query, (7, -1))
    assert collect_sorted_rows(table.read()) == [
        (-1, -1),
        (5, -1),
        (6, -1),
        (7, -1),
        (8, -1),
        (9, 9),
    ]


def test_older_change_does_not_overwrite_newer_state(spark, tmp_path):
    source = ManualStream(spark, tmp_path, LINK_CHANGES)
    table = KeyedTable(source.root / "table", edits.LINK_STATE_KEYS, max_patches=0)
    query = edits.track_link_state(source.stream, table)
    source.deliver(query, edit(1, "add", 0), edit(2, "remove", 0))
    source.deliver(query, edit(3, "add", -100_000), edit(1, "add", 0))
    source.deliver(query, edit(4, "add", -1))
    assert collect_sorted_rows(table.read().select("is_present", "n_changes")) == [
        (False, 4)
    ]


def test_late_arriving_changes_update_detected_reverts(spark, tmp_path):
    source = ManualStream(spark, tmp_path, LINK_CHANGES)
    table = KeyedTable(source.root / "table", edits.REVERT_KEYS)
    query = edits.detect_reverts(
        source.stream, table, ChangeHistory(source.root / "history")
    )
    source.deliver(query, edit(1, "add", 30), edit(2, "remove", 90), edit(3, "add", 29))
    assert collect_sorted_rows(table.read()) == [(1, 2, 1, 2, 3600)]
    source.deliver(query, edit(4, "remove", 70), edit(5, "add", 5000))
    source.deliver(query, edit(6, "add", 80), edit(2, "remove", 90))
    assert collect_sorted_rows(table.read()) == [
        (1, 4, 1, 2, 2400),
        (3, 4, 1, 2, 2460),
        (6, 2, 1, 2, 600),
    ]
