"""Jobs that backfill the streaming queries from stored tables.

Each job replays its input in batches. For each batch, the query resumes from its checkpoint,
processes the available data and stops, as it would under a scheduler. Rerunning a job with the
same workspace resumes interrupted work and ingests the rows that have arrived since the last run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from linkweave.operators.links import LinkResolver
from linkweave.plans.common import job
from linkweave.sources import json_export
from linkweave.sources.inputs import Dump, IncrementalInput, growing_input
from linkweave.sources.keyed_table import KeyedTable
from linkweave.sources.schemas import PAGELINKS, PAIRS
from linkweave.sources.workspace import Workspace
from linkweave.streaming import edits, graph, ingest
from linkweave.streaming.history import ChangeHistory
from linkweave.streaming.replay import Replay, run_available_now, read_file_stream
from linkweave.streaming.sinks import BatchLog


class _Backfill:
    """Manages the replayed input, checkpoints and outputs in one streaming job's directory."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        source: IncrementalInput,
        workspace: str | None,
    ):
        self.root = Workspace(spark, workspace).root / name
        self._replay = Replay(source, self.root / "input")
        self.stream = self._replay.stream

    def table(self, keys: list[str]) -> KeyedTable:
        return KeyedTable(self.root / "table", keys)

    def log(self, name: str) -> BatchLog:
        return BatchLog(self.root / name)

    def follow(self, batch_log: BatchLog, schema: str) -> DataFrame:
        return read_file_stream(batch_log.root, schema, self._replay.n_partitions)

    def run(self, *queries: DataStreamWriter) -> None:
        for _ in self._replay.deliveries():
            for query_index, query in enumerate(queries):
                run_available_now(query, self.root / "progress" / str(query_index))


@job
def stream_json_ingest(
    spark: SparkSession, input_root: str, workspace: str | None = None
) -> DataFrame:
    """Ingest JSON link records incrementally and exactly once, quarantining invalid records."""
    source = json_export.open_incremental_lines(spark, input_root, "pagelinks")
    backfill = _Backfill(spark, "json_ingest", source, workspace)
    lines = backfill.stream.where(col("dataset") == "pagelinks")
    table = backfill.log("pagelinks")
    backfill.run(
        ingest.ingest_lines(lines, PAGELINKS, table, backfill.log("quarantine"))
    )
    return table.read()


@job
def stream_link_state(
    spark: SparkSession, input_root: str, workspace: str | None = None
) -> DataFrame:
    """Maintain the current state of each edited link, handling late and duplicate events."""
    changes = growing_input(spark, input_root, "link_changes")
    backfill = _Backfill(spark, "link_state", changes, workspace)
    table = backfill.table(edits.LINK_STATE_KEYS)
    backfill.run(edits.track_link_state(backfill.stream, table))
    return table.read()


@job
def stream_link_activity(
    spark: SparkSession, input_root: str, workspace: str | None = None
) -> DataFrame:
    """Count link additions, removals and late events per hour and namespace, updating past hours."""
    changes = growing_input(spark, input_root, "link_changes")
    backfill = _Backfill(spark, "link_activity", changes, workspace)
    table = backfill.table(edits.ACTIVITY_KEYS)
    backfill.run(edits.count_activity(backfill.stream, table))
    return table.read()


@job
def stream_trending_targets(
    spark: SparkSession, input_root: str, workspace: str | None = None
) -> DataFrame:
    """Track the ten targets that gain links from the most pages, in sliding six-hour windows."""
    changes = growing_input(spark, input_root, "link_changes")
    backfill = _Backfill(spark, "trending", changes, workspace)
    table = backfill.table(edits.TRENDING_KEYS)
    backfill.run(edits.rank_trending_targets(backfill.stream, table))
    return table.read()


@job
def stream_link_reverts(
    spark: SparkSession, input_root: str, workspace: str | None = None
) -> DataFrame:
    """Detect links removed within an hour of being added, a sign of spam or an edit war."""
    changes = growing_input(spark, input_root, "link_changes")
    backfill = _Backfill(spark, "link_reverts", changes, workspace)
    table = backfill.table(edits.REVERT_KEYS)
    history = ChangeHistory(backfill.root / "history")
    backfill.run(edits.detect_reverts(backfill.stream, table, history))
    return table.read()


@job
def stream_mutual_links(
    spark: SparkSession, input_root: str, workspace: str | None = None
) -> DataFrame:
    """Emit each mutual pair once, as soon as links in both directions have arrived.

    Each link is resolved once, against the pages, targets and redirects as of its arrival.
    """
    dump = Dump.read(spark, input_root)
    links = growing_input(spark, input_root, "wiki_pagelinks")
    backfill = _Backfill(spark, "mutual_link_stream", links, workspace)
    edge_log = backfill.log("edges")
    pair_log = backfill.log("pairs")
    backfill.run(
        graph.resolve_links(backfill.stream, LinkResolver.of(dump).stored(), edge_log),
        graph.emit_mutual_pairs(
            backfill.follow(edge_log, "src long, dst long"), pair_log
        ),
    )
    return pair_log.read(PAIRS)


@job
def stream_components(
    spark: SparkSession, input_root: str, workspace: str | None = None
) -> DataFrame:
    """Update the connected components of a caller-supplied edge list as new edges arrive."""
    pairs = growing_input(spark, input_root, "related_pairs")
    backfill = _Backfill(spark, "component_stream", pairs, workspace)
    table = backfill.table(["pageid"])
    backfill.run(graph.track_components(backfill.stream, table))
    return table.read()
