"""Jobs that incrementally update stored tables from the change logs recorded after a dump."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, lit

from linkweave.operators import changes, component_reports, graphs, history, quality
from linkweave.operators.components import connected_components
from linkweave.operators.links import NAME_KEY, LinkResolver, select_target_names
from linkweave.plans.common import (
    to_graph_columns,
    to_page_columns,
    job,
    build_mutual_pairs,
)
from linkweave.sources.inputs import Dump, fingerprint_dump, read_input, read_tables
from linkweave.sources.keyed_table import DELETED, KeyedTable, apply_patch
from linkweave.sources.releases import ReleaseStore
from linkweave.sources.scratch import materialize
from linkweave.sources.workspace import Workspace

log = logging.getLogger(__name__)


class StoredLinkGraph:
    """Incrementally maintains a dump's ``mutual_links_table`` and ``components_table``.

    The base pairs and components are computed from the dump once per workspace. A change log
    covers all edits since the dump and is merged onto that base, so reapplying it or applying a
    longer one is safe. An instance materializes its link lookups in scratch space, so use it
    within a single ``scratch_scope``.
    """

    def __init__(self, spark: SparkSession, input_root: str, workspace: Workspace):
        self.dump = Dump.read(spark, input_root)
        self._dump_id = fingerprint_dump(spark, input_root, *Dump._fields)
        self.pairs = KeyedTable(
            workspace.root / "mutual_links_table", ["page_a", "page_b"]
        )
        self.components = KeyedTable(workspace.root / "components_table", ["pageid"])

    @cached_property
    def _resolver(self) -> LinkResolver:
        return LinkResolver.of(self.dump).stored()

    def dump_pairs(self) -> DataFrame:
        def compute_pairs() -> DataFrame:
            return to_page_columns(
                graphs.find_mutual_pairs(self._resolver.edges(self.dump.pagelinks))
            )

        return to_graph_columns(self.pairs.base(self._dump_id, compute_pairs))

    def dump_components(self) -> DataFrame:
        def compute_components() -> DataFrame:
            return to_page_columns(connected_components(self.dump_pairs()))

        return to_graph_columns(self.components.base(self._dump_id, compute_components))

    def apply(self, link_changes: DataFrame, with_components: bool = True) -> DataFrame:
        """Apply a link change log, publish the tables and return the pairs gained and lost."""
        pairs = self.dump_pairs()
        resolver = self._resolver
        link_patch = materialize(changes.build_link_patch(link_changes))
        updates = materialize(
            changes.compute_pair_updates(
                pairs, resolver, self.dump.pagelinks, link_patch
            )
        )
        if with_components:
            component_patch = changes.build_component_patch(
                self.dump_components(), pairs, updates
            )
            self.components.patch(to_page_columns(component_patch), onto=self._dump_id)
        is_deleted = (col("effect") == "lost").alias(DELETED)
        self.pairs.patch(
            to_page_columns(updates.select("src", "dst", is_deleted)),
            onto=self._dump_id,
        )
        return to_page_columns(updates)


@job
def pagelinks_merge(
    spark: SparkSession, input_root: str, workspace: str | None = None
) -> DataFrame:
    """Store the dump's links as a table and merge in additions and removals from the change log."""
    table = KeyedTable(
        Workspace(spark, workspace).root / "pagelinks_table", changes.LINK_KEY
    )
    dump_id = fingerprint_dump(spark, input_root, "pagelinks")
    table.base(
        dump_id,
        lambda: changes.deduplicate_links(
            read_input(spark, input_root, "wiki_pagelinks")
        ),
    )
    table.patch(
        changes.build_link_patch(read_input(spark, input_root, "link_changes")),
        onto=dump_id,
    )
    return table.read()


@job
def page_upsert(
    spark: SparkSession, input_root: str, workspace: str | None = None
) -> DataFrame:
    """Store the dump's pages as a table and merge creations, moves and deletions into it."""
    table = KeyedTable(Workspace(spark, workspace).root / "page_table", ["page_id"])
    dump_id = fingerprint_dump(spark, input_root, "page")
    table.base(
        dump_id, lambda: changes.page_table(read_input(spark, input_root, "wiki_page"))
    )
    table.patch(
        changes.build_page_patch(read_input(spark, input_root, "page_changes")),
        onto=dump_id,
    )
    return table.read()


@job
def mutual_links_incremental(
    spark: SparkSession, input_root: str, workspace: str | None = None
) -> DataFrame:
    """Store the dump's mutual pairs, apply the link change log and return the diff."""
    graph = StoredLinkGraph(spark, input_root, Workspace(spark, workspace))
    return graph.apply(
        read_input(spark, input_root, "link_changes"), with_components=False
    )


@job
def components_incremental(
    spark: SparkSession, input_root: str, workspace: str | None = None
) -> DataFrame:
    """Store the dump's components, apply link changes and return old and new labels per page."""
    graph = StoredLinkGraph(spark, input_root, Workspace(spark, workspace))
    graph.apply(read_input(spark, input_root, "link_changes"))
    old_labels = graph.dump_components().toDF("pageid", "old_component_id")
    return old_labels.join(graph.components.read(), "pageid", "full")


@job
def link_graph_refresh_job(
    spark: SparkSession, input_root: str, workspace: str | None = None, top: int = 20
) -> DataFrame:
    """Apply the page and link change logs and publish the resulting pairs and components.

    The old titles of moved pages still resolve to those pages, and the links of deleted pages are
    dropped. Both datasets are published atomically as a new release under ``link_graph``, and the
    largest components are logged. ``is_new`` marks pairs that were not in the dump.
    """
    output_workspace = Workspace(spark, workspace)
    graph = StoredLinkGraph(spark, input_root, output_workspace)
    old_pairs = graph.dump_pairs()
    old_labels = graph.dump_components()
    change_logs = (
        read_input(spark, input_root, name) for name in ("page_changes", "link_changes")
    )
    pairs = materialize(
        build_mutual_pairs(changes.apply_change_logs(graph.dump, *change_logs))
    )
    updates = materialize(graphs.diff_pairs(old_pairs, pairs))
    component_patch = changes.build_component_patch(old_labels, old_pairs, updates)
    labels = apply_patch(old_labels, component_patch, ["vertex"])

    releases = ReleaseStore(output_workspace.root / "link_graph")
    releases.publish(
        mutual_links=to_page_columns(pairs), components=to_page_columns(labels)
    )
    pairs, labels = (
        to_graph_columns(releases.read(name)) for name in ("mutual_links", "components")
    )
    for component_id, n_pages in component_reports.get_largest_components(
        labels, top
    ).collect():
        log.info("component %d has %d pages", component_id, n_pages)
    return (
        graphs.join_vertex_attributes(pairs, "src", labels)
        .join(updates, changes.EDGE_KEY, "left")
        .select(*changes.EDGE_KEY, "src_component_id", col("effect").isNotNull())
        .toDF("page_a", "page_b", "component_id", "is_new")
    )


@job
def link_history(
    spark: SparkSession, input_root: str, workspace: str | None = None
) -> DataFrame:
    """Store each link's validity periods for point-in-time queries of the link graph."""
    tables = (
        read_input(spark, input_root, name)
        for name in ("wiki_pagelinks", "link_changes")
    )
    return Workspace(spark, workspace).store(
        "link_history", history.build_link_validity_periods(*tables)
    )


@job
def component_timeline(
    spark: SparkSession, input_root: str, workspace: str | None = None
) -> DataFrame:
    """Store end-of-day component snapshots from the link change log and return daily growth.

    The ``daily_components`` dataset is partitioned by ``day`` (UTC) and overwritten on every run.
    """
    link_changes = read_input(spark, input_root, "link_changes")
    days = history.get_change_dates(link_changes)
    pairs = materialize(
        history.compute_daily_pairs(Dump.read(spark, input_root), link_changes, days)
    )
    labels = materialize(history.daily_components(pairs, len(days)))
    day = element_at(lit(days).cast("array<date>"), col("day_no")).alias("day")
    snapshots = to_page_columns(labels.select("vertex", "component_id", day))
    (Workspace(spark, workspace).root / "daily_components").write_parquet(
        snapshots, "day"
    )
    return (
        history.compute_daily_growth(pairs, labels, len(days))
        .select(day, "*")
        .drop("day_no")
    )


@job
def component_merges_and_splits(
    spark: SparkSession, input_root: str, workspace: str | None = None
) -> DataFrame:
    """Report component merges and splits caused by link changes, and the pages each reassigned."""
    return changes.classify_component_changes(
        components_incremental(spark, input_root, workspace)
    )


@job
def links_broken_by_page_edits(spark: SparkSession, input_root: str) -> DataFrame:
    """Return the linked titles that no longer resolve to a page after moves and deletions."""
    page, pagelinks, linktarget = read_tables(
        spark, input_root, "page", "pagelinks", "linktarget"
    )
    page_patch = materialize(
        changes.build_page_patch(read_input(spark, input_root, "page_changes"))
    )
    broken_targets = changes.find_vacated_titles(page, page_patch).join(
        select_target_names(linktarget).distinct(), NAME_KEY
    )
    return quality.linking_pages(pagelinks, broken_targets)
