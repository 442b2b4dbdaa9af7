"""Apply link and page change logs to the tables derived from a dump.

Changes are ordered by ``changed_at``, then ``change_id``, regardless of when they were logged.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    floor,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from linkweave.operators import graphs
from linkweave.operators.components import between_components, connected_components
from linkweave.operators.graphs import join_vertex_attributes
from linkweave.operators.links import (
    NAME_KEY,
    LinkResolver,
    filter_main_namespace_pages,
    select_page_names,
)
from linkweave.operators.skew import Lookup, add_running_aggregates, salted_join
from linkweave.sources.inputs import Dump
from linkweave.sources.keyed_table import DELETED
from linkweave.sources.schemas import PAGE
from linkweave.sources.scratch import materialize

LINK_KEY = ["pl_from", "pl_target_id"]
EDGE_KEY = ["src", "dst"]

_MICROS_PER_SECOND = 1_000_000


def is_add() -> Column:
    return col("change_type") == "add"


def filter_valid_link_changes(changes: DataFrame) -> DataFrame:
    """Keep the add and remove events that have no nulls in the link key."""
    return changes.dropna(subset=LINK_KEY).where(
        col("change_type").isin("add", "remove")
    )


def get_latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change per key. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = changes.drop("changed_at", "change_id", "logged_at", *keys).columns
    latest = F.max(struct("changed_at", "change_id", *value_cols)).alias("last")
    return changes.groupBy(*keys).agg(latest).select(*keys, "last.*")


def deduplicate_links(pagelinks: DataFrame) -> DataFrame:
    """Return one row per link in a dump, as the base table for ``build_link_patch`` output."""
    return (
        pagelinks.dropna(subset=LINK_KEY)
        .groupBy(*LINK_KEY)
        .agg(F.min("pl_from_namespace").alias("pl_from_namespace"))
        .withColumn("last_change_id", lit(None).cast("long"))
    )


def build_link_patch(changes: DataFrame) -> DataFrame:
    """Compact a link change log to one upsert or delete per changed link."""
    return get_latest_changes(filter_valid_link_changes(changes), LINK_KEY).select(
        *LINK_KEY,
        "pl_from_namespace",
        col("change_id").alias("last_change_id"),
        (~is_add()).alias(DELETED),
    )


def page_table(page: DataFrame) -> DataFrame:
    """Return a dump's distinct page rows, as the base table for ``build_page_patch`` output."""
    pages = page.where(col("page_id").isNotNull()).distinct()
    return pages.withColumn("last_change_id", lit(None).cast("long"))


def build_page_patch(changes: DataFrame) -> DataFrame:
    """Compact a page change log to one upsert or delete per changed page."""
    change_type = col("change_type")
    valid_changes = changes.where(
        col("page_id").isNotNull() & change_type.isin("create", "move", "delete")
    )
    return get_latest_changes(valid_changes, ["page_id"]).select(
        *PAGE.names,
        col("change_id").alias("last_change_id"),
        (change_type == "delete").alias(DELETED),
    )


def find_vacated_titles(page: DataFrame, patch: DataFrame) -> DataFrame:
    """Return ``(namespace, title, page_id, moved_to)`` for names a materialized page patch frees.

    ``page_id`` had the name in the dump. ``moved_to`` is its current title, or null if deleted.
    """
    names = select_page_names(page).dropna().distinct()
    upserts = patch.where(~col(DELETED))
    current_names = names.join(patch, "page_id", "left_anti").unionByName(
        select_page_names(upserts)
    )
    moved_to = when(~col(DELETED), col("page_title")).alias("moved_to")
    old_names = names.join(patch, "page_id").select(*NAME_KEY, "page_id", moved_to)
    return old_names.join(
        materialize(current_names.select(*NAME_KEY).distinct()), NAME_KEY, "left_anti"
    )


def apply_change_logs(
    dump: Dump, page_changes: DataFrame, link_changes: DataFrame
) -> Dump:
    """Apply both change logs to a dump, returning the columns needed for link resolution.

    Deleting a page also deletes its links and its redirect. A move leaves a redirect behind, so a
    main-namespace title that is no longer in use still resolves to the pages that once had it.
    """
    page_cols = ["page_id", "page_title", "page_namespace"]
    page_patch = materialize(build_page_patch(page_changes))
    base_pages = (
        filter_main_namespace_pages(dump.page.select(*page_cols)).dropna().distinct()
    )
    changed_ids = page_patch.select("page_id", lit(True).alias("is_changed"))
    base_pages = materialize(base_pages.join(changed_ids, "page_id", "left"))
    pages = base_pages.where(isnull("is_changed")).select(*page_cols)
    pages = pages.union(
        filter_main_namespace_pages(page_patch.where(~col(DELETED))).select(*page_cols)
    )
    logged_titles = page_changes.where(
        col("change_type").isin("create", "move")
    ).select(*page_cols)
    # Unchanged pages keep their titles, so only changed pages can have vacated one.
    old_titles = (
        filter_main_namespace_pages(logged_titles)
        .dropna()
        .union(base_pages.where("is_changed").select(*page_cols))
    )
    old_titles = old_titles.distinct().join(pages, "page_title", "left_anti")
    aliases = materialize(old_titles.join(pages, "page_id", "left_semi"))

    deleted_ids = page_patch.where(col(DELETED)).select("page_id")
    link_patch = materialize(build_link_patch(link_changes).select(*LINK_KEY, DELETED))
    # Patch keys are never null, so a plain equi-join suffices and reuses the distinct's shuffle.
    base_links = (
        dump.pagelinks.select(*LINK_KEY).distinct().join(link_patch, LINK_KEY, "left")
    )
    links = (
        base_links.where(isnull(DELETED))
        .union(link_patch.where(~col(DELETED)))
        .drop(DELETED)
    )
    return Dump(
        page=pages.unionByName(aliases),
        pagelinks=materialize(
            links.join(deleted_ids.toDF("pl_from"), "pl_from", "left_anti")
        ),
        redirect=dump.redirect.distinct().join(
            deleted_ids.toDF("rd_from"), "rd_from", "left_anti"
        ),
        linktarget=dump.linktarget,
    )


def compute_pair_updates(
    pairs: DataFrame, resolver: LinkResolver, pagelinks: DataFrame, patch: DataFrame
) -> DataFrame:
    """Return ``(src, dst, effect)`` for the changes a link patch makes to the mutual ``pairs``.

    ``pairs`` and ``patch`` (from ``build_link_patch``) should be materialized.

    Only vertex pairs connected by a changed link are affected. Other links may still connect such
    a pair, through redirects or duplicate targets, so all its links are re-evaluated. The lookups
    are first filtered to the affected pages; for a short log they can then be broadcast, and the
    link table is only scanned. A long log affects most pages, so each source also has a Bloom
    filter of its affected neighbours, which prunes its other links during resolution.
    """
    changed_edges = materialize(graphs.drop_self_loops(resolver.edges(patch, DELETED)))
    affected_edges = materialize(graphs.symmetrize(changed_edges))
    scoped_resolver = resolver.within(materialize(graphs.vertices(changed_edges)))
    bloom_filters = affected_edges.groupBy("src").agg(
        graphs.vertex_bloom_filter("dst").alias("partners")
    )
    hops = scoped_resolver.hops.withColumn("src", coalesce("rd_target", "rd_source"))
    scoped_resolver = replace(
        scoped_resolver, hops=hops.join(bloom_filters, "src").drop("src")
    ).stored()
    candidates = scoped_resolver.edges(pagelinks, *LINK_KEY, "partners").where(
        graphs.might_contain("partners", "dst")
    )
    old_links = (
        candidates.drop("partners")
        .distinct()
        .join(affected_edges, EDGE_KEY, "left_semi")
    )
    unchanged = old_links.join(patch, LINK_KEY, "left_anti")
    added = changed_edges.where(~col(DELETED))
    new_pairs = graphs.find_mutual_pairs(
        unchanged.select(*EDGE_KEY).union(added.select(*EDGE_KEY))
    )
    return graphs.diff_pairs(
        pairs.join(affected_edges, EDGE_KEY, "left_semi"), new_pairs
    )


def merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return new or changed ``(vertex, component_id)`` rows after adding materialized ``edges``.

    Each existing component is contracted to one vertex, so the iterative work scales only with
    the new edges, and the materialized ``labels`` are only scanned.
    """
    endpoints = graphs.vertices(edges)
    existing_labels = materialize(labels.join(endpoints, "vertex", "left_semi"))
    new_vertices = endpoints.join(existing_labels, "vertex", "left_anti")
    contracted_edges = between_components(
        graphs.drop_null_edges(edges), existing_labels
    )
    merged_labels = connected_components(
        contracted_edges.union(graphs.make_self_loops(new_vertices))
    )
    id_mapping = merged_labels.where(col("vertex") != col("component_id"))
    relabelled = join_vertex_attributes(labels, "component_id", id_mapping).select(
        "vertex", "component_id_component_id"
    )
    return merged_labels.join(new_vertices, "vertex", "left_semi").union(relabelled)


def build_component_patch(
    labels: DataFrame, pairs: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the upserts and deletes to ``labels`` caused by ``updates`` to materialized ``pairs``.

    ``updates`` is the materialized output of ``compute_pair_updates``. A component that lost a
    pair may split, so it is recomputed from its remaining pairs. All others can only merge.
    """
    removed_pairs = updates.where(col("effect") == "lost").select(*EDGE_KEY)
    added_pairs = updates.where(col("effect") == "gained").select(*EDGE_KEY)
    stale_components = (
        labels.join(graphs.vertices(removed_pairs), "vertex")
        .select("component_id")
        .distinct()
    )
    stale_components = stale_components.withColumn("is_broken", lit(True))
    flagged_labels = materialize(
        salted_join(labels, Lookup(stale_components, ["component_id"], "left"))
    )
    stale_labels = flagged_labels.where("is_broken").select(*labels.columns)
    intact_labels = flagged_labels.where(isnull("is_broken")).select(*labels.columns)
    remaining_pairs = join_vertex_attributes(
        pairs, "src", stale_labels, "left_semi"
    ).join(removed_pairs, EDGE_KEY, "left_anti")
    new_labels = merge_components(
        intact_labels, materialize(remaining_pairs.union(added_pairs))
    )
    old_labels = stale_labels.withColumnRenamed("component_id", "before")
    return (
        new_labels.join(old_labels, "vertex", "full")
        .where(~col("component_id").eqNullSafe(col("before")))
        .select("vertex", "component_id", col("component_id").isNull().alias(DELETED))
    )


def classify_component_changes(assignments: DataFrame) -> DataFrame:
    """Return ``(old_component_id, component_id, n_pages, event)`` for split or merged components.

    ``assignments`` has each page's old and new component. Each output row counts the pages that
    moved between the two, and its event is ``split``, ``merge`` or ``split_and_merge``. Pages
    that enter or leave the graph are ignored.
    """
    id_cols = ["old_component_id", "component_id"]
    transitions = materialize(
        assignments.dropna(subset=id_cols)
        .groupBy(*id_cols)
        .agg(count("*").alias("n_pages"))
    )
    classified = transitions
    for id_col, event in zip(id_cols, ["split", "merge"]):
        branching_ids = materialize(
            transitions.groupBy(id_col).count().where(col("count") > 1)
        )
        classified = classified.join(
            branching_ids.select(id_col, lit(event).alias(event)), id_col, "left"
        )
    event = concat_ws("_and_", "split", "merge")
    return classified.where(event != "").select(
        *transitions.columns, event.alias("event")
    )


def find_reverts(changes: DataFrame, within_seconds: int) -> DataFrame:
    """Match each add in deduplicated link changes to the link's next remove within the time limit.

    Returns ``(add_id, remove_id, pl_from, pl_target_id, seconds_alive)``. The next remove is a
    running minimum in reverse time order, so a heavily edited link causes no row explosion.
    """
    removal = when(~is_add(), struct("changed_at", "change_id"))
    latest_first = [desc("changed_at"), desc("change_id")]
    matched = add_running_aggregates(
        changes, LINK_KEY, latest_first, next_remove=(F.min, removal)
    )
    lifetime_micros = unix_micros("next_remove.changed_at") - unix_micros("changed_at")
    return matched.where(
        is_add() & (lifetime_micros <= within_seconds * _MICROS_PER_SECOND)
    ).select(
        col("change_id").alias("add_id"),
        col("next_remove.change_id").alias("remove_id"),
        *LINK_KEY,
        floor(lifetime_micros / _MICROS_PER_SECOND).alias("seconds_alive"),
    )
