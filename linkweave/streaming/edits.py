"""Streaming queries over the link change log, which may contain late and duplicate events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, struct, timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter

from linkweave.operators.changes import (
    LINK_KEY,
    is_add,
    find_reverts,
    filter_valid_link_changes,
)
from linkweave.operators.skew import deduplicate_within_batches, top_k_per_group
from linkweave.sources.keyed_table import KeyedTable
from linkweave.streaming.history import ChangeHistory, periods_since_epoch
from linkweave.streaming.sinks import upsert_into

LINK_STATE_KEYS = LINK_KEY
ACTIVITY_KEYS = ["hour_start", "pl_from_namespace"]
TRENDING_KEYS = ["window_start", "place"]
REVERT_KEYS = ["add_id"]

_SECONDS_PER_HOUR = 3600


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    return deduplicate_within_batches(
        filter_valid_link_changes(changes)
    ).dropDuplicates(["change_id"])


def _hour_start() -> Column:
    return timestamp_seconds(
        periods_since_epoch(_SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    ).alias("hour_start")


def track_link_state(changes: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert ``is_present``, ``last_changed_at`` and ``n_changes`` for each edited link."""
    latest_change = F.max(struct("changed_at", "change_id", is_add().alias("is_add")))
    by_link = _deduplicate_changes(changes).groupBy(*LINK_KEY)
    states = by_link.agg(
        latest_change["is_add"].alias("is_present"),
        latest_change["changed_at"].alias("last_changed_at"),
        count("*").alias("n_changes"),
    )
    return upsert_into(table, states)


def count_activity(
    changes: DataFrame, table: KeyedTable, late_after: timedelta = timedelta(hours=1)
) -> DataStreamWriter:
    """Upsert ``n_added``, ``n_removed`` and ``n_late`` per UTC hour and namespace."""
    by_hour = _deduplicate_changes(changes).groupBy(_hour_start(), "pl_from_namespace")
    counts = by_hour.agg(
        count_if(is_add()).alias("n_added"),
        count_if(~is_add()).alias("n_removed"),
        count_if(col("logged_at") > col("changed_at") + late_after).alias("n_late"),
    )
    return upsert_into(table, counts)


def rank_trending_targets(
    changes: DataFrame, table: KeyedTable, window_hours: int = 6, k: int = 10
) -> DataStreamWriter:
    """Maintain the top ``k`` targets by distinct pages adding a link, in windows that slide hourly.

    Counts never decrease, so a window's new top ``k`` comes from its stored top ``k`` and the
    targets updated in the batch. The full counts stay in the state store and are never re-ranked.
    """
    adds = (
        filter_valid_link_changes(changes)
        .where(is_add())
        .select(_hour_start(), *LINK_KEY)
    )
    window = F.window("hour_start", f"{window_hours} hours", "1 hour")
    counts = (
        deduplicate_within_batches(adds)
        .select(window["start"].alias("window_start"), *LINK_KEY)
        .dropDuplicates()
        .groupBy("window_start", "pl_target_id")
        .agg(count("*").alias("n_pages"))
    )

    def merge_top_k(updated_counts: DataFrame) -> DataFrame:
        candidates = updated_counts
        if table.exists():
            windows = updated_counts.select("window_start").distinct()
            stored_top_k = (
                table.read().join(windows, "window_start", "left_semi").drop("place")
            )
            candidates = (
                updated_counts.unionByName(stored_top_k)
                .groupBy("window_start", "pl_target_id")
                .agg(F.max("n_pages").alias("n_pages"))
            )
        ranked = top_k_per_group(
            candidates, ["window_start"], [desc("n_pages"), "pl_target_id"], k
        )
        return ranked.select(*TRENDING_KEYS, "pl_target_id", "n_pages")

    return upsert_into(table, counts, merge_top_k)


def detect_reverts(
    changes: DataFrame,
    table: KeyedTable,
    history: ChangeHistory,
    within_seconds: int = _SECONDS_PER_HOUR,
) -> DataStreamWriter:
    """Upsert link additions reverted ``within_seconds``; see ``operators.changes.find_reverts``.

    A late event can give an existing addition a matching removal, or an earlier one, but never
    leaves it unmatched. Each batch therefore recomputes matches for its own links, using only the
    surrounding time range of ``history``.
    """

    def find_batch_reverts(batch_df: DataFrame) -> DataFrame:
        return find_reverts(
            history.record_and_recall(batch_df, LINK_KEY, within_seconds),
            within_seconds,
        )

    events = filter_valid_link_changes(changes).select(
        "change_id", "changed_at", "change_type", *LINK_KEY
    )
    return upsert_into(table, events, find_batch_reverts)
