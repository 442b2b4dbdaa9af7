"""Link graph history, reconstructed from a dump and the log of subsequent link changes.

Days are numbered from 1 in the order of ``get_change_dates``; day 0 is the dump. Most pairs and
pages exist for many days, so they have one row per *span* of days, with a ``days`` bitmask marking
the days on which they exist. Bit ``b`` represents day ``span * DAYS_PER_SPAN + b``; bit 0 repeats
the day before the span, for comparison with the span's first day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    try_element_at,
    unix_seconds,
    when,
)

from linkweave.operators import graphs
from linkweave.operators.changes import (
    EDGE_KEY,
    LINK_KEY,
    is_add,
    filter_valid_link_changes,
)
from linkweave.operators.components import connected_components
from linkweave.operators.links import LinkResolver
from linkweave.operators.skew import (
    Lookup,
    running_row_count,
    add_running_aggregates,
    salted_join,
)
from linkweave.sources.inputs import Dump
from linkweave.sources.scratch import materialize

DAYS_PER_SPAN = 61

_CHANGE_ORDER = ["changed_at", "change_id"]


def build_link_validity_periods(
    pagelinks: DataFrame, link_changes: DataFrame
) -> DataFrame:
    """Return one row per link and validity period, numbered from 1 in ``period_no``.

    ``valid_from`` and ``opened_by`` identify the add that opened the period, and are null if the
    link was already in the dump. ``valid_to`` and ``closed_by`` identify the remove that closed it,
    and are null while the period is open.
    """
    changes = materialize(
        filter_valid_link_changes(link_changes)
        .select(*LINK_KEY, *_CHANGE_ORDER, "change_type")
        .distinct()
    )
    initial_links = pagelinks.select(*LINK_KEY).dropna().distinct()
    changed_links = (
        changes.select(*LINK_KEY).distinct().withColumn("change_type", lit("add"))
    )
    initial_links = materialize(initial_links.join(changed_links, LINK_KEY, "left"))

    # Split each link's events into segments ending at a remove; a segment's first add opens a period.
    events = changes.unionByName(
        initial_links.where(is_add()), allowMissingColumns=True
    )
    events = add_running_aggregates(
        events, LINK_KEY, _CHANGE_ORDER, n_removes=(F.sum, (~is_add()).cast("long"))
    )
    by_segment = events.groupBy(
        *LINK_KEY, (col("n_removes") + is_add().cast("long")).alias("stretch")
    )
    periods = by_segment.agg(
        F.min(when(is_add(), struct(*_CHANGE_ORDER))).alias("opened"),
        F.min(when(~is_add(), struct(*_CHANGE_ORDER))).alias("closed"),
    )
    periods = add_running_aggregates(
        periods.dropna(subset="opened"),
        LINK_KEY,
        ["stretch"],
        period_no=running_row_count(),
    )
    unchanged_links = initial_links.where(isnull("change_type")).withColumn(
        "period_no", lit(1)
    )
    return periods.unionByName(unchanged_links, allowMissingColumns=True).select(
        *LINK_KEY,
        "period_no",
        col("opened.changed_at").alias("valid_from"),
        col("closed.changed_at").alias("valid_to"),
        col("opened.change_id").alias("opened_by"),
        col("closed.change_id").alias("closed_by"),
    )


def _utc_date(timestamp_col: str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp_col) / 86_400).cast("int"))


def get_change_dates(link_changes: DataFrame) -> list[date]:
    """Return the sorted UTC dates in the change log, collecting at most one row per calendar day."""
    dates = link_changes.select(_utc_date("changed_at")).dropna().distinct()
    return sorted(day for (day,) in dates.collect())


def compute_daily_pairs(
    dump: Dump, link_changes: DataFrame, dates: list[date]
) -> DataFrame:
    """Return end-of-day mutual pairs as ``(src, dst, span, days)``, resolving links only once."""

    def to_day_no(timestamp_col: str, default: int) -> Column:
        position = array_position(
            lit(dates).cast("array<date>"), _utc_date(timestamp_col)
        )
        return coalesce(position.cast("int"), lit(default))

    periods = build_link_validity_periods(dump.pagelinks, link_changes).select(
        *LINK_KEY,
        to_day_no("valid_from", 0).alias("first"),
        to_day_no("valid_to", len(dates) + 1).alias("end"),
    )
    edges = LinkResolver.of(dump).edges(
        materialize(periods.where("first < end")), "first", "end"
    )
    first_day = col("first")
    last_day = col("end") - 1
    spans = sequence(
        _span_index(greatest(first_day, lit(1))), _span_index(last_day + 1)
    )
    low_bit = greatest(first_day - _day_before_span(), lit(0))
    high_bit = least(last_day - _day_before_span(), lit(DAYS_PER_SPAN))
    endpoints = least(*EDGE_KEY).alias("src"), greatest(*EDGE_KEY).alias("dst")
    is_ascending = (col("src") < col("dst")).alias("ascends")
    forward_mask, reverse_mask = (
        bit_or(when(col("ascends") == direction, col("days")))
        for direction in (True, False)
    )
    return (
        graphs.drop_self_loops(edges)
        .withColumn("span", explode(spans))
        .select(
            *endpoints,
            "span",
            is_ascending,
            (_bit_mask(high_bit + 1) - _bit_mask(low_bit)).alias("days"),
        )
        .groupBy(*EDGE_KEY, "span")
        .agg(forward_mask.bitwiseAND(reverse_mask).alias("days"))
        .where("days != 0")
    )


def _span_index(day_no: Column) -> Column:
    return floor((day_no - 1) / DAYS_PER_SPAN).cast("int")


def _day_before_span() -> Column:
    """Return the number of the day before a row's span."""
    return col("span") * DAYS_PER_SPAN


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position)


def _exists_on(day_no: Column) -> Column:
    return bit_get("days", day_no - _day_before_span()) == 1


def _explode_days(spans: DataFrame, n_days: int) -> DataFrame:
    """Explode each row into one row per ``day_no`` in its span."""
    day_numbers = sequence(
        _day_before_span() + 1, least(_day_before_span() + DAYS_PER_SPAN, lit(n_days))
    )
    return spans.where(_day_before_span() < n_days).withColumn(
        "day_no", explode(day_numbers)
    )


def _explode_active_days(spans: DataFrame, n_days: int) -> DataFrame:
    return _explode_days(spans, n_days).where(_exists_on(col("day_no")))


def daily_components(pairs: DataFrame, n_days: int) -> DataFrame:
    """Return each day's components as ``(day_no, vertex, component_id)``, starting at day 1.

    ``pairs`` is the materialized output of ``compute_daily_pairs``. Pairs present on every day are
    contracted once. The remaining daily graphs are small and are processed together, as a single
    graph with one node per day and contracted group.
    """
    combined_days_mask = bit_or("days").alias("days")
    n_active_days = F.sum(bit_count(shiftright("days", 1))).alias("n_existing")
    stable_pairs = (
        pairs.groupBy(*EDGE_KEY).agg(n_active_days).where(col("n_existing") == n_days)
    )
    stable_components = connected_components(stable_pairs)
    endpoints = (
        coalesce(f"{endpoint}_component_id", endpoint).alias(endpoint)
        for endpoint in EDGE_KEY
    )
    residual_edges = graphs.join_endpoint_attributes(
        pairs, stable_components, "left"
    ).select(*endpoints, "span", "days")
    residual_edges = (
        graphs.drop_self_loops(residual_edges)
        .groupBy(*EDGE_KEY, "span")
        .agg(combined_days_mask)
    )
    residual_edges = materialize(
        _explode_active_days(residual_edges, n_days).select("day_no", *EDGE_KEY)
    )

    nodes = materialize(
        add_running_aggregates(
            _get_daily_vertices(residual_edges),
            [],
            ["day_no", "vertex"],
            node=running_row_count(),
        )
    )
    lookups = (
        Lookup(nodes.toDF("day_no", endpoint, f"{endpoint}_node"), [endpoint, "day_no"])
        for endpoint in EDGE_KEY
    )
    node_labels = connected_components(
        salted_join(residual_edges, *lookups)
        .select("src_node", "dst_node")
        .toDF(*EDGE_KEY)
    )
    roots = node_labels.where(col("vertex") == col("component_id")).toDF("node", "root")
    root_vertices = materialize(
        nodes.join(roots, "node").select("root", col("vertex").alias("smallest"))
    )
    nodes_with_roots = materialize(nodes.join(node_labels.toDF("node", "root"), "node"))
    merges = materialize(
        salted_join(nodes_with_roots, Lookup(root_vertices, ["root"]))
        .where(col("vertex") != col("smallest"))
        .groupBy(col("vertex").alias("group"), _span_index(col("day_no")).alias("span"))
        .agg(
            map_from_entries(collect_list(struct("day_no", "smallest"))).alias(
                "renamed"
            )
        )
    )
    by_vertex_span = pairs.withColumn("vertex", explode(array(*EDGE_KEY))).groupBy(
        "vertex", "span"
    )
    members = by_vertex_span.agg(combined_days_mask).join(
        stable_components, "vertex", "left"
    )
    group = coalesce("component_id", "vertex").alias("group")
    members = materialize(members.select("vertex", "span", "days", group))
    labelled = salted_join(members, Lookup(merges, ["group", "span"], "left"))
    # The join co-locates each group's members; repartition to avoid skew before exploding by day.
    n_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    labelled = labelled.repartition(n_partitions, "vertex")
    label = coalesce(try_element_at("renamed", "day_no"), "group").alias("component_id")
    return _explode_active_days(labelled, n_days).select("day_no", "vertex", label)


def _get_daily_vertices(pairs: DataFrame) -> DataFrame:
    return pairs.select("day_no", explode(array(*EDGE_KEY)).alias("vertex")).distinct()


def compute_daily_growth(pairs: DataFrame, labels: DataFrame, n_days: int) -> DataFrame:
    """Compute daily pair, page and component counts, and the pairs gained and lost day over day."""
    day_no = col("day_no")
    exists_today = _exists_on(day_no)
    existed_yesterday = _exists_on(day_no - 1)
    pair_stats = (
        _explode_days(pairs, n_days)
        .groupBy("day_no")
        .agg(
            count_if(exists_today).alias("n_pairs"),
            count_if(exists_today & ~existed_yesterday).alias("n_gained"),
            count_if(existed_yesterday & ~exists_today).alias("n_lost"),
        )
    )
    sizes = labels.groupBy("day_no", "component_id").count()
    component_stats = sizes.groupBy("day_no").agg(
        F.sum("count").alias("n_pages"),
        count("*").alias("n_components"),
        F.max("count").alias("largest_size"),
    )
    days = pairs.sparkSession.range(1, n_days + 1).select(
        col("id").cast("int").alias("day_no")
    )
    metric_cols = (
        "n_pairs",
        "n_pages",
        "n_components",
        "largest_size",
        "n_gained",
        "n_lost",
    )
    joined = days.join(pair_stats, "day_no", "left").join(
        component_stats, "day_no", "left"
    )
    return joined.select("day_no", *metric_cols).fillna(0)
