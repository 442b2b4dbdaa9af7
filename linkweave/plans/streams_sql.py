"""DuckDB reference queries that batch-compute the streaming jobs' final tables from all input."""

from linkweave.plans.common_sql import (
    JSON_FIELDS_CTES,
    LINK_EDITS_CTE,
    build_query,
    typed_lines_cte,
)
from linkweave.plans.components_sql import EDGE_LIST_COMPONENTS
from linkweave.plans.links_sql import MUTUAL_LINKS

STREAM_JSON_INGEST = build_query(
    JSON_FIELDS_CTES,
    typed_lines_cte("link_lines", "pagelinks"),
    "SELECT * EXCLUDE (status) FROM link_lines WHERE status = 'loaded'",
)

STREAM_LINK_STATE = build_query(
    LINK_EDITS_CTE,
    """
    SELECT pl_from, pl_target_id, change_type = 'add' AS is_present,
           make_timestamp(epoch_us(changed_at)) AS last_changed_at, n_changes
    FROM last_edits
    """,
)

STREAM_LINK_ACTIVITY = build_query(
    LINK_EDITS_CTE,
    """
    SELECT date_trunc('hour', make_timestamp(epoch_us(changed_at))) AS hour_start,
           pl_from_namespace,
           count(*) FILTER (change_type = 'add') AS n_added,
           count(*) FILTER (change_type = 'remove') AS n_removed,
           count(*) FILTER (logged_at - changed_at > INTERVAL 1 HOUR) AS n_late
    FROM edits GROUP BY ALL
    """,
)

STREAM_TRENDING_TARGETS = build_query(
    LINK_EDITS_CTE,
    """
    windowed AS (
        SELECT date_trunc('hour', make_timestamp(epoch_us(changed_at))) - to_hours(unnest(range(6)))
                   AS window_start,
               pl_target_id, pl_from
        FROM edits WHERE change_type = 'add'),
    counts AS (
        SELECT window_start, pl_target_id, count(DISTINCT pl_from) AS n_pages
        FROM windowed GROUP BY ALL)
    """,
    """
    SELECT window_start,
           row_number() OVER (PARTITION BY window_start ORDER BY n_pages DESC, pl_target_id)
               AS place,
           pl_target_id, n_pages
    FROM counts QUALIFY place <= 10
    """,
)

STREAM_LINK_REVERTS = build_query(
    LINK_EDITS_CTE,
    """
    SELECT a.change_id AS add_id, r.change_id AS remove_id, pl_from, pl_target_id,
           (epoch_us(r.changed_at) - epoch_us(a.changed_at)) // 1000000 AS seconds_alive
    FROM edits a JOIN edits r USING (pl_from, pl_target_id)
    WHERE a.change_type = 'add' AND r.change_type = 'remove'
      AND (r.changed_at, r.change_id) > (a.changed_at, a.change_id)
      AND r.changed_at - a.changed_at <= INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY a.change_id ORDER BY r.changed_at, r.change_id) = 1
    """,
)

STREAM_MUTUAL_LINKS = MUTUAL_LINKS

STREAM_COMPONENTS = EDGE_LIST_COMPONENTS
