"""DuckDB reference queries for the connected components jobs."""

from linkweave.plans.common_sql import (
    COMPONENTS_CTES,
    EDGE_LIST_CTE,
    JSON_DUMP_CTES,
    PAIRS_CTES,
    label_history_cte,
    component_labels_cte,
    build_query,
)

LINK_GRAPH_JOB = build_query(
    COMPONENTS_CTES, 'SELECT * FROM sizes ORDER BY "count" DESC, component_id LIMIT 20'
)

CONNECTED_COMPONENTS = build_query(COMPONENTS_CTES, "SELECT * FROM components")

JSON_LINK_GRAPH_JOB = build_query(
    JSON_DUMP_CTES, COMPONENTS_CTES, "SELECT * FROM components"
)

EDGE_LIST_COMPONENTS = build_query(
    EDGE_LIST_CTE,
    component_labels_cte("components", "edge_list"),
    "SELECT * FROM components",
)

CONVERGENCE_TRACE = build_query(
    PAIRS_CTES,
    label_history_cte("pairs"),
    """
    SELECT iteration, count(*) FILTER (changed) AS changes
    FROM (SELECT iteration, changed FROM history UNION ALL SELECT 1, false)
    WHERE iteration > 0 GROUP BY iteration
    """,
)

LINK_GRAPH_RECOVERY_JOB = build_query(
    PAIRS_CTES,
    label_history_cte("pairs"),
    """
    iterations AS (
        SELECT iteration, count(*) FILTER (changed) AS changes,
               count(DISTINCT component_id) AS n_labels,
               iteration % 3 = 0 OR changes = 0 AS has_snapshot
        FROM (SELECT iteration, changed, component_id FROM history UNION ALL SELECT 1, false, NULL)
        WHERE iteration > 0 GROUP BY iteration)
    """,
    """
    SELECT 1::BIGINT AS run_no, * FROM iterations WHERE iteration <= 4
    UNION ALL
    SELECT 2, * FROM iterations WHERE iteration >= 4 QUALIFY max(iteration) OVER () > 4
    """,
)

COMPONENTS_CHECKPOINTED = build_query(
    EDGE_LIST_CTE,
    label_history_cte("edge_list"),
    """
    SELECT iteration, pageid, component_id FROM history WHERE iteration > 0
    QUALIFY iteration % 3 = 0 OR iteration = max(iteration) OVER ()
    """,
)

COMPONENTS_RESUMED = build_query(
    EDGE_LIST_CTE,
    label_history_cte("edge_list"),
    """
    SELECT pageid, component_id, if(iteration > 4, 3, iteration) AS resumed_round
    FROM history QUALIFY iteration = max(iteration) OVER ()
    """,
)

VERTEX_LABELS = build_query(
    EDGE_LIST_CTE,
    component_labels_cte("components", "edge_list"),
    "SELECT pageid, [component_id] AS members FROM components",
)

NON_NULL_PAIRS = build_query(EDGE_LIST_CTE, "SELECT * FROM edge_list")

SYMMETRIC_EDGES = build_query(
    EDGE_LIST_CTE,
    """
    SELECT page_a AS source_vertex, page_b AS target_vertex FROM edge_list
    UNION SELECT page_b, page_a FROM edge_list
    """,
)

GRAPH_VERTICES = f"SELECT DISTINCT source_vertex AS pageid FROM ({SYMMETRIC_EDGES})"

INITIAL_LABELS = f"SELECT pageid, pageid AS component_id FROM ({GRAPH_VERTICES})"

PROPAGATE_LABELS = f"""
    SELECT source_vertex AS pageid, least(source_vertex, min(target_vertex)) AS component_id
    FROM ({SYMMETRIC_EDGES}) GROUP BY source_vertex
"""
