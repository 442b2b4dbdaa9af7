"""DuckDB reference queries for the component reports."""

from linkweave.plans.common_sql import (
    COMPONENTS_CTES,
    TITLES_CTE,
    component_labels_cte,
    build_query,
)

COMPONENT_SIZES = build_query(COMPONENTS_CTES, "SELECT * FROM sizes")

LARGEST_COMPONENTS = f'{COMPONENT_SIZES} ORDER BY "count" DESC, component_id LIMIT 20'

COMPONENT_SIZE_DISTRIBUTION = build_query(
    COMPONENTS_CTES,
    """
    SELECT "count" AS component_size, count(*) AS n_components,
           "count" * count(*) / (SELECT count(*) FROM components) AS page_share
    FROM sizes GROUP BY "count"
    """,
)

COMPONENT_MEMBERS = build_query(
    COMPONENTS_CTES,
    """
    chunked AS (
        SELECT *, (row_number() OVER (PARTITION BY component_id ORDER BY pageid) - 1) // 1000
                  AS chunk_no
        FROM components)
    """,
    """
    SELECT component_id, chunk_no, list(pageid ORDER BY pageid) AS members
    FROM chunked GROUP BY component_id, chunk_no
    """,
)

COMPONENT_PROFILES = build_query(
    COMPONENTS_CTES,
    TITLES_CTE,
    """
    hubs AS (
        SELECT component_id, pageid, degree FROM components JOIN degrees USING (pageid)
        QUALIFY row_number() OVER (PARTITION BY component_id ORDER BY degree DESC, pageid) = 1),
    inside AS (
        SELECT component_id, count(*) AS n_pairs
        FROM pairs JOIN components ON page_a = pageid GROUP BY component_id)
    """,
    """
    SELECT component_id, "count" AS n_pages, n_pairs,
           n_pairs / ("count" * ("count" - 1) / 2) AS density,
           pageid AS hub_id, degree AS hub_degree, page_title AS hub_title
    FROM sizes JOIN inside USING (component_id) JOIN hubs USING (component_id)
    LEFT JOIN titles USING (pageid)
    """,
)

COMPONENT_DIRECTORY = build_query(
    COMPONENTS_CTES,
    TITLES_CTE,
    """
    SELECT pageid, page_title, component_id, coalesce("count", 0) AS component_size
    FROM titles LEFT JOIN components USING (pageid) LEFT JOIN sizes USING (component_id)
    """,
)

COMPONENT_LINK_GRAPH = build_query(
    COMPONENTS_CTES,
    """
    SELECT s.component_id AS from_component, d.component_id AS to_component,
           count(*) AS n_edges, count(DISTINCT src) AS n_sources
    FROM (SELECT DISTINCT * FROM edges)
    JOIN components s ON src = s.pageid JOIN components d ON dst = d.pageid
    WHERE s.component_id != d.component_id GROUP BY ALL
    """,
)

GIANT_COMPONENT_EXPORT = build_query(
    COMPONENTS_CTES,
    TITLES_CTE,
    'giant AS (SELECT component_id FROM sizes ORDER BY "count" DESC, component_id LIMIT 1)',
    """
    SELECT pageid, row_number() OVER (ORDER BY pageid) - 1 AS vertex_no, page_title, degree
    FROM components JOIN giant USING (component_id) JOIN degrees USING (pageid)
    LEFT JOIN titles USING (pageid)
    """,
)

COMPONENTS_WITHOUT_HUBS = build_query(
    COMPONENTS_CTES,
    """
    others AS (
        SELECT pageid FROM degrees
        QUALIFY row_number() OVER (ORDER BY degree DESC, pageid) > ceil(count(*) OVER () / 100)),
    kept AS (
        SELECT * FROM pairs WHERE page_a IN (FROM others) AND page_b IN (FROM others)
        UNION ALL SELECT pageid, pageid FROM others)
    """,
    component_labels_cte("pieces", "kept"),
    """
    SELECT pageid, pieces.component_id, components.component_id AS full_component_id
    FROM pieces JOIN components USING (pageid)
    """,
)
