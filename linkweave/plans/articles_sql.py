"""DuckDB reference queries for the article graph jobs that can be expressed in SQL."""

from linkweave.plans.common_sql import (
    EDGES_CTES,
    TITLES_CTE,
    component_labels_cte,
    build_query,
)

ARTICLE_GRAPH_CTES = f"""{EDGES_CTES},
    articles AS (
        SELECT DISTINCT page_id FROM main_pages ANTI JOIN hops ON page_id = rd_source
        WHERE page_id IS NOT NULL),
    article_edges AS (
        SELECT DISTINCT * FROM edges
        WHERE src != dst AND src IN (FROM articles) AND dst IN (FROM articles)),
    two_way AS (FROM article_edges INTERSECT SELECT dst, src FROM article_edges),
    degrees AS (
        SELECT page_id,
               (SELECT count(*) FROM article_edges WHERE dst = page_id) AS in_degree,
               (SELECT count(*) FROM article_edges WHERE src = page_id) AS out_degree,
               (SELECT count(*) FROM two_way WHERE src = page_id) AS mutual_degree
        FROM articles)
"""

ARTICLE_DEGREES = build_query(
    ARTICLE_GRAPH_CTES,
    "SELECT *, mutual_degree / nullif(out_degree, 0) AS reciprocity FROM degrees",
)

DEGREE_DISTRIBUTION = build_query(
    ARTICLE_GRAPH_CTES,
    """
    directed(direction, degree) AS (
        SELECT 'in', in_degree FROM degrees UNION ALL SELECT 'out', out_degree FROM degrees
        UNION ALL SELECT 'mutual', mutual_degree FROM degrees)
    """,
    """
    SELECT direction, degree, count(*) AS n_articles,
           sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)
               / (SELECT count(*) FROM articles) AS share_at_least
    FROM directed GROUP BY direction, degree
    """,
)

ORPHANS_AND_DEAD_ENDS = build_query(
    ARTICLE_GRAPH_CTES,
    TITLES_CTE,
    """
    SELECT page_id, page_title,
           CASE WHEN in_degree + out_degree = 0 THEN 'isolated'
                WHEN in_degree = 0 THEN 'orphan' ELSE 'dead_end' END AS problem
    FROM degrees JOIN titles ON page_id = pageid WHERE in_degree = 0 OR out_degree = 0
    """,
)

MOST_LINKED_ARTICLES = build_query(
    ARTICLE_GRAPH_CTES,
    TITLES_CTE,
    """
    SELECT row_number() OVER (ORDER BY in_degree DESC, page_id) AS place,
           page_id, page_title, in_degree
    FROM degrees JOIN titles ON page_id = pageid WHERE in_degree > 0 QUALIFY place <= 100
    """,
)

GRAPH_SUMMARY = build_query(
    ARTICLE_GRAPH_CTES,
    """
    SELECT (SELECT count(*) FROM articles) AS n_articles,
           (SELECT count(*) FROM article_edges) AS n_edges,
           count(*) // 2 AS n_pairs,
           count(*) / nullif((SELECT count(*) FROM article_edges), 0) AS reciprocity,
           coalesce(max(s.mutual_degree), 0) AS max_mutual_degree,
           CASE WHEN min(s.mutual_degree) < max(s.mutual_degree)
                THEN corr(s.mutual_degree, d.mutual_degree) END AS assortativity
    FROM two_way JOIN degrees s ON src = s.page_id JOIN degrees d ON dst = d.page_id
    """,
)

MISSING_BACKLINKS = build_query(
    ARTICLE_GRAPH_CTES,
    """
    SELECT e.src AS source_id, e.dst AS target_id, count(*) AS n_shared
    FROM (FROM article_edges EXCEPT FROM two_way) e
    JOIN two_way s ON s.src = e.src JOIN two_way d ON d.src = e.dst AND d.dst = s.dst
    GROUP BY ALL
    """,
)

WEAK_COMPONENTS = build_query(
    ARTICLE_GRAPH_CTES,
    "joined(page_a, page_b) AS (FROM article_edges UNION SELECT page_id, page_id FROM articles)",
    component_labels_cte("components", "joined"),
    """
    SELECT pageid AS page_id, component_id,
           count(*) OVER (PARTITION BY component_id) AS component_size
    FROM components
    """,
)

CLICK_PATHS = build_query(
    ARTICLE_GRAPH_CTES,
    """
    paths(page_id, n_clicks, previous_id) USING KEY (page_id) AS (
        (SELECT page_id, 0::BIGINT, NULL::BIGINT FROM degrees
         ORDER BY out_degree DESC, page_id LIMIT 1)
        UNION ALL
        SELECT dst, min(n_clicks) + 1, min(src) FROM paths JOIN article_edges ON src = page_id
        WHERE dst NOT IN (SELECT page_id FROM recurring.paths) GROUP BY dst)
    """,
    "SELECT * FROM articles LEFT JOIN paths USING (page_id)",
)
