"""DuckDB queries for the ground-truth labels used to evaluate the machine learning jobs."""

from linkweave.plans.articles_sql import ARTICLE_GRAPH_CTES
from linkweave.plans.common_sql import build_query

HELD_OUT_TOPICS = (
    "SELECT page_id, topic FROM page_topics WHERE held_out AND topic IS NOT NULL"
)

OPEN_ONE_WAY_EDGES = build_query(
    ARTICLE_GRAPH_CTES,
    """
    answers AS (
        SELECT coalesce(d.rd_target, page_id) AS src, coalesce(s.rd_target, pl_from) AS dst,
               min(changed_at) AS answered_at
        FROM link_changes JOIN targets ON pl_target_id = lt_id
        LEFT JOIN hops s ON pl_from = s.rd_source LEFT JOIN hops d ON page_id = d.rd_source
        WHERE change_type = 'add' GROUP BY ALL)
    """,
    """
    SELECT src, dst, answered_at IS NOT NULL AS is_answered_later
    FROM (FROM article_edges EXCEPT FROM two_way) LEFT JOIN answers USING (src, dst)
    WHERE answered_at IS NULL OR answered_at >= '2024-03-11 00:00:00+00'
    """,
)
