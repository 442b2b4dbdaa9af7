"""DuckDB reference queries for link table profiling, with exact values for the approximate jobs."""

from linkweave.plans.common_sql import build_query

EXACT_INLINK_COUNTS = """
    SELECT pl_target_id, count(DISTINCT pl_from) AS n_sources FROM wiki_pagelinks
    WHERE pl_from IS NOT NULL AND pl_target_id IS NOT NULL GROUP BY ALL
"""

OUTLINK_COUNTS_BY_NAMESPACE = """
    SELECT pl_from_namespace, list(n_links) AS counts
    FROM (SELECT pl_from_namespace, pl_from, count(DISTINCT pl_target_id) AS n_links
          FROM wiki_pagelinks WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
"""

HEAVY_LINK_TARGETS = """
    SELECT pl_target_id, count(*) AS n_rows FROM wiki_pagelinks WHERE pl_target_id IS NOT NULL
    GROUP BY pl_target_id QUALIFY count(*) / sum(count(*)) OVER () >= 0.002
"""

# Prefix filter: similar pages share 4+ targets, so each page's 3 most frequent can be skipped.
SIMILAR_PAGES_BY_LINKS = build_query(
    """
    links AS (
        SELECT pl_from, pl_target_id, count(*) OVER (PARTITION BY pl_target_id) AS frequency
        FROM (SELECT DISTINCT pl_from, pl_target_id FROM wiki_pagelinks)
        WHERE pl_from IS NOT NULL AND pl_target_id IS NOT NULL),
    sets AS (
        SELECT pl_from, list(pl_target_id) AS targets
        FROM links GROUP BY pl_from HAVING count(*) >= 5),
    rarer AS (
        FROM links SEMI JOIN sets USING (pl_from)
        QUALIFY row_number() OVER (PARTITION BY pl_from ORDER BY frequency DESC, pl_target_id) > 3),
    couples AS (
        SELECT DISTINCT a.pl_from AS page_a, b.pl_from AS page_b
        FROM rarer a JOIN rarer b USING (pl_target_id) WHERE a.pl_from < b.pl_from)
    """,
    """
    SELECT page_a, page_b,
           len(list_intersect(a.targets, b.targets)) / list_unique(a.targets || b.targets)
               AS similarity
    FROM couples JOIN sets a ON page_a = a.pl_from JOIN sets b ON page_b = b.pl_from
    WHERE similarity >= 0.7
    """,
)
