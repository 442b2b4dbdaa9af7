"""DuckDB reference queries for the redirect jobs."""

from linkweave.plans.common_sql import (
    REDIRECT_CHAINS_CTES,
    LINKS_AND_HOPS_CTES,
    PAIRS_CTES,
    mutual,
    build_query,
)

REDIRECT_TITLES = (
    "SELECT DISTINCT rd_from AS redirect_id, rd_title AS target_id FROM wiki_redirect"
)

MAIN_NAMESPACE_REDIRECTS = "SELECT * FROM wiki_redirect WHERE rd_namespace = 0"

REDIRECT_MAP = build_query(LINKS_AND_HOPS_CTES, "SELECT * FROM hops")

REDIRECT_CHAINS = build_query(
    LINKS_AND_HOPS_CTES, REDIRECT_CHAINS_CTES, "SELECT * FROM chain_ends"
)

REDIRECT_CYCLES = build_query(
    LINKS_AND_HOPS_CTES,
    REDIRECT_CHAINS_CTES,
    """
    SELECT rd_source, min(rd_target) AS cycle_id, count(*) AS cycle_length,
           bool_or(rd_source = rd_target) AS on_cycle
    FROM reached WHERE rd_target IN (SELECT rd_source FROM reached WHERE rd_source = rd_target)
    GROUP BY rd_source
    """,
)

REDIRECT_AUDIT = build_query(
    """
    sources AS (SELECT DISTINCT rd_from AS id FROM wiki_redirect WHERE rd_from IS NOT NULL),
    flags AS (
        SELECT DISTINCT page_id AS id FROM wiki_page
        WHERE page_is_redirect = 'true' AND page_id IS NOT NULL),
    destinations AS (
        SELECT rd_from AS id, count(DISTINCT page_id) AS n_ids, min(page_id) AS destination,
               bool_or(page_namespace = 0) AS in_main
        FROM wiki_redirect JOIN wiki_page ON rd_title = page_title AND rd_namespace = page_namespace
        WHERE page_id IS NOT NULL GROUP BY rd_from)
    """,
    """
    SELECT id AS page_id,
           CASE WHEN id NOT IN (FROM sources) THEN 'no_redirect_row'
                WHEN n_ids IS NULL THEN 'broken'
                WHEN n_ids > 1 THEN 'ambiguous'
                WHEN destination = id THEN 'self'
                WHEN NOT in_main THEN 'other_namespace'
                WHEN destination IN (FROM sources) THEN 'double'
                ELSE 'ok' END AS status,
           id IN (FROM flags) AS flagged
    FROM (FROM sources UNION FROM flags) LEFT JOIN destinations USING (id)
    """,
)

REDIRECT_USAGE = build_query(
    LINKS_AND_HOPS_CTES,
    "distinct_links AS (SELECT DISTINCT * FROM links)",
    """
    SELECT rd_source, rd_target, count(DISTINCT via.src) AS n_linking_pages,
           count(DISTINCT direct.src) AS n_also_direct
    FROM hops LEFT JOIN distinct_links via ON via.dst = rd_source
    LEFT JOIN distinct_links direct ON direct.src = via.src AND direct.dst = rd_target
    WHERE rd_source IS NOT NULL AND rd_target IS NOT NULL GROUP BY ALL
    """,
)

REDIRECT_EFFECT_ON_PAIRS = build_query(
    PAIRS_CTES,
    mutual("plain", "links"),
    """
    SELECT *, 'gained' AS effect FROM (FROM pairs EXCEPT FROM plain)
    UNION ALL SELECT *, 'lost' FROM (FROM plain EXCEPT FROM pairs)
    """,
)
