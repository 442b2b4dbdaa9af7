"""DuckDB reference queries for the link jobs."""

from linkweave.plans.common_sql import (
    REDIRECT_CHAINS_CTES,
    EDGES_CTES,
    LINKS_AND_HOPS_CTES,
    PAIRS_CTES,
    mutual,
    resolved_links_cte,
    build_query,
)

MUTUAL_LINKS = build_query(PAIRS_CTES, "SELECT * FROM pairs")

MUTUAL_LINKS_CHAINED = build_query(
    LINKS_AND_HOPS_CTES,
    REDIRECT_CHAINS_CTES,
    resolved_links_cte("edges", "links", "chain_ends"),
    mutual("pairs", "edges"),
    "SELECT * FROM pairs",
)

MUTUAL_LINKS_DIRECTED = build_query(
    LINKS_AND_HOPS_CTES,
    """
    all_links AS (
        SELECT pl_from AS src, page_id AS dst
        FROM wiki_pagelinks JOIN wiki_linktarget ON pl_target_id = lt_id
        JOIN wiki_page ON lt_title = page_title AND lt_namespace = page_namespace)
    """,
    resolved_links_cte("edges", "all_links"),
    """
    SELECT DISTINCT there.src AS page_a, there.dst AS page_b
    FROM edges there SEMI JOIN edges back ON there.src = back.dst AND there.dst = back.src
    """,
)

MAIN_NAMESPACE_PAGES = "SELECT * FROM wiki_page WHERE page_namespace = 0"

LINK_TARGETS = build_query(LINKS_AND_HOPS_CTES, "SELECT * FROM targets")

LINK_EDGES = build_query(
    LINKS_AND_HOPS_CTES, "SELECT src AS source_id, dst AS target_id FROM links"
)

RESOLVED_EDGES = build_query(
    EDGES_CTES, "SELECT src AS source_final, dst AS target_final FROM edges"
)

BACKLINK_INDEX = build_query(
    LINKS_AND_HOPS_CTES,
    """
    entries(page_id, source_id, via_id) AS (
        SELECT dst, src, NULL::BIGINT FROM links WHERE src IS NOT NULL AND dst IS NOT NULL
        UNION
        SELECT rd_target, src, dst FROM links JOIN hops ON dst = rd_source
        WHERE src IS NOT NULL AND rd_target != rd_source),
    sources AS (
        SELECT page_id AS source_id, min(page_title) AS source_title FROM wiki_page GROUP BY ALL)
    """,
    """
    SELECT page_id,
           row_number() OVER (
               PARTITION BY page_id ORDER BY source_title NULLS LAST, source_id, via_id NULLS FIRST
           ) AS place,
           source_id, source_title, via_id
    FROM entries LEFT JOIN sources USING (source_id)
    """,
)
