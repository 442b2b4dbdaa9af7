"""DuckDB reference queries for the dump data quality checks."""

from linkweave.plans.common_sql import PAIRS_CTES, build_query

INPUT_CHECK = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) = 0 AS is_empty, count(*) AS n_rows,
           count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in required_columns)}) AS n_incomplete,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_repeats
    FROM {table}
    """
    for table, *required_columns in [
        ("wiki_page", "page_id", "page_title", "page_namespace"),
        ("wiki_pagelinks", "pl_from", "pl_target_id"),
        ("wiki_redirect", "rd_from", "rd_namespace", "rd_title"),
        ("wiki_linktarget", "lt_id", "lt_title", "lt_namespace"),
    ]
)

DUMP_KEY_CONFLICTS = build_query(
    """
    meanings(key_name, id, namespace, title) AS (
        SELECT 'page_id', page_id, page_namespace, page_title FROM wiki_page
        UNION SELECT 'lt_id', lt_id, lt_namespace, lt_title FROM wiki_linktarget
        UNION SELECT 'rd_from', rd_from, rd_namespace, rd_title FROM wiki_redirect),
    complete AS (
        FROM meanings WHERE id IS NOT NULL AND namespace IS NOT NULL AND title IS NOT NULL)
    """,
    """
    SELECT key_name, key_value, count(*) AS n_meanings
    FROM (SELECT key_name, id::VARCHAR AS key_value FROM complete
          UNION ALL
          SELECT 'page_title', namespace || ':' || title FROM complete WHERE key_name = 'page_id')
    GROUP BY key_name, key_value HAVING count(*) > 1
    """,
)

STAGE_COUNTS = build_query(
    PAIRS_CTES,
    " UNION ALL ".join(
        f"SELECT '{stage}' AS stage, count(*) AS n_rows FROM {stage}"
        for stage in ("targets", "links", "hops", "edges", "pairs")
    ),
)

_NAMED_TARGETS_CTE = """
    named AS (
        SELECT *, EXISTS (FROM wiki_page
                          WHERE page_title = lt_title AND page_namespace = lt_namespace) AS has_page
        FROM wiki_linktarget WHERE lt_id IS NOT NULL)
"""

LINK_LOSS_REPORT = build_query(
    _NAMED_TARGETS_CTE,
    """
    SELECT CASE WHEN pl_from IS NULL OR pl_target_id IS NULL THEN 'null_end'
                WHEN pl_target_id NOT IN (SELECT lt_id FROM named) THEN 'unknown_target'
                WHEN pl_target_id IN (SELECT lt_id FROM named WHERE has_page AND lt_namespace = 0)
                    THEN 'article'
                WHEN pl_target_id IN (SELECT lt_id FROM named WHERE has_page) THEN 'other_namespace'
                ELSE 'missing_page' END AS outcome,
           count(*) AS n_links, count(DISTINCT pl_target_id) AS n_targets
    FROM wiki_pagelinks GROUP BY outcome
    """,
)

WANTED_PAGES = build_query(
    _NAMED_TARGETS_CTE,
    """
    SELECT lt_namespace, lt_title, count(DISTINCT pl_from) AS n_linking_pages
    FROM named JOIN wiki_pagelinks ON pl_target_id = lt_id
    WHERE NOT has_page AND lt_namespace IS NOT NULL AND lt_title IS NOT NULL AND pl_from IS NOT NULL
    GROUP BY ALL
    """,
)

WANTED_TITLE_MATCHES = build_query(
    """
    loose_pages AS (
        SELECT *, trim(regexp_replace(lower(nfc_normalize(page_title)), '[ _]+', '_', 'g'), '_')
                  AS loose
        FROM wiki_page WHERE page_id IS NOT NULL),
    missing AS (
        SELECT *, trim(regexp_replace(lower(nfc_normalize(lt_title)), '[ _]+', '_', 'g'), '_')
                  AS loose
        FROM wiki_linktarget
        ANTI JOIN loose_pages ON page_title = lt_title AND page_namespace = lt_namespace)
    """,
    """
    SELECT DISTINCT lt_id, lt_title, page_id, page_title FROM missing JOIN loose_pages USING (loose)
    WHERE page_namespace = lt_namespace AND loose != '' AND lt_id IS NOT NULL
    """,
)

NAMESPACE_LINK_MATRIX = build_query(
    _NAMED_TARGETS_CTE,
    """
    SELECT pl_from_namespace AS from_namespace, lt_namespace AS to_namespace, count(*) AS n_links,
           count(DISTINCT pl_from) AS n_sources, count(*) FILTER (NOT has_page) AS n_missing
    FROM (SELECT DISTINCT pl_from, pl_from_namespace, lt_namespace, lt_title, has_page
          FROM wiki_pagelinks JOIN named ON pl_target_id = lt_id)
    WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
    """,
)

DUMP_CLEANUP_JOB = build_query(
    """
    complete_page AS (
        SELECT page_id, page_title, page_namespace FROM wiki_page
        WHERE COLUMNS('page_(id|title|namespace)') IS NOT NULL),
    complete_linktarget AS (FROM wiki_linktarget WHERE COLUMNS(*) IS NOT NULL),
    complete_redirect AS (
        SELECT rd_from, rd_namespace, rd_title FROM wiki_redirect
        WHERE COLUMNS('rd_(from|namespace|title)') IS NOT NULL),
    complete_pagelinks AS (
        SELECT pl_from, pl_target_id FROM wiki_pagelinks
        WHERE pl_from IS NOT NULL AND pl_target_id IS NOT NULL),
    unique_page AS (
        FROM (SELECT DISTINCT * FROM complete_page)
        QUALIFY count(*) OVER (PARTITION BY page_id) = 1
            AND count(*) OVER (PARTITION BY page_namespace, page_title) = 1),
    unique_linktarget AS (
        FROM (SELECT DISTINCT * FROM complete_linktarget)
        QUALIFY count(*) OVER (PARTITION BY lt_id) = 1),
    unique_redirect AS (
        FROM (SELECT DISTINCT * FROM complete_redirect)
        QUALIFY count(*) OVER (PARTITION BY rd_from) = 1),
    unique_pagelinks AS (SELECT DISTINCT * FROM complete_pagelinks),
    kept_page AS (FROM unique_page),
    kept_linktarget AS (FROM unique_linktarget),
    kept_redirect AS (
        FROM unique_redirect SEMI JOIN kept_page source ON rd_from = source.page_id
        SEMI JOIN kept_page ON rd_namespace = page_namespace AND rd_title = page_title),
    kept_pagelinks AS (
        FROM unique_pagelinks SEMI JOIN kept_page ON pl_from = page_id
        SEMI JOIN kept_linktarget ON pl_target_id = lt_id)
    """,
    " UNION ALL ".join(
        f"""
        SELECT 'wiki_{name}' AS table_name, '{outcome}' AS outcome,
               (SELECT count(*) FROM {before}) - (SELECT count(*) FROM {after}) AS n_rows
        WHERE n_rows > 0
        """
        for name in ("page", "pagelinks", "redirect", "linktarget")
        for outcome, before, after in [
            ("incomplete", f"wiki_{name}", f"complete_{name}"),
            ("repeat", f"complete_{name}", f"(SELECT DISTINCT * FROM complete_{name})"),
            ("conflict", f"(SELECT DISTINCT * FROM complete_{name})", f"unique_{name}"),
            ("dangling", f"unique_{name}", f"kept_{name}"),
            ("kept", f"kept_{name}", "range(0)"),
        ]
    ),
)
