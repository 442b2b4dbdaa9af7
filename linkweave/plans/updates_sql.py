"""DuckDB SQL equivalents of the update jobs, written as full recomputations."""

from linkweave.plans.common_sql import (
    COMPONENTS_CTES,
    LINK_EDITS_CTE,
    LINKS_AND_HOPS_CTES,
    PAIRS_CTES,
    component_labels_cte,
    mutual,
    resolved_links_cte,
    build_query,
)

_MERGED_LINKS = f"""{LINK_EDITS_CTE},
    merged AS (
        SELECT pl_from, pl_target_id, pl_from_namespace, change_id AS last_change_id
        FROM last_edits WHERE change_type = 'add'
        UNION ALL
        SELECT pl_from, pl_target_id, min(pl_from_namespace), NULL
        FROM wiki_pagelinks ANTI JOIN last_edits USING (pl_from, pl_target_id)
        WHERE pl_from IS NOT NULL AND pl_target_id IS NOT NULL GROUP BY pl_from, pl_target_id)
"""

_NEW_PAIRS = f"""{_MERGED_LINKS},
    new_links AS (
        SELECT pl_from AS src, page_id AS dst FROM merged JOIN targets ON pl_target_id = lt_id),
    {resolved_links_cte("new_edges", "new_links")}, {mutual("new_pairs", "new_edges")}
"""

PAGELINKS_MERGE = build_query(_MERGED_LINKS, "SELECT * FROM merged")

PAGE_UPSERT = build_query(
    """
    last_edits AS (
        FROM page_changes WHERE page_id IS NOT NULL AND change_type IN ('create', 'move', 'delete')
        QUALIFY row_number() OVER (
            PARTITION BY page_id ORDER BY changed_at DESC, change_id DESC) = 1)
    """,
    """
    SELECT page_id, page_title, page_namespace, page_content_model, page_is_redirect,
           change_id AS last_change_id
    FROM last_edits WHERE change_type != 'delete'
    UNION ALL
    SELECT DISTINCT *, NULL FROM wiki_page ANTI JOIN last_edits USING (page_id)
    WHERE page_id IS NOT NULL
    """,
)

MUTUAL_LINKS_INCREMENTAL = build_query(
    PAIRS_CTES,
    _NEW_PAIRS,
    """
    SELECT *, 'gained' AS effect FROM (FROM new_pairs EXCEPT FROM pairs)
    UNION ALL SELECT *, 'lost' FROM (FROM pairs EXCEPT FROM new_pairs)
    """,
)

COMPONENTS_INCREMENTAL = build_query(
    COMPONENTS_CTES,
    _NEW_PAIRS,
    component_labels_cte("new_components", "new_pairs"),
    """
    SELECT pageid, components.component_id AS old_component_id, new_components.component_id
    FROM components FULL JOIN new_components USING (pageid)
    """,
)

COMPONENT_MERGES_AND_SPLITS = f"""
    SELECT old_component_id, component_id, n_pages,
           CASE WHEN splits AND merges THEN 'split_and_merge' WHEN splits THEN 'split'
                ELSE 'merge' END AS event
    FROM (SELECT old_component_id, component_id, count(*) AS n_pages,
                 count(*) OVER (PARTITION BY old_component_id) > 1 AS splits,
                 count(*) OVER (PARTITION BY component_id) > 1 AS merges
          FROM ({COMPONENTS_INCREMENTAL}) WHERE COLUMNS(*) IS NOT NULL
          GROUP BY old_component_id, component_id)
    WHERE splits OR merges
"""

LINKS_BROKEN_BY_PAGE_EDITS = build_query(
    f"edited AS ({PAGE_UPSERT})",
    """
    SELECT lt_namespace AS namespace, lt_title AS title, page_id, now.page_title AS moved_to,
           count(DISTINCT pl_from) AS n_linking_pages
    FROM wiki_page ANTI JOIN edited USING (page_namespace, page_title)
    JOIN wiki_linktarget ON lt_namespace = page_namespace AND lt_title = page_title
    JOIN wiki_pagelinks ON pl_target_id = lt_id
    LEFT JOIN edited now USING (page_id)
    WHERE page_id IS NOT NULL AND pl_from IS NOT NULL GROUP BY ALL
    """,
)

LINK_GRAPH_REFRESH_JOB = build_query(
    PAIRS_CTES,
    _MERGED_LINKS,
    f"""
    current_pages AS (SELECT page_id, page_title FROM ({PAGE_UPSERT}) WHERE page_namespace = 0),
    deleted AS (
        SELECT page_id FROM page_changes
        WHERE page_id IS NOT NULL AND change_type IN ('create', 'move', 'delete')
        GROUP BY page_id HAVING arg_max(change_type, (changed_at, change_id)) = 'delete'),
    names AS (
        FROM current_pages
        UNION
        FROM (SELECT page_id, page_title FROM main_pages
              UNION SELECT page_id, page_title FROM page_changes
              WHERE page_namespace = 0 AND change_type IN ('create', 'move'))
        SEMI JOIN current_pages USING (page_id) ANTI JOIN current_pages taken USING (page_title)),
    new_links AS (
        SELECT pl_from AS src, names.page_id AS dst
        FROM merged JOIN wiki_linktarget ON pl_target_id = lt_id
        JOIN names ON lt_title = page_title AND lt_namespace = 0
        ANTI JOIN deleted ON pl_from = deleted.page_id),
    new_hops AS (
        SELECT rd_from AS rd_source, names.page_id AS rd_target
        FROM wiki_redirect JOIN names ON rd_title = page_title AND rd_namespace = 0
        ANTI JOIN deleted ON rd_from = deleted.page_id)
    """,
    resolved_links_cte("new_edges", "new_links", "new_hops"),
    mutual("new_pairs", "new_edges"),
    component_labels_cte("new_components", "new_pairs"),
    """
    SELECT page_a, page_b, component_id, pairs.page_a IS NULL AS is_new
    FROM new_pairs LEFT JOIN pairs USING (page_a, page_b) JOIN new_components ON page_a = pageid
    """,
)

LINK_HISTORY = build_query(
    LINK_EDITS_CTE,
    """
    steps AS (
        SELECT pl_from, pl_target_id, changed_at, change_id, change_type FROM edits
        UNION SELECT pl_from, pl_target_id, NULL, NULL, 'add' FROM wiki_pagelinks
        WHERE pl_from IS NOT NULL AND pl_target_id IS NOT NULL),
    switches AS (
        FROM steps QUALIFY change_type != lag(change_type, 1, 'remove') OVER (
            PARTITION BY pl_from, pl_target_id ORDER BY changed_at NULLS FIRST, change_id))
    """,
    """
    SELECT pl_from, pl_target_id, (row_number() OVER link + 1) // 2 AS period_no,
           changed_at AS valid_from, lead(changed_at) OVER link AS valid_to,
           change_id AS opened_by, lead(change_id) OVER link AS closed_by
    FROM switches
    WINDOW link AS (PARTITION BY pl_from, pl_target_id ORDER BY changed_at NULLS FIRST, change_id)
    QUALIFY change_type = 'add'
    """,
)

COMPONENT_TIMELINE = build_query(
    LINKS_AND_HOPS_CTES,
    LINK_EDITS_CTE,
    """
    days AS (
        SELECT day, lag(day) OVER (ORDER BY day) AS eve
        FROM (SELECT make_timestamp(epoch_us(changed_at))::DATE AS day FROM link_changes
              UNION SELECT '-infinity'::DATE)),
    states AS (
        SELECT day, pl_from, pl_target_id, arg_max(change_type, (changed_at, change_id)) AS last
        FROM days JOIN edits ON make_timestamp(epoch_us(changed_at))::DATE <= day GROUP BY ALL),
    present AS (
        SELECT day, pl_from, pl_target_id FROM states WHERE last = 'add'
        UNION FROM (SELECT day, pl_from, pl_target_id FROM days, wiki_pagelinks)
              ANTI JOIN states USING (day, pl_from, pl_target_id)),
    edges AS (
        SELECT day, coalesce(s.rd_target, pl_from) AS src, coalesce(d.rd_target, page_id) AS dst
        FROM present JOIN targets ON pl_target_id = lt_id
        LEFT JOIN hops s ON pl_from = s.rd_source LEFT JOIN hops d ON page_id = d.rd_source),
    pairs AS (FROM edges WHERE src < dst INTERSECT SELECT day, dst, src FROM edges),
    dated_pairs AS (SELECT {day: day, id: src} AS page_a, {day: day, id: dst} AS page_b FROM pairs)
    """,
    component_labels_cte("components", "dated_pairs"),
    """
    sizes AS (
        SELECT component_id.day AS day, count(*) AS size FROM components GROUP BY component_id),
    counts AS (
        SELECT day,
               (SELECT count(*) FROM pairs WHERE day = days.day) AS n_pairs,
               (SELECT count(*) FROM pairs WHERE day = days.eve) AS n_before,
               (SELECT count(*) FROM pairs new JOIN pairs old USING (src, dst)
                WHERE new.day = days.day AND old.day = days.eve) AS n_kept
        FROM days WHERE eve IS NOT NULL)
    """,
    """
    SELECT day, n_pairs, coalesce(sum(size), 0)::BIGINT AS n_pages, count(size) AS n_components,
           coalesce(max(size), 0) AS largest_size,
           n_pairs - n_kept AS n_gained, n_before - n_kept AS n_lost
    FROM counts LEFT JOIN sizes USING (day) GROUP BY day, n_pairs, n_before, n_kept
    """,
)
