"""DuckDB table expressions that the SQL statements of the jobs are built from.

The SQL follows the definitions as literally as it can, with none of the jobs' shortcuts, so that
it can check them. It expects one view per input dataset.
"""


def build_query(*parts: str) -> str:
    """Join table expressions and a final SELECT into one statement."""
    *tables, select = parts
    return f"WITH RECURSIVE {','.join(tables)} {select}"


LINKS_AND_HOPS_CTES = """
    main_pages AS (SELECT * FROM wiki_page WHERE page_namespace = 0),
    targets AS (
        SELECT lt_id, page_id FROM wiki_linktarget
        JOIN main_pages ON lt_title = page_title AND lt_namespace = page_namespace),
    links AS (
        SELECT pl_from AS src, page_id AS dst
        FROM wiki_pagelinks JOIN targets ON pl_target_id = lt_id),
    hops AS (
        SELECT rd_from AS rd_source, page_id AS rd_target FROM wiki_redirect
        JOIN main_pages ON rd_title = page_title AND rd_namespace = page_namespace)
"""


def resolved_links_cte(name: str, links: str, hops: str = "hops") -> str:
    """Table ``name``: the ``links`` with both ends replaced through ``hops``."""
    return f"""
    {name} AS (
        SELECT coalesce(s.rd_target, src) AS src, coalesce(d.rd_target, dst) AS dst FROM {links}
        LEFT JOIN {hops} s ON src = s.rd_source LEFT JOIN {hops} d ON dst = d.rd_source)
    """


def mutual(name: str, edges: str) -> str:
    """Table ``name``: the distinct pairs that ``edges`` join both ways."""
    return f"""
    {name} AS (
        SELECT src AS page_a, dst AS page_b FROM {edges} WHERE src < dst
        INTERSECT SELECT dst, src FROM {edges})
    """


def component_labels_cte(name: str, pairs: str) -> str:
    """Table ``name``: each end of ``pairs`` with the smallest id that it is connected to."""
    return f"""
    {name}_routes(src, dst) AS (
        SELECT page_a, page_b FROM {pairs} UNION SELECT page_b, page_a FROM {pairs}),
    {name}(pageid, component_id) USING KEY (pageid) AS (
        SELECT DISTINCT src, src FROM {name}_routes
        UNION ALL
        SELECT dst, min(news.component_id)
        FROM {name} news JOIN {name}_routes ON src = news.pageid
        JOIN recurring.{name} known ON dst = known.pageid
        WHERE news.component_id < known.component_id GROUP BY dst)
    """


def label_history_cte(pairs: str) -> str:
    """Table ``history``: every label after every iteration of propagation over ``pairs``."""
    return f"""
    routes(src, dst) AS (
        SELECT page_a, page_b FROM {pairs} UNION SELECT page_b, page_a FROM {pairs}
        UNION SELECT page_a, page_a FROM {pairs} UNION SELECT page_b, page_b FROM {pairs}),
    history(iteration, pageid, component_id, changed) AS (
        SELECT DISTINCT 0::BIGINT, src, src, true FROM routes
        UNION ALL
        SELECT iteration + 1, dst, min(component_id),
               min(component_id) < min(component_id) FILTER (src = dst)
        FROM (SELECT *, bool_or(changed) OVER () AS goes_on FROM history)
        JOIN routes ON src = pageid WHERE goes_on GROUP BY iteration, dst)
    """


EDGES_CTES = f"{LINKS_AND_HOPS_CTES}, {resolved_links_cte('edges', 'links')}"

PAIRS_CTES = f"""{EDGES_CTES}, {mutual("pairs", "edges")},
    partners(pageid, partner) AS (
        SELECT page_a, page_b FROM pairs UNION ALL SELECT page_b, page_a FROM pairs),
    degrees AS (SELECT pageid, count(*) AS degree FROM partners GROUP BY pageid)
"""

COMPONENTS_CTES = f"""{PAIRS_CTES}, {component_labels_cte("components", "pairs")},
    sizes AS (SELECT component_id, count(*) AS "count" FROM components GROUP BY component_id)
"""

TITLES_CTE = """
    titles AS (
        SELECT page_id AS pageid, min(page_title) AS page_title
        FROM main_pages WHERE page_id IS NOT NULL GROUP BY page_id)
"""

REDIRECT_CHAINS_CTES = """
    next_pages AS (
        SELECT rd_source, min(rd_target) AS rd_target FROM hops
        WHERE rd_source IS NOT NULL AND rd_target IS NOT NULL GROUP BY rd_source),
    reached(rd_source, rd_target) AS (
        SELECT * FROM next_pages
        UNION
        SELECT r.rd_source, n.rd_target
        FROM reached r JOIN next_pages n ON r.rd_target = n.rd_source),
    chains AS (
        SELECT rd_source, count(*) AS n_hops,
               min(rd_target) FILTER (rd_target NOT IN (SELECT rd_source FROM next_pages)) AS last
        FROM reached GROUP BY rd_source),
    chain_ends AS (SELECT rd_source, last AS rd_target, n_hops FROM chains WHERE last IS NOT NULL)
"""

EDGE_LIST_CTE = """
    edge_list AS (SELECT * FROM related_pairs WHERE page_a IS NOT NULL AND page_b IS NOT NULL)
"""

LINK_EDITS_CTE = """
    edits AS (
        SELECT DISTINCT * FROM link_changes
        WHERE pl_from IS NOT NULL AND pl_target_id IS NOT NULL
          AND change_type IN ('add', 'remove')),
    last_edits AS (
        SELECT *, count(*) OVER (PARTITION BY pl_from, pl_target_id) AS n_changes FROM edits
        QUALIFY row_number() OVER (
            PARTITION BY pl_from, pl_target_id ORDER BY changed_at DESC, change_id DESC) = 1)
"""

JSON_FIELDS_CTES = r"""
    lines AS (
        SELECT line_id, dataset, regexp_full_match(raw_line, '[ \t]*') AS is_blank,
               CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{')
                    THEN raw_line END AS body
        FROM dump_lines),
    fields AS (
        SELECT line_id, dataset, field.key AS name, field.type AS kind, field.value ->> '$' AS text
        FROM lines, json_each(body) field
        QUALIFY row_number() OVER (PARTITION BY line_id, field.key ORDER BY field.id DESC) = 1)
"""

_JSON_COLUMNS = {
    "page": {
        "page_id": "BIGINT",
        "page_title": "VARCHAR",
        "page_namespace": "INTEGER",
        "page_content_model": "VARCHAR",
        "page_is_redirect": "VARCHAR",
    },
    "pagelinks": {
        "pl_from": "BIGINT",
        "pl_from_namespace": "INTEGER",
        "pl_target_id": "BIGINT",
    },
    "redirect": {"rd_from": "BIGINT", "rd_namespace": "INTEGER", "rd_title": "VARCHAR"},
    "linktarget": {"lt_id": "BIGINT", "lt_title": "VARCHAR", "lt_namespace": "INTEGER"},
}


def typed_lines_cte(name: str, dataset: str) -> str:
    """Table ``name``: each line of ``dataset`` with its ``status`` and its typed columns."""
    columns, checks = [], []
    for column, sql_type in _JSON_COLUMNS[dataset].items():
        value = "text"
        if sql_type != "VARCHAR":
            value = (
                f"CASE WHEN kind LIKE '%BIGINT' THEN try_cast(text AS {sql_type}) END"
            )
            checks.append(f"(name = '{column}' AND kind != 'NULL' AND {value} IS NULL)")
        columns.append(f"max({value}) FILTER (name = '{column}') AS {column}")
    return f"""
    {name} AS (
        SELECT line_id, {", ".join(columns)},
               CASE WHEN is_blank THEN 'blank' WHEN body IS NULL THEN 'malformed'
                    WHEN bool_or({" OR ".join(checks)}) THEN 'mistyped' ELSE 'loaded' END AS status
        FROM lines LEFT JOIN fields USING (line_id, dataset)
        WHERE dataset = '{dataset}' GROUP BY line_id, is_blank, body)
    """


# The export's tables, under the names of the dump tables that they stand in for.
JSON_DUMP_CTES = ",".join(
    [
        JSON_FIELDS_CTES,
        *(typed_lines_cte(f"wiki_{name}", name) for name in _JSON_COLUMNS),
    ]
)
