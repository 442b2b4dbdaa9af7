"""DuckDB reference queries for the read and format conversion jobs."""

from linkweave.plans.common_sql import (
    JSON_DUMP_CTES,
    JSON_FIELDS_CTES,
    build_query,
    typed_lines_cte,
)
from linkweave.sources.schemas import DUMP_TABLES

SCAN_PARQUET = "SELECT * FROM wiki_page"

REGISTER_VIEWS = """
    SELECT 'page' AS view_name, page_namespace AS namespace, count(*) AS n_rows
    FROM wiki_page GROUP BY ALL
    UNION ALL SELECT 'pagelinks', pl_from_namespace, count(*) FROM wiki_pagelinks GROUP BY ALL
    UNION ALL SELECT 'redirect', rd_namespace, count(*) FROM wiki_redirect GROUP BY ALL
    UNION ALL SELECT 'linktarget', lt_namespace, count(*) FROM wiki_linktarget GROUP BY ALL
"""

SINK_PARQUET = "SELECT * FROM wiki_page WHERE page_namespace = 0"

SINK_JSON = "SELECT * FROM wiki_page"

SCAN_JSON_TYPED = build_query(
    JSON_FIELDS_CTES,
    typed_lines_cte("page_lines", "page"),
    "SELECT * EXCLUDE (line_id, status) FROM page_lines WHERE status != 'blank'",
)

SCAN_JSON_INFERRED = build_query(
    JSON_FIELDS_CTES,
    """
    typed AS (
        SELECT dataset, name,
               CASE WHEN kind LIKE '%BIGINT' AND try_cast(text AS BIGINT) IS NOT NULL THEN 'bigint'
                    WHEN kind IN ('UBIGINT', 'DOUBLE') THEN 'double'
                    WHEN kind = 'OBJECT' THEN 'struct'
                    WHEN kind = 'VARCHAR' THEN 'string'
                    WHEN kind != 'NULL' THEN lower(kind) END AS value_type
        FROM fields)
    """,
    """
    SELECT dataset, name AS field_name,
           CASE WHEN count(DISTINCT value_type) = 1 THEN min(value_type)
                WHEN bool_and(value_type IN ('bigint', 'double')) THEN 'double'
                ELSE 'string' END AS field_type,
           count(value_type) AS n_values
    FROM typed GROUP BY dataset, name
    """,
)

JSON_TO_PARQUET_INGEST = build_query(
    JSON_DUMP_CTES,
    " UNION ALL ".join(f"""
        SELECT '{name}' AS dataset, count(*) AS n_lines,
               count(*) FILTER (status = 'blank') AS n_blank,
               count(*) FILTER (status = 'malformed') AS n_malformed,
               count(*) FILTER (status = 'mistyped') AS n_mistyped,
               count(*) FILTER (status = 'loaded') AS n_loaded
        FROM wiki_{name}
        """ for name in DUMP_TABLES),
)

JSONL_FOLDER_INGEST = build_query(
    JSON_FIELDS_CTES,
    f"""
    columns AS ({SCAN_JSON_INFERRED}),
    sizes AS (SELECT dataset, count(body) AS n_rows FROM lines GROUP BY dataset),
    cells AS (
        SELECT columns.*, if(field_type = 'string', text, NULL) AS string,
               if(field_type IN ('bigint', 'double'), try_cast(text AS DOUBLE), NULL) AS number,
               if(field_type = 'double', (number + 0)::VARCHAR, text) AS identity
        FROM columns JOIN fields ON columns.dataset = fields.dataset AND field_name = name)
    """,
    """
    SELECT dataset, field_name, n_rows, n_rows - n_values AS n_null,
           if(field_type IN ('array', 'struct'), NULL, count(DISTINCT identity)) AS n_distinct,
           min(number) AS min_number, max(number) AS max_number,
           min(string) AS min_text, max(string) AS max_text
    FROM cells JOIN sizes USING (dataset)
    GROUP BY dataset, field_name, field_type, n_rows, n_values
    """,
)
