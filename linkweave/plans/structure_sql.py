"""DuckDB reference queries for the common-neighbour jobs."""

from linkweave.plans.common_sql import PAIRS_CTES, build_query

_COMMON_NEIGHBOURS_CTES = f"""{PAIRS_CTES},
    shared AS (
        SELECT a.pageid AS src, b.pageid AS dst, count(*) AS n_shared
        FROM partners a JOIN partners b USING (partner) WHERE a.pageid != b.pageid GROUP BY ALL)
"""

TRIANGLE_COUNTS = build_query(
    _COMMON_NEIGHBOURS_CTES,
    """
    SELECT pageid, count(*) AS degree, (coalesce(sum(n_shared), 0) // 2)::BIGINT AS n_triangles,
           coalesce(sum(n_shared) / (count(*) * (count(*) - 1)), 0) AS clustering
    FROM partners LEFT JOIN shared ON pageid = src AND partner = dst GROUP BY pageid
    """,
)

SUGGESTED_LINKS = build_query(
    _COMMON_NEIGHBOURS_CTES,
    """
    SELECT src AS pageid,
           row_number() OVER (PARTITION BY src ORDER BY n_shared DESC, dst) AS place,
           dst AS suggested_id, n_shared
    FROM shared ANTI JOIN edges USING (src, dst) WHERE n_shared >= 3 QUALIFY place <= 5
    """,
)
