"""Brute-force DuckDB SQL equivalents of two corpus jobs, run over views of their input tables."""

WINDOW_DEDUPLICATION = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN md5(string_agg(word, ' ') OVER ahead)
                  END AS digest
        FROM words
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
    starts AS (SELECT *, count(digest) OVER (PARTITION BY digest) > 1 AS repeats FROM windows),
    judged AS (
        SELECT *, bool_or(repeats) OVER (
            PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
        FROM starts)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
               AS kept_sha256
    FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_EMBEDDINGS = """
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
          AND len(list_filter(embedding, lambda x: x != 0)) > 0),
    links(src, dst) AS (
        SELECT a.vec_id, b.vec_id
        FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
        WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93),
    components(vec_id, component_id) USING KEY (vec_id) AS (
        SELECT vec_id, vec_id FROM embeddings
        UNION ALL
        SELECT dst, min(news.component_id)
        FROM components news JOIN links ON src = news.vec_id
        JOIN recurring.components known ON dst = known.vec_id
        WHERE news.component_id < known.component_id GROUP BY dst)
    SELECT vec_id, count(dst) AS n_links, component_id, vec_id = component_id AS kept
    FROM components LEFT JOIN links ON src = vec_id GROUP BY vec_id, component_id
"""
