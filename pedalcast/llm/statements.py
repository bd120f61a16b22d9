"""DuckDB SQL reference implementations of selected corpus jobs, used to verify them in tests."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER later, lead(word, 2) OVER later,
                                      lead(word, 3) OVER later) AS shingle
    FROM (
        SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i
        FROM texts
    )
    WINDOW later AS (PARTITION BY doc_id ORDER BY i)
    QUALIFY i <= greatest(n - 3, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS overlap
        FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id != y.doc_id
        GROUP BY ALL
    ) JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * overlap >= 85 * (x.size + y.size - overlap)
), reached AS (
    SELECT doc_id, doc_id AS other FROM texts
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, size AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes
"""

EXACT_TOP_SCORES = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.v, c.v)])::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND q.vec_id != c.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""

DOCUMENTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT doc_id, source, line, i,
           regexp_replace(line, '^[ \t\v\f\r]+|[ \t\v\f\r]+$', '', 'g') AS key
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS i
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
    )
), judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, key) AS pages,
           (SELECT count(*) FROM documents d WHERE d.source IS NOT DISTINCT FROM lines.source) AS n
    FROM lines
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
           coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (NOT goes), '') AS kept
    FROM (SELECT *, key != '' AND pages >= 5 AND 10 * pages > n AS goes FROM judged)
    GROUP BY doc_id
)
SELECT doc_id, source, kept AS text,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped, 0) AS n_dropped
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
