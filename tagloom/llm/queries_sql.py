"""Naive DuckDB SQL reference implementations of the exact and near-duplicate `queries`."""

EXACT_DUPLICATES_SQL = r"""
    SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
        sha256(normalized) AS text_sha256
    FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalized FROM documents)
    WINDOW equal AS (PARTITION BY normalized)"""

NEAR_DUPLICATES_SQL = r"""
    WITH RECURSIVE lowered AS (
        SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents),
    split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
    placed AS (SELECT doc_id, len(words) AS n, generate_subscripts(words, 1) AS i, unnest(words) AS word FROM split),
    shingles AS (
        SELECT DISTINCT doc_id,
            string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS gram
        FROM placed QUALIFY i <= greatest(n - 4, 1)),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (gram)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS target FROM documents
        UNION SELECT doc_id, other FROM reached JOIN links ON one = target)
    SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles, component_id
    FROM (SELECT doc_id, min(target) AS component_id FROM reached GROUP BY doc_id) r"""
