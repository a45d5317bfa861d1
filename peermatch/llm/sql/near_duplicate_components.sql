WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT doc_id, concat_ws(' ', unnest(words[:-4]), unnest(words[2:-3]), unnest(words[3:-2]), unnest(words[4:])) AS shingle
    FROM worded WHERE len(words) >= 4
    UNION
    SELECT doc_id, array_to_string(words, ' ') FROM worded WHERE len(words) BETWEEN 1 AND 3
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT src, dst
    FROM (
        SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes s ON s.doc_id = src JOIN sizes d ON d.doc_id = dst
    WHERE 100 * common >= 85 * (s.n + d.n - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
