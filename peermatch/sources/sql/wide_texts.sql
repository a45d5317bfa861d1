-- The rows of the wide table as text attempts.
SELECT row_key, tenantid, testid, userid, etlinserttime,
       coalesce(dimensions, []) AS dimensions, coalesce(score_texts, []) AS score_texts
FROM assessment_scores
LEFT JOIN (
    SELECT row_key, list(qualifier ORDER BY qualifier) AS dimensions, list(text ORDER BY qualifier) AS score_texts
    FROM ($wide_cells)
    GROUP BY row_key
) USING (row_key)
