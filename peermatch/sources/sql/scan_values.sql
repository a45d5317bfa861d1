SELECT tenantid, testid, userid, etlinserttime,
       coalesce(qualifiers, []) AS qualifiers, coalesce(cell_texts, []) AS cell_texts
FROM assessment_scores
LEFT JOIN (
    SELECT row_key, list(upper(name) ORDER BY upper(name)) AS qualifiers, list(text ORDER BY upper(name)) AS cell_texts
    FROM (
        UNPIVOT (SELECT * EXCLUDE (tenantid, testid, userid, etlinserttime) FROM assessment_scores)
        ON COLUMNS(* EXCLUDE (row_key)) INTO NAME name VALUE text
    )
    GROUP BY row_key
) USING (row_key)
