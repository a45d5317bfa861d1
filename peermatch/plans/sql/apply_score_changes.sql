SELECT row_key, tenantid, testid, userid, etlinserttime, dimensions, score_texts,
       CASE WHEN change_id IS NULL THEN 'kept'
            WHEN row_key IN (SELECT row_key FROM assessment_scores) THEN 'replaced'
            ELSE 'added' END AS origin
FROM ($merged_scores)
