SELECT tenant_id, test_id, user_id, similar_user_id, similarity, row_key,
       row_key IN (SELECT row_key FROM stored_pairs) AS was_stored
FROM ($publish_similar_people)
SEMI JOIN (
    SELECT tenant_id, test_id
    FROM ($wide_attempts)
    WHERE etlinserttime >= '2024-06-21 00:00:00.000' AND etlinserttime < '2024-06-28 12:00:00.000'
) USING (tenant_id, test_id)
