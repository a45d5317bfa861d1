WITH present AS (
    SELECT tenantid AS tenant_id, coalesce(testid, 'null') AS test_id, list(DISTINCT $padded_user) AS people
    FROM assessment_scores
    WHERE userid IS NOT NULL
    GROUP BY ALL
)
SELECT row_key, CASE WHEN has_user THEN 'similar_user' WHEN has_similar_user THEN 'user' ELSE 'both' END AS departed
FROM (
    SELECT row_key, coalesce(list_contains(people, user_id), false) AS has_user,
           coalesce(list_contains(people, similar_user_id), false) AS has_similar_user
    FROM ($typed_result_rows) LEFT JOIN present USING (tenant_id, test_id)
    WHERE status = 'ok'
)
WHERE NOT (has_user AND has_similar_user)
