WITH judged AS (
    SELECT row_key, parts, $percent_number AS similarity,
           CASE WHEN len(parts) < 5 THEN 'short_key'
                WHEN len(parts) > 5 THEN 'ambiguous_key'
                WHEN $tenant_salt IS DISTINCT FROM parts[1] THEN 'bad_salt'
                WHEN parts[4] = parts[5] THEN 'self_pair'
                WHEN similarity IS NULL THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM (SELECT *, string_split(row_key, '_') AS parts, parts[2] AS tenantid FROM stored_pairs)
)
SELECT row_key, status, parts[1] AS salt, parts[2] AS tenant_id, parts[3] AS test_id, parts[4] AS user_id,
       parts[5] AS similar_user_id, similarity
FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT row_key, status FROM judged WHERE status != 'ok'
