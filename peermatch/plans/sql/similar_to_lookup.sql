SELECT request_id, substr(row_key, length(prefix) + 1) AS similar_user_id, $percent_number AS similarity
FROM (
    SELECT DISTINCT request_id,
           $tenant_salt || '_' || tenantid || '_' || coalesce(testid, 'null') || '_' || $padded_user || '_' AS prefix
    FROM lookup_requests
)
JOIN stored_pairs ON left(row_key, 10) = left(prefix, 10) AND starts_with(row_key, prefix)
