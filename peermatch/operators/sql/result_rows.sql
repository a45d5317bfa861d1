-- The matching pairs of people in `qualified`, in both directions and with their keys.
SELECT $tenant_salt AS salt, tenantid AS tenant_id, test_id, user_id, similar_user_id, similarity,
       concat_ws('_', salt, tenantid, test_id, user_id, similar_user_id) AS row_key
FROM (
    SELECT tenant_id AS tenantid, test_id, similarity,
           unnest([user_a, user_b]) AS user_id, unnest([user_b, user_a]) AS similar_user_id
    FROM ($best_pairs)
)
