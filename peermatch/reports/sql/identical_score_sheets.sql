SELECT min(row_key) AS first_row_key, tenant_id, test_id, count(*) AS n_attempts,
       list(DISTINCT user_id ORDER BY user_id) AS user_ids, list_min(scores) = list_max(scores) AS is_flat
FROM ($wide_attempts)
WHERE n_dims >= 10
GROUP BY tenant_id, test_id, dimensions, scores
HAVING count(DISTINCT user_id) > 1
