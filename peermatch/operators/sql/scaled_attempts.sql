-- The rows of `attempts` with their test's scale and smallest number of scores.
SELECT *, coalesce(max(list_max(scores)) OVER test > 10, false) AS is_percent, min(n_dims) OVER test AS min_dims
FROM attempts
WINDOW test AS (PARTITION BY tenant_id, test_id)
