WITH judged AS (
    SELECT *, 2 * count(*) FILTER (n_dims >= 10 AND list_max(scores) > 10) OVER test
                  > count(*) FILTER (n_dims >= 10) OVER test AS is_mostly_percent,
           CASE WHEN n_dims < 10 THEN 'short'
                WHEN list_max(scores) > 10 AND NOT is_mostly_percent THEN 'stray_score' END AS fault
    FROM ($wide_attempts)
    WINDOW test AS (PARTITION BY tenant_id, test_id)
), attempts AS (
    SELECT * FROM judged WHERE fault IS NULL
)
SELECT row_key, tenant_id, test_id, user_id, fault,
       count(*) OVER (PARTITION BY tenant_id, test_id) AS n_spoilers, n_lost
FROM judged
JOIN (SELECT tenant_id, test_id, count(*) AS n_lost FROM ($high_scorers) GROUP BY ALL) USING (tenant_id, test_id)
WHERE fault IS NOT NULL AND n_lost > 1
