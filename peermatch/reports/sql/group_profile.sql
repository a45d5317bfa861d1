WITH attempts AS ($wide_attempts)
SELECT tenant_id, test_id, count(*) AS n_attempts, count(DISTINCT user_id) AS n_people,
       min_dims, max(n_dims) AS max_dims, is_percent,
       count(*) FILTER (min_dims >= 10 AND mean_score >= if(is_percent, 70, 7)) AS n_qualified,
       CASE WHEN min_dims < 10 THEN 'short' WHEN n_qualified < 2 THEN 'too_few' ELSE 'compared' END AS status
FROM ($scaled_attempts)
GROUP BY tenant_id, test_id, min_dims, is_percent
