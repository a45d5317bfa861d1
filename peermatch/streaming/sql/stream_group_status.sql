WITH attempts AS ($wide_attempts)
SELECT tenant_id, test_id, count(*) AS n_attempts, count(*) FILTER (n_dims < 10) AS n_short, is_percent,
       count(*) FILTER (mean_score >= if(is_percent, 70, 7)) AS n_high,
       n_short = 0 AND n_high >= 2 AS is_ready, max(etlinserttime) AS last_load
FROM ($scaled_attempts)
GROUP BY tenant_id, test_id, is_percent
