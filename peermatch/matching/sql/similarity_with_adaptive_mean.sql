WITH attempts AS ($wide_attempts),
     limits AS (
         SELECT tenant_id, test_id,
                list(round(mean_score, 9) ORDER BY mean_score DESC)[ceil(count(*) / 4)::BIGINT] AS mean_limit
         FROM attempts
         GROUP BY tenant_id, test_id
         HAVING min(n_dims) >= 10
     ),
     qualified AS (
         SELECT * FROM attempts JOIN limits USING (tenant_id, test_id) WHERE round(mean_score, 9) >= mean_limit
     )
SELECT * FROM ($best_pairs) JOIN limits USING (tenant_id, test_id)
