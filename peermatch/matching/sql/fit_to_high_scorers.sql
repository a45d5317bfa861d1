WITH attempts AS ($wide_attempts),
     qualified AS ($high_scorers),
     cells AS (
         SELECT row_key, tenant_id, test_id, row_key IN (SELECT row_key FROM qualified) AS is_qualified,
                unnest(dimensions) AS qualifier, unnest(scores) AS score
         FROM attempts
     ),
     profiles AS (SELECT tenant_id, test_id, qualifier, avg(score) AS usual FROM cells WHERE is_qualified GROUP BY ALL)
SELECT row_key, tenant_id, test_id, is_qualified, count(*)::INTEGER AS n_shared,
       1 / (1 + 0.02::DOUBLE * sqrt(sum((score - usual) ** 2))) * 100 AS similarity
FROM cells JOIN profiles USING (tenant_id, test_id, qualifier)
GROUP BY ALL
