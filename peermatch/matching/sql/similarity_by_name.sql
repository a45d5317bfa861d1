WITH cells AS (
    SELECT row_key, tenant_id, test_id, user_id, unnest(dimensions) AS qualifier, unnest(scores) AS score
    FROM ($wide_qualified)
)
SELECT tenant_id, test_id, user_a, user_b, max(similarity) AS similarity
FROM (
    SELECT tenant_id, test_id, a.user_id AS user_a, b.user_id AS user_b,
           1 / (1 + 0.02::DOUBLE * sqrt(sum((a.score - b.score) ** 2))) * 100 AS similarity
    FROM cells a JOIN cells b USING (tenant_id, test_id, qualifier)
    WHERE a.user_id < b.user_id
    GROUP BY tenant_id, test_id, user_a, user_b, a.row_key, b.row_key
    HAVING count(*) >= 10 AND max(abs(a.score - b.score)) <= 2 AND similarity > 80
)
GROUP BY ALL
