WITH qualified AS ($wide_qualified)
SELECT row_key, row_number() OVER (PARTITION BY row_key ORDER BY round(distance, 9), near_user_id)::INTEGER AS place,
       near_user_id, distance, 1 / (1 + 0.02::DOUBLE * distance) * 100 AS similarity
FROM (
    SELECT a.row_key, b.user_id AS near_user_id, min(list_distance(a.scores, b.scores)) AS distance
    FROM qualified a JOIN qualified b USING (tenant_id, test_id, dimensions)
    WHERE a.user_id != b.user_id
    GROUP BY ALL
)
QUALIFY place <= 3
