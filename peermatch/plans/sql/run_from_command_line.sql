WITH qualified AS ($wide_qualified)
SELECT tenant_id, test_id, unnest([user_a, user_b]) AS user_id, unnest([user_b, user_a]) AS similar_user_id, similarity
FROM (
    SELECT tenant_id, test_id, user_a, user_b, max(similarity) AS similarity
    FROM ($measured_pairs)
    WHERE max_diff <= 1 AND similarity > 90
    GROUP BY ALL
)
