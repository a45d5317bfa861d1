WITH qualified AS ($wide_qualified)
SELECT row_key_a, row_key_b, tenant_id, test_id, user_a, user_b, max_diff, distance, similarity
FROM ($measured_pairs)
WHERE max_diff <= 2
