-- The matching pairs of people in `qualified`, each once.
SELECT tenant_id, test_id, user_a, user_b, max(similarity) AS similarity FROM ($matching_pairs) GROUP BY ALL
