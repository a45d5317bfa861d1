SELECT tenant_id, test_id, user_a, user_b, count(*) AS n_matches,
       max(similarity) AS best_similarity, min(similarity) AS worst_similarity,
       first(row_key_a ORDER BY round(similarity, 9) DESC, row_key_a, row_key_b) AS row_key_a,
       first(row_key_b ORDER BY round(similarity, 9) DESC, row_key_a, row_key_b) AS row_key_b
FROM ($close_attempt_pairs)
WHERE similarity > 80
GROUP BY tenant_id, test_id, user_a, user_b
