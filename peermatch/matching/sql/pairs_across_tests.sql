WITH attempts AS ($wide_attempts),
     qualified AS ($high_scorers),
     people AS (SELECT tenant_id, user_id, list(DISTINCT test_id) AS tests FROM attempts GROUP BY ALL)
SELECT pair.tenant_id, user_a, user_b, count(*) AS n_similar_tests,
       min(len(list_intersect(a.tests, b.tests))) AS n_shared_tests,
       list(test_id ORDER BY test_id) AS test_ids, avg(similarity) AS mean_similarity
FROM ($best_pairs) pair
JOIN people a ON a.tenant_id = pair.tenant_id AND a.user_id = user_a
JOIN people b ON b.tenant_id = pair.tenant_id AND b.user_id = user_b
GROUP BY ALL
HAVING count(*) > 1
